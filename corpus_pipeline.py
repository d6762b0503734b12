"""From raw documents to token shards, in five stages.

Each stage reads what the one before has kept, as a Parquet table:

1. ``quality`` drops documents that the quality classifier rejects.
2. ``copies`` keeps the first document of each group of near copies.
3. ``benchmark`` drops documents that hold a benchmark item.
4. ``mix`` repeats documents of small sources, up to half of them once more, and
   stores all in the order of the mix, so that any stretch has the target weights.
5. ``tokens`` writes the token shards in that order and returns each document's
   place in them.

Documents may have no doc_id or share one, and any other columns; these go
through unchanged up to the last stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontaminate, mixing, quality, simhash, tokenshards
from eventide.llm.common import new_dir, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    weights = quality.fit(quality.training_rows(docs, table(spark, data_dir, "labels")))
    good = quality.score(docs.select(F.struct(*docs.columns).alias("doc"), "text"), weights)
    return good.where("predicted = 1").select("doc.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.first_copies(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate.without_items(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return tokenshards.encode_documents(docs, sort=False)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("copies", keep_first_copies),
    ("benchmark", keep_clean_of_benchmarks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again as the next one's input."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
