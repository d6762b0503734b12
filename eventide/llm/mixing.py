"""Mixing the sources of a corpus to target weights.

The weight of a source is its share of all tokens raised to an exponent and
normalised: 1 keeps the shares, 0 makes all sources equal. The exponent is
found by bisection, so that the weights have a wanted entropy or no source is
repeated more often than allowed.

The weights are realised as a permutation of the documents. Each source's
documents are put in a pseudo-random order and its budget runs through that
order, from the start again once it is used up; so repeats lie as far apart as
they can, and a budget that ends within a pass takes only the documents before
that point. The whole output is cut into blocks, and every source spends the
same part of its budget in each: any stretch of blocks has the target mix.

A source may hold most of the corpus. Its order is cut into buckets of a few
thousand documents by the same hash that gives the order; running sums are
taken within buckets, on top of the totals of the buckets before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import computed, table

#: A source is repeated so often at most.
REPEATS = 1.5
BUCKET_DOCS = 4_000
BLOCK_TOKENS = 1_000_000
#: More sources than this are refused: their totals go to the driver.
MOST_SOURCES = 200_000


def entropy(weights: list[float]) -> float:
    """In nats."""
    return -sum(w * math.log(w) for w in weights if w > 0)


def tempered(tokens: list[float], exponent: float) -> list[float]:
    """Weights that add up to 1."""
    most = max(tokens)
    powers = [(t / most) ** exponent for t in tokens]
    return [p / sum(powers) for p in powers]


def passes(tokens: list[float], weights: list[float], budget: float | None) -> list[float]:
    """How often each source is gone through. Without a budget: the least at which every source is used up once."""
    spent = budget or max(t / w for t, w in zip(tokens, weights))
    return [w * spent / t for t, w in zip(tokens, weights)]


def exponent_for(tokens: list[float], target_entropy: float | None = None, repeats: float = REPEATS, budget: float | None = None) -> float:
    """The exponent from 0 to 1 that meets the target entropy, or the flattest mix; it is raised until no source is repeated too often.

    Where even the sources' own shares (1) don't meet a target, 1 is returned.
    """

    def least(fits) -> float:
        low, high = 0.0, 1.0
        if fits(low):
            return low
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        return high

    wanted = 0.0 if target_entropy is None else least(lambda e: entropy(tempered(tokens, e)) <= target_entropy)
    return max(wanted, least(lambda e: max(passes(tokens, tempered(tokens, e), budget)) <= repeats))


def word_count(text: Column) -> Column:
    """Words between white space, and one for the end of the document."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


#: What a mix says of each row.
ORDER = ("n_words", "copy", "block", "place")


def _mix(docs: DataFrame, target_entropy: float | None, repeats: float, budget: float | None, seed: int) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, as often as the mix takes it, with the columns of ORDER."""
    spark = docs.sparkSession
    buckets = max(1, math.ceil(docs.count() / BUCKET_DOCS))
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"), word_count(F.col("text")).alias("n_words"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        # Ids may be null or repeated; their texts still differ.
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("turn"),
    ).withColumn("bucket", F.pmod(F.shiftrightunsigned("turn", 8), F.lit(buckets)))
    totals = computed(sized.groupBy("source", "bucket").agg(F.sum("n_words").alias("own")))
    sources = totals.groupBy("source").agg(F.sum("own").alias("tokens")).orderBy("source").limit(MOST_SOURCES + 1).collect()
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    rates = []
    if sources:
        tokens = [float(r.tokens) for r in sources]
        weights = tempered(tokens, exponent_for(tokens, target_entropy, repeats, budget))
        # Sums and shares are rounded, so a source that just is used up may come out a hair below a whole pass.
        rates = [(r.source, t, min(repeats, round(p, 9))) for r, t, p in zip(sources, tokens, passes(tokens, weights, budget))]
    plan = F.broadcast(spark.createDataFrame(rates, "source string, tokens double, passes double"))
    before = totals.withColumn("before", F.sum("own").over(Window.partitionBy("source").orderBy("bucket")) - F.col("own")).join(plan, "source").drop("own")

    order = Window.partitionBy("source", "bucket").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The part of its source that lies before a document: used once more in the last pass if that gets so far.
    at = (F.col("before") + F.sum("n_words").over(order) - F.col("n_words")) / F.col("tokens")
    blocks = max(1, math.ceil(sum(t * p for _, t, p in rates) / BLOCK_TOKENS))
    used = sized.join(before, ["source", "bucket"]).withColumn("at", at).withColumn("times", F.ceil(F.col("passes") - F.col("at")).cast("int")).where("times > 0")
    return used.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("times") - 1))).select(
        "doc", "n_words", "copy", F.floor((F.col("copy") + F.col("at")) / F.col("passes") * blocks).alias("block"), F.xxhash64(F.lit(seed), "turn", "copy").alias("place"))


def mixed(docs: DataFrame, target_entropy: float | None = None, repeats: float = REPEATS, budget: float | None = None, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, source and more) as often as the mix takes each, with four more columns.

    ``n_words`` is the size that budgets are counted in, ``copy`` numbers the
    times a document is used from 0, and ``block`` and ``place`` give the order
    of the output; columns of these names in ``docs`` give way. Null and empty
    sources are one source. Without ``budget`` (in words) no document is left
    out. An empty table gives an empty one.
    """
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ORDER]
    return _mix(docs, target_entropy, repeats, budget, seed).select(*own, *ORDER)


def in_mixed_order(docs: DataFrame, target_entropy: float | None = None, repeats: float = REPEATS, budget: float | None = None, seed: int = 1) -> DataFrame:
    """The rows of :func:`mixed` with the columns of ``docs`` alone, each task holding a stretch of blocks in their order."""
    return _mix(docs, target_entropy, repeats, budget, seed).repartitionByRange("block", "place").sortWithinPartitions("block", "place").select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which a mixed corpus uses its documents: the flattest mix that repeats no source more than half."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).drop("text")
