"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus the given columns, each evaluated exactly once per row.

    The columns come out of a one-row generator. The optimizer never moves a
    filter on generated columns below the generator, nor inlines them into
    later expressions, so an expensive parse feeding several filters and
    outputs runs once, and above any repartitioning of ``df``.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is brought together by key and never sent whole to every task.

    Spark counts 2 KB for each JSON value when it estimates sizes. The keys of a
    large table so look a hundred times smaller than they are, small enough to
    collect on the driver.
    """
    return df.hint("merge")


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "RANK", buckets: int = 64, bucket_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their 1-based rank.

    Exact, and safe for a group holding most of the rows: rows are first
    ranked within (group, hash bucket), where each bucket keeps at most ``k``
    rows, and only those survivors are ranked per group. The order must be
    total (end it with a unique column) for ties to resolve the same way.
    """
    from pyspark.sql import Window

    key = bucket_key if bucket_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_bucket", F.pmod(key, F.lit(buckets)))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
