"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it can reach.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are. Both keep
    the components as they are and shorten paths, so a few steps do even for
    long chains. Each step only takes minimums per node and joins them back, so
    a node with very many links is summed up in every task before the shuffle,
    and the join can split it.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
        large = both.join(least, both.a == least.n).where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), "low")
        joined = large.join(low, large.a == low.n)
        small = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select(F.col("n").alias("a"), F.col("low").alias("b")))
        edges = stored(small.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    # Every node is now linked to its root alone.
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
