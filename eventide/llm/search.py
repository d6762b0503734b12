"""Exact nearest vectors by inner product, with a KD-tree for each shard.

The vectors are dealt over shards. A shard's tree splits at the median of the
widest side of its box until few vectors are left; every leaf keeps the tight
box around its vectors. The best score that any vector in a box can have with a
query follows from the box alone, so a query visits leaves from the best such
bound down and stops where no bound reaches its kth score so far.

All queries first search one shard. The kth scores found there go with them to
the other shards, where most leaves are then passed over at once. Queries come
in blocks: a task holds one shard and one block, however many there are of both.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import computed, table

NEIGHBOURS = 20
SCALE = 64
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 16_384, 4_096, 128
_NONE = np.iinfo(np.int64).min

HITS = "query_id long, vec_id long, score long"


class Tree(NamedTuple):
    rows: list[np.ndarray]  # of each leaf
    low: np.ndarray  # leaf by dimension
    high: np.ndarray


def build(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    leaves, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        own = vectors[rows]
        sides = np.ptp(own, axis=0) if vectors.shape[1] else np.zeros(1)
        if len(rows) <= leaf_rows or not sides.max():
            # Equal vectors cannot be told apart by any split; they are cut by number.
            leaves += [rows[i : i + leaf_rows] for i in range(0, len(rows), leaf_rows)]
            continue
        order = np.argpartition(own[:, sides.argmax()], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return Tree(leaves, np.array([vectors[x].min(axis=0) for x in leaves]), np.array([vectors[x].max(axis=0) for x in leaves]))


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of each query's ``k`` best vectors that score at least ``least``; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    width = len(ids).bit_length()
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * vectors.shape[1]
    if largest >= 2**53 or largest * 2**width >= 2**62:
        return _nearest_of_large(vectors, ids, queries, query_ids, k, order)
    tree = build(vectors)
    # A key orders by score, then by smaller id. Whole numbers below 2 ** 53 are exact in floating point.
    bound = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    visits = np.argsort(-bound, axis=1, kind="stable")
    best = np.full((len(queries), k), _NONE)
    kth = least.astype(np.float64)
    active = np.arange(len(queries))
    for step in range(len(tree.rows)):
        leaf = visits[active, step]
        still = bound[active, leaf] >= kth[active]
        active, leaf = active[still], leaf[still]
        if not len(active):
            break
        for at in np.unique(leaf):
            own, rows = active[leaf == at], tree.rows[at]
            score = (queries[own] @ vectors[rows].T).astype(np.int64)
            keys = (score << width) | (len(ids) - 1 - rows)
            keys[(ids[rows] == query_ids[own, None]) | (score < kth[own, None])] = _NONE
            merged = np.concatenate([best[own], keys], axis=1)
            best[own] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
            worst = best[own].min(axis=1)
            kth[own] = np.where(worst == _NONE, kth[own], np.maximum(kth[own], worst >> width))
    query, place = np.nonzero(best != _NONE)
    key = best[query, place]
    return query, order[len(ids) - 1 - (key & ((1 << width) - 1))], key >> width


def _nearest_of_large(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for components too large for the keys: each query against all vectors, in whole numbers of any size."""
    out = []
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(vectors)
    for i, query in enumerate(whole(queries)):
        rows = [(-int(s), j) for j, s in enumerate(exact @ query) if ids[j] != query_ids[i]]
        out += [(i, order[j], -s) for s, j in sorted(rows)[:k]]
    query, row, score = zip(*out) if out else ((), (), ())
    return np.array(query, np.int64), np.array(row, np.int64), np.array(score, np.int64)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector, size) with components floor(scale * x) as long; vectors that are null or hold a null, NaN or infinite component are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.size("embedding").alias("size")
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    flat = lists.flatten() if isinstance(lists, pa.Array) else pa.concat_arrays([x.flatten() for x in lists.chunks])
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1 if len(flat) else 0)


def once(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without those that repeat both id and vector of another."""
    different, number = np.unique(ids, return_inverse=True)
    if len(different) == len(ids):
        return ids, vectors
    kept = np.unique(np.column_stack([number, vectors]), axis=0, return_index=True)[1]
    return ids[kept], vectors[kept]


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product.

    Both are (vec_id, vector, size) of whole numbers. A row is no neighbour of
    its own id, vectors of another size take no part, ties go to the smaller
    vec_id, and ranks start at 1. With fewer rows than ``k``, all are returned.

    Ids may be repeated. Of the queries of one id the least vector is searched
    for. Among ``vectors``, equal rows count once, and different vectors of one
    id are ranked each by itself.
    """
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("least")).select("vec_id", "least.vector", "least.size")
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    # New names for all columns: the queries may come from the same table as the vectors.
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("size").alias("size"), F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(blocks)).alias("block"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(shard) or not len(block):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        ids, query_ids = shard["vec_id"].to_numpy(), block["query_id"].to_numpy()
        ids, own = once(ids, _matrix(shard["vector"]))
        query, row, score = nearest(own, ids, _matrix(block["query"]), query_ids, block["least"].to_numpy(), k)
        return pa.table([pa.array(query_ids[query]), pa.array(ids[row]), pa.array(score)], names)

    def numbered(first: int, last: int) -> Column:
        # As long, like the numbers that hashes give: an int of the same value would go to another task.
        return F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))

    def searched(numbers: list[int], bounded: DataFrame) -> DataFrame:
        """``bounded`` queries (with ``least``) in the shards ``numbers``."""
        first, last = numbers[0], numbers[-1]
        left = dealt.where(F.col("shard").between(first, last)).withColumn("block", F.explode(numbered(0, blocks - 1)))
        right = bounded.withColumn("shard", F.explode(numbered(first, last)))
        keys = ["shard", "block", "size"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, HITS)

    lowest = F.lit(-(2.0**62))
    found = searched([0], asked.withColumn("least", lowest))
    if shards > 1:
        found = computed(found)
        kth = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") >= k)
        bounded = asked.join(kth.select("query_id", "kth"), "query_id", "left").withColumn("least", F.coalesce(F.col("kth").cast("double"), lowest)).drop("kth")
        found = found.union(searched([1, shards - 1], bounded))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding (by id), among all embeddings."""
    vectors = computed(whole_vectors(table(spark, data_dir, "embeddings")))
    return neighbours(vectors, vectors.where("vec_id % 20 = 0"))
