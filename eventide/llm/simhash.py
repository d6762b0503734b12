"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 majority votes over the hashes of a text's word
shingles; texts whose fingerprints differ in few bits are near copies. To find
such pairs without comparing all, a fingerprint is mapped to the numbers of
set bits in its 16 segments of 4 bits. Flipping one bit moves one of these
numbers by one, so the Manhattan distance of two such points is at most the
number of differing bits, and close fingerprints lie in neighbouring cells of
the grid. Two points at distance 2 or less have a grid point within distance 1
of both: each fingerprint therefore goes to its own cell and the 32 next to it,
fingerprints that meet in a cell are candidates, and their bits are compared.

Equal fingerprints are one point, so exact copies cost nothing here. Where many
different fingerprints crowd one cell (large families of near copies), they and
all points within reach are instead put on the finest grid, with one bit to a
segment. Its cells hold at most 65 fingerprints, all within distance 2 of each
other, so no group of copies, however large, is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import computed, table
from eventide.llm.components import components

SHINGLE_WORDS = 3
SEED = 42
#: The search below finds pairs with up to this many differing bits.
MOST_BITS = 2
#: From this many different fingerprints on, a cell's surroundings go to the finest grid.
CROWD = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 votes for a text in UTF-8; 0 without a word. Words are split at ASCII white space, lower-cased in ASCII."""
    words = text.lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64)
    lanes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        lanes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(lanes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, bits) of every document: a hash of its text, and its fingerprint as a signed 64-bit integer, 0 for null text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.fromiter((fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(own.view(np.int64))], ["doc_id", "text_key", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").cast("binary")).mapInArrow(compute, "doc_id long, text_key long, bits long")


def _segment_counts(bits: Column) -> Column:
    """The set bits of each 4-bit segment, each count in its segment's place."""
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(0x1111111111111111) for i in (1, 2, 3)), bits.bitwiseAND(0x1111111111111111))


def _steps(width: int) -> list[int]:
    """One unit in each segment of ``width`` bits, as signed 64-bit integers."""
    return [(1 << i) - (1 << 64) * (i == 63) for i in range(0, 64, width)]


def _around(point: Column) -> Column:
    """The grid point and those at Manhattan distance 1. A count below zero borrows from the next, which makes a cell that only adds candidates."""
    return F.array(point, *(point + s for s in _steps(4)), *(point - s for s in _steps(4)))


def near_links(points: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in ``points`` (bits) as all pairs with 1 or 2 differing bits would.

    On the coarse grid every such pair is a link; on the finest grid each cell's
    members are linked to its smallest.
    """
    placed = points.select("bits", _segment_counts(F.col("bits")).alias("point"))
    # Cells within distance 2 of a crowded one, reached by two steps of 1.
    crowded = placed.groupBy("point").count().where(F.col("count") >= crowd).select("point")
    near = crowded.select(F.explode(_around(F.col("point"))).alias("point")).distinct().select(F.explode(_around(F.col("point"))).alias("point")).distinct()
    dense = placed.join(near, "point", "left_semi").select("bits")
    sparse = placed.join(crowded, "point", "left_anti")

    # Spark's size estimate counts one of the 33 rows that each fingerprint becomes: without the hint it would collect them all on the driver.
    cells = sparse.select("bits", F.explode(_around(F.col("point"))).alias("cell")).hint("merge")
    pairs = cells.select("cell", F.col("bits").alias("a")).join(cells.select("cell", F.col("bits").alias("b")), "cell").where("a < b and bit_count(a ^ b) <= 2").select("a", "b")

    fine = dense.select("bits", F.explode(F.array("bits", *(F.col("bits").bitwiseXOR(F.lit(s)) for s in _steps(1)))).alias("cell"))
    members = fine.groupBy("cell").agg(F.min("bits").alias("a"), F.collect_list("bits").alias("all")).where("size(all) > 1")
    return pairs.union(members.select("a", F.explode("all").alias("b")).where("a <> b")).distinct()


def grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame]:
    """(the fingerprints of ``docs``, (bits, group, low) for each different one).

    ``group`` is the same for all fingerprints that are linked, and ``low`` the smallest doc_id with these bits.
    """
    prints = computed(fingerprints(docs, shingle_words))
    own = computed(prints.groupBy("bits").agg(F.min("doc_id").alias("low")))
    roots = components(near_links(own.select("bits")))
    return prints, own.join(roots, own.bits == roots.node, "left").select("bits", F.coalesce("root", "bits").alias("group"), "low")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over pairs of
    fingerprints with 2 differing bits or fewer, the document itself included.
    Null and empty texts have fingerprint 0 and are linked like any others.
    """
    prints, groups = grouped(docs, shingle_words)
    lowest = groups.groupBy("group").agg(F.min("low").alias("component_id"))
    return prints.join(groups.join(lowest, "group").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and more) without near copies: one of each group stays.

    It is the one with the smallest doc_id; null ids come last, and equal ids
    are told apart by their texts. Of rows with the same id and text any one stays.
    """
    prints, groups = grouped(docs, shingle_words)
    rows = prints.groupBy("bits", "doc_id", "text_key").agg(F.count("*").alias("n")).join(groups.select("bits", "group"), "bits")
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "n")).alias("f")).select(
        F.col("f.doc_id").alias("_id"), F.col("f.text_key").alias("_key"), F.col("f.n").alias("_rows"))
    named = docs.withColumns({"_own_id": F.col("doc_id").cast("long"), "_own_key": F.xxhash64("text")})
    same = F.expr("_own_id <=> _id and _own_key = _key")
    once = named.join(first.where("_rows = 1"), same, "left_semi")
    # Only rows that occur again need a look at each other.
    again = named.join(first.where("_rows > 1"), same, "left_semi").dropDuplicates(["_own_id", "_own_key"])
    return once.unionByName(again).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the group of near copies of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
