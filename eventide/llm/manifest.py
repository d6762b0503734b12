"""A Merkle tree over a dataset, with a proof for every row.

The rows of a language are the leaves of one tree, in order of doc_id; the roots
of these trees are the leaves of a last one. A node is the hash of its two
children; the last node of a level may have one child. Whoever holds the root
can check a row with the hashes that stand beside its path.

A tree over billions of rows doesn't fit in a task, so it is cut into blocks of
HEIGHT levels. A block is built from its leaves by one task and stored as one
row; the roots of all blocks are the leaves of the next layer of blocks, until
one is left for each tree. Proofs are read from the top layer down: each block
hands the path above it to the blocks below.

Within a block, nodes lie in van Emde Boas order: the tree is split at half its
height, the upper half comes first and then each lower subtree, all split again
in the same way. A path from leaf to root so touches few stretches of memory,
whatever the size of a cache line or page. Where a node lies follows from its
level and place by arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import computed, new_dir, table

#: Levels of a block above its leaves; a block has up to 2 ** HEIGHT leaves.
HEIGHT = 10
#: Bytes of a node.
NODE = 32

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@lru_cache(maxsize=None)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For a complete tree of ``levels`` levels, where the nodes of each level lie, from the root's level down."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = levels // 2
    above, below = addresses(upper), addresses(levels - upper)
    subtrees, size = 1 << upper, (1 << (levels - upper)) - 1
    first = (1 << upper) - 1 + size * np.arange(subtrees)
    return (*above, *((first[:, None] + own).ravel() for own in below))


def node_hash(*children: bytes) -> bytes:
    """The hash of the children's digests, which enter it as hex text."""
    return hashlib.sha256(b"".join(x.hex().encode() for x in children)).digest()


def build(leaves: list[bytes], height: int) -> bytearray:
    """The stored block of a tree of ``height`` levels above ``leaves``; places without a node are zero."""
    where = addresses(height + 1)
    out = bytearray(NODE * ((2 << height) - 1))
    row = leaves
    for depth in range(height, -1, -1):
        for at, node in zip(where[depth].tolist(), row):
            out[NODE * at : NODE * (at + 1)] = node
        row = [node_hash(*row[i : i + 2]) for i in range(0, len(row), 2)]
    return out


def siblings(block: bytes, height: int, leaves: int, place: int) -> list[bytes]:
    """What stands beside the path from leaf ``place`` to the block's root: a hash for each level, empty where there is none.

    A hash on the left is marked by a leading ``<``, one on the right by ``>``.
    """
    where, out, n = addresses(height + 1), [], leaves
    for depth in range(height, 0, -1):
        beside = place ^ 1
        if beside < n:
            at = NODE * int(where[depth][beside])
            out.append((b"<" if beside < place else b">") + block[at : at + NODE])
        else:
            out.append(b"")
        place, n = place >> 1, (n + 1) >> 1
    return out


def folded(leaf: bytes, path: list[bytes]) -> bytes:
    """The root that follows from a leaf and the hashes beside its path."""
    for beside in path:
        if not beside:
            leaf = node_hash(leaf)
        elif beside[:1] == b"<":
            leaf = node_hash(beside[1:], leaf)
        else:
            leaf = node_hash(leaf, beside[1:])
    return leaf


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their 0-based rank within ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are sorted over all tasks and stored. A row's rank is its place in its
    task plus the tree's rows in the tasks before, so that one tree may hold most rows.
    """
    spark, path = rows.sparkSession, new_dir(rows.sparkSession, "merkle-order")
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    held = rows.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
    held.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    held = spark.read.parquet(path)
    # One row for each task and tree in it.
    counts = held.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = counts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("size"))
    joined = held.alias("h").join(before.alias("b"), F.expr("h.tree <=> b.tree and h.part = b.part"))
    return joined.select("h.*", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size").drop("part", "at")


#: A leaf's entry in its block; higher layers have no doc_id and no second leaf.
ROWS = "array<struct<place:long,leaf:binary,doc_id:long,read:binary>>"
PATH = "array<binary>"


def one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch; blocks are large, so one is a Python object at a time."""
    for i in range(len(batch)):
        yield from batch.slice(i, 1).to_pylist()


def blocks(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """One layer: (tree, block, size, height, rows, nodes, root) from ``leaves`` (tree, place, size, leaf, doc_id, read).

    A tree of one block is as high as it needs to be; in larger ones all blocks have ``height``.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (rows, up) in enumerate(zip(batch["rows"], batch["height"].to_pylist())):
                nodes = bytes(build([x["leaf"] for x in rows.as_py()], up))
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([nodes], pa.binary()), pa.array([nodes[:NODE]], pa.binary())], [*batch.schema.names, "nodes", "root"])

    entry = F.struct("place", "leaf", "doc_id", "read")
    own = leaves.groupBy("tree", "size", F.shiftright("place", height).alias("block")).agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    up = F.least(F.ceil(F.log2("size")), F.lit(height)).cast("int")
    return own.select("tree", "block", "size", up.alias("height"), F.col("rows").cast(ROWS)).mapInArrow(make, f"tree string, block long, size long, height int, rows {ROWS}, nodes binary, root binary")


def layers(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The stored blocks of all trees in ``leaves``, the lowest layer first. A tree ends in the layer where it has one block."""
    out = []
    while True:
        out.append(computed(blocks(leaves, height)))
        higher = out[-1].where(F.col("size") > (1 << height))
        if higher.isEmpty():
            return out
        none = F.lit(None)
        leaves = higher.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << height)).alias("size"), F.col("root").alias("leaf"), none.cast("long").alias("doc_id"), none.cast("binary").alias("read"))


def tree_roots(stored: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """(tree, root) of every tree."""
    return reduce(DataFrame.unionByName, (x.where(F.col("size") <= (1 << height)).select("tree", "root") for x in stored))


def with_paths(stored: list[DataFrame], above: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The lowest blocks with ``path``, the hashes beside the way from the block's root up, and ``above``'s other columns.

    ``above`` (tree, block, path and more) says what lies above each tree's root, with 0 for block.
    """
    more = [c for c in above.columns if c not in ("tree", "block", "path")]

    def joined(own: DataFrame) -> DataFrame:
        return own.alias("s").join(above.alias("a"), F.expr("s.tree <=> a.tree and s.block = a.block")).select("s.*", "a.path", *more)

    def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in one_by_one(batch):
                n = len(r["rows"])
                below = [siblings(r["nodes"], r["height"], n, i) + r["path"] for i in range(n)]
                columns = [pa.array([r["tree"]] * n, pa.string()), pa.array([x["place"] for x in r["rows"]], pa.int64()), pa.array(below, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array([r[c]] * n, pa.binary()) for c in more)], ["tree", "block", "path", *more])

    schema = ", ".join([f"tree string, block long, path {PATH}", *(f"{c} binary" for c in more)])
    for own in reversed(stored[1:]):
        # What lies above the trees that end in a lower layer is handed on as it is.
        rest = above.alias("a").join(own.select("tree").distinct().alias("s"), F.expr("s.tree <=> a.tree"), "left_anti")
        above = joined(own).mapInArrow(hand_down, schema).unionByName(rest)
    return joined(stored[0])


def field_text(value: Column) -> Column:
    """A field as it enters a leaf: ``-`` for null, else its bytes behind their number and a colon."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(n_chars: Column) -> Column:
    """The hash of a row's fields, with ``n_chars`` for its own."""
    return F.unhex(F.sha2(F.concat(*(field_text(n_chars if c == "n_chars" else F.col(c)) for c in FIELDS)).cast("binary"), 256))


def verified(docs: DataFrame, suspect: Column, height: int = HEIGHT) -> DataFrame:
    """A proof for each row of ``docs`` (doc_id, source, lang, n_chars, text), checked against what is read of the row later.

    Where ``suspect`` is true, that is a row with one added to its n_chars (null
    stays null). The result has doc_id, leaf, subroot, root, proof (the hashes
    beside the path, from the leaf up), folded_root (the root that follows from
    the row as read) and verified. Rows are ordered by doc_id, null first, and
    equal ids by their leaf; a null language has a tree of its own. An empty
    table gives an empty result, and other columns are left aside.
    """
    changed = F.when(suspect & F.col("n_chars").isNotNull(), leaf(F.try_add("n_chars", F.lit(1))))
    rows = docs.select(F.col("lang").cast("string").alias("tree"), leaf(F.col("n_chars")).alias("leaf"), F.col("doc_id").cast("long").alias("doc_id"), changed.alias("read"))
    own = layers(ranked(rows, ["doc_id", "leaf"]), height)

    # The trees' roots are the leaves of the last tree; their names go along as the order.
    subroots = computed(ranked(tree_roots(own, height).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("read")), ["name"]))
    last = layers(subroots, height)
    found = tree_roots(last, height).first()
    root = F.lit(found.root if found else None).cast("binary")
    over = with_paths(last, nothing_above(docs.sparkSession), height)

    def open_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in one_by_one(batch):
                n = len(r["rows"])
                beside = [siblings(r["nodes"], r["height"], n, i) + r["path"] for i in range(n)]
                yield pa.RecordBatch.from_arrays([pa.array([x["place"] for x in r["rows"]], pa.int64()), pa.array(beside, pa.list_(pa.binary()))], ["place", "path"])

    above = over.mapInArrow(open_up, f"place long, path {PATH}").join(subroots.select("place", "name", "leaf"), "place")
    above = computed(above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("leaf").alias("subroot")))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in one_by_one(batch):
                n, proofs, roots = len(r["rows"]), [], []
                # Leaves as they were all lead to one block root, and from there the way up is the same.
                higher: dict[bytes, bytes] = {}
                for i, x in enumerate(r["rows"]):
                    inside = siblings(r["nodes"], r["height"], n, i)
                    top = folded(x["read"] or x["leaf"], inside)
                    if top not in higher:
                        higher[top] = folded(top, r["path"])
                    roots.append(higher[top])
                    proofs.append([h[1:] for h in inside + r["path"] if h])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["doc_id"] for x in r["rows"]], pa.int64()), pa.array([x["leaf"] for x in r["rows"]], pa.binary()), pa.array([r["subroot"]] * n, pa.binary()), pa.array(proofs, pa.list_(pa.binary())), pa.array(roots, pa.binary())],
                    ["doc_id", "leaf", "subroot", "proof", "folded_root"])

    proven = with_paths(own, above, height).mapInArrow(prove, f"doc_id long, leaf binary, subroot binary, proof {PATH}, folded_root binary")
    return proven.select("doc_id", "leaf", "subroot", root.alias("root"), "proof", "folded_root", (F.col("folded_root") == root).alias("verified"))


def nothing_above(spark: SparkSession) -> DataFrame:
    """What lies above the last tree: nothing."""
    return spark.range(1).select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("block"), F.expr(f"cast(array() as {PATH})").alias("path"))


def hex_text(column: str) -> Column:
    return F.lower(F.hex(column)).alias(column)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proof of every document, and whether it holds after one document in seven has been tampered with."""
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    rows = verified(table(spark, data_dir, "documents"), tampered)
    proof = F.sha2(F.array_join(F.transform("proof", lambda h: F.lower(F.hex(h))), "").cast("binary"), 256)
    return rows.select("doc_id", hex_text("leaf"), hex_text("subroot"), hex_text("root"), proof.alias("proof_sha256"), hex_text("folded_root"), "verified")
