"""Reading the CSV files of a landing folder in parallel, and watching the folder as a stream.

A quoted field may hold line breaks, so where a record begins can't be told from
a piece of a file alone. Files are cut into splits at line ends. A first pass
finds for each split where it would end, within quotes or outside, for either
way that it may begin. Strung together in order, these tell how each split does
begin, and a second pass cuts it into records. A record belongs to the split in
which it starts, and its task reads on to where it ends. One large file so keeps
many tasks busy.

Files are listed by name, also those starting with ``_``, which Spark's own file
sources skip. A quote that is never closed takes the rest of its file into one record.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from eventide.session import configure
from eventide.sources.landing import filesystem

SPLIT_BYTES = 32 << 20
LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp"

# A field runs to the next comma or line end; one that starts with a quote may hold both up to its closing quote.
_FIELD = rb'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^",\n][^,\n]*+|(?=[,\n]|\Z))'
_RECORD = re.compile(_FIELD + rb"(?:," + _FIELD + rb")*+(?:\n|\Z)")
_RECORDS = re.compile(rb"(?:" + _FIELD + rb"(?:," + _FIELD + rb")*+\n)*+")
# What is left of a record from within quotes.
_REST = re.compile(rb'(?:[^"]++|"")*+"[^,\n]*+(?:,' + _FIELD + rb")*+(?:\n|\Z)")


def list_folder(folder: str) -> list[tuple[str, int, dt.datetime]]:
    """(name, size, modification time) of the files directly in ``folder``, a plain path or a URI."""
    fs, base = filesystem(folder)
    files = (f for f in fs.get_file_info(pafs.FileSelector(base)) if f.type == pafs.FileType.File)
    return [(f.base_name, f.size, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=(f.mtime_ns or 0) // 1000)) for f in files]


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in ``folder`` as object_key, size_bytes and last_modified."""
    return configure(spark).createDataFrame(list_folder(folder), LISTING_SCHEMA)


def _bounds(file: pa.NativeFile, start: int, end: int, size: int) -> tuple[int, int]:
    """``start`` and ``end`` moved on to the next line start, or the file's end."""

    def moved(at: int) -> int:
        while 0 < at < size:
            piece = file.read_at(min(1 << 16, size - at + 1), at - 1)
            found = piece.find(b"\n")
            if found >= 0:
                return at + found
            at += len(piece)
        return min(at, size)

    return moved(start), moved(end)


def ends_within_quotes(data: bytes, begins_within: bool) -> bool:
    """Whether whole lines that begin within a quoted field, or outside, end within one."""
    at = 0
    if begins_within:
        rest = _REST.match(data)
        if not rest:
            return True
        at = rest.end()
    return _RECORDS.match(data, at).end() < len(data)


def _scan(folder: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(folder)
        for batch in batches:
            for r in batch.to_pylist():
                with fs.open_input_file(f"{base}/{r['object_key']}") as file:
                    start, end = _bounds(file, r["start"], min(r["start"] + r["length"], r["size"]), r["size"])
                    data = file.read_at(end - start, start)
                if end == r["size"] and data and not data.endswith(b"\n"):
                    data += b"\n"
                yield pa.RecordBatch.from_pylist([r | {"lines": data.count(b"\n"), "after_outside": int(ends_within_quotes(data, False)), "after_within": int(ends_within_quotes(data, True) if data else True)}])
    return scan


def _cut(folder: str, batch_rows: int = 10_000):
    def records(file: pa.NativeFile, r: dict) -> Iterator[tuple[int, bytes]]:
        start, end = _bounds(file, r["start"], min(r["start"] + r["length"], r["size"]), r["size"])
        data, at, line = file.read_at(end - start, start), 0, r["first_line"]
        if r["within"]:
            rest = _REST.match(data)
            if not rest:
                return
            at, line = rest.end(), line + data.count(b"\n", 0, rest.end())
        stop = len(data)
        while at < stop:
            found = _RECORD.match(data, at)
            while not found and end < r["size"]:
                # The record goes on behind the split; each look is as far again, so that a long one is read through a few times only.
                more = max(1 << 20, len(data) - at)
                data += file.read_at(min(more, r["size"] - end), end)
                end = min(end + more, r["size"])
                found = _RECORD.match(data, at)
                if found and found.end() == len(data) and end < r["size"] and not found.group().endswith(b"\n"):
                    found = None
            text = found.group() if found else data[at:]
            yield line, text.removesuffix(b"\n")
            at, line = at + len(text), line + text.count(b"\n")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(folder)
        for batch in batches:
            for r in batch.to_pylist():
                lines, texts = [], []

                def rows() -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays([pa.array([r["object_key"]] * len(lines), pa.string()), pa.array(lines, pa.int64()), pa.array(texts, pa.string())], ["object_key", "line_no", "record"])

                with fs.open_input_file(f"{base}/{r['object_key']}") as file:
                    for line, text in records(file, r):
                        lines.append(line)
                        texts.append(text.decode("utf-8", "replace"))
                        if len(lines) == batch_rows:
                            yield rows()
                            lines, texts = [], []
                if lines:
                    yield rows()
    return cut


def read_folder(spark: SparkSession, folder: str, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records (object_key, line_no, record) of ``files`` (object_key, size_bytes) in ``folder``.

    ``line_no`` is the line on which a record starts, from 1. Empty files have no records.
    """
    configure(spark)
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("size_bytes") - 1, F.lit(split_bytes).cast("bigint"))
    splits = files.where("size_bytes > 0").select("object_key", F.col("size_bytes").alias("size"), F.explode(starts).alias("start"), F.lit(split_bytes).cast("bigint").alias("length"))
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = "object_key string, size bigint, start bigint, length bigint"
    scanned = splits.repartition(tasks, "object_key", "start").mapInArrow(_scan(folder), f"{schema}, lines bigint, after_outside bigint, after_within bigint")
    # One row for each split. A split after which both ways come out alike settles how the next begins; one that swaps
    # them, as an odd quote does, turns it round.
    before = Window.partitionBy("object_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    settled = F.col("after_outside") == F.col("after_within")
    turns = F.sum(F.when(~settled & (F.col("after_outside") == 1), 1).otherwise(0))
    known = (
        scanned.withColumn("first_line", F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1)
        .withColumn("last", F.coalesce(F.max(F.when(settled, F.struct("start", "after_outside"))).over(before)["after_outside"], F.lit(0)))
        .withColumn("run", F.coalesce(F.sum(settled.cast("int")).over(before), F.lit(0)))
    )
    run = Window.partitionBy("object_key", "run").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("within", (F.col("last") + F.coalesce(turns.over(run), F.lit(0))) % 2 == 1)
    return placed.select("object_key", "size", "start", "length", "first_line", "within").repartition(tasks, "object_key", "start").mapInArrow(_cut(folder), "object_key string, line_no bigint, record string")


class FolderListing(DataSource):
    """A stream of the files in a folder: every micro-batch lists them all, so each trigger is a poll."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _FolderPolls(self.options["path"])


class _FolderPolls(SimpleDataSourceStreamReader):
    def __init__(self, folder: str) -> None:
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        return iter(list_folder(self.folder)), {"poll": start["poll"] + 1}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        # A poll that is repeated after a stop sees the folder as it is now; files loaded before are in the ledger.
        return iter(list_folder(self.folder))


def folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of ``folder`` as a stream, see :class:`FolderListing`."""
    configure(spark).dataSource.register(FolderListing)
    return spark.readStream.format("landing_folder").load(folder)


def poll(listing: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, seconds: int, polls: int | None) -> None:
    """Give each listing to ``process``, ``seconds`` apart, ``polls`` times or until the stream is stopped."""
    done = []

    def one(batch: DataFrame, batch_id: int) -> None:
        if polls is None or len(done) < polls:
            process(batch, batch_id)
            done.append(batch_id)

    query = listing.writeStream.foreachBatch(one).option("checkpointLocation", checkpoint).trigger(processingTime=f"{seconds} seconds").start()
    try:
        while not query.awaitTermination(1):
            if polls is not None and len(done) >= polls:
                break
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
