"""Writing the landing area as real files, and reading compressed copies back.

The records of each object are written by one task in line order: the
records are hash-partitioned by object and sorted within each partition, and
the writer streams through them, so an object of any size never sits in
memory whole. Files go through ``pyarrow.fs``, which reaches local, HDFS and
object-store paths alike. A file appears under its name once it is complete, in
place of an older one; a retried task simply writes its files again.
"""

from __future__ import annotations

import os
import re
import uuid

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure

WRITTEN_SCHEMA = "OBJECT_KEY string, BYTES bigint, RECORDS bigint"


def filesystem(root: str):
    """The filesystem of a plain path or a URI, ``file:/x`` and ``s3a://`` as Spark writes them included, and the path on it."""
    scheme, colon, rest = root.partition(":/")
    if not colon or scheme == "file":
        root = "file://" + os.path.abspath("/" + rest.lstrip("/") if colon else root)
    elif scheme in ("s3a", "s3n"):
        root = f"s3:/{rest}"
    fs, base = pafs.FileSystem.from_uri(root)
    return fs, base.rstrip("/")


def _set_mtime(fs, path: str, when) -> None:
    if isinstance(fs, pafs.LocalFileSystem) and when is not None:
        ts = pd.Timestamp(when)
        ns = (ts.tz_localize("UTC") if ts.tzinfo is None else ts).as_unit("ns").value
        os.utime(path, ns=(ns, ns))


def _writer(root: str, compress: bool):
    def write(batches):
        fs, base = filesystem(root)
        out, current, target, draft, stats, mtime = None, None, None, None, {}, {}

        def close():
            if out is not None:
                out.close()
                _set_mtime(fs, draft, mtime[current])
                fs.move(draft, target)

        for pdf in batches:
            for key, rec, modified in zip(pdf["object_key"], pdf["record"], pdf["last_modified"]):
                if key != current:
                    close()
                    current = key
                    target = f"{base}/{key}{'.gz' if compress else ''}"
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    draft = f"{target}.{uuid.uuid4().hex[:8]}.draft"
                    out = fs.open_output_stream(draft, compression="gzip" if compress else None)
                    stats[key] = [0, 0]
                    mtime[key] = modified
                if rec is None:
                    continue
                data = rec.encode("utf-8") + b"\n"
                out.write(data)
                stats[key][0] += len(data)
                stats[key][1] += 1
        close()
        if stats:
            yield pd.DataFrame({
                "OBJECT_KEY": pd.Series(list(stats), dtype="object"),
                "BYTES": pd.Series([v[0] for v in stats.values()], dtype="int64"),
                "RECORDS": pd.Series([v[1] for v in stats.values()], dtype="int64"),
            })

    return write


def land_files(spark: SparkSession, lines: DataFrame, objects: DataFrame, target_dir: str,
               compress: bool = False, manifest_dir: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Write each listed object as a file below ``target_dir``; returns OBJECT_KEY, BYTES, RECORDS.

    Keys ending in '/' become folders, objects without records empty files,
    and each file gets its object's modification time where the filesystem
    allows it. ``keys`` restricts the objects written. The written manifest is
    stored next to the files so the returned DataFrame never writes again.
    """
    configure(spark)
    listed = objects if keys is None else objects.join(keys, "object_key", "left_semi")
    folders = listed.filter(F.col("object_key").endswith("/")).select("object_key")
    fs, base = filesystem(target_dir)
    for row in folders.toLocalIterator():
        fs.create_dir(f"{base}/{row['object_key'].rstrip('/')}", recursive=True)
    files = listed.filter(~F.col("object_key").endswith("/")).select("object_key", "last_modified")
    with_records = lines.join(files, "object_key").select("object_key", "line_no", "record", "last_modified")
    empty = files.join(lines.select("object_key").distinct(), "object_key", "left_anti").select(
        "object_key", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("record"), "last_modified")
    rows = with_records.unionByName(empty)
    parts = max(1, spark.sparkContext.defaultParallelism)
    written = (
        rows.repartition(parts, "object_key")
        .sortWithinPartitions("object_key", "line_no")
        .mapInPandas(_writer(target_dir, compress), WRITTEN_SCHEMA)
    )
    manifest = manifest_dir or f"{target_dir.rstrip('/')}/_manifest{'_gz' if compress else ''}"
    written.write.mode("overwrite").parquet(manifest)
    return spark.read.parquet(manifest)


_TOKEN = re.compile(r',("(?:[^"]++|"")*+"?[^,]*+|[^,"]?[^,]*+)', re.S)
_OPEN_QUOTED = re.compile(r'"(?:[^"]++|"")*+', re.S)


def ends_inside_quotes(text: str) -> bool:
    """True when a CSV record text stops inside a quoted field (its line break is data)."""
    last = None
    for m in _TOKEN.finditer("," + text):
        last = m.group(1)
    return last is not None and last.startswith('"') and _OPEN_QUOTED.fullmatch(last) is not None


def _records_of_stream(stream, chunk_bytes: int = 1 << 20):
    """(line_no, record) pairs of a byte stream: lines split on b'\\n' only, quoted breaks re-joined."""
    line_no, start, parts, rest = 0, 0, [], b""
    while True:
        chunk = stream.read(chunk_bytes)
        if not chunk:
            break
        pieces = (rest + chunk).split(b"\n")
        rest = pieces.pop()
        for raw in pieces:
            line_no += 1
            if not parts:
                start = line_no
            line = raw.decode("utf-8")
            # A line that goes on inside quotes reads like one that opens with them.
            inside = ends_inside_quotes(('"' if parts else "") + line)
            parts.append(line)
            if not inside:
                yield start, "\n".join(parts)
                parts = []
    if rest:
        line_no += 1
        if not parts:
            start = line_no
        parts.append(rest.decode("utf-8"))
    if parts:
        yield start, "\n".join(parts)


def _gzip_reader(root: str, batch_rows: int = 10000):
    def read(batches):
        fs, base = filesystem(root)
        for pdf in batches:
            for key in pdf["object_key"]:
                out = {"object_key": [], "line_no": [], "record": []}
                with fs.open_input_stream(f"{base}/{key}.gz", compression="gzip") as stream:
                    for line_no, record in _records_of_stream(stream):
                        out["object_key"].append(key)
                        out["line_no"].append(line_no)
                        out["record"].append(record)
                        if len(out["record"]) >= batch_rows:
                            yield pd.DataFrame(out).astype({"line_no": "int64"})
                            out = {"object_key": [], "line_no": [], "record": []}
                if out["record"]:
                    yield pd.DataFrame(out).astype({"line_no": "int64"})
    return read


def read_compressed_files(spark: SparkSession, keys: DataFrame, root: str) -> DataFrame:
    """Records (object_key, line_no, record) of the gzip copies ``<root>/<key>.gz`` of ``keys``.

    Each file is decompressed and streamed by one task (gzip cannot be split),
    so no file is held in memory whole. Files are read by name, so names that
    Spark's own file listing treats as hidden (a leading '_') are read too.
    """
    configure(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    return keys.select("object_key").repartition(parts, "object_key").mapInPandas(
        _gzip_reader(root), "object_key string, line_no bigint, record string")
