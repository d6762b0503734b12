"""A stored table whose loads replace only what they touch, its published views and the step log.

Parquet has no row-level update. The table is therefore kept in parts by a hash
of its key, and a load writes only the parts that hold its keys anew. A version
of the table is a small file that names the folder of every part; untouched
parts keep theirs. The file is written after the data, and then one view is
pointed at the new version. A load that breaks off so leaves the table as it
was, and readers see a version as a whole, never a mix. Published views are
stored as SQL text over that view and follow it. No stored file is ever changed.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure

#: Parts of a table. A part should fit a task: take some thousands for a table of many terabytes.
PARTS = 64
PART = "TABLE_PART"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (none if it does not exist)."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; it appears under its name once it is complete."""
    p, fs = hadoop_path(spark, path)
    draft, _ = hadoop_path(spark, f"{path}.{uuid.uuid4().hex[:8]}.draft")
    out = fs.create(draft, False)
    out.write(text.encode("utf-8"))
    out.close()
    if not fs.rename(draft, p):
        raise OSError(f"can't write {path}")


def add_text(spark: SparkSession, path: str, text: str) -> bool:
    """Like :func:`write_text`, but False and no change if ``path`` exists, also if another writer has just made it.

    This is as safe as the filesystem's own rename: HDFS lets one of two writers win.
    """
    draft = f"{path}.{uuid.uuid4().hex[:8]}"
    write_text(spark, draft, text)
    (source, _), (target, _), fs = hadoop_path(spark, draft), hadoop_path(spark, path), spark.sparkContext._jvm.org.apache.hadoop.fs
    context = fs.FileContext.getFileContext(target.toUri() if target.toUri().getScheme() else fs.Path("file:///").toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        context.rename(source, target, no_options)
        return True
    except Py4JJavaError as err:
        if "FileAlreadyExists" not in err.java_exception.getClass().getName():
            raise
        context.delete(source, False)
        return False


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def version_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The versions with an entry named ``v<number>`` or ``v<number>.json`` in ``folder``, ascending."""
    found = (re.fullmatch(r"v([0-9]+)(\.json)?", name) for name in child_names(spark, folder))
    return sorted(int(m[1]) for m in found if m)


class VersionTaken(RuntimeError):
    """Another writer has added the version that this one was about to."""


class EventTable:
    """A typed table matched on ``key``, kept in versions below ``root``.

    Reopening the same ``root`` finds the latest version again. One writer at a
    time, but for :meth:`merge_beside_others`.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "PARENT_EVENTS", database: str | None = None, key: str = "ID", parts: int = PARTS):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.name = name.upper()
        self.key, self.parts = key, parts
        self.database = database or f"eventide_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")
        self.version, self.folders, self.schema, self.notes = 0, {}, "", {}
        self.open(max(self.versions(), default=0))

    @property
    def qualified(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    @property
    def _folder(self) -> str:
        return f"{self.root}/{self.name.lower()}"

    def versions(self) -> list[int]:
        return version_numbers(self.spark, f"{self._folder}/versions")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{self.name}")

    def open(self, version: int) -> None:
        """Make a stored version the current one."""
        if version:
            stored = self.description(version)
            self.parts, self.key, self.notes = stored["parts"], stored["key"], stored["notes"]
            self._use(version, stored["folders"], stored["schema"])

    def description(self, version: int) -> dict:
        """What is stored about a version: parts, key, schema, the folder of each part, and the writer's notes."""
        stored = json.loads(read_text(self.spark, f"{self._folder}/versions/v{version:06d}.json"))
        return stored | {"folders": {int(k): v for k, v in stored["folders"].items()}}

    def stored(self, version: int | None = None) -> DataFrame:
        """The rows of a version with TABLE_PART, the part that each lies in."""
        version = version or self.version
        if version != self.version:
            old = self.description(version)
            self._register(version, old["folders"], old["schema"])
        return self.spark.table(f"`{self.database}`.`{self.name}_V{version}`")

    def changes(self, since: int) -> tuple[DataFrame, DataFrame]:
        """(rows of version ``since``, rows now) in the parts that were written in between; all other parts are the same."""
        old = self.description(since)["folders"]
        parts = [k for k in old | self.folders if old.get(k) != self.folders.get(k)]
        before, now = (self.stored(v).where(F.col(PART).isin(parts)).drop(PART) for v in (since, self.version))
        return before, now

    def _register(self, version: int, folders: dict[int, str], schema: str) -> str:
        """A catalog table of a version's parts."""
        own = f"`{self.database}`.`{self.name}_V{version}`"
        if not self.spark.catalog.tableExists(f"{self.database}.{self.name}_V{version}"):
            self.spark.sql(f"CREATE TABLE {own} ({schema}, {PART} INT) USING parquet PARTITIONED BY ({PART}) LOCATION '{self._folder}/data'")
            places = " ".join(f"PARTITION ({PART} = {k}) LOCATION '{self._folder}/data/{v}'" for k, v in sorted(folders.items()))
            if places:
                self.spark.sql(f"ALTER TABLE {own} ADD {places}")
        return own

    def _use(self, version: int, folders: dict[int, str], schema: str) -> None:
        own = self._register(version, folders, schema)
        columns = ", ".join(f"`{c}`" for c in self.spark.table(own).columns if c != PART)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified} AS SELECT {columns} FROM {own}")
        self.version, self.folders, self.schema = version, folders, schema

    def _part(self, among: list[int] | None = None) -> Column:
        """The part of a row: by its key or, where that is null, by its other values, ``among`` parts that are written anyway."""
        key = F.col(self.key)
        others = [F.col(f.name) for f in self._fields if f.name != self.key and f.dataType.simpleString() not in ("variant", "map")]
        spread = F.xxhash64(F.lit(0), *others)
        free = F.pmod(spread, F.lit(self.parts)) if among is None else F.element_at(F.array(*map(F.lit, among)), (F.pmod(spread, F.lit(len(among))) + 1).cast("int"))
        return F.when(key.isNull(), free).otherwise(F.pmod(F.xxhash64(key), F.lit(self.parts))).cast("int")

    def _write_parts(self, rows: DataFrame) -> dict[int, str]:
        """Store ``rows`` (with TABLE_PART) in a new folder; returns the folder of each part that has rows."""
        load = uuid.uuid4().hex[:12]
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self._folder}/data/{load}")
        names = (n for n in child_names(self.spark, f"{self._folder}/data/{load}") if n.startswith(f"{PART}="))
        return {int(n.partition("=")[2]): f"{load}/{n}" for n in names}

    def _commit(self, folders: dict[int, str], schema: str, notes: dict, next_only: bool = False) -> int:
        n = self.version + 1 if next_only else max([self.version, *self.versions()]) + 1
        path, text = f"{self._folder}/versions/v{n:06d}.json", json.dumps({"parts": self.parts, "key": self.key, "schema": schema, "notes": notes, "folders": folders})
        if not next_only:
            write_text(self.spark, path, text)
        elif not add_text(self.spark, path, text):
            raise VersionTaken(path)
        self.notes = notes
        self._use(n, folders, schema)
        return n

    def write(self, df: DataFrame, notes: dict | None = None) -> int:
        """Write ``df`` as the whole table and make it current; returns the version, which keeps ``notes``."""
        self._fields = df.schema.fields
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return self._commit(self._write_parts(df.withColumn(PART, self._part())), schema, notes or {})

    def merge(self, batch: DataFrame, notes: dict | None = None, next_only: bool = False) -> int:
        """Upsert ``batch``, which holds each non-null key once; returns the version.

        Its rows replace all rows with their key, in all columns, and rows with
        a null key are added. Only parts that hold a key of the batch are read
        and written; added rows with a null key go there too. An empty batch
        writes no version. With ``next_only``, raises VersionTaken if another
        writer has added a version to the one that is open.
        """
        self._fields = batch.schema.fields
        by_key = F.when(F.col(self.key).isNotNull(), F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))
        touched = [r[0] for r in batch.select(by_key).distinct().collect()]
        if not touched:
            return self.version
        places = sorted(p for p in touched if p is not None) or [0]
        rows = batch.withColumn(PART, self._part(places))
        keys = batch.select(F.col(self.key).alias("_key")).where("_key is not null")
        before = self.stored().where(F.col(PART).isin(places))
        # Null keys can never match; past the join, they aren't brought together in one task.
        kept = before.where(F.col(self.key).isNotNull()).join(keys, F.col(self.key) == F.col("_key"), "left_anti").unionByName(before.where(F.col(self.key).isNull()))
        folders = {k: v for k, v in self.folders.items() if k not in places} | self._write_parts(kept.unionByName(rows))
        return self._commit(folders, self.schema, notes or {}, next_only)

    def merge_beside_others(self, batch: DataFrame, order: str) -> int:
        """Upsert ``batch`` while other loads do the same; returns how many of its rows were applied.

        Of two loads that overlap in time, the row with the larger ``order`` (a
        column of the batch only) wins for a key that both hold, whichever load
        ends first. Each load stores the keys that it sets. One that finds new
        versions when it ends leaves out what these have set later, and merges
        into the latest; if yet another comes first, it tries again.
        """
        since, claims = self.version, f"{self._folder}/claims/{uuid.uuid4().hex[:12]}"
        keyed = batch.where(F.col(self.key).isNotNull())
        keyed.select(self.key, order).write.parquet(claims)
        while True:
            latest = max(self.versions())
            if latest != self.version:
                self.open(latest)
            others = [c for v in range(since + 1, latest + 1) if (c := self.description(v)["notes"].get("claims"))]
            rows = batch
            if others:
                later = self.spark.read.parquet(*others).groupBy(self.key).agg(F.max(order).alias("_later"))
                rows = keyed.join(later, self.key, "left").where(F.col("_later").isNull() | (F.col(order) > F.col("_later"))).select(*batch.columns).unionByName(batch.where(F.col(self.key).isNull()))
            try:
                self.merge(rows.drop(order), {"claims": claims}, next_only=True)
                return rows.count()
            except VersionTaken:
                continue

    def exchange(self, removed: DataFrame, added: DataFrame, notes: dict | None = None) -> int:
        """Take rows out and add others in one step; returns the version.

        All rows with a non-null key of ``removed`` go. Of rows with a null key,
        one goes for each row of ``removed`` that equals it. Only parts that hold
        such rows, or keys of ``added``, are read and written.
        """
        self._fields = added.schema.fields
        columns = self.read().columns
        keyed, values = F.col(self.key).isNotNull(), F.to_json(F.struct(*columns)).alias("_row")
        keys = removed.where(keyed).select(F.col(self.key).alias("_key")).distinct()
        gone = removed.where(~keyed).groupBy(values).agg(F.count("*").alias("_gone"))
        others = self.stored().where(~keyed).select("*", values)
        by_key = F.pmod(F.xxhash64("_key"), F.lit(self.parts)).cast("int")
        touched = keys.union(added.where(keyed).select(self.key)).select(by_key).union(others.join(gone, "_row", "left_semi").select(PART)).distinct()
        places = sorted(r[0] for r in touched.collect())
        if not places and added.isEmpty():
            return self.version
        places = places or [0]
        kept = self.stored().where(keyed & F.col(PART).isin(places)).join(keys, F.col(self.key) == F.col("_key"), "left_anti")
        # Equal rows are counted, so that many copies of one meet as a single row for each task.
        counted = others.where(F.col(PART).isin(places)).groupBy("_row").agg(F.first(F.struct(*columns)).alias("r"), F.count("*").alias("_n")).join(gone, "_row", "left")
        counted = counted.withColumn("_n", F.col("_n") - F.coalesce("_gone", F.lit(0))).where("_n > 0")
        still = counted.select("r", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n"))).select("r.*")
        rows = still.unionByName(added).withColumn(PART, self._part(places))
        folders = {k: v for k, v in self.folders.items() if k not in places} | self._write_parts(kept.unionByName(rows))
        return self._commit(folders, self.schema, notes or {})

    def changed_parts(self, since: int) -> int:
        """In how many parts the stored files differ from those of version ``since``."""

        def files(version: int) -> dict[str, set[str]]:
            out: dict[str, set[str]] = {}
            for path in self.stored(version).inputFiles():
                out.setdefault(re.search(rf"{PART}=([0-9]+)/", path)[1], set()).add(path)
            return out

        old, new = files(since), files(self.version)
        return sum(old.get(k) != new.get(k) for k in old | new)

    def read_in_place(self, select_sql: str) -> None:
        """Make the table a view of data stored elsewhere: views and checks over it copy no rows. It can't be written."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified} AS {select_sql}")

    def read(self) -> DataFrame:
        return self.spark.table(self.qualified)

    def publish_view(self, view: str, select_sql: str, where_sql: str | None = None, secure: bool = True) -> str:
        """CREATE OR REPLACE a view over the table; ``secure`` is stored as a label."""
        where = f" WHERE {where_sql}" if where_sql else ""
        props = "TBLPROPERTIES ('secure' = 'true')" if secure else "TBLPROPERTIES ('secure' = 'false')"
        fq = f"`{self.database}`.`{view.upper()}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {fq} {props} AS SELECT {select_sql} FROM {self.qualified}{where}")
        return fq

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS `{self.database}`.`{view.upper()}`")

    def view_name(self, view: str) -> str:
        return f"`{self.database}`.`{view.upper()}`"


STEP_LOG_SCHEMA = "RUN_ID string, STEP string, QUERY_TAG string, START_TIME timestamp, ELAPSED_MS bigint"


class StepLog:
    """Times each step of a run under a query tag and appends the rows to a log that all runs share.

    Each run has a folder of its own in the log, so runs may end at the same
    time. Spark jobs started inside a step carry the tag as a job tag, so
    cluster metrics can be traced back to the run as well.
    """

    def __init__(self, spark: SparkSession, path: str, tag: str = "etl_ingest", run_id: str | None = None):
        self.spark, self.path, self.tag = spark, path, tag
        self.run_id = run_id or uuid.uuid4().hex
        self.rows: list[tuple] = []

    @contextmanager
    def step(self, name: str):
        sc = self.spark.sparkContext
        sc.addJobTag(self.tag)
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t0 = time.perf_counter()
        try:
            yield
        finally:
            self.rows.append((self.run_id, name, self.tag, start, int((time.perf_counter() - t0) * 1000)))
            sc.removeJobTag(self.tag)

    def flush(self) -> None:
        if self.rows:
            self.spark.createDataFrame(self.rows, STEP_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/run={self.run_id}")
            self.rows = []

    def read(self) -> DataFrame:
        """The steps of this run."""
        return self.spark.read.schema(STEP_LOG_SCHEMA).parquet(f"{self.path}/run={self.run_id}")


def step_log(spark: SparkSession, path: str) -> DataFrame:
    """The steps of all runs that were logged at ``path``, in this session or an earlier one."""
    return configure(spark).read.schema(STEP_LOG_SCHEMA).parquet(f"{path}/run=*")
