"""Loading files by the names in their headers, into a table that gains the columns it lacks.

Files may have their columns in any order, lack some or bring new ones. A record
sets only the columns that its file has. All files are applied as one job: each
column of an event takes its value from the last file that holds both.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.csv import load_null, strip_ws
from eventide.functions.plan import shuffled
from eventide.operators.staging import EVENT_COLUMNS, body_records, field, headers
from eventide.operators.typing import file_failures, type_records
from eventide.plans import jobs
from eventide.plans.etl import ordered_files
from eventide.plans.store import EventTable
from eventide.session import run_dir
from eventide.sources.tables import materialize

log = logging.getLogger(__name__)


@dataclass
class WidenedLoad:
    """The table, the columns added (COLUMN_NAME, FIRST_FILE), failed files (FILE, REASON) and rejected records."""

    table: EventTable
    added: DataFrame
    failures: DataFrame
    rejected: DataFrame


def load_by_name(spark: SparkSession, lines: DataFrame, objects: DataFrame, base: DataFrame) -> WidenedLoad:
    """Load all data files into a new table that starts as ``base``; added columns are text.

    Besides the usual reasons, a file with records fails as ``invalid_header`` if
    its first line is missing, has no ID, or has an empty or repeated name.
    Records with another number of fields than their header are rejected.
    """
    root, order = run_dir(spark, "widened"), ordered_files(objects)
    found = lines.join(order.select(F.col("OBJECT_KEY").alias("object_key")), "object_key", "left_semi")
    names = F.transform("HEADER_FIELDS", lambda n: F.upper(strip_ws(n)))
    own = found.select(F.col("object_key").alias("OBJECT_KEY")).distinct().join(headers(found).select("OBJECT_KEY", names.alias("NAMES")), "OBJECT_KEY", "left")
    valid = F.array_contains("NAMES", "ID") & ~F.array_contains("NAMES", "") & (F.size("NAMES") == F.size(F.array_distinct("NAMES")))
    files = materialize(own.join(order, "OBJECT_KEY").withColumn("VALID", F.coalesce(valid, F.lit(False))))

    # One row for each column name that headers have, not for each file.
    named = files.where("VALID").select("OBJECT_KEY", "SEQ", F.explode("NAMES").alias("COLUMN_NAME")).where(~F.col("COLUMN_NAME").isin(*EVENT_COLUMNS))
    more = [r[0] for r in named.select("COLUMN_NAME").distinct().orderBy("COLUMN_NAME").collect()]
    every = [*EVENT_COLUMNS, *more]

    body = body_records(found).join(files.where("VALID").select("OBJECT_KEY", "SEQ", "NAMES"), "OBJECT_KEY")
    fits = F.col("N_FIELDS") == F.size("NAMES")
    body.where(~fits).select("OBJECT_KEY", "LINE_NO", F.col("N_FIELDS").cast("int").alias("FIELDS"), "RECORD").write.parquet(f"{root}/rejected")

    def text(name: str):
        return load_null(field(F.array_position("NAMES", F.lit(name)).cast("int") - 1))

    # Added columns go by number until the end, as any name may stand in a header.
    has = F.array(*[F.array_contains("NAMES", n) for n in every]).alias("HAS")
    staged = body.where(fits).select("OBJECT_KEY", "SEQ", has, F.array(*[text(n) for n in more]).cast("array<string>").alias("MORE"), *[text(n).alias(n) for n in EVENT_COLUMNS])
    typed = materialize(type_records(staged, keep=("OBJECT_KEY", "SEQ", "HAS", "MORE")))
    failures = materialize(file_failures(typed).unionByName(files.where("NOT VALID").select(F.col("OBJECT_KEY").alias("FILE"), F.lit("invalid_header").alias("REASON"))))
    failed = failures.select(F.col("FILE").alias("OBJECT_KEY"))
    added = materialize(named.join(failed, "OBJECT_KEY", "left_anti").groupBy("COLUMN_NAME").agg(F.min_by("OBJECT_KEY", "SEQ").alias("FIRST_FILE")).orderBy("COLUMN_NAME"))
    kept = {r["COLUMN_NAME"] for r in added.collect()}

    # Position in HAS, value and name in the table of each column but the ID.
    columns = [(i, F.col(n) if i < len(EVENT_COLUMNS) else F.get("MORE", F.lit(i - len(EVENT_COLUMNS))), n) for i, n in enumerate(every) if i and (n in EVENT_COLUMNS or n in kept)]
    loadable = typed.join(failed, "OBJECT_KEY", "left_anti")
    last = {i: F.when(F.get("HAS", F.lit(i)), F.col("SEQ")) for i, _, _ in columns}
    changes = materialize(loadable.where("ID IS NOT NULL").groupBy("ID").agg(
        *[F.max_by(value, last[i]).alias(f"new_{i}") for i, value, _ in columns], *[F.max(last[i]).isNotNull().alias(f"set_{i}") for i, _, _ in columns]))
    given = [F.col(n) if n in EVENT_COLUMNS else F.lit(None).cast("string") for _, _, n in columns]
    held = base.where("ID IS NOT NULL").join(shuffled(changes), "ID", "left").select("ID", *[F.when(F.col(f"set_{i}"), F.col(f"new_{i}")).otherwise(old).alias(n) for old, (i, _, n) in zip(given, columns)])
    new = changes.join(shuffled(base.select("ID")), "ID", "left_anti").select("ID", *[F.col(f"new_{i}").alias(n) for i, _, n in columns])
    # Rows without an ID match nothing; past the joins, they aren't brought together in one task.
    others = base.where("ID IS NULL").select("ID", *[old.alias(n) for old, (_, _, n) in zip(given, columns)])
    keyless = loadable.where("ID IS NULL").select("ID", *[value.alias(n) for _, value, n in columns])
    table = EventTable(spark, root)
    table.write(held.unionByName(new).unionByName(others).unionByName(keyless))
    return WidenedLoad(table, added, failures, spark.read.parquet(f"{root}/rejected"))


def load_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every data file by header name; returns the event columns and SOURCE, which is null if no file has it.

    The stored table has all columns that files brought; these and the failed files are logged.
    """
    result = load_by_name(spark, jobs._lines(spark, data_dir), jobs._objects(spark, data_dir), jobs.parent(spark, data_dir))
    for r in result.added.toLocalIterator():
        log.info("column %s added for %s", r["COLUMN_NAME"], r["FIRST_FILE"])
    for r in result.failures.toLocalIterator():
        log.warning("%s can't be loaded: %s", r["FILE"], r["REASON"])
    rows = result.table.read()
    return rows.select(*EVENT_COLUMNS, F.col("SOURCE") if "SOURCE" in rows.columns else F.lit(None).cast("string").alias("SOURCE"))
