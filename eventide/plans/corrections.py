"""Jobs that put right what was loaded: files withdrawn or changed later, loads at the same time,
users to be erased, and the table as CSV files.

Like all jobs they take ``(spark, data_dir)``. Each writes its result as one
version of the stored event table, so that a job that breaks off changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.merge import latest_per_key
from eventide.operators.staging import EVENT_COLUMNS, accepted_records, data_files
from eventide.operators.typing import file_failures, type_records
from eventide.plans import jobs
from eventide.plans.etl import base_table, ordered_files, run_load, typed_file_records
from eventide.plans.store import EventTable
from eventide.session import run_dir
from eventide.sources.folder import folder_listing, read_folder
from eventide.sources.landing import land_files
from eventide.sources.tables import materialize, read_table
from eventide.streaming.watcher import FileWatcher

log = logging.getLogger(__name__)


# ---- files that proved faulty -----------------------------------------------------------

def withdraw(table: EventTable, base: DataFrame, lines: DataFrame, objects: DataFrame, faulty: Column) -> DataFrame:
    """Take the ``faulty`` files among ``objects`` out of a table that was loaded from ``base`` and all data files.

    Returns the change: rows 'removed' that such a file had left, and rows
    'restored' for their IDs, from the last other file that holds them or from
    ``base``. Values that a later file has set stay.
    """
    typed = typed_file_records(lines, ordered_files(objects)).join(objects.select(F.col("object_key").alias("OBJECT_KEY"), F.coalesce(faulty, F.lit(False)).alias("FAULTY")), "OBJECT_KEY")
    typed = materialize(typed)
    loadable = typed.join(file_failures(typed).select(F.col("FILE").alias("OBJECT_KEY")), "OBJECT_KEY", "left_anti")
    left = latest_per_key(loadable, extra=("FAULTY",)).where("FAULTY")
    removed = materialize(left.unionByName(loadable.where("FAULTY AND ID IS NULL"), allowMissingColumns=True).select(*EVENT_COLUMNS))
    ids = removed.where("ID IS NOT NULL").select("ID")
    delivered = materialize(latest_per_key(loadable.where("NOT FAULTY")).join(ids, "ID", "left_semi"))
    given = base.join(ids, "ID", "left_semi").join(delivered.select("ID"), "ID", "left_anti")
    restored = materialize(delivered.unionByName(given))
    table.exchange(removed, restored)
    return removed.select(F.lit("removed").alias("CHANGE"), "*").unionByName(restored.select(F.lit("restored").alias("CHANGE"), "*"))


def withdraw_loaded_files(spark: SparkSession, data_dir: str, since: str = "2024-07-01", before: str = "2024-10-01") -> DataFrame:
    """Load all data files, then withdraw those last modified from ``since`` to before ``before`` (UTC); returns the change to the table."""
    lines, objects, base = jobs._lines(spark, data_dir), jobs._objects(spark, data_dir), jobs.parent(spark, data_dir)
    table = run_load(spark, lines, objects, base, validate=False, base_ids=jobs.parent_ids(spark, data_dir)).table
    modified = F.col("last_modified")
    return withdraw(table, base, lines, objects, (modified >= F.lit(since).cast("timestamp")) & (modified < F.lit(before).cast("timestamp")))


# ---- files that changed after they were loaded ----------------------------------------------

def apply_changed_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring in files that changed after their last mark in the ledger; returns each event applied, what that did, and its file.

    Run again with the same ``state_dir``, it goes on from the table and ledger there.
    """
    watcher = FileWatcher(spark, lambda: jobs._lines(spark, data_dir), lambda: jobs._objects(spark, data_dir), read_table(spark, data_dir, "processed_marks"),
                          jobs.parent(spark, data_dir), state_dir or run_dir(spark, "changed-files"))
    return watcher.apply_changed()


# ---- loads at the same time --------------------------------------------------------------------

def load_beside_others(table: EventTable, lines: DataFrame, objects: DataFrame, files: DataFrame) -> dict[str, int]:
    """Load ``files`` (object_key) into a table that other loads may write as well; returns the rows staged, merged and applied.

    Where loads overlap, the record from the file later in load order wins. Rows
    applied are those merged without those that another load had set later.
    """
    chosen = objects.join(files, "object_key", "left_semi")
    typed = materialize(typed_file_records(lines, ordered_files(chosen)))
    loadable = typed.join(file_failures(typed).select(F.col("FILE").alias("OBJECT_KEY")), "OBJECT_KEY", "left_anti")
    place = chosen.select(F.col("object_key").alias("OBJECT_KEY"), F.struct("last_modified", "object_key").alias("PLACE"))
    last = latest_per_key(loadable, extra=("OBJECT_KEY",)).join(place, "OBJECT_KEY").drop("OBJECT_KEY")
    batch = materialize(last.unionByName(loadable.where("ID IS NULL").select(*EVENT_COLUMNS), allowMissingColumns=True))
    return {"staged": typed.count(), "merged": batch.count(), "applied": table.merge_beside_others(batch, "PLACE")}


def two_loads_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full export and all other data files into one table at the same time; returns the table."""
    lines, objects, root = jobs._lines(spark, data_dir), jobs._objects(spark, data_dir), run_dir(spark, "two-loads")
    EventTable(spark, root).write(jobs.parent(spark, data_dir))
    files, export = data_files(objects).select("object_key"), F.col("object_key") == jobs.FULL_EXPORT
    # Both open the table before either writes.
    loads = [(EventTable(spark, root), files.where(which)) for which in (export, ~export)]
    with ThreadPoolExecutor(len(loads)) as pool:
        for counts in pool.map(lambda load: load_beside_others(load[0], lines, objects, load[1]), loads):
            log.info("load: %s", counts)
    return EventTable(spark, root).read()


# ---- users to be erased -----------------------------------------------------------------------

def names_user(text: Column, users: Iterable[int]) -> Column:
    """Whether a JSON text, whole or broken, has one of ``users`` as a ``user_id``."""
    return F.coalesce(text.rlike(rf'"user_id"\s*:\s*"?({"|".join(str(int(u)) for u in users)})(?![0-9])'), F.lit(False))


def erase_users(spark: SparkSession, data_dir: str, users: Iterable[int] = (4242, 7), folder: str | None = None) -> DataFrame:
    """Erase users from the event table and from the CSV files in ``folder``; returns what was erased from each file and the table.

    Without ``folder``, the landed files are written to a new one first. Only
    files that name a user are written anew. Each takes the place of the old one
    as a whole and keeps its modification time. The table is stored without the
    erased rows from the start, and no checkpoint holds any.
    """
    users, lines, objects = list(users), jobs._lines(spark, data_dir), jobs._objects(spark, data_dir)
    if folder is None:
        folder = run_dir(spark, "landing")
        jobs.land_csv_files(spark, data_dir, folder)
    named = names_user(F.replace("record", F.lit('""'), F.lit('"')), users)
    left = F.when(~named, F.octet_length("record") + 1)
    files = materialize(lines.groupBy(F.col("object_key").alias("OBJECT_KEY")).agg(
        F.count("*").alias("ROWS_BEFORE"), F.count_if(named).alias("ERASED"), F.coalesce(F.sum(left), F.lit(0)).cast("bigint").alias("BYTES_AFTER")))
    touched = files.where("ERASED > 0").select(F.col("OBJECT_KEY").alias("object_key"))
    land_files(spark, lines.where(~named), objects, folder, manifest_dir=run_dir(spark, "erased"), keys=touched)

    events = read_table(spark, data_dir, "parent_events")
    in_table = names_user(F.col("event_metadata"), users)
    table = EventTable(spark, run_dir(spark, "erased-table"))
    table.write(base_table(events.where(~in_table)))
    log.info("erased users from %s and %s", folder, table.qualified)
    own = events.agg(F.count("*").alias("ROWS_BEFORE"), F.count_if(in_table).alias("ERASED"))
    return files.unionByName(own.select(F.lit(None).cast("string").alias("OBJECT_KEY"), "*", F.lit(None).cast("bigint").alias("BYTES_AFTER")))


# ---- the table as CSV files -----------------------------------------------------------------------

def write_event_files(events: DataFrame, folder: str, files: int | None = None) -> None:
    """Write events (``id`` to ``event_metadata``, the last as text) as CSV files that loads can read, ``files`` of them or more.

    A file that holds an ID twice can't be loaded, so the rows of a repeated ID
    go to files of their own each, and there are as many files as the most
    repeated ID has rows. Files appear once all are written.
    """
    columns = [c.lower() for c in EVENT_COLUMNS]
    rows = events.select(*columns)
    most = rows.where("id IS NOT NULL").groupBy("id").count().agg(F.max("count")).first()[0] or 1
    files = max(files or rows.sparkSession.sparkContext.defaultParallelism, most)
    # Equal rows may swap places when a lost task is run again; others always get the same number.
    copy = F.row_number().over(Window.partitionBy("id").orderBy(*columns[1:]))
    keyed = rows.where("id IS NOT NULL").withColumn("file", F.pmod(F.xxhash64("id"), F.lit(files)) + copy)
    others = rows.where("id IS NULL").withColumn("file", F.monotonically_increasing_id())
    placed = keyed.unionByName(others).repartitionById(files, F.pmod("file", F.lit(files)).cast("int"))
    placed.select(*columns).write.options(
        header=True, quote='"', escape='"', nullValue="", emptyValue="", dateFormat="yyyy-MM-dd", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)


def export_event_table(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the event table to CSV files in a new ``folder`` and return its rows as a load reads them back, with their file."""
    folder = folder or run_dir(spark, "export")
    write_event_files(read_table(spark, data_dir, "parent_events"), folder)
    records = read_folder(spark, folder, data_files(folder_listing(spark, folder)))
    return type_records(accepted_records(records), keep=("OBJECT_KEY",)).select(*EVENT_COLUMNS, F.col("OBJECT_KEY").alias("FILE"))
