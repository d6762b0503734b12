"""Jobs that keep a stored event table and what hangs on it in order.

A summary that follows the table, rows that got lost, segments as views, tables
of other shapes, and reports on what runs cost and whether idle ones really
leave everything as it was. Like all jobs they take ``(spark, data_dir)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.predicates import json_paths_to_sql
from eventide.operators import events as ev, inference
from eventide.operators.ledger import marked_names
from eventide.operators.merge import latest_per_key, row_fingerprint
from eventide.operators.staging import EVENT_COLUMNS, data_files, load_order
from eventide.operators.typing import file_failures, typed_by_schema
from eventide.plans import jobs
from eventide.plans.etl import DEFAULT_TAG, run_load, typed_file_records
from eventide.plans.store import EventTable, step_log
from eventide.session import run_dir
from eventide.sources.folder import folder_listing, read_folder
from eventide.sources.tables import materialize, read_table
from eventide.streaming.watcher import FileWatcher

log = logging.getLogger(__name__)


# ---- a daily summary that follows the table ------------------------------------------

GROUP = ("EVENT_DATE", "COUNTRY")
FIGURES = ("EVENTS", "SIGNUPS", "PURCHASES", "REVENUE", "PRICED")


def user_figures(table: DataFrame) -> DataFrame:
    """Figures for each day, country and user, from which those of a group can be taken apart again.

    Amounts are summed as decimals, so that taking a row out leaves no rounding error.
    """
    flat = ev.flatten(table)
    amount = F.when(F.col("EVENT_TYPE") == "purchase", F.col("AMOUNT").try_cast("decimal(28,9)"))
    own = flat.groupBy(*GROUP, "USER_ID").agg(
        F.count("*").alias("EVENTS"), F.count_if(F.col("EVENT_TYPE") == "signup").alias("SIGNUPS"), F.count_if(F.col("EVENT_TYPE") == "purchase").alias("PURCHASES"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,9)").alias("REVENUE"), F.count(amount).alias("PRICED"))
    return own.select(F.to_json(F.struct(*GROUP, "USER_ID")).alias("GROUP_KEY"), "*")


def refresh_figures(summary: EventTable, table: EventTable) -> None:
    """Bring ``summary`` (of :func:`user_figures`) up to date with ``table``.

    Rows that loads have replaced since the summary's version of the table are
    taken out of their groups and the new ones added. Only parts of the table
    that were written since are read, and only parts of the summary that change
    are written.
    """
    since = summary.notes.get("table_version")
    if since == table.version:
        return
    notes = {"table_version": table.version}
    if since is None:
        summary.write(user_figures(table.read()), notes)
        return
    before, now = (user_figures(rows) for rows in table.changes(since))
    taken = before.select("GROUP_KEY", *GROUP, "USER_ID", *[(-F.col(c)).alias(c) for c in FIGURES])
    moved = taken.unionByName(now).groupBy("GROUP_KEY", *GROUP, "USER_ID").agg(*[F.sum(c).alias(c) for c in FIGURES])
    moved = moved.where(" or ".join(f"{c} <> 0" for c in FIGURES))
    old = summary.read().select("GROUP_KEY", *[F.col(c).alias(f"OLD_{c}") for c in FIGURES])
    types = dict(summary.read().dtypes)
    new = [(F.col(c) + F.coalesce(f"OLD_{c}", F.lit(0))).cast(types[c]).alias(c) for c in FIGURES]
    summary.merge(materialize(moved.join(old, "GROUP_KEY", "left").select("GROUP_KEY", *GROUP, "USER_ID", *new)), notes)


def daily_figures(users: DataFrame) -> DataFrame:
    """The daily country summary from the figures of its users; groups without rows are gone."""
    revenue = F.when(F.sum("PRICED") > 0, F.sum("REVENUE").cast("double"))
    return users.where("EVENTS > 0").groupBy(*GROUP).agg(
        F.sum("EVENTS").alias("EVENTS"), F.sum("SIGNUPS").alias("SIGNUPS"), F.sum("PURCHASES").alias("PURCHASES"), revenue.alias("REVENUE"), F.count("USER_ID").alias("USERS"))


def refresh_summary_after_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the pending files, then update the stored daily country summary and show which groups' figures moved.

    Run again with the same ``state_dir``, it goes on from the table and summary there.
    """
    state = state_dir or run_dir(spark, "summary")
    summary = EventTable(spark, f"{state}/summary", "DAILY_FIGURES", key="GROUP_KEY")
    table = jobs._watch(spark, data_dir, state, first=lambda w: refresh_figures(summary, w.table)).table
    before = daily_figures(summary.read())
    refresh_figures(summary, table)
    same = " and ".join([*(f"n.{c} <=> o.{c}" for c in ("EVENTS", "SIGNUPS", "PURCHASES", "USERS")), "(n.REVENUE is null) = (o.REVENUE is null)", "coalesce(abs(n.REVENUE - o.REVENUE), 0) < 0.005"])
    joined = daily_figures(summary.read()).alias("n").join(before.alias("o"), F.expr("n.EVENT_DATE <=> o.EVENT_DATE and n.COUNTRY <=> o.COUNTRY"), "left")
    return joined.select("n.*", (F.col("o.EVENTS").isNull() | ~F.expr(same)).alias("CHANGED"))


# ---- repairs and checks of the table --------------------------------------------------

def restore_lost_rows(spark: SparkSession, data_dir: str, table: EventTable | None = None) -> DataFrame:
    """Add to the table the events that files marked as loaded hold but it lacks, each from the last such file; returns them.

    Rows that are there stay as they are. Files that can't be loaded and records
    without an ID are left out.
    """
    objects, marks = jobs._objects(spark, data_dir), read_table(spark, data_dir, "processed_marks")
    if table is None:
        table = EventTable(spark, run_dir(spark, "repair"))
        table.write(jobs.parent(spark, data_dir))
    order = load_order(data_files(objects).join(marked_names(marks), "object_key", "left_semi")).select(F.col("object_key").alias("OBJECT_KEY"), "SEQ")
    typed = materialize(typed_file_records(jobs._lines(spark, data_dir), order))
    loadable = typed.join(file_failures(typed).select(F.col("FILE").alias("OBJECT_KEY")), "OBJECT_KEY", "left_anti")
    lost = materialize(latest_per_key(loadable, extra=("OBJECT_KEY",)).join(table.read().select("ID"), "ID", "left_anti"))
    table.merge(lost.select(*EVENT_COLUMNS))
    return lost.select(*EVENT_COLUMNS, F.col("OBJECT_KEY").alias("SOURCE_FILE"))


def fingerprint(table: DataFrame) -> tuple:
    """(rows, sum of their hashes): equal for tables with the same rows in any order."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(row_fingerprint()).cast("decimal(38,0)"))).first())


def watch_idle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watcher twice more over the state it left, the second time without the files that failed, and report what changed."""
    state, objects = run_dir(spark, "watch-idle"), jobs._objects(spark, data_dir)
    found = jobs._watch(spark, data_dir, state)

    def measured(w: FileWatcher) -> dict:
        tries = w.run_log().groupBy("status").count().collect()
        return {"rows": fingerprint(w.table.read()), "marks": w.ledger().where("batch_id >= 0").count(), "tried": sum(r["count"] for r in tries), "loaded": sum(r["count"] for r in tries if r["status"] == "success")}

    def again() -> FileWatcher:
        return jobs._watch(spark, data_dir, state)

    def without_failed() -> FileWatcher:
        failed = found.run_log().where("status = 'error'").select(F.col("file").alias("object_key")).distinct()
        left = materialize(objects.join(failed, "object_key", "left_anti"))
        w = FileWatcher(spark, lambda: jobs._lines(spark, data_dir), lambda: left, read_table(spark, data_dir, "processed_marks"), jobs.parent(spark, data_dir), state)
        w.process(left, w._batches())
        return w

    before, rows = measured(found), []
    for run, start in ((2, again), (3, without_failed)):
        now = measured(start())
        tried = now["tried"] - before["tried"]
        rows.append((run, "retried" if tried else "idle", tried, now["loaded"] - before["loaded"], now["marks"] - before["marks"], tried, now["rows"][0], now["rows"] != before["rows"]))
        before = now
    return spark.createDataFrame(rows, "RUN int, STATUS string, FILES_TRIED bigint, FILES_LOADED bigint, MARKS_ADDED bigint, LOG_ROWS_ADDED bigint, TABLE_ROWS bigint, TABLE_CHANGED boolean")


def step_costs(steps: DataFrame) -> DataFrame:
    """Runs and total minutes of each step by tag, from a step log."""
    minutes = F.round(F.sum("ELAPSED_MS") / 60_000, 2)
    return steps.groupBy("QUERY_TAG", "STEP").agg(F.count_distinct("RUN_ID").alias("RUNS"), minutes.alias("TOTAL_MINUTES"))


def step_log_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of two loads and a publishing run cost, read from the log that they share."""
    shared = run_dir(spark, "step-log")
    lines, objects = jobs._lines(spark, data_dir), jobs._objects(spark, data_dir)
    table = run_load(spark, lines, objects, jobs.parent(spark, data_dir), tag=DEFAULT_TAG, log_dir=shared, base_ids=jobs.parent_ids(spark, data_dir)).table
    run_load(spark, lines, objects, None, tag=DEFAULT_TAG, table=table, log_dir=shared)
    jobs.apply_view_requests(spark, data_dir, tag="custom_views", log_dir=shared)
    return step_costs(step_log(spark, shared))


# ---- segments ---------------------------------------------------------------------------

#: Customer segments by view name.
SEGMENTS = {
    "MID_SPENDERS": "event_metadata:amount BETWEEN 50 AND 100",
    "KEY_USERS": "event_metadata:user_id IN (4242, 7)",
    "LONG_SESSIONS": "30 < event_metadata:session_duration",
    "MOBILE": "event_metadata:device.os IN ('ios', 'android')",
    "GERMAN_NAMED": "country = 'DE' AND name <> 'event_metadata:amount'",
}


def segment_views(spark: SparkSession, data_dir: str, segments: dict[str, str] = SEGMENTS) -> DataFrame:
    """Publish each segment as a view over the events and return the rows of all."""
    table = jobs.stored_table(spark, data_dir, "segments")
    types, out = dict(table.read().dtypes), None
    for name, predicate in segments.items():
        view = table.publish_view(name, ev.flatten_select_sql(), json_paths_to_sql(predicate, types))
        rows = spark.table(view).select(F.lit(name).alias("VIEW_NAME"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---- tables of other shapes ---------------------------------------------------------------

def write_csv(table: DataFrame, folder: str) -> None:
    """Write a table as CSV files with a header each; nulls and NaN are empty fields."""
    values = [F.when(~F.isnan(c), F.col(c)).alias(c) if kind in ("double", "float") else F.col(c) for c, kind in table.dtypes]
    stamps = {k: "yyyy-MM-dd'T'HH:mm:ss" for k in ("timestampFormat", "timestampNTZFormat")}
    table.select(*values).write.options(header=True, quote='"', escape='"', nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **stamps).csv(folder)


def load_csv_table(spark: SparkSession, folder: str, name: str, root: str) -> tuple[EventTable, list]:
    """Load the CSV files of one table from ``folder``, upserting on their first column; returns the table and its inferred columns.

    The table is created from the inferred columns if ``root`` has none. Rejected
    records are kept below ``root``. A key that is invalid or repeated fails the load.
    """
    files = data_files(folder_listing(spark, folder))
    records = read_folder(spark, folder, files)
    first = files.agg(F.min("object_key")).first()[0]
    # All files are one table and say the same in their header.
    lines = materialize(records.where((F.col("line_no") > 1) | (F.col("object_key") == first)).withColumn("object_key", F.lit(name)))
    inferred = inference.detect_schema(lines).orderBy("POSITION").collect()
    names = inference.unique_names([r["COLUMN_NAME"] for r in inferred])
    rows, rejected, failure = typed_by_schema(lines, [(n, r["COLUMN_TYPE"]) for n, r in zip(names, inferred)], names[0])
    rejected.write.mode("append").parquet(f"{root}/rejected")
    table = EventTable(spark, root, name, key=names[0])
    if not table.exists():
        table.write(rows.limit(0))
    if failure:
        log.warning("%s can't be loaded: %s", name, failure)
    else:
        table.merge(materialize(rows))
    return table, [(n, r["COLUMN_TYPE"]) for n, r in zip(names, inferred)]


def load_tables_by_schema(spark: SparkSession, data_dir: str, tables=("customer", "supplier", "part", "orders")) -> DataFrame:
    """Write each table as CSV, load it twice by the columns inferred from the files, and describe the typed tables."""
    out = []
    for name in tables:
        folder, root = run_dir(spark, f"csv-{name}"), run_dir(spark, f"table-{name}")
        write_csv(read_table(spark, data_dir, name), folder)
        for _ in range(2):
            table, columns = load_csv_table(spark, folder, name, root)
        counts = table.read().agg(F.count("*"), *[F.count(F.col(f"`{c}`")) for c, _ in columns]).first()
        out += [(name, i, c, kind, counts[0], counts[i]) for i, (c, kind) in enumerate(columns, 1)]
    return spark.createDataFrame(out, "TABLE_NAME string, POSITION int, COLUMN_NAME string, COLUMN_TYPE string, TABLE_ROWS bigint, NON_NULL bigint")
