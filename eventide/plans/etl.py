"""The batch load: infer, create, stage, merge, publish views, clean up, validate.

Files are applied in load order (modification time, then key) as one
set-based merge, which equals loading them one by one: a file that fails
(an invalid or repeated key) changes nothing, every non-null key ends with
its record from the last loadable file holding it, and NULL keys are always
inserted. Each step is timed in the step log under the run's query tag.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.plan import shuffled
from eventide.operators import events as ev
from eventide.operators.inference import detect_schema
from eventide.operators.merge import in_order, upsert
from eventide.operators.quality import validation_report
from eventide.operators.staging import EVENT_COLUMNS, accepted_records, data_files, load_order, quarantined_records
from eventide.operators.typing import file_failures, type_records
from eventide.plans.store import EventTable, StepLog
from eventide.session import configure, run_dir, shared_dir
from eventide.sources.tables import materialize

log = logging.getLogger(__name__)

DEFAULT_TAG = "etl_ingest"
GERMANY_VIEW = "GERMANY_EVENTS"
SIGNUPS_VIEW = "RECENT_SIGNUPS"


@dataclass
class LoadResult:
    table: EventTable
    steps: StepLog
    files: DataFrame
    failures: DataFrame
    schema: DataFrame
    rejected: DataFrame
    rows_staged: int = 0
    merge_result: dict = field(default_factory=dict)
    views: list = field(default_factory=list)
    validation: DataFrame | None = None
    sample: list = field(default_factory=list)
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None

    @property
    def duration_seconds(self) -> float:
        return (self.end_time - self.start_time).total_seconds()


def ordered_files(objects: DataFrame, files=None) -> DataFrame:
    """OBJECT_KEY and SEQ of the files to load, in load order."""
    chosen = data_files(objects)
    if files is not None:
        chosen = objects.filter(F.col("object_key").isin(list(files)))
    return load_order(chosen).select(F.col("object_key").alias("OBJECT_KEY"), "SEQ")


def typed_file_records(lines: DataFrame, order: DataFrame) -> DataFrame:
    """Accepted, typed records of the ordered files with OBJECT_KEY, SEQ and BAD_KEY."""
    chosen = lines.join(order.select(F.col("OBJECT_KEY").alias("object_key")), "object_key", "left_semi")
    staged = accepted_records(chosen).join(order, "OBJECT_KEY")
    return type_records(staged, keep=("OBJECT_KEY", "SEQ"))


def publish_default_views(table: EventTable) -> list[str]:
    table.publish_view(GERMANY_VIEW, ev.flatten_select_sql(), ev.GERMANY_FILTER)
    table.publish_view(SIGNUPS_VIEW, ev.signups_select_sql(), ev.SIGNUP_FILTER)
    return [GERMANY_VIEW, SIGNUPS_VIEW]


def run_load(
    spark: SparkSession,
    lines: DataFrame,
    objects: DataFrame,
    base: DataFrame | None,
    files=None,
    tag: str = DEFAULT_TAG,
    validate: bool = True,
    minimum_rows: int = 1,
    table: EventTable | None = None,
    work: str | None = None,
    log_dir: str | None = None,
    base_ids: DataFrame | None = None,
) -> LoadResult:
    """Load the files into the event table, starting from ``base`` when no table exists.

    Steps are appended to the log at ``log_dir``, by default the one below the
    shared folder. ``base_ids`` may give the IDs of ``base`` at less cost than
    reading them from it.
    """
    configure(spark)
    work = work or run_dir(spark, "load")
    table = table or EventTable(spark, work)
    steps = StepLog(spark, log_dir or f"{shared_dir(spark)}/eventide/step_log", tag)
    start = dt.datetime.now(dt.timezone.utc)
    order = ordered_files(objects, files)
    chosen = lines.join(order.select(F.col("OBJECT_KEY").alias("object_key")), "object_key", "left_semi")

    try:
        result = _steps(spark, steps, table, lines, base, base_ids, order, chosen, f"{work}/rejected", validate, minimum_rows, start)
    finally:
        steps.flush()
    result.end_time = dt.datetime.now(dt.timezone.utc)
    return result


def _steps(spark, steps, table, lines, base, base_ids, order, chosen, rejected, validate, minimum_rows, start) -> LoadResult:
    with steps.step("infer"):
        schema = materialize(detect_schema(chosen))
    with steps.step("create"):
        if not table.exists() and base is None:
            table.write(spark.createDataFrame([], _empty_schema()))
        # A given table is merged straight into the first version.
        stored = table.exists()
        before = table.read().select("ID") if stored else base.select("ID") if base_ids is None else base_ids
    with steps.step("stage"):
        typed = materialize(typed_file_records(lines, order))
        rows_staged = typed.count()
        quarantined_records(chosen).write.mode("append").parquet(rejected)
    with steps.step("merge"):
        failures = materialize(file_failures(typed))
        loadable = typed.join(failures.select(F.col("FILE").alias("OBJECT_KEY")), "OBJECT_KEY", "left_anti")
        merge_result = merge_summary(before, loadable)
        batch = in_order(loadable)
        if stored:
            table.merge(batch)
        else:
            table.write(upsert(base, batch))
    with steps.step("publish"):
        views = publish_default_views(table)
    with steps.step("cleanup"):
        del typed, loadable, batch  # Spark removes a checkpoint that nothing refers to, if set to
    result = LoadResult(table, steps, order, failures, schema, spark.read.parquet(rejected), rows_staged, merge_result, views, start_time=start)
    if validate:
        with steps.step("validate"):
            relations = [(table.name, table.qualified)] + [(v, table.view_name(v)) for v in views]
            result.validation = validation_report(spark, relations, table.qualified, minimum_rows)
            result.sample = [r.asDict() for r in table.read().limit(3).select("ID", "NAME", "COUNTRY", "EVENT_TYPE").collect()]
    return result


def merge_summary(before: DataFrame, loadable: DataFrame) -> dict:
    """Rows merged, table rows replaced, rows inserted and the total after the load, in one job."""
    base_keys = before.filter(F.col("ID").isNotNull()).groupBy("ID").agg(F.count("*").alias("n"))
    batch_keys = loadable.filter(F.col("ID").isNotNull()).select("ID").distinct()
    per_key = batch_keys.join(shuffled(base_keys), "ID", "left").agg(
        F.count("*").alias("keys"), F.count("n").alias("matched"), F.coalesce(F.sum("n"), F.lit(0)).alias("replaced"))
    nulls = loadable.filter(F.col("ID").isNull()).select(F.count("*")).scalar()
    total = before.select(F.count("*")).scalar()
    row = per_key.select("*", nulls.alias("nulls"), total.alias("total")).first()
    merged = row["keys"] + row["nulls"]
    return {
        "merge_result": int(merged),
        "total_rows": int(row["total"] - row["replaced"] + merged),
        "updated": int(row["replaced"]),
        "inserted": int(merged - row["matched"]),
    }


def _empty_schema() -> str:
    return "ID bigint, NAME string, COUNTRY string, EVENT_TYPE string, EVENT_DATE date, EVENT_METADATA variant"


def base_table(parent: DataFrame) -> DataFrame:
    return ev.typed_table(parent).select(*EVENT_COLUMNS)
