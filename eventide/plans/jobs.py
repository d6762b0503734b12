"""Jobs over a data folder: each reads the project tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults, reads the tables it needs from ``data_dir`` and composes
the operators. Jobs that keep state (table versions, ledgers, checkpoints)
write it below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException, ParseException

from eventide.functions.predicates import json_paths_to_sql, valid_view_name
from eventide.operators import activity, audit, events as ev, inference, landed, ledger, quality, runlog, warehouses
from eventide.operators.merge import in_order, merge_counts, upsert
from eventide.operators.staging import (
    EVENT_COLUMNS, accepted_records, data_file_lines, data_files, quarantined_records, stage_object,
)
from eventide.operators.typing import file_failures, strict_typed_batch, type_records, typed_by_schema, with_valid_keys
from eventide.plans.etl import DEFAULT_TAG, base_table, merge_summary, ordered_files, publish_default_views, run_load, typed_file_records
from eventide.plans.store import EventTable, StepLog
from eventide.session import configure, run_dir, shared_dir
from eventide.sources.tables import materialize, read_table, spread

log = logging.getLogger(__name__)

FULL_EXPORT = "events_full_export.csv"


def _t(spark, d, name):
    return read_table(spark, d, name)


def parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table as given, typed: metadata text read as JSON."""
    return base_table(spread(_t(spark, data_dir, "parent_events")))


def parent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IDs of the event table as given, read without its other columns."""
    return _t(spark, data_dir, "parent_events").select(F.col("id").cast("bigint").alias("ID"))


def stored_table(spark: SparkSession, data_dir: str, run: str, name: str = "PARENT_EVENTS") -> EventTable:
    """The event table as given under a name in the catalog; its rows are read in place, not copied."""
    table = EventTable(spark, run_dir(spark, run), name)
    table.read_in_place(ev.typed_table_sql(f"{data_dir.rstrip('/')}/parent_events.parquet"))
    return table


def flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten(parent(spark, data_dir))


# ---- statement history -------------------------------------------------------------

def cost_by_tag(spark, data_dir, tag=DEFAULT_TAG, as_of=None):
    return audit.cost_by_tag(_t(spark, data_dir, "query_history"), tag, as_of)


def recent_queries_topk(spark, data_dir, tag=DEFAULT_TAG, k=10):
    return audit.recent_queries_topk(_t(spark, data_dir, "query_history"), tag, k)


def cost_by_tag_daily(spark, data_dir):
    return audit.cost_by_tag_daily(_t(spark, data_dir, "query_history"))


def warehouse_running_time(spark, data_dir, idle_seconds=60):
    return warehouses.running_time(_t(spark, data_dir, "query_history"), idle_seconds)


def slowest_statements_topk(spark, data_dir, k=5):
    return audit.slowest_statements_topk(_t(spark, data_dir, "query_history"), k)


def statement_fingerprint_costs(spark, data_dir):
    return audit.statement_fingerprint_costs(_t(spark, data_dir, "query_history"))


def failed_statements_report(spark, data_dir):
    return audit.failed_statements_report(_t(spark, data_dir, "query_history"))


def tag_variants_report(spark, data_dir):
    return audit.tag_variants_report(_t(spark, data_dir, "query_history"))


def session_cost_summary(spark, data_dir):
    return audit.session_cost_summary(_t(spark, data_dir, "query_history"))


# ---- event table: flattening, filters, views -----------------------------------------

def flatten_events(spark, data_dir):
    return flat(spark, data_dir)


def view_germany_events(spark, data_dir):
    return _published(spark, data_dir, "GERMANY_EVENTS")


def view_signups(spark, data_dir):
    return _published(spark, data_dir, "RECENT_SIGNUPS")


def _published(spark, data_dir, view):
    """Publish the load's two views over the given events and read one."""
    table = stored_table(spark, data_dir, "views")
    publish_default_views(table)
    return spark.table(table.view_name(view))


def view_recent_signups(spark, data_dir, as_of=None):
    return ev.recent_signups(flat(spark, data_dir), as_of if as_of is not None else ev.today())


def events_by_country(spark, data_dir, country="US"):
    return ev.by_country(flat(spark, data_dir), country)


def event_by_id(spark, data_dir, key=1):
    return ev.by_id(flat(spark, data_dir), key)


def events_in_date_range(spark, data_dir, lower="2024-03-01", upper="2024-03-31"):
    return ev.in_date_range(flat(spark, data_dir), lower, upper)


def amount_over_100(spark, data_dir):
    return flat(spark, data_dir).filter(F.col("AMOUNT") > 100)


def sessions_over_30(spark, data_dir):
    return ev.json_number_over(flat(spark, data_dir), "session_duration", 30)


def us_amount_over_50(spark, data_dir):
    return flat(spark, data_dir).filter((F.col("COUNTRY") == "US") & (F.col("AMOUNT") > 50))


def daily_country_activity(spark, data_dir):
    return activity.daily_country_activity(flat(spark, data_dir))


def user_event_summary(spark, data_dir):
    return activity.user_event_summary(flat(spark, data_dir))


def top_spenders_topk(spark, data_dir, k=10):
    return activity.top_spenders(flat(spark, data_dir), k)


def signup_to_purchase_conversion(spark, data_dir):
    return activity.signup_to_purchase_conversion(flat(spark, data_dir))


def approx_distinct_users_daily(spark, data_dir):
    return activity.approx_distinct_users_daily(flat(spark, data_dir))


def approx_amount_quantiles(spark, data_dir):
    return activity.approx_amount_quantiles(flat(spark, data_dir))


def heavy_hitter_users(spark, data_dir):
    return activity.heavy_hitter_users(flat(spark, data_dir))


# ---- quality --------------------------------------------------------------------------

def _table_with_views(spark, data_dir):
    table = stored_table(spark, data_dir, "quality")
    publish_default_views(table)
    return table


def validate_row_counts(spark, data_dir, minimum=1):
    table = _table_with_views(spark, data_dir)
    relations = [
        ("PARENT_EVENTS", table.qualified), ("GERMANY_EVENTS", table.view_name("GERMANY_EVENTS")),
        ("RECENT_SIGNUPS", table.view_name("RECENT_SIGNUPS")), ("NO_SUCH_TABLE", f"`{table.database}`.`NO_SUCH_TABLE`"),
    ]
    return quality.validate_row_counts(spark, relations, minimum)


def json_column_check(spark, data_dir):
    table = stored_table(spark, data_dir, "json-check")
    return quality.json_column_check(spark, "PARENT_EVENTS", table.qualified).withColumn(
        "TABLE_NAME", F.lit("PARENT_EVENTS")
    )


def validation_report_run(spark, data_dir, minimum=1):
    table = _table_with_views(spark, data_dir)
    relations = [("PARENT_EVENTS", table.qualified)] + [(v, table.view_name(v)) for v in ("GERMANY_EVENTS", "RECENT_SIGNUPS")]
    sample = table.read().limit(3).collect()
    log.info("validation sample rows: %s", [r.asDict() for r in sample])
    return quality.validation_report(spark, relations, table.qualified, minimum)


def sample_rows(spark, data_dir, relation="parent_events", n=5):
    return quality.sample_rows(_t(spark, data_dir, relation), n)


def json_key_inventory(spark, data_dir):
    return quality.json_key_inventory(parent(spark, data_dir))


def table_key_integrity(spark, data_dir):
    return quality.table_key_integrity(_t(spark, data_dir, "parent_events"))


# ---- listing and ledger ---------------------------------------------------------------

def skipped_objects(spark, data_dir):
    return ledger.skipped_objects(_t(spark, data_dir, "landing_objects"))


def file_manifest(spark, data_dir, prefix=""):
    return ledger.file_manifest(_t(spark, data_dir, "landing_objects"), prefix)


def processing_lag_per_file(spark, data_dir):
    return ledger.processing_lag(_t(spark, data_dir, "landing_objects"), _t(spark, data_dir, "processed_marks"))


def misdated_file_names(spark, data_dir):
    return ledger.misdated_file_names(_t(spark, data_dir, "landing_objects"))


def pending_files(spark, data_dir):
    return ledger.pending_files(_t(spark, data_dir, "landing_objects"), _t(spark, data_dir, "processed_marks"))


def ledger_state(spark, data_dir):
    return ledger.ledger_state(_t(spark, data_dir, "processed_marks"))


def ledger_reconciliation(spark, data_dir):
    return ledger.reconciliation(_t(spark, data_dir, "landing_objects"), _t(spark, data_dir, "processed_marks"))


# ---- run log --------------------------------------------------------------------------

def retry_candidates(spark, data_dir):
    return runlog.retry_candidates(_t(spark, data_dir, "run_records"), _t(spark, data_dir, "processed_marks"))


def run_log_latest_status(spark, data_dir):
    return runlog.latest_status(_t(spark, data_dir, "run_records"))


def run_outcomes_daily(spark, data_dir):
    return runlog.outcomes_daily(_t(spark, data_dir, "run_records"))


def run_log_flatten(spark, data_dir):
    return runlog.flatten_runs(_t(spark, data_dir, "run_records"))


def recorded_schema_variants(spark, data_dir):
    return runlog.schema_variants(_t(spark, data_dir, "run_records"))


def recorded_vs_actual_rows(spark, data_dir):
    rec = runlog.recorded_rows(_t(spark, data_dir, "run_records"))
    actual = landed.actual_rows(_t(spark, data_dir, "landed_lines"))
    return rec.join(actual, "FILE", "left").select(
        "FILE", "RECORDED", F.coalesce("ACTUAL", F.lit(0)).alias("ACTUAL"),
        (F.col("RECORDED") == F.coalesce("ACTUAL", F.lit(0))).alias("MATCHES"),
    )


# ---- landed records -------------------------------------------------------------------

def _lines(spark, d):
    return spread(_t(spark, d, "landed_lines"))


def _objects(spark, d):
    return _t(spark, d, "landing_objects")


def header_mismatch_files(spark, data_dir):
    return landed.header_mismatch(_lines(spark, data_dir))


def scan_csv_by_header(spark, data_dir):
    return landed.scan_by_header(_lines(spark, data_dir))


def quarantine_malformed_records(spark, data_dir, target_dir=None):
    """Write records without exactly six fields to their own table and stage the rest.

    Returns the quarantine table as written; the accepted records are staged
    into a private staging table next to it.
    """
    lines = _lines(spark, data_dir)
    work = target_dir or run_dir(spark, "quarantine")
    quarantined_records(lines).write.mode("overwrite").parquet(f"{work}/quarantine")
    accepted_records(lines).select("OBJECT_KEY", "LINE_NO", *EVENT_COLUMNS).write.mode("overwrite").parquet(f"{work}/staging")
    return spark.read.parquet(f"{work}/quarantine")


def cast_failure_counts(spark, data_dir):
    return landed.cast_failures(_lines(spark, data_dir), _objects(spark, data_dir))


def null_token_profile(spark, data_dir):
    return landed.null_tokens(_lines(spark, data_dir), _objects(spark, data_dir))


def duplicate_keys_in_files(spark, data_dir):
    return landed.duplicate_keys(_lines(spark, data_dir), _objects(spark, data_dir))


def cross_file_key_history(spark, data_dir):
    return landed.cross_file_history(_lines(spark, data_dir), _objects(spark, data_dir))


def late_events_per_file(spark, data_dir):
    return landed.late_events(_lines(spark, data_dir), _objects(spark, data_dir))


def categorical_value_audit(spark, data_dir):
    return landed.categorical_audit(_lines(spark, data_dir), _objects(spark, data_dir))


def exact_duplicate_records(spark, data_dir):
    return landed.exact_duplicates(_lines(spark, data_dir), _objects(spark, data_dir))


def unicode_name_variants(spark, data_dir):
    return landed.unicode_name_variants(_lines(spark, data_dir), _objects(spark, data_dir))


def approx_distinct_landed_keys(spark, data_dir):
    return landed.approx_distinct_keys(_lines(spark, data_dir), _objects(spark, data_dir))


def column_type_profile(spark, data_dir):
    prof = inference.column_profile(_lines(spark, data_dir))
    return prof.select("OBJECT_KEY", "POSITION", "NON_NULL", "JSON_VALUES", "ISO_DATES", "US_DATES", "EU_DATES", "NUMERIC", "WHOLE")


def detect_schema_per_file(spark, data_dir):
    return inference.detect_schema(_lines(spark, data_dir))


def schema_drift_files(spark, data_dir):
    lines = data_file_lines(_lines(spark, data_dir), _objects(spark, data_dir))
    return inference.schema_drift(inference.detect_schema(lines))


def _first_data_file(spark, data_dir) -> str:
    lines = _lines(spark, data_dir).select("object_key").distinct()
    files = data_files(_objects(spark, data_dir)).join(lines, "object_key", "left_semi")
    row = files.orderBy("last_modified", "object_key").select("object_key").first()
    return row[0] if row else ""


def stage_csv_batch(spark, data_dir, object_key=None):
    key = object_key or _first_data_file(spark, data_dir)
    lines = _lines(spark, data_dir)
    staged = stage_object(lines, key)
    rejected = run_dir(spark, "rejected")
    quarantined_records(lines.filter(F.col("object_key") == key)).write.parquet(rejected)
    log.info("staged %s rows from %s; rejected records are kept in %s", staged.count(), key, rejected)
    return staged


def typed_batch_from_staging(spark, data_dir, object_key=None):
    key = object_key or _first_data_file(spark, data_dir)
    return strict_typed_batch(stage_object(_lines(spark, data_dir), key))


def failed_file_isolation(spark, data_dir):
    objects, marks = _objects(spark, data_dir), _t(spark, data_dir, "processed_marks")
    pending = ledger.pending_files(objects, marks).select("OBJECT_KEY", "SEQ")
    typed = typed_file_records(_lines(spark, data_dir), pending)
    return file_failures(typed)


def batch_change_classification(spark, data_dir):
    lines, objects = _lines(spark, data_dir), _objects(spark, data_dir)
    typed = materialize(typed_file_records(lines, ordered_files(objects)))
    return landed.change_classification(typed, parent(spark, data_dir), file_failures(typed))


def event_version_history(spark, data_dir):
    """Every version of each event that the landed files delivered, with its period of validity."""
    typed = materialize(landed.ordered_typed_records(_lines(spark, data_dir), _objects(spark, data_dir)))
    return landed.version_history(typed, file_failures(typed))


# ---- merging --------------------------------------------------------------------------

def _full_export_batch(spark, data_dir):
    """The typed rows of the full export. They are stored before any check reads them, so that the file is parsed once."""
    # A file's records lie next to each other in the table, and one task would parse them all.
    own = _t(spark, data_dir, "landed_lines").where(F.col("object_key") == FULL_EXPORT).repartition(spark.sparkContext.defaultParallelism)
    typed = materialize(type_records(stage_object(own, FULL_EXPORT)))
    return _checked_batch(with_valid_keys(typed))


def _checked_batch(batch: DataFrame) -> DataFrame:
    dup = batch.filter(F.col("ID").isNotNull()).groupBy("ID").count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("the batch holds one ID twice; the file cannot be loaded")
    return batch


def upsert_full_export(spark, data_dir):
    """The event table after upserting the full export."""
    return apply_full_export(spark, data_dir)[0].read()


def apply_full_export(spark, data_dir) -> tuple[EventTable, dict]:
    """Upsert the full export into a new table version; returns it with the inserted, updated and total row counts."""
    batch = _full_export_batch(spark, data_dir)
    before = parent(spark, data_dir)
    counts = merge_summary(parent_ids(spark, data_dir), batch)
    table = EventTable(spark, run_dir(spark, "upsert"))
    table.write(upsert(before, batch))
    log.info("full export: %s", counts)
    return table, counts


def replay_is_noop(spark, data_dir):
    """The event table after upserting the full export twice; each application is a table version."""
    batch = _full_export_batch(spark, data_dir)
    table = EventTable(spark, run_dir(spark, "replay"))
    table.write(upsert(parent(spark, data_dir), batch))
    table.merge(batch.select(*EVENT_COLUMNS))
    return table.read()


def etl_batch_load(spark, data_dir, files=None, tag=DEFAULT_TAG, validate=True):
    result = run_load(spark, _lines(spark, data_dir), _objects(spark, data_dir), parent(spark, data_dir), files, tag, validate, base_ids=parent_ids(spark, data_dir))
    return result.table.read()


def final_table_after_all_files(spark, data_dir):
    result = run_load(spark, _lines(spark, data_dir), _objects(spark, data_dir), None, validate=False)
    return result.table.read()


def merge_counts_per_file(spark, data_dir):
    lines, objects = _lines(spark, data_dir), _objects(spark, data_dir)
    order = ordered_files(objects)
    typed = materialize(typed_file_records(lines, order))
    failures = file_failures(typed)
    files = order.join(failures.select(F.col("FILE").alias("OBJECT_KEY"), F.lit(True).alias("FAILED")), "OBJECT_KEY", "left")
    files = files.withColumn("FAILED", F.coalesce("FAILED", F.lit(False)))
    loadable = typed.join(failures.select(F.col("FILE").alias("OBJECT_KEY")), "OBJECT_KEY", "left_anti")
    return merge_counts(parent(spark, data_dir), loadable, files)


def tagged_step_log(spark, data_dir, tag=DEFAULT_TAG):
    lines, objects = _lines(spark, data_dir), _objects(spark, data_dir)
    first = _first_data_file(spark, data_dir)
    result = run_load(spark, lines, objects, parent(spark, data_dir), [first], tag, validate=True)
    return result.steps.read().select("STEP", "QUERY_TAG", "START_TIME", "ELAPSED_MS")


def etl_first_load(spark, data_dir, table: EventTable | None = None):
    """Create the event table from the earliest file's own columns and load that file; an existing ``table`` is left as it is."""
    own = _lines(spark, data_dir).filter(F.col("object_key") == _first_data_file(spark, data_dir))
    schema = materialize(inference.detect_schema(own).select("POSITION", "COLUMN_NAME", "COLUMN_TYPE"))
    table = table or EventTable(spark, run_dir(spark, "first-load"))
    inferred = schema.orderBy("POSITION").collect()
    if inferred and not table.exists():
        names = inference.unique_names([r["COLUMN_NAME"] for r in inferred])
        rows, rejected, failure = typed_by_schema(own, [(n, r["COLUMN_TYPE"]) for n, r in zip(names, inferred)])
        kept = run_dir(spark, "rejected")
        rejected.write.parquet(kept)
        if failure:
            log.warning("the first file can't be loaded: %s", failure)
        table.write(rows)
        log.info("created %s; rejected records are kept in %s", table.qualified, kept)
    return schema


# ---- custom views ---------------------------------------------------------------------

def _log_previews(source: DataFrame, previews: list) -> dict[str, int]:
    """Log each create request's match count and up to three matching rows; returns the counts by predicate, all from one scan."""
    wanted = sorted({p for _, _, p in previews})
    if not wanted:
        return {}
    hits = F.array_compact(F.array(*[F.when(F.expr(p), F.lit(i)) for i, p in enumerate(wanted)]))
    # Of each view's rows, the smallest ID in each of three groups: counts and minimums combine in each task.
    first = source.select(F.explode(hits).alias("i"), "ID").groupBy("i", F.pmod(F.xxhash64("ID"), F.lit(3))).agg(F.count("*").alias("n"), F.min("ID").alias("ID")).collect()
    counts = {p: sum(r["n"] for r in first if r["i"] == i) for i, p in enumerate(wanted)}
    ids = {r["ID"] for r in first if r["ID"] is not None}
    rows = {r["ID"]: r.asDict() for r in source.where(F.col("ID").isin(ids)).withColumn("EVENT_METADATA", F.to_json("EVENT_METADATA")).collect()}
    for rid, name, p in previews:
        sample = [rows[r["ID"]] for r in first if wanted[r["i"]] == p and r["ID"] in rows]
        log.info("view request %s (%s): %s matching rows, e.g. %s", rid, name, counts[p], sample)
    return counts


def publish_custom_views(spark, data_dir, default_table="PARENT_EVENTS", tag=DEFAULT_TAG):
    """Apply view requests in order; list the views left at the end with match counts."""
    return apply_view_requests(spark, data_dir, default_table, tag)[1]


def apply_view_requests(spark, data_dir, default_table="PARENT_EVENTS", tag=DEFAULT_TAG, log_dir=None):
    """Apply view requests in order; returns the table and the views left with match counts.

    Requests are metadata (tens of rows), so they are applied one by one on the
    driver; the match counts and preview rows of all creates come from one scan
    of the table.
    """
    configure(spark)
    table = stored_table(spark, data_dir, "custom-views", default_table)
    steps = StepLog(spark, log_dir or f"{shared_dir(spark)}/eventide/step_log", tag)
    with steps.step("publish"):
        views, counts = _apply_requests(table, _t(spark, data_dir, "view_requests").orderBy("request_id").collect(), default_table)
    steps.flush()
    return table, _as_listed(spark, views, counts)


def _apply_requests(table: EventTable, requests: list, default_table: str) -> tuple[dict[str, dict], dict[str, int]]:
    """The views left after the requests, by name, and the match count of every predicate."""
    source = table.read()
    types = dict(source.dtypes)
    views: dict[str, dict] = {}
    failures = []
    previews = []
    for r in requests:
        name = (r["view_name"] or "").upper()
        if not valid_view_name(name):
            failures.append((r["request_id"], "invalid view name"))
            continue
        if r["action"] == "drop":
            table.drop_view(name)
            views.pop(name, None)
            continue
        src = (r["source_table"] or default_table).upper()
        if src != table.name:
            failures.append((r["request_id"], f"unknown table {src}"))
            continue
        try:
            predicate = json_paths_to_sql(r["filter_condition"] or "", types)
            source.filter(F.expr(predicate)).schema
            flatten = True if r["flatten_json"] is None else bool(r["flatten_json"])
            select = ev.flatten_select_sql() if flatten else "*"
            table.publish_view(name, select, predicate, secure=True)
        except (AnalysisException, ParseException) as err:
            failures.append((r["request_id"], (str(err).strip().splitlines() or [type(err).__name__])[0]))
            continue
        views[name] = {"SOURCE_TABLE": src, "FILTER_CONDITION": r["filter_condition"], "FLATTENED": flatten,
                       "CREATED": r["requested_at"], "predicate": predicate}
        previews.append((r["request_id"], name, predicate))
    for rid, why in failures:
        log.warning("view request %s failed: %s", rid, why)
    return views, _log_previews(source, previews)


def _as_listed(spark, views: dict[str, dict], counts: dict[str, int]) -> DataFrame:
    if not views:
        return spark.createDataFrame([], "VIEW_NAME string, SOURCE_TABLE string, FILTER_CONDITION string, FLATTENED boolean, CREATED timestamp, ROW_COUNT bigint")
    rows = [(n, v["SOURCE_TABLE"], v["FILTER_CONDITION"], v["FLATTENED"], v["CREATED"], counts[v["predicate"]]) for n, v in sorted(views.items())]
    out = spark.createDataFrame(rows, "VIEW_NAME string, SOURCE_TABLE string, FILTER_CONDITION string, FLATTENED boolean, CREATED timestamp, ROW_COUNT bigint")
    return out.orderBy(F.desc("CREATED"))


# ---- landing area as files ------------------------------------------------------------

def land_csv_files(spark, data_dir, target_dir=None, compress=False):
    from eventide.sources.landing import land_files
    target = target_dir or run_dir(spark, "landing")
    return land_files(spark, _lines(spark, data_dir), _objects(spark, data_dir), target, compress=compress)


def gzip_roundtrip_stage(spark, data_dir, target_dir=None):
    """Stage every data file from a gzip-compressed copy of it."""
    from eventide.sources.landing import land_files, read_compressed_files
    lines, objects = _lines(spark, data_dir), _objects(spark, data_dir)
    target = target_dir or run_dir(spark, "landing-gz")
    files = data_files(objects).select("object_key")
    written = land_files(spark, lines, objects, target, compress=True, keys=files)
    records = read_compressed_files(spark, written.select(F.col("OBJECT_KEY").alias("object_key")), target)
    return accepted_records(records).select("OBJECT_KEY", *EVENT_COLUMNS)


# ---- the file watcher and streams -----------------------------------------------------

def _watch(spark, data_dir, state=None, **options):
    from eventide.streaming.watcher import watch
    state = state or run_dir(spark, "watch")

    def read_now(name):
        return lambda: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")

    options = {"read_objects": read_now("landing_objects")} | options
    return watch(spark, data_dir, read_now("landed_lines"), options.pop("read_objects"), _t(spark, data_dir, "processed_marks"), parent(spark, data_dir), state, **options)


def watch_ingest_once(spark, data_dir, state_dir=None):
    return _watch(spark, data_dir, state_dir).table.read()


def watch_ingest_continuous(spark, data_dir, state_dir=None, poll_seconds=60, polls=1):
    """Poll for new files every ``poll_seconds``; returns the table after ``polls`` polls, and never if that is None."""
    return _watch(spark, data_dir, state_dir, polls=polls, poll_seconds=poll_seconds).table.read()


def watch_restart_recovery(spark, data_dir, state_dir=None, files_per_commit=8, stop_after_files=8):
    """Stop the watcher part-way (between a table write and its ledger write), restart it, report marks."""
    from eventide.streaming.watcher import Interrupted
    state = state_dir or run_dir(spark, "watch-restart")
    try:
        _watch(spark, data_dir, state, files_per_commit=files_per_commit, interrupt_after=stop_after_files)
    except Exception as err:
        if "Interrupted" not in f"{type(err).__name__} {err}" and not isinstance(err, Interrupted):
            raise
        log.info("watcher stopped part-way: %s", str(err).splitlines()[0])
    w = _watch(spark, data_dir, state, files_per_commit=files_per_commit)
    return w.ledger().filter(F.col("batch_id") >= 0).groupBy(F.col("object_key").alias("FILE")).agg(F.count("*").alias("MARKS"))


def stream_latest_version_per_id(spark, data_dir, state_dir=None):
    from eventide.streaming.sources import table_stream
    from eventide.streaming.streams import latest_version_per_id
    state = state_dir or run_dir(spark, "stream-latest")
    return latest_version_per_id(spark, table_stream(spark, data_dir, "landing_objects"), _lines(spark, data_dir), state)


def stream_daily_type_counts(spark, data_dir, state_dir=None):
    from eventide.streaming.sources import table_stream
    from eventide.streaming.streams import daily_type_counts
    state = state_dir or run_dir(spark, "stream-daily")
    return daily_type_counts(spark, table_stream(spark, data_dir, "landing_objects"), _lines(spark, data_dir), state)


def stream_watermarked_daily_counts(spark, data_dir, state_dir=None, lateness_days=7):
    from eventide.streaming.sources import table_stream
    from eventide.streaming.streams import watermarked_daily_counts
    state = state_dir or run_dir(spark, "stream-watermark")
    return watermarked_daily_counts(spark, table_stream(spark, data_dir, "landing_objects"), _lines(spark, data_dir), state, lateness_days)


def stream_hourly_statement_cost(spark, data_dir, state_dir=None):
    from eventide.streaming.sources import table_stream
    from eventide.streaming.streams import hourly_cost
    state = state_dir or run_dir(spark, "stream-hourly")
    return hourly_cost(spark, table_stream(spark, data_dir, "query_history"), state)


def stream_error_alerts(spark, data_dir, state_dir=None, threshold=3):
    from eventide.streaming.sources import table_stream
    from eventide.streaming.streams import error_alert_stream
    state = state_dir or run_dir(spark, "stream-alerts")
    return error_alert_stream(spark, table_stream(spark, data_dir, "run_records"), state, threshold)


# ---- learned forecasts ----------------------------------------------------------------

def statement_runtime_model(spark, data_dir):
    from eventide.operators.models import statement_runtime_model as fit
    return fit(spread(_t(spark, data_dir, "query_history")))


def load_failure_risk(spark, data_dir):
    from eventide.operators.models import load_failure_risk as fit
    return fit(_t(spark, data_dir, "run_records"), _lines(spark, data_dir), _objects(spark, data_dir))


def view_inventory(spark, data_dir):
    """Views left after applying the view requests, read back from the catalog, newest first.

    TABLE_NAME, IS_SECURE (the stored 'secure' property) and CREATED (the
    time of the request that last created the view).
    """
    table, views = apply_view_requests(spark, data_dir)
    listed = {r["viewName"].upper() for r in spark.sql(f"SHOW VIEWS IN `{table.database}`").collect()}
    rows = []
    for r in views.select("VIEW_NAME", "CREATED").collect():
        if r["VIEW_NAME"] not in listed:
            continue
        props = dict((p[0], p[1]) for p in spark.sql(f"SHOW TBLPROPERTIES {table.view_name(r['VIEW_NAME'])}").collect())
        rows.append((r["VIEW_NAME"], props.get("secure") == "true", r["CREATED"]))
    out = spark.createDataFrame(rows, "TABLE_NAME string, IS_SECURE boolean, CREATED timestamp")
    return out.orderBy(F.desc("CREATED"), "TABLE_NAME")


def merge_metrics(spark, data_dir):
    """Rows merged, updated and inserted, and the table total, for a batch load of every data file."""
    result = run_load(spark, _lines(spark, data_dir), _objects(spark, data_dir), parent(spark, data_dir), validate=False, base_ids=parent_ids(spark, data_dir))
    m = result.merge_result
    return spark.createDataFrame(
        [(m["merge_result"], m["inserted"], m["updated"], m["total_rows"], result.rows_staged)],
        "MERGE_RESULT bigint, INSERTED bigint, UPDATED bigint, TOTAL_ROWS bigint, ROWS_STAGED bigint")


# ---- landing folders ------------------------------------------------------------------

def load_landing_folder(spark, data_dir, folder=None, tag=DEFAULT_TAG):
    """Load the CSV files that lie in ``folder`` into the event table; by default one that is written first."""
    from eventide.sources.folder import folder_listing, read_folder
    if folder is None:
        folder = run_dir(spark, "landing")
        land_csv_files(spark, data_dir, folder)
    listing = data_files(folder_listing(spark, folder))
    lines = materialize(read_folder(spark, folder, listing))
    return run_load(spark, lines, listing, parent(spark, data_dir), tag=tag, base_ids=parent_ids(spark, data_dir)).table.read()


def watch_folder(spark, data_dir, folder, state_dir=None, poll_seconds=60, polls=None, between=None):
    """Load files from ``folder`` as they arrive there, polling until stopped or for ``polls`` polls; returns the watcher.

    ``between`` is called with the watcher after each poll.
    """
    from eventide.sources.folder import folder_listing, folder_stream, poll, read_folder
    from eventide.streaming.watcher import FileWatcher
    state = state_dir or run_dir(spark, "watch-folder")
    now = lambda: folder_listing(spark, folder)
    watcher = FileWatcher(spark, None, now, _t(spark, data_dir, "processed_marks"), parent(spark, data_dir), state)

    def process(listing, batch_id):
        # Only files that will be tried are read.
        watcher.read_lines = lambda: materialize(read_folder(spark, folder, data_files(listing).join(watcher.processed(), "object_key", "left_anti")))
        watcher.process(listing, batch_id)
        if between:
            between(watcher)

    poll(folder_stream(spark, folder), process, f"{state}/checkpoint", poll_seconds, polls)
    return watcher


def watch_landing_folder(spark, data_dir, arrival="2024-07-01", poll_seconds=1):
    """Every try of a watcher to load a file, while objects arrive in its folder: those from before ``arrival`` first, then all, then none."""
    from eventide.sources.landing import land_files
    folder, lines, objects = run_dir(spark, "landing"), _lines(spark, data_dir), _objects(spark, data_dir)
    early = F.col("last_modified") < F.lit(arrival).cast("timestamp")

    def land(which):
        land_files(spark, lines, objects, folder, manifest_dir=run_dir(spark, "landed"), keys=objects.where(which).select("object_key"))

    def between(watcher):
        if watcher.polls == 1:
            land(~early)

    land(early)
    log_ = watch_folder(spark, data_dir, folder, poll_seconds=poll_seconds, polls=3, between=between).run_log()
    return log_.select((F.col("batch_id") + 1).cast("int").alias("POLL"), F.col("file").alias("FILE"), F.col("status").alias("STATUS"))


def upsert_touched_parts(spark, data_dir, singles=5):
    """Load all data files but the last ``singles`` at once and these one by one, and report how many parts of the table each load wrote."""
    order = ordered_files(_objects(spark, data_dir))
    typed = materialize(typed_file_records(_lines(spark, data_dir), order))
    failures = materialize(file_failures(typed)).select(F.col("FILE").alias("OBJECT_KEY"))
    loadable = typed.join(failures, "OBJECT_KEY", "left_anti")
    table = EventTable(spark, run_dir(spark, "touched-parts"))
    table.write(parent(spark, data_dir))
    last = order.orderBy(F.desc("SEQ")).limit(singles).collect()[::-1]
    first = last[0]["SEQ"] if last else 0
    loads = [(None, loadable.where(F.col("SEQ") < first))] + [(r["OBJECT_KEY"], loadable.where(F.col("SEQ") == r["SEQ"])) for r in last]
    rows = []
    for i, (key, records) in enumerate(loads):
        before = table.version
        table.merge(in_order(records))
        held = records.agg(F.count_distinct("ID"), F.count_if(F.col("ID").isNull())).first()
        rows.append((i, key, held[0], held[1], table.changed_parts(before), table.read().count()))
    log.info("loaded into %s", table.qualified)
    return spark.createDataFrame(rows, "LOAD int, OBJECT_KEY string, KEYS bigint, NULL_KEYS bigint, PARTS_REWRITTEN bigint, TABLE_ROWS bigint")
