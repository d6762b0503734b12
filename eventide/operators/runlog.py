"""Reports over the run log: one document per file load attempt.

Documents can be stored twice, so most reports first drop exact repeats; the
nested ``etl_result`` column makes that a distinct over the scalar columns
plus a hash of the result, which keeps the shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.plan import top_k_per_group

def status_order():
    return F.when(F.col("status") == "success", 0).when(F.col("status") == "error", 1).when(F.col("status") == "pending", 2).otherwise(3)


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Run documents with exact repeats counted once."""
    return runs.dropDuplicates()


def seconds_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def latest_status(runs: DataFrame) -> DataFrame:
    runs = distinct_runs(runs)
    key = F.struct(F.col("started_at"), (-status_order()).alias("pref"))
    return runs.groupBy(F.col("file").alias("FILE")).agg(
        F.count("*").alias("ATTEMPTS"),
        F.max("started_at").alias("LAST_STARTED_AT"),
        F.max_by(F.struct("status", "started_at", "completed_at"), key).alias("last"),
        F.max(F.col("status") == "success").alias("EVER_SUCCEEDED"),
    ).select(
        "FILE", "ATTEMPTS", "LAST_STARTED_AT", F.col("last.status").alias("LAST_STATUS"), "EVER_SUCCEEDED",
        seconds_between(F.col("last.started_at"), F.col("last.completed_at")).alias("LAST_DURATION_S"),
    )


def outcomes_daily(runs: DataFrame) -> DataFrame:
    runs = distinct_runs(runs)
    ok = F.col("status") == "success"
    return runs.groupBy(F.to_date("started_at").alias("RUN_DATE")).agg(
        F.count("*").alias("ATTEMPTS"), F.count_if(ok).alias("SUCCESSES"),
        F.count_if(F.col("status") == "error").alias("ERRORS"), F.count_if(F.col("status") == "pending").alias("PENDING"),
        F.count_distinct("file").alias("FILES"),
        F.avg(F.when(ok, seconds_between(F.col("started_at"), F.col("completed_at")))).alias("AVG_SUCCESS_S"),
    )


def retry_candidates(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Files with an error, no success after their latest error, and no ledger mark."""
    runs = distinct_runs(runs)
    errors = runs.filter(F.col("status") == "error").groupBy("file").agg(
        F.count("*").alias("ERRORS"), F.max("started_at").alias("LAST_ERROR_AT"),
    )
    latest = errors.select("file", F.col("LAST_ERROR_AT").alias("started_at"))
    last_error = runs.filter(F.col("status") == "error").join(latest, ["file", "started_at"]).groupBy("file").agg(
        F.min("error").alias("LAST_ERROR"))
    successes = runs.filter(F.col("status") == "success").groupBy("file").agg(F.max("started_at").alias("last_ok"))
    marked = marks.select(F.col("object_key").alias("file")).distinct()
    return (
        errors.join(last_error, "file", "left").join(successes, "file", "left")
        .filter(F.col("last_ok").isNull() | (F.col("last_ok") <= F.col("LAST_ERROR_AT")))
        .join(marked, "file", "left_anti")
        .select(F.col("file").alias("FILE"), "ERRORS", "LAST_ERROR_AT", "LAST_ERROR")
    )


def schema_text(result):
    return F.array_join(F.transform(result.getField("schema"), lambda s: F.concat_ws(":", s["column_name"], s["column_type"])), ",")


def flatten_runs(runs: DataFrame) -> DataFrame:
    r = F.col("etl_result")
    return runs.filter(F.col("status") == "success").select(
        F.col("file").alias("FILE"), F.col("started_at").alias("STARTED_AT"),
        r["duration_seconds"].alias("DURATION_S"), r["rows_staged"].alias("ROWS_STAGED"),
        r["merge_result"]["merge_result"].alias("MERGED"), r["merge_result"]["total_rows"].alias("TOTAL_ROWS"),
        schema_text(r).alias("SCHEMA_TEXT"), F.array_join(r["views_created"], ",").alias("VIEWS"),
        r["validation_report"].isNotNull().alias("HAS_REPORT"),
    )


def schema_variants(runs: DataFrame) -> DataFrame:
    ok = distinct_runs(runs).filter(F.col("status") == "success")
    return ok.groupBy(schema_text(F.col("etl_result")).alias("SCHEMA_TEXT")).agg(
        F.count("*").alias("RUNS"), F.count_distinct("file").alias("FILES"),
        F.min("started_at").alias("FIRST_AT"), F.max("started_at").alias("LAST_AT"),
    )


def error_alerts(runs: DataFrame, threshold: int = 3) -> DataFrame:
    """Files with at least ``threshold`` errors and the time of their third one."""
    errs = distinct_runs(runs).filter(F.col("status") == "error")
    totals = errs.groupBy(F.col("file").alias("FILE")).agg(F.count("*").alias("ERRORS")).filter(F.col("ERRORS") >= threshold)
    first = top_k_per_group(errs.select("file", "started_at", F.xxhash64(*errs.columns).alias("h")), ["file"],
                            [F.asc("started_at"), F.asc("h")], threshold, rank_col="n", bucket_key=F.col("h"))
    nth = first.filter(F.col("n") == threshold).select(F.col("file").alias("FILE"), F.col("started_at").alias("THIRD_ERROR_AT"))
    return totals.join(nth, "FILE", "left")


def recorded_rows(runs: DataFrame) -> DataFrame:
    """Per file with a success: rows_staged of its latest success (largest on ties)."""
    ok = runs.filter(F.col("status") == "success")
    key = F.struct(F.col("started_at"), F.col("etl_result.rows_staged"))
    return ok.groupBy(F.col("file").alias("FILE")).agg(F.max_by(F.col("etl_result.rows_staged"), key).alias("RECORDED"))


# Reference SQL (DuckDB, tables registered as views by name) for the reports above.
RUN_OUTCOMES_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_records)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS RUN_DATE, COUNT(*) AS ATTEMPTS,
       COUNT(*) FILTER (WHERE status = 'success') AS SUCCESSES, COUNT(*) FILTER (WHERE status = 'error') AS ERRORS,
       COUNT(*) FILTER (WHERE status = 'pending') AS PENDING, COUNT(DISTINCT file) AS FILES,
       AVG(CASE WHEN status = 'success' THEN (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 END) AS AVG_SUCCESS_S
FROM r GROUP BY 1
"""

RUN_LOG_LATEST_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY started_at DESC,
         CASE status WHEN 'success' THEN 0 WHEN 'error' THEN 1 WHEN 'pending' THEN 2 ELSE 3 END) AS rn
  FROM r)
SELECT file AS FILE, COUNT(*) AS ATTEMPTS, MAX(started_at) AS LAST_STARTED_AT,
       MAX(CASE WHEN rn = 1 THEN status END) AS LAST_STATUS, bool_or(status = 'success') AS EVER_SUCCEEDED,
       MAX(CASE WHEN rn = 1 THEN (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 END) AS LAST_DURATION_S
FROM ranked GROUP BY file
"""

RETRY_CANDIDATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_records),
e AS (SELECT file, COUNT(*) AS ERRORS, MAX(started_at) AS LAST_ERROR_AT FROM r WHERE status = 'error' GROUP BY 1),
le AS (SELECT r.file, MIN(r.error) AS LAST_ERROR FROM r JOIN e ON r.file = e.file AND r.started_at = e.LAST_ERROR_AT
       WHERE r.status = 'error' GROUP BY 1),
s AS (SELECT file, MAX(started_at) AS last_ok FROM r WHERE status = 'success' GROUP BY 1)
SELECT e.file AS FILE, e.ERRORS, e.LAST_ERROR_AT, le.LAST_ERROR
FROM e LEFT JOIN le USING (file) LEFT JOIN s USING (file)
WHERE (s.last_ok IS NULL OR s.last_ok <= e.LAST_ERROR_AT) AND e.file NOT IN (SELECT object_key FROM processed_marks)
"""

RUN_LOG_FLATTEN_SQL = """
SELECT file AS FILE, started_at AS STARTED_AT, etl_result.duration_seconds AS DURATION_S,
       etl_result.rows_staged AS ROWS_STAGED, etl_result.merge_result.merge_result AS MERGED,
       etl_result.merge_result.total_rows AS TOTAL_ROWS,
       array_to_string(list_transform(etl_result.schema, lambda x: concat_ws(':', x.column_name, x.column_type)), ',') AS SCHEMA_TEXT,
       array_to_string(etl_result.views_created, ',') AS VIEWS, etl_result.validation_report IS NOT NULL AS HAS_REPORT
FROM run_records WHERE status = 'success'
"""

RECORDED_SCHEMA_VARIANTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_records WHERE status = 'success')
SELECT array_to_string(list_transform(etl_result.schema, lambda x: concat_ws(':', x.column_name, x.column_type)), ',') AS SCHEMA_TEXT,
       COUNT(*) AS RUNS, COUNT(DISTINCT file) AS FILES, MIN(started_at) AS FIRST_AT, MAX(started_at) AS LAST_AT
FROM r GROUP BY 1
"""
