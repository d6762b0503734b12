"""Statement cost and history reports over the warehouse's tagged query history.

Every report is an aggregation or a per-group top-k; per-group ranking uses a
window over (tag) only after the rows are reduced to what the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.csv import strip_ws
from eventide.functions.plan import top_k_per_group

DEFAULT_TAG = "etl_ingest"
def failed():
    return F.col("execution_status") != "SUCCESS"

# Masks that turn a statement into its fingerprint, applied in this order.
QUOTED_LITERAL = r"'(?:[^']++|'')*+'"
NUMBER_LITERAL = r"(?U)(?<!\w)[0-9]+(?:\.[0-9]+)?(?!\w)"
WHITE_SPACE_RUN = r"(?U)\s+"


def cost_by_tag(history: DataFrame, tag: str = DEFAULT_TAG, as_of=None) -> DataFrame:
    """Statements and minutes for one tag, started in the seven days before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    rows = history.filter((F.col("query_tag") == F.lit(tag)) & (F.col("start_time") > ref - F.expr("INTERVAL 7 DAYS")))
    agg = rows.groupBy("query_tag").agg(F.count("*").alias("QUERY_COUNT"), F.sum("total_elapsed_time").alias("ms"))
    minutes = F.round(F.col("ms").cast("decimal(38,0)") / F.lit(60000).cast("decimal(38,0)"), 2).cast("double")
    return agg.select(F.col("query_tag").alias("QUERY_TAG"), "QUERY_COUNT", minutes.alias("TOTAL_MINUTES"))


def recent_queries_topk(history: DataFrame, tag: str = DEFAULT_TAG, k: int = 10) -> DataFrame:
    rows = history.filter(F.col("query_tag") == F.lit(tag)).orderBy(F.desc("start_time"), F.asc("query_id")).limit(k)
    return rows.select(
        F.col("query_id").alias("QUERY_ID"), F.col("query_text").alias("QUERY_TEXT"),
        F.col("start_time").alias("START_TIME"), (F.col("total_elapsed_time") / 1000.0).alias("SECONDS"),
    ).orderBy(F.desc("START_TIME"), F.asc("QUERY_ID"))


def cost_by_tag_daily(history: DataFrame) -> DataFrame:
    return history.groupBy(F.col("query_tag").alias("QUERY_TAG"), F.to_date("start_time").alias("DAY")).agg(
        F.count("*").alias("STATEMENTS"), F.count_if(failed()).alias("FAILED"),
        F.sum("total_elapsed_time").alias("TOTAL_MS"),
    )


def slowest_statements_topk(history: DataFrame, k: int = 5) -> DataFrame:
    rows = history.select("query_tag", "query_id", "total_elapsed_time", "start_time")
    ranked = top_k_per_group(rows, ["query_tag"], [F.desc("total_elapsed_time"), F.asc("query_id")], k,
                             bucket_key=F.xxhash64("query_id"))
    return ranked.select(
        F.col("query_tag").alias("QUERY_TAG"), F.col("RANK").cast("int"), F.col("query_id").alias("QUERY_ID"),
        F.col("total_elapsed_time").alias("ELAPSED_MS"), F.col("start_time").alias("START_TIME"),
    )


def fingerprint(text):
    """Statement text with literals masked, white space collapsed, upper-cased."""
    masked = F.regexp_replace(text, QUOTED_LITERAL, "?")
    masked = F.regexp_replace(masked, NUMBER_LITERAL, "?")
    masked = F.regexp_replace(masked, WHITE_SPACE_RUN, " ")
    return F.upper(F.trim(masked))


def statement_fingerprint_costs(history: DataFrame) -> DataFrame:
    return history.groupBy(fingerprint(F.col("query_text")).alias("FINGERPRINT")).agg(
        F.count("*").alias("STATEMENTS"), F.sum("total_elapsed_time").alias("TOTAL_MS"),
        F.max("total_elapsed_time").alias("MAX_MS"), F.count_distinct("query_tag").alias("TAGS"),
    )


def failed_statements_report(history: DataFrame) -> DataFrame:
    return history.filter(failed()).groupBy(
        F.col("query_tag").alias("QUERY_TAG"), F.col("execution_status").alias("EXECUTION_STATUS"),
        F.col("error_message").alias("ERROR_MESSAGE"),
    ).agg(F.count("*").alias("STATEMENTS"), F.min("start_time").alias("FIRST_AT"), F.max("start_time").alias("LAST_AT"))


def tag_variants_report(history: DataFrame) -> DataFrame:
    """Stored tags whose trimmed, lower-cased form is shared by another stored tag."""
    per_tag = history.filter(F.col("query_tag").isNotNull()).groupBy("query_tag").agg(
        F.count("*").alias("STATEMENTS"), F.sum("total_elapsed_time").alias("TOTAL_MS")
    ).withColumn("NORMAL_TAG", F.lower(strip_ws(F.col("query_tag"))))
    shared = per_tag.groupBy("NORMAL_TAG").agg(F.count("*").alias("forms")).filter(F.col("forms") >= 2)
    return per_tag.join(shared, "NORMAL_TAG", "left_semi").select(
        "NORMAL_TAG", F.col("query_tag").alias("QUERY_TAG"), "STATEMENTS", "TOTAL_MS"
    )


def session_cost_summary(history: DataFrame) -> DataFrame:
    tag = F.col("query_tag")
    return history.groupBy(F.col("session_id").alias("SESSION_ID")).agg(
        F.count("*").alias("STATEMENTS"), F.count_if(failed()).alias("FAILED"),
        F.sum("total_elapsed_time").alias("TOTAL_MS"), F.min("start_time").alias("FIRST_AT"),
        F.max("start_time").alias("LAST_AT"), F.count_distinct(tag).alias("TAGS"),
        F.count_if(tag.isNull() | (tag == "")).alias("UNTAGGED"),
    )


def hourly_statement_cost(history: DataFrame) -> DataFrame:
    w = F.window("start_time", "1 hour")
    return history.groupBy(w.alias("w"), F.col("query_tag").alias("QUERY_TAG")).agg(
        F.count("*").alias("STATEMENTS"), F.sum("total_elapsed_time").alias("TOTAL_MS")
    ).select(F.col("w.start").alias("WINDOW_START"), "QUERY_TAG", "STATEMENTS", "TOTAL_MS")


# Reference SQL (DuckDB, tables registered as views by name) for the reports above.
COST_BY_TAG_DAILY_SQL = """
SELECT query_tag AS QUERY_TAG, CAST(timezone('UTC', start_time) AS DATE) AS DAY, COUNT(*) AS STATEMENTS,
       COUNT(*) FILTER (WHERE execution_status <> 'SUCCESS') AS FAILED, SUM(total_elapsed_time) AS TOTAL_MS
FROM query_history GROUP BY 1, 2
"""

SLOWEST_STATEMENTS_TOPK_SQL = """
SELECT * FROM (
  SELECT query_tag AS QUERY_TAG,
         CAST(row_number() OVER (PARTITION BY query_tag ORDER BY total_elapsed_time DESC, query_id) AS INTEGER) AS RANK,
         query_id AS QUERY_ID, total_elapsed_time AS ELAPSED_MS, start_time AS START_TIME
  FROM query_history) WHERE RANK <= 5
"""

FAILED_STATEMENTS_REPORT_SQL = """
SELECT query_tag AS QUERY_TAG, execution_status AS EXECUTION_STATUS, error_message AS ERROR_MESSAGE,
       COUNT(*) AS STATEMENTS, MIN(start_time) AS FIRST_AT, MAX(start_time) AS LAST_AT
FROM query_history WHERE execution_status <> 'SUCCESS' GROUP BY 1, 2, 3
"""

SESSION_COST_SUMMARY_SQL = """
SELECT session_id AS SESSION_ID, COUNT(*) AS STATEMENTS, COUNT(*) FILTER (WHERE execution_status <> 'SUCCESS') AS FAILED,
       SUM(total_elapsed_time) AS TOTAL_MS, MIN(start_time) AS FIRST_AT, MAX(start_time) AS LAST_AT,
       COUNT(DISTINCT query_tag) AS TAGS, COUNT(*) FILTER (WHERE query_tag IS NULL OR query_tag = '') AS UNTAGGED
FROM query_history GROUP BY 1
"""

RECENT_QUERIES_TOPK_SQL = """
SELECT query_id AS QUERY_ID, query_text AS QUERY_TEXT, start_time AS START_TIME, total_elapsed_time / 1000.0 AS SECONDS
FROM query_history WHERE query_tag = 'etl_ingest' ORDER BY start_time DESC, query_id LIMIT 10
"""

TAG_VARIANTS_REPORT_SQL = """
WITH t AS (
  SELECT query_tag, COUNT(*) AS STATEMENTS, SUM(total_elapsed_time) AS TOTAL_MS,
         lower(regexp_replace(query_tag, '^\\s+|\\s+$', '', 'g')) AS NORMAL_TAG
  FROM query_history WHERE query_tag IS NOT NULL GROUP BY query_tag)
SELECT NORMAL_TAG, query_tag AS QUERY_TAG, STATEMENTS, TOTAL_MS FROM t
WHERE NORMAL_TAG IN (SELECT NORMAL_TAG FROM t GROUP BY 1 HAVING COUNT(*) >= 2)
"""
