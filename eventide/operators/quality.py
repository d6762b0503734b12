"""Data-quality checks on the event table: counts, JSON coverage, keys, samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def relation_count(spark: SparkSession, name: str):
    """Row count of a named relation, or -1 when it cannot be read."""
    try:
        return spark.table(name).select(F.count("*")).first()[0]
    except AnalysisException:
        return -1


def validate_row_counts(spark: SparkSession, relations, minimum: int = 1) -> DataFrame:
    """RELATION, ROW_COUNT and PASSES for each (label, relation name) pair.

    A relation that cannot be read counts -1; a shortfall is logged as a
    warning and never raises.
    """
    rows = []
    for label, name in relations:
        n = relation_count(spark, name)
        if n < minimum:
            log.warning("relation %s has %s rows, fewer than %s", label, n, minimum)
        rows.append((label, int(n), bool(n >= minimum)))
    return spark.createDataFrame(rows, "RELATION string, ROW_COUNT bigint, PASSES boolean")


def json_coverage(table: DataFrame, column: str = "EVENT_METADATA") -> DataFrame:
    """TOTAL_ROWS, NON_NULL_JSON and HAS_USER_ID of a variant column in one pass."""
    v = F.col(column)
    has_user = F.variant_get(v, "$.user_id", "variant").isNotNull()
    return table.agg(
        F.count("*").alias("TOTAL_ROWS"),
        F.count(v).alias("NON_NULL_JSON"),
        F.count_if(has_user).alias("HAS_USER_ID"),
    )


def json_column_check(spark: SparkSession, table_label: str, table_name: str, column: str = "EVENT_METADATA") -> DataFrame:
    schema = "TABLE_NAME string, COLUMN_NAME string, TOTAL_ROWS bigint, NON_NULL_JSON bigint, HAS_USER_ID bigint, VALID boolean"
    try:
        cov = json_coverage(spark.table(table_name), column)
    except AnalysisException:
        return spark.createDataFrame([(table_label, column, -1, -1, -1, False)], schema)
    return cov.select(
        F.lit(table_label).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"),
        "TOTAL_ROWS", "NON_NULL_JSON", "HAS_USER_ID", (F.col("NON_NULL_JSON") > 0).alias("VALID"),
    )


def json_type_name(value):
    """The JSON type of a variant value: number, string, boolean, null, object or array."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "VOID", "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number")
    )


def json_key_inventory(table: DataFrame) -> DataFrame:
    """Per top-level JSON key and value type: rows, and signups and purchases among them."""
    as_map = F.try_variant_get(F.col("EVENT_METADATA"), "$", "map<string,variant>")
    pairs = table.select("EVENT_TYPE", F.explode(as_map).alias("KEY", "VALUE"))
    return pairs.groupBy("KEY", json_type_name(F.col("VALUE")).alias("VALUE_TYPE")).agg(
        F.count("*").alias("ROWS"),
        F.count_if(F.col("EVENT_TYPE") == "signup").alias("SIGNUPS"),
        F.count_if(F.col("EVENT_TYPE") == "purchase").alias("PURCHASES"),
    )


def table_key_integrity(stored: DataFrame) -> DataFrame:
    """Per key that is null or held by several rows: ROWS and DISTINCT_ROWS.

    Rows are counted per (key, row) first, so a key with many copies is
    combined map-side before the second, per-key aggregation.
    """
    cols = [c for c in stored.columns]
    key = [c for c in cols if c.lower() == "id"][0]
    per_row = stored.groupBy(*cols).agg(F.count("*").alias("n"))
    per_key = per_row.groupBy(key).agg(F.sum("n").alias("ROWS"), F.count("*").alias("DISTINCT_ROWS"))
    return per_key.filter(F.col(key).isNull() | (F.col("ROWS") > 1)).select(
        F.col(key).cast("bigint").alias("ID"), F.col("ROWS").cast("bigint"), F.col("DISTINCT_ROWS").cast("bigint")
    )


def sample_rows(relation: DataFrame, n: int = 5) -> DataFrame:
    """A few rows for a quick look; not random and in no set order."""
    return relation.limit(n)


def validation_report(spark: SparkSession, relations, table_name: str, minimum: int = 1, column: str = "EVENT_METADATA") -> DataFrame:
    """CHECK, SUBJECT, VALUE, OK rows: relation counts, then JSON coverage.

    Shortfalls are logged as warnings; nothing raises.
    """
    rows = []
    for label, name in relations:
        n = relation_count(spark, name)
        if n < minimum:
            log.warning("relation %s has %s rows, fewer than %s", label, n, minimum)
        rows.append(("row_count", label, int(n), bool(n >= minimum)))
    try:
        cov = json_coverage(spark.table(table_name), column).first()
        total, non_null, has_user = cov["TOTAL_ROWS"], cov["NON_NULL_JSON"], cov["HAS_USER_ID"]
    except AnalysisException:
        total = non_null = has_user = -1
    ok = non_null > 0
    if not ok:
        log.warning("column %s holds no JSON", column)
    rows += [("total_rows", column, total, ok), ("non_null_json", column, non_null, ok), ("has_user_id", column, has_user, ok)]
    return spark.createDataFrame(rows, "CHECK string, SUBJECT string, VALUE bigint, OK boolean")


# Reference SQL (DuckDB, tables registered as views by name).
TABLE_KEY_INTEGRITY_SQL = """
SELECT id AS ID, SUM(n) AS ROWS, COUNT(*) AS DISTINCT_ROWS
FROM (SELECT id, name, country, event_type, event_date, event_metadata, COUNT(*) AS n FROM parent_events GROUP BY ALL)
GROUP BY id HAVING id IS NULL OR SUM(n) > 1
"""
