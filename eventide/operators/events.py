"""The typed event table: reading it, flattening its JSON, and filtering it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.plan import with_columns_once
from eventide.functions.typing import json_double_sql, json_value_sql, json_whole_number_sql, parse_json_value, wrapped_json_sql

FLAT_COLUMNS = ("ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "USER_ID", "SESSION_DURATION", "AMOUNT", "EVENT_METADATA")


def typed_table(stored: DataFrame) -> DataFrame:
    """A stored event table with upper-case names and its JSON text read as variant."""
    cols = {c.lower(): c for c in stored.columns}
    meta = F.col(cols["event_metadata"])
    renamed = stored.select(
        F.col(cols["id"]).cast("bigint").alias("ID"),
        F.col(cols["name"]).alias("NAME"),
        F.col(cols["country"]).alias("COUNTRY"),
        F.col(cols["event_type"]).alias("EVENT_TYPE"),
        F.col(cols["event_date"]).cast("date").alias("EVENT_DATE"),
        meta.alias("META_IN"),
    )
    if dict(stored.dtypes)[cols["event_metadata"]] != "string":
        return renamed.withColumnRenamed("META_IN", "EVENT_METADATA")
    parsed = with_columns_once(renamed, {"EVENT_METADATA": parse_json_value(F.col("META_IN"))})
    return parsed.drop("META_IN")


def typed_table_sql(path: str) -> str:
    """:func:`typed_table` of the Parquet data at ``path`` with JSON text, as SQL for views that read it in place."""
    return (
        f"SELECT ID, NAME, COUNTRY, EVENT_TYPE, EVENT_DATE, {json_value_sql('parsed')} AS EVENT_METADATA FROM ("
        "SELECT CAST(id AS BIGINT) AS ID, name AS NAME, country AS COUNTRY, event_type AS EVENT_TYPE, "
        f"CAST(event_date AS DATE) AS EVENT_DATE, {wrapped_json_sql('event_metadata')} AS parsed FROM parquet.`{path}`)"
    )


# The flattened projection, as SQL so that stored views and DataFrame jobs share it.
FLATTEN_SQL = (
    "ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE",
    f"{json_whole_number_sql('EVENT_METADATA', 'user_id')} AS USER_ID",
    f"{json_whole_number_sql('EVENT_METADATA', 'session_duration')} AS SESSION_DURATION",
    f"{json_double_sql('EVENT_METADATA', 'amount')} AS AMOUNT",
    "EVENT_METADATA",
)
SIGNUPS_SQL = ("ID", "NAME", "COUNTRY", "EVENT_DATE", "USER_ID", "SESSION_DURATION", "EVENT_METADATA")
GERMANY_FILTER = "COUNTRY = 'DE'"
SIGNUP_FILTER = "EVENT_TYPE = 'signup'"


def flatten(table: DataFrame) -> DataFrame:
    """One row per row: user_id, session_duration and amount read out of the JSON."""
    return table.selectExpr(*FLATTEN_SQL)


def flatten_select_sql() -> str:
    return ", ".join(FLATTEN_SQL)


def signups_select_sql() -> str:
    """The deployed signups view's columns, flattened from the table."""
    return ", ".join(FLATTEN_SQL[i] for i in (0, 1, 2, 4, 5, 6, 8))


def by_country(flat: DataFrame, country: str) -> DataFrame:
    return flat.filter(F.col("COUNTRY") == F.lit(country))


def by_id(flat: DataFrame, key: int) -> DataFrame:
    return flat.filter(F.col("ID") == F.lit(int(key)).cast("bigint"))


def in_date_range(flat: DataFrame, lower, upper=None) -> DataFrame:
    cond = F.col("EVENT_DATE") >= F.lit(lower).cast("date")
    if upper is not None:
        cond = cond & (F.col("EVENT_DATE") <= F.lit(upper).cast("date"))
    return flat.filter(cond)


def json_number_over(flat: DataFrame, key: str, bound: float) -> DataFrame:
    """Rows whose JSON key, read as a double, exceeds ``bound``."""
    return flat.filter(F.expr(json_double_sql("EVENT_METADATA", key)) > F.lit(float(bound)))


def combined(flat: DataFrame, *conditions: Column) -> DataFrame:
    cond = conditions[0]
    for c in conditions[1:]:
        cond = cond & c
    return flat.filter(cond)


def germany_events(flat: DataFrame) -> DataFrame:
    return by_country(flat, "DE")


def signups(flat: DataFrame) -> DataFrame:
    """Every signup event, any date: the signups view as the load publishes it."""
    return flat.filter(F.col("EVENT_TYPE") == "signup").select(
        "ID", "NAME", "COUNTRY", "EVENT_DATE", "USER_ID", "SESSION_DURATION", "EVENT_METADATA"
    )


def recent_signups(flat: DataFrame, as_of=None) -> DataFrame:
    """Signups dated on or after ``as_of`` minus seven days, with no upper bound."""
    day = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    rows = flat.filter((F.col("EVENT_TYPE") == "signup") & (F.col("EVENT_DATE") >= F.date_sub(day, 7)))
    return rows.select(
        F.col("ID").alias("id"), F.col("NAME").alias("name"), F.col("COUNTRY").alias("country"),
        F.col("EVENT_TYPE").alias("event_type"), F.col("EVENT_DATE").alias("event_date"),
        F.col("EVENT_METADATA").alias("event_metadata"), F.col("USER_ID").alias("user_id"),
        F.col("SESSION_DURATION").alias("session_duration"),
    )


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()
