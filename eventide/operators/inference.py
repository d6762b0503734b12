"""Schema inference for landed CSV files in one distributed pass.

Each value is tested against every type at once and the tests are summed per
(file, column) in a single aggregation, which is combined map-side; the type
rules then read only those counters. The rules, first match wins:

* VARIANT  at least 80% of the values are one JSON object or array;
* DATE     at least 80% fully match one of dddd-dd-dd, dd/dd/dddd, dd-dd-dddd
           (shape only), or every value is a date or date-time in an accepted form;
* INTEGER  every value is a number with a whole value within 64 bits;
* FLOAT    every value is a number;
* VARCHAR  otherwise, and when the column holds no values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.csv import inference_value, strip_ws, unquote
from eventide.functions.typing import ISO_DATE_TIME, parse_json_container
from eventide.operators.staging import EVENT_COLUMNS, body_records, headers

THRESHOLD = 0.8
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
EU_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Date forms of the all-dates rule: the shape each must have, and the Spark pattern reading it.
FALLBACK_DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
    (r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$", "dd-MMM-yyyy"),
)

# The event table's columns and inferred types, by position.
EXPECTED_TYPES = ("INTEGER", "VARCHAR", "VARCHAR", "VARCHAR", "DATE", "VARIANT")

PROFILE_COLUMNS = ("NON_NULL", "JSON_VALUES", "ISO_DATES", "US_DATES", "EU_DATES", "NUMERIC", "WHOLE", "ALL_DATES")


def _is_whole(v):
    d = v.try_cast("double")
    plain = v.rlike(PLAIN_INTEGER)
    return F.when(plain, v.try_cast("bigint").isNotNull()).otherwise(
        (d == F.floor(d)) & (F.abs(d) < F.lit(9.223372036854775807e18))
    )


def any_date(v):
    """The date that a value stands for in one of the forms of the all-dates rule, else null."""
    forms = [F.when(v.rlike(shape), F.try_to_date(v, f)) for shape, f in FALLBACK_DATE_FORMS]
    iso_time = F.when(v.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(*forms, iso_time)


def header_fields(lines: DataFrame) -> DataFrame:
    """OBJECT_KEY, POSITION (1-based), COLUMN_NAME (trimmed, upper-cased), N_HEADER."""
    h = headers(lines)
    # For posexplode, Spark would add a filter that splits every record of the files, not only their headers.
    return h.select(
        "OBJECT_KEY", F.size("HEADER_FIELDS").alias("N_HEADER"), F.posexplode_outer("HEADER_FIELDS").alias("p", "name")
    ).where("p is not null").select("OBJECT_KEY", (F.col("p") + 1).cast("int").alias("POSITION"), F.upper(strip_ws(F.col("name"))).alias("COLUMN_NAME"), "N_HEADER")


def value_tests(lines: DataFrame) -> DataFrame:
    """Per (object, position): counts of values passing each type test."""
    cells = body_records(lines).select("OBJECT_KEY", "N_FIELDS", F.posexplode("TOKENS").alias("p", "raw")).select(
        "OBJECT_KEY", "N_FIELDS", (F.col("p") + 1).cast("int").alias("POSITION"), inference_value(unquote(F.col("raw"))).alias("v")
    )
    v = F.col("v")
    numeric = v.rlike(NUMBER) & v.try_cast("double").isNotNull()
    counts = cells.groupBy("OBJECT_KEY", "N_FIELDS", "POSITION").agg(
        F.count(v).alias("NON_NULL"),
        F.count_if(parse_json_container(v).isNotNull()).alias("JSON_VALUES"),
        F.count_if(v.rlike(ISO_SHAPE)).alias("ISO_DATES"),
        F.count_if(v.rlike(US_SHAPE)).alias("US_DATES"),
        F.count_if(v.rlike(EU_SHAPE)).alias("EU_DATES"),
        F.count_if(numeric).alias("NUMERIC"),
        F.count_if(numeric & _is_whole(v)).alias("WHOLE"),
        F.count_if(any_date(v).isNotNull()).alias("ALL_DATES"),
    )
    # Only records as wide as their header count. Widths are compared on the counts, so no record text is shuffled.
    widths = headers(lines).select("OBJECT_KEY", F.size("HEADER_FIELDS").alias("N_FIELDS")).distinct()
    return counts.join(widths, ["OBJECT_KEY", "N_FIELDS"]).drop("N_FIELDS")


def column_profile(lines: DataFrame) -> DataFrame:
    """One row per object and header field with the type-test counters (0 when no values)."""
    prof = header_fields(lines).join(value_tests(lines), ["OBJECT_KEY", "POSITION"], "left")
    return prof.select(
        "OBJECT_KEY", "POSITION", "COLUMN_NAME", "N_HEADER",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PROFILE_COLUMNS],
    )


def type_rule():
    n = F.col("NON_NULL")
    share = lambda c: F.col(c) >= F.lit(THRESHOLD) * n
    return (
        F.when(n == 0, "VARCHAR")
        .when(share("JSON_VALUES"), "VARIANT")
        .when(share("ISO_DATES") | share("US_DATES") | share("EU_DATES") | (F.col("ALL_DATES") == n), "DATE")
        .when(F.col("WHOLE") == n, "INTEGER")
        .when(F.col("NUMERIC") == n, "FLOAT")
        .otherwise("VARCHAR")
    )


def detect_schema(lines: DataFrame) -> DataFrame:
    """OBJECT_KEY, POSITION, COLUMN_NAME, COLUMN_TYPE for every object with a header."""
    return column_profile(lines).select("OBJECT_KEY", "POSITION", "COLUMN_NAME", type_rule().alias("COLUMN_TYPE"))


def unique_names(names: list[str]) -> list[str]:
    """Column names for a table: an empty one becomes COLUMN_<position>, and one that is taken gets the next free number behind it."""
    out: list[str] = []
    for i, name in enumerate(names, 1):
        name = name or f"COLUMN_{i}"
        free = (n for n in (name, *(f"{name}_{k}" for k in range(2, len(names) + 2))) if n not in out and (n == name or n not in names))
        out.append(next(free))
    return out


def schema_drift(schema: DataFrame) -> DataFrame:
    """Positions where a file's inferred columns differ from the event table's."""
    exp_names = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    exp_types = F.array(*[F.lit(t) for t in EXPECTED_TYPES])
    width = len(EVENT_COLUMNS)
    found = schema.select(
        "OBJECT_KEY", "POSITION",
        F.when(F.col("POSITION") <= width, F.element_at(exp_names, F.col("POSITION"))).alias("EXPECTED_NAME"),
        F.col("COLUMN_NAME").alias("FOUND_NAME"),
        F.when(F.col("POSITION") <= width, F.element_at(exp_types, F.col("POSITION"))).alias("EXPECTED_TYPE"),
        F.col("COLUMN_TYPE").alias("FOUND_TYPE"),
    )
    counts = schema.groupBy("OBJECT_KEY").agg(F.max("POSITION").alias("n")).filter(F.col("n") < width)
    missing = counts.select("OBJECT_KEY", F.explode(F.sequence(F.col("n") + 1, F.lit(width))).alias("POSITION")).select(
        "OBJECT_KEY", F.col("POSITION").cast("int"), F.element_at(exp_names, F.col("POSITION")).alias("EXPECTED_NAME"),
        F.lit(None).cast("string").alias("FOUND_NAME"), F.element_at(exp_types, F.col("POSITION")).alias("EXPECTED_TYPE"),
        F.lit(None).cast("string").alias("FOUND_TYPE"),
    )
    differs = (
        ~F.col("EXPECTED_NAME").eqNullSafe(F.col("FOUND_NAME")) | ~F.col("EXPECTED_TYPE").eqNullSafe(F.col("FOUND_TYPE"))
    )
    return found.unionByName(missing).filter(differs)
