"""Typing staged rows and deciding which files fail to load.

Typing is strict for the key and lenient elsewhere: a key that is not a
64-bit integer fails its whole file, an unreadable date or JSON text becomes
NULL and the row is kept. A file also fails when one non-null key occurs in
two of its records, which would make the upsert ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.csv import load_null, strip_ws
from eventide.functions.plan import with_columns_once
from eventide.functions.typing import bad_key, parse_event_date, parse_json_container, parse_key
from eventide.operators.inference import any_date
from eventide.operators.staging import EVENT_COLUMNS, body_records, field


class KeyCastError(ValueError):
    """A staged key is not a 64-bit integer."""


def type_records(staged: DataFrame, keep=()) -> DataFrame:
    """Typed rows plus BAD_KEY, keeping the extra columns (names or Columns) in ``keep``.

    The parsed values are computed once per record, however many filters
    and aggregates read them afterwards.
    """
    keep_cols = [k if isinstance(k, Column) else F.col(k) for k in keep]
    base = staged.select(*keep_cols, *[F.col(c) for c in EVENT_COLUMNS])
    kept = base.columns[: len(keep_cols)]
    parsed = with_columns_once(base, {
        "P_ID": parse_key(F.col("ID")),
        "P_DATE": parse_event_date(F.col("EVENT_DATE")),
        "P_META": parse_json_container(F.col("EVENT_METADATA")),
        "BAD_KEY": bad_key(F.col("ID")),
    })
    return parsed.select(
        *kept, F.col("P_ID").alias("ID"), "NAME", "COUNTRY", "EVENT_TYPE",
        F.col("P_DATE").alias("EVENT_DATE"), F.col("P_META").alias("EVENT_METADATA"), "BAD_KEY",
    )


def typed_keys(staged: DataFrame, keep=()) -> DataFrame:
    """The kept columns plus ID (typed) and BAD_KEY, for jobs that read only the key."""
    keep_cols = [k if isinstance(k, Column) else F.col(k) for k in keep]
    base = staged.select(*keep_cols, F.col("ID"))
    kept = base.columns[: len(keep_cols)]
    parsed = with_columns_once(base, {"P_ID": parse_key(F.col("ID")), "BAD_KEY": bad_key(F.col("ID"))})
    return parsed.select(*kept, F.col("P_ID").alias("ID"), "BAD_KEY")


def file_failures(typed: DataFrame) -> DataFrame:
    """FILE and REASON for each file that fails: invalid_key, else duplicate_key.

    One pass over the records: counts per (file, key) are combined map-side,
    then reduced per file, so a very large file or a hot key costs no more
    than its share of the scan.
    """
    per_key = typed.groupBy("OBJECT_KEY", "ID").agg(F.count("*").alias("n"), F.count_if("BAD_KEY").alias("bad"))
    per_file = per_key.groupBy("OBJECT_KEY").agg(
        F.sum("bad").alias("bad"), F.max(F.col("ID").isNotNull() & (F.col("n") > 1)).alias("dup"))
    reason = F.when(F.col("bad") > 0, F.lit("invalid_key")).when(F.col("dup"), F.lit("duplicate_key"))
    return per_file.select(F.col("OBJECT_KEY").alias("FILE"), reason.alias("REASON")).filter(F.col("REASON").isNotNull())


def _whole(text: Column) -> Column:
    return F.coalesce(parse_key(text), text.try_cast("decimal(38,18)").try_cast("bigint"))


def _date(text: Column) -> Column:
    """Any date that loads or inference know."""
    return F.coalesce(parse_event_date(text), any_date(strip_ws(text)))


READERS = {"INTEGER": _whole, "FLOAT": lambda text: text.try_cast("double"), "DATE": _date, "VARIANT": parse_json_container}


def typed_by_schema(lines: DataFrame, columns: list[tuple[str, str]], key: str = "ID") -> tuple[DataFrame, DataFrame, str | None]:
    """(rows, rejected records, why the file fails) of one file, typed by its own inferred ``columns`` (name, type) in header order.

    Values that don't fit their column are null. Records with another number of
    fields are rejected. If a value of the column named ``key`` doesn't fit or
    occurs twice, the file fails and has no rows.
    """
    body = body_records(lines)
    texts = body.filter(F.col("N_FIELDS") == len(columns)).select(*[load_null(field(i)).alias(f"c{i}") for i in range(len(columns))])
    read = [READERS.get(kind, lambda text: text)(F.col(f"c{i}")) for i, (_, kind) in enumerate(columns)]
    typed = texts.select(*[value.alias(name) for value, (name, _) in zip(read, columns)])
    rejected = body.filter(F.col("N_FIELDS") != len(columns)).select("OBJECT_KEY", "LINE_NO", F.col("N_FIELDS").cast("int").alias("FIELDS"), "RECORD")
    names = [name for name, _ in columns]
    if key in names:
        i = names.index(key)
        keys = texts.filter(F.col(f"c{i}").isNotNull()).groupBy((parse_key(F.col(f"c{i}")) if key == "ID" else read[i]).alias("key")).count()
        bad = keys.filter("key IS NULL OR count > 1").orderBy("key").first()
        if bad:
            return typed.limit(0), rejected, "invalid_key" if bad["key"] is None else "duplicate_key"
    return typed, rejected, None


def strict_typed_batch(staged: DataFrame) -> DataFrame:
    """Typed rows of one staged file; raises KeyCastError when a key is invalid."""
    return with_valid_keys(type_records(staged))


def with_valid_keys(typed: DataFrame) -> DataFrame:
    """The event columns of one file's typed rows; raises KeyCastError when a key is invalid."""
    if typed.filter("BAD_KEY").limit(1).count():
        raise KeyCastError("a staged ID is not a 64-bit integer; the file cannot be loaded")
    return typed.select(*EVENT_COLUMNS)
