"""Staging landed CSV records: data files, load order, field splitting, rejects.

The landing area is given as two relations: the bucket listing (one row per
object) and the objects' records (one row per CSV record with its starting
line number). Splitting and null handling are column expressions, so staging
is a narrow, shuffle-free projection of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.csv import drop_final_cr, load_null, split_fields, split_tokens, unquote

EVENT_COLUMNS = ("ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "EVENT_METADATA")
EXPECTED_HEADER = "id,name,country,event_type,event_date,event_metadata"


def is_data_file(key):
    """A watcher loads root-level objects whose name ends in '.csv' (case matters)."""
    return ~key.contains("/") & key.endswith(".csv")


def data_files(objects: DataFrame) -> DataFrame:
    return objects.filter(is_data_file(F.col("object_key")))


def load_order(files: DataFrame) -> DataFrame:
    """Files with SEQ, their 1-based rank by modification time, then key.

    The listing has one row per object, so the global rank runs over a
    relation that is small next to the records.
    """
    order = Window.orderBy(F.col("last_modified"), F.col("object_key"))
    return files.withColumn("SEQ", F.row_number().over(order))


def tokenized_records(lines: DataFrame, keep=()) -> DataFrame:
    """Every record with its raw text, text without a final CR, raw TOKENS and N_FIELDS.

    The tokens come out of a one-row generator: Spark never pushes a filter
    on generated columns below the generator, so the regular expression runs
    once per record however many filters and columns read the tokens.
    """
    text = drop_final_cr(F.col("record"))
    base = lines.select(
        *keep,
        F.col("object_key").alias("OBJECT_KEY"),
        F.col("line_no").alias("LINE_NO"),
        F.col("record").alias("RECORD"),
        text.alias("TEXT"),
    )
    once = F.inline(F.array(F.struct(split_tokens(F.col("TEXT")).alias("TOKENS"))))
    return base.select("*", once).withColumn("N_FIELDS", F.size("TOKENS"))


def field(i: int | F.Column) -> F.Column:
    """Field ``i`` (0-based) of a tokenized record, NULL when the record is shorter."""
    return unquote(F.get(F.col("TOKENS"), i))


def split_records(lines: DataFrame, keep=()) -> DataFrame:
    """Every record with its raw text, text without a final CR, and its FIELDS array."""
    return tokenized_records(lines, keep).withColumn("FIELDS", split_fields(F.col("TEXT")))


def body_records(lines: DataFrame, keep=()) -> DataFrame:
    """Tokenized records after the header line, empty records skipped."""
    return tokenized_records(lines.filter(F.col("line_no") > 1), keep).filter(F.col("TEXT") != "")


def headers(lines: DataFrame) -> DataFrame:
    """Line 1 of each object: OBJECT_KEY, HEADER (as stored), HEADER_FIELDS."""
    return split_records(lines.filter(F.col("line_no") == 1)).select(
        "OBJECT_KEY", F.col("RECORD").alias("HEADER"), F.col("TEXT").alias("HEADER_TEXT"),
        F.col("FIELDS").alias("HEADER_FIELDS"),
    )


def accepted_records(lines: DataFrame, raw: bool = False, keep=()) -> DataFrame:
    """Records with exactly six fields, as six text columns taken by position.

    With ``raw`` the fields keep their text before null conversion; columns
    named in ``keep`` are carried along.
    """
    body = body_records(lines, keep).filter(F.col("N_FIELDS") == len(EVENT_COLUMNS))
    conv = (lambda c: c) if raw else load_null
    return body.select(
        *keep, "OBJECT_KEY", "LINE_NO", "TEXT",
        *[conv(field(i)).alias(name) for i, name in enumerate(EVENT_COLUMNS)],
    )


def quarantined_records(lines: DataFrame) -> DataFrame:
    """Records whose field count is not six, kept with their raw text."""
    return body_records(lines).filter(F.col("N_FIELDS") != len(EVENT_COLUMNS)).select(
        "OBJECT_KEY", "LINE_NO", F.col("N_FIELDS").cast("int").alias("FIELDS"), "RECORD"
    )


def data_file_lines(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Records of data files only (a semi join with the listing)."""
    keys = data_files(objects).select("object_key")
    return lines.join(keys, "object_key", "left_semi")


def stage_object(lines: DataFrame, object_key: str) -> DataFrame:
    """The all-text staging rows of one object."""
    one = lines.filter(F.col("object_key") == object_key)
    return accepted_records(one).select(*EVENT_COLUMNS)
