"""Upserting typed batches into the event table by key.

A batch record with a non-null ID replaces every table row with that ID, in
all columns, NULLs included; other records are inserted, and NULL keys never
match. Loading many files one after another is computed as one set-based
job: the surviving version of each key is the one from the last file that
holds it, which equals applying the files in order. Each key is unique within
a loadable file, so a key's group is bounded by the number of files, and
``max_by`` combines it map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.plan import shuffled
from eventide.operators.staging import EVENT_COLUMNS


def keep_unmatched(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Target rows whose ID is not among ``keys``.

    NULL-key rows can never match, so they bypass the join: a shuffled join
    would otherwise send every one of them to the same task.
    """
    null_rows = target.filter(F.col("ID").isNull()).select(*EVENT_COLUMNS)
    keyed = target.filter(F.col("ID").isNotNull()).join(shuffled(keys), "ID", "left_anti").select(*EVENT_COLUMNS)
    return keyed.unionByName(null_rows)


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """One merge: target rows whose ID is not in the batch, plus the whole batch."""
    keys = batch.filter(F.col("ID").isNotNull()).select("ID").distinct()
    return keep_unmatched(target, keys).unionByName(batch.select(*EVENT_COLUMNS))


def latest_per_key(batches: DataFrame, order_col: str = "SEQ", extra=()) -> DataFrame:
    """For each non-null ID, its record from the batch with the largest ``order_col``."""
    payload = F.struct(*[F.col(c) for c in (*EVENT_COLUMNS, *extra)])
    return (
        batches.filter(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.max_by(payload, F.col(order_col)).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in (*EVENT_COLUMNS, *extra)])
    )


def in_order(batches: DataFrame, order_col: str = "SEQ") -> DataFrame:
    """What the batches come to when they are applied in ``order_col`` order: one row for each non-null ID, and all others.

    ``batches`` holds typed records of loadable files only, tagged with their
    file's position.
    """
    null_keys = batches.filter(F.col("ID").isNull()).select(*EVENT_COLUMNS)
    return latest_per_key(batches, order_col).unionByName(null_keys)


# A quoted text, or the empty fraction of a number.
_TEXT_OR_FRACTION = r'''("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<=[0-9])\.0+(?![0-9eE])'''


def json_value_text(value: F.Column) -> F.Column:
    """The JSON text of a variant, alike for equal values: keys are sorted, and 100.0 or 1e2 reads 100."""
    text = F.to_json(value)
    # Spark writes doubles from 1e7 on in exponent form; few texts have one, and only these are taken apart.
    number = r"-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+"
    pieces = F.regexp_extract_all(text, F.lit(rf'''(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|{number}|[^"0-9-]++|.'''), F.lit(0))
    plain = F.transform(pieces, lambda p: F.when(p.rlike(f"^{number}$"), F.coalesce(_plain_digits(p), p)).otherwise(p))
    spelt = F.when(text.rlike("[0-9][eE][+-]?[0-9]"), F.array_join(plain, "")).otherwise(text)
    return F.regexp_replace(spelt, _TEXT_OR_FRACTION, "$1")


def _plain_digits(number: F.Column) -> F.Column:
    """A positive number with a positive exponent in plain digits, where a decimal can hold it; else null."""
    return F.when(~number.contains("-"), F.regexp_replace(number.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", ""))


def row_fingerprint(prefix: str = "") -> F.Column:
    """A comparable text form of a typed row: text exact, dates, JSON as values."""
    def c(name):
        return F.col(f"{prefix}{name}")
    return F.to_json(F.struct(
        c("ID").alias("i"), c("NAME").alias("n"), c("COUNTRY").alias("c"), c("EVENT_TYPE").alias("t"),
        c("EVENT_DATE").cast("string").alias("d"), json_value_text(c("EVENT_METADATA")).alias("m"),
    ))


def merge_counts(target: DataFrame, batches: DataFrame, files: DataFrame) -> DataFrame:
    """Per file in load order: inserted, replaced and changed rows, and the total after it.

    ``files`` has OBJECT_KEY, SEQ and FAILED for every file; ``batches`` the typed
    records of loadable files with SEQ. A key's first touch replaces all target
    rows with that ID; later touches replace the one row the previous file left.
    """
    keyed = batches.filter(F.col("ID").isNotNull()).withColumn("FP", row_fingerprint())
    by_key = Window.partitionBy("ID").orderBy("SEQ")
    keyed = keyed.withColumn("PREV_FP", F.lag("FP").over(by_key)).withColumn("FIRST", F.lag("SEQ").over(by_key).isNull())
    tgt = target.filter(F.col("ID").isNotNull()).withColumn("FP", row_fingerprint())
    t_same = tgt.groupBy("ID", "FP").agg(F.count("*").alias("T_SAME"))
    t_rows = t_same.groupBy("ID").agg(F.sum("T_SAME").alias("T_ROWS"))
    touched = keyed.join(shuffled(t_rows), "ID", "left").join(shuffled(t_same), ["ID", "FP"], "left").select(
        "SEQ",
        F.when(F.col("FIRST"), F.coalesce(F.col("T_ROWS"), F.lit(0))).otherwise(F.lit(1)).alias("REPLACED"),
        F.when(F.col("FIRST"), F.coalesce(F.col("T_ROWS"), F.lit(0)) - F.coalesce(F.col("T_SAME"), F.lit(0)))
        .otherwise(F.when(F.col("PREV_FP") == F.col("FP"), F.lit(0)).otherwise(F.lit(1))).alias("CHANGED"),
    )
    keyed_stats = touched.groupBy("SEQ").agg(
        F.count_if(F.col("REPLACED") == 0).alias("INS_K"),
        F.sum("REPLACED").alias("UPDATED"),
        F.sum("CHANGED").alias("CHANGED"),
        F.sum(F.greatest(F.col("REPLACED") - 1, F.lit(0))).alias("SHRINK"),
    )
    null_stats = batches.filter(F.col("ID").isNull()).groupBy("SEQ").agg(F.count("*").alias("INS_N"))
    base_total = target.select(F.count("*")).scalar()
    run = Window.orderBy("SEQ").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        files.join(keyed_stats, "SEQ", "left").join(null_stats, "SEQ", "left")
        .select(
            "OBJECT_KEY", F.col("SEQ").cast("int").alias("SEQ"),
            F.when(F.col("FAILED"), F.lit("failed")).otherwise(F.lit("loaded")).alias("STATUS"),
            (F.coalesce("INS_K", F.lit(0)) + F.coalesce("INS_N", F.lit(0))).cast("bigint").alias("INSERTED"),
            F.coalesce("UPDATED", F.lit(0)).cast("bigint").alias("UPDATED"),
            F.coalesce("CHANGED", F.lit(0)).cast("bigint").alias("CHANGED"),
            F.coalesce("SHRINK", F.lit(0)).alias("SHRINK"),
        )
        .withColumn("DELTA", F.col("INSERTED") - F.col("SHRINK"))
        .withColumn("TOTAL_ROWS", (base_total + F.sum("DELTA").over(run)).cast("bigint"))
        .drop("DELTA", "SHRINK")
    )
