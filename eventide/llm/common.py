"""Helpers shared by the corpus operators: tables, checkpoints and samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder below the shared one."""
    return f"{shared_dir(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"


def computed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    A lost executor costs a re-read of the files, not of the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that a loop feeds to itself.

    Spark estimates a join as the product of its sides, and a checkpoint keeps
    that estimate. Over the rounds of a loop it grows to a number of many
    megabytes; files have a size of their own.
    """
    path = new_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of the key's decimal text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``.

    The choice does not depend on partitioning or order, so a recomputed task
    sees the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(17), key), F.lit(1 << 30)) < int((1 << 30) * rows / total))
