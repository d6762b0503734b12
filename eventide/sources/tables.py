"""Reading the project's Parquet tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import configure, shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Scans of this many splits or more are never redistributed.
SMALL_SCAN = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` in as many partitions as the cluster has cores, SMALL_SCAN at most.

    Parsing records is CPU-bound; a small table stored as one file may scan
    as a couple of partitions and leave most cores idle. Only scans
    of fewer splits than that are shuffled, so a few gigabytes at most.
    """
    want = min_partitions or min(SMALL_SCAN, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a costly intermediate result (parsed records) feeds several
    later steps; a lost executor re-reads the checkpoint instead of
    re-parsing the input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
