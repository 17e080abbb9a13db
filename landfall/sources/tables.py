"""Access to the named Parquet tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(spark: SparkSession, df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over tasks when the input has fewer splits than cores.

    CPU-heavy row work (strict parsing, encoding, CSV splitting) on a small
    table that arrives as one split would otherwise run in a single task.
    Inputs that already have enough splits - any large table - are left
    untouched, so no shuffle is added at scale."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # Hash of the keys (or of the whole row): even, and without the local sort
    # that a round-robin repartition does first.
    from pyspark.sql import functions as F
    return df.repartition(cores, F.xxhash64(*(keys or df.columns)))
