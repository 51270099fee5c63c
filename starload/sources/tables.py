"""Parquet tables of a feed folder: the loan feed, raw CSV lines and the run log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLE = "prestamos_crudos"
LINES_TABLE = "lineas_csv"
LOG_TABLE = "etl_log"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    A large input already has far more splits than the cluster has cores and
    is returned unchanged; a small file stored as one row group would
    otherwise run every per-row expression in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parquet files)."""
    return spread(spark.read.parquet(os.path.join(folder, f"{name}.parquet")))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The loan feed: one row per record, business fields as sent (text)."""
    return read_table(spark, folder, FEED_TABLE)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of raw CSV export files."""
    return read_table(spark, folder, LINES_TABLE)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """History of earlier load runs."""
    return read_table(spark, folder, LOG_TABLE)
