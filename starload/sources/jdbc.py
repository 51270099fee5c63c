"""Warehouse tables written to and read from a relational database over JDBC.

An alternative target to Parquet folders for teams whose reports run on a
database.  The caller supplies the JDBC URL and connection properties (user,
password, driver class); nothing here names a server.  Writes are done by
every partition in parallel with batched inserts, so ``num_partitions``
bounds the number of open connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Load order that keeps foreign keys satisfied: dimensions before the fact.
TABLE_ORDER = ["dim_alumno", "dim_carrera", "dim_libro", "dim_sede", "dim_fecha", "fact_prestamos",
               "etl_errores", "etl_log"]


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                 mode: str = "overwrite", num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Write each table to ``url``; ``mode`` is ``overwrite`` for a full refresh or ``append``."""
    names = [t for t in TABLE_ORDER if t in tables] + sorted(set(tables) - set(TABLE_ORDER))
    for name in names:
        (tables[name].coalesce(num_partitions).write.mode(mode)
         .option("batchsize", batch_size).option("truncate", "true")
         .jdbc(url, name, properties=properties))


def read_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
               key: str | None = None, lower: int = 0, upper: int = 0, num_partitions: int = 8) -> DataFrame:
    """Read one table; with a numeric ``key`` and its bounds the read is split into parallel ranges."""
    if key:
        return spark.read.jdbc(url, name, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, name, properties=properties)
