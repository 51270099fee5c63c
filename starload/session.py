"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def configure(builder: SparkSession.Builder, shuffle_partitions: int = 8) -> SparkSession.Builder:
    """Apply the settings the library's plans are written for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (one branch or title can hold a large share of all loans) and
    turns joins against small dimensions into broadcast joins at run time.
    """
    return (builder
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used to cut lineage, setting one only when none is set.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local folder is only created for a
    local-mode session that has none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-ckpt-"))
    return sc.getCheckpointDir()


# Spark setting: the largest method, in bytes, that it generates for all steps of a row at once.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def separate_methods(spark: SparkSession, largest: int = 2000) -> Iterator[None]:
    """Let jobs started inside generate many small methods where one would be larger than ``largest``.

    Parsing a record takes so many expressions that the JVM is slow to compile them as one
    method, and until then interprets it for every row.  The session's own setting is put back.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, str(largest))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def cut_lineage(df):
    """Materialize ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` (a lost executor
    re-reads the files instead of recomputing the plan), but the copy is
    columnar: later reads prune columns and the planner knows its size, so
    small results are broadcast without a hint.  Each call writes a new
    folder, which the job never deletes while it may still be read.  The copy
    is read back with the schema of ``df``, so a frame without rows works too.
    """
    path = _new_table(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_into_parts(df, column: str, values: list[str]):
    """Materialize ``df`` like :func:`cut_lineage` and return its rows for each of ``values`` in ``column``.

    Each part is read from its own folder.  The planner takes the size of a table from all of its
    folders, so a small part of a large table would otherwise not be broadcast.
    """
    spark = df.sparkSession
    path = _new_table(spark)
    df.write.partitionBy(column).parquet(path)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = df.drop(column).schema
    parts = {}
    for value in values:
        folder = f"{path}/{column}={value}"
        written = files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))
        parts[value] = spark.read.schema(schema).parquet(folder) if written else spark.createDataFrame([], schema)
    return parts


def _new_table(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
