"""Validate a loan feed as files arrive, keeping seen ids across micro-batches.

The stream is any streaming DataFrame of feed rows, typically a file source
over a landing folder that receives one file per arriving feed file.  Stream
order is (recibido_en, archivo_origen, fila_csv).  Each micro-batch is
processed with ``foreachBatch``:

* first positions per id inside the batch come from a partially aggregated
  grouping, so a heavily repeated id never forms one large group;
* ids seen in earlier batches are read from the ``vistos`` table, written
  one partition per batch; a row is a duplicate when its id was seen before
  or an earlier row of the batch has it; otherwise the total-fine rule runs;
* classified rows, rejects (the quarantine) and newly seen ids are written to
  partitions named after the batch id.  A batch replayed after a failure
  overwrites its own partitions and reads only earlier ones, so restarts
  neither lose nor repeat rows.

The result views (:func:`validated`, :func:`first_rows`, :func:`daily_fines`,
:func:`late_rows`, :func:`file_monitor`) read those tables, so they are the
same however the arrivals were cut into batches, as long as batches follow
stream order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions import fold
from starload.operators.cleaning import clean_feed
from starload.operators.validation import total_is_wrong
from starload.schema import FEED_SCHEMA, REASON_BAD_TOTAL, REASON_DUPLICATE

STREAM_ORDER = ["recibido_en", "archivo_origen", "fila_csv"]
LATE_DAYS = 7


class FeedValidationStream:
    """Tables of one validation stream under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _earlier(self, name: str, batch_id: int) -> DataFrame | None:
        """Partitions of ``name`` written by earlier batches, or None before the first write."""
        try:
            table = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None
        return table.where(F.col("lote") < batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Classify one micro-batch and write its partitions."""
        clean = clean_feed(batch)
        pos = F.struct(*STREAM_ORDER)
        firsts = (clean.where(F.col("id_prestamo").isNotNull())
                  .groupBy("id_prestamo").agg(F.min(pos).alias("_first")))
        seen = self._earlier("vistos", batch_id)
        if seen is not None:
            # each id is written by exactly one batch, so no distinct is needed
            firsts = firsts.join(seen.select("id_prestamo", F.lit(True).alias("_known")),
                                 "id_prestamo", "left")
        else:
            firsts = firsts.withColumn("_known", F.lit(False))
        firsts = firsts.persist()
        j = clean.join(firsts, "id_prestamo", "left")
        dup = F.coalesce(F.col("_known"), F.lit(False)) | F.coalesce(pos > F.col("_first"), F.lit(False))
        motivo = F.when(dup, F.lit(REASON_DUPLICATE)).when(total_is_wrong(), F.lit(REASON_BAD_TOTAL))
        out = j.withColumn("motivo", motivo).withColumn("valido", F.col("motivo").isNull()).select(
            "archivo_origen", "fila_csv", "recibido_en", "id_prestamo", "valido", "motivo",
            "fecha_prestamo", "sede", "m_total")
        out = out.persist()
        part = f"lote={batch_id}"
        out.write.mode("overwrite").parquet(self.path(f"validados/{part}"))
        out.where(~F.col("valido")).write.mode("overwrite").parquet(self.path(f"rechazos/{part}"))
        (firsts.where(~F.coalesce(F.col("_known"), F.lit(False))).select("id_prestamo", "_first")
         .write.mode("overwrite").parquet(self.path(f"vistos/{part}")))
        out.unpersist()
        firsts.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True):
        """Start the query; with ``available_now`` it stops once the landed files are processed."""
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.path("_checkpoint")))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def validated(self) -> DataFrame:
        return self.spark.read.parquet(self.path("validados"))


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of feed rows from Parquet files arriving in ``landing``.

    The file source takes files oldest first by modification time, which is
    stream order when feed files land one after another.  ``files_per_batch``
    caps a micro-batch; leave it unset when several feed files land at the
    same moment, so they are never cut apart.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_validation(spark: SparkSession, landing: str, root: str,
                   files_per_batch: int | None = None) -> FeedValidationStream:
    """Process every file landed since the last run, resuming from the checkpoint, and return the tables."""
    job = FeedValidationStream(spark, root)
    query = job.start(landing_stream(spark, landing, files_per_batch))
    query.awaitTermination()
    return job


def classified(job: FeedValidationStream) -> DataFrame:
    """One row per streamed feed row: id, validity and reason."""
    return job.validated().select("archivo_origen", "fila_csv", "id_prestamo", "valido", "motivo")


def first_rows(job: FeedValidationStream) -> DataFrame:
    """The first row of every id in stream order; later repeats are dropped."""
    v = job.validated()
    return (v.where(F.col("id_prestamo").isNotNull() & (F.coalesce(F.col("motivo"), F.lit("")) != REASON_DUPLICATE))
            .select("id_prestamo", "archivo_origen", "fila_csv", "recibido_en"))


def _late_flag(v: DataFrame) -> DataFrame:
    delay = F.datediff(F.to_date("recibido_en"), F.col("fecha_prestamo"))
    return v.withColumn("_delay", delay).withColumn("_late", F.coalesce(delay > LATE_DAYS, F.lit(False)))


def late_rows(job: FeedValidationStream) -> DataFrame:
    """Valid streamed rows whose loan date is more than seven days before their arrival date."""
    v = _late_flag(job.validated().where(F.col("valido")))
    return v.where("_late").select("archivo_origen", "fila_csv", F.col("fecha_prestamo").alias("fecha"),
                                   F.col("_delay").cast("int").alias("retraso_dias"))


def daily_fines(job: FeedValidationStream) -> DataFrame:
    """Fines and loans per branch group and loan date over valid, not late streamed rows."""
    v = _late_flag(job.validated().where(F.col("valido")))
    counted = v.where(~F.col("_late") & F.col("fecha_prestamo").isNotNull())
    pos = F.struct(*STREAM_ORDER)
    spellings = job.validated().groupBy("sede").agg(F.min(pos).alias("_first"))
    w = Window.partitionBy(fold("sede"))
    label = spellings.select("sede", F.min_by("sede", "_first").over(w).alias("_label"))
    per = counted.groupBy("sede", "fecha_prestamo").agg(F.count(F.lit(1)).alias("n"),
                                                        F.sum("m_total").alias("t"))
    return (per.join(label, "sede").groupBy(F.col("_label").alias("sede"), F.col("fecha_prestamo").alias("fecha"))
            .agg(F.sum("n").cast("bigint").alias("prestamos"), F.sum("t").cast("decimal(20,2)").alias("total_multas")))


def file_monitor(job: FeedValidationStream) -> DataFrame:
    """Per streamed file: arrival time, rows, rejects per reason and last record position."""
    return job.validated().groupBy("archivo_origen").agg(
        F.min("recibido_en").alias("recibido_en"), F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("motivo") == REASON_DUPLICATE).alias("duplicados"),
        F.count_if(F.col("motivo") == REASON_BAD_TOTAL).alias("incorrectos"),
        F.max("fila_csv").alias("ultima_fila"))
