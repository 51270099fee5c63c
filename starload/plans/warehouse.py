"""The loan load job: feed to star schema, rejects, run log and run report.

One run takes one feed (the whole table, in feed order).  It checks every
value the warehouse must store before writing anything, then replaces the
five dimensions, the fact and the rejects of the previous run, adds one row
to the run log and writes the run report.  Running it again with the same
inputs replaces the same contents; only the log grows.  All of it becomes
visible in one commit.

:func:`add_files` instead adds the rows of new feed files to what is stored.
For it, every load also keeps an index of the ids it met, so that a repeated
id is recognised without reading earlier feeds.  The index is partitioned by
blocks of ids: ids grow over time, so new files need few blocks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.cleaning import missing_required_columns
from starload.operators.constraints import loadable_violations
from starload.operators.dimensions import Dimension, build_dimension, date_dimension
from starload.operators.ordering import dense_number
from starload.operators.validation import reject_payload
from starload.plans.star import TEXT_DIMENSIONS, LoanStar, build_fact
from starload.schema import (ETL_LOG, FEED_ORDER, PLACE, REPORT_TITLE, STATUS_OK, STATUS_WITH_ERRORS,
                             WAREHOUSE_TABLES)
from starload.session import cut_lineage, ensure_checkpoint_dir
from starload.sources.warehouse import Change, Warehouse

DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0)
DEFAULT_SOURCE = "prestamos_crudos"
REPORT_FOLDER = "reporte_ejecucion"
# Index of the ids that earlier loads met, and how many consecutive ids one of its partitions holds.
LOADED_IDS = "ids_leidos"
ID_BLOCK = 1 << 24


class LoadError(RuntimeError):
    """A run that must stop before writing anything."""


class MissingColumnsError(LoadError):
    pass


class UnloadableValuesError(LoadError):
    def __init__(self, count: int, sample: list):
        super().__init__(f"{count} values cannot be stored, for example {sample}")
        self.count = count
        self.sample = sample


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder next to the session's checkpoints (shared storage on a cluster)."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class RunSummary:
    filas_leidas: int
    filas_cargadas: int
    filas_rechazadas: int
    estado: str

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.filas_leidas, self.filas_cargadas, self.filas_rechazadas, self.estado)],
            "filas_leidas bigint, filas_cargadas bigint, filas_rechazadas bigint, estado string")


def numbered_rejects(star: LoanStar, run_ts: dt.datetime) -> DataFrame:
    """This run's rejects numbered 1..n in feed order, as the rejects table stores them."""
    rejects = star.rejects.select(
        *FEED_ORDER, F.col("id_prestamo").alias("id_registro"),
        F.col("motivo").alias("descripcion_error"), reject_payload().alias("datos_originales"))
    numbered = dense_number(rejects, FEED_ORDER[:-1], FEED_ORDER[-1], "id_error")
    return numbered.select(
        "id_error", F.lit(run_ts).cast("timestamp_ntz").alias("fecha_error"),
        "archivo_origen", "fila_csv", "id_registro", "descripcion_error",
        "datos_originales")


def run_summary(star: LoanStar) -> RunSummary:
    row = star.classified.agg(
        F.count(F.lit(1)), F.count_if(F.col("valido")), F.count_if(~F.col("valido"))).first()
    read, loaded, rejected = (int(v or 0) for v in row)
    return RunSummary(read, loaded, rejected, STATUS_WITH_ERRORS if rejected else STATUS_OK)


def report_lines(spark: SparkSession, summary: RunSummary, rejects: DataFrame, run_ts: dt.datetime,
                 source: str, title: str = REPORT_TITLE, author: str = "") -> DataFrame:
    """The run report as numbered lines: header, counts, status, then one line per reject."""
    head = [
        title, "=" * 50, f"Nombre del alumno: {author}",
        f"Fecha y hora de ejecucion: {run_ts:%Y-%m-%d %H:%M:%S}", f"Archivo procesado: {source}",
        f"Filas leidas: {summary.filas_leidas}", f"Filas cargadas: {summary.filas_cargadas}",
        f"Filas rechazadas: {summary.filas_rechazadas}", f"Estado final: {summary.estado}", "",
        "Errores detectados:",
    ]
    header = spark.createDataFrame([(i + 1, line) for i, line in enumerate(head)],
                                   "line_no bigint, line string")
    body = rejects.select(
        (F.col("id_error") + F.lit(len(head))).cast("bigint").alias("line_no"),
        F.format_string("  - id_prestamo %s: %s (fila CSV %s)", F.col("id_registro").cast("string"),
                        "descripcion_error", F.col("fila_csv").cast("string")).alias("line"))
    return header.unionByName(body)


def next_log_row(log: DataFrame, run_ts: dt.datetime, source: str, summary: RunSummary) -> DataFrame:
    """The log row of a completed run: the next id after the largest existing one."""
    spark = log.sparkSession
    last = log.agg(F.max("id_log")).first()[0] or 0
    return spark.createDataFrame(
        [(last + 1, run_ts, source, summary.filas_leidas, summary.filas_cargadas,
          summary.filas_rechazadas, summary.estado)], ETL_LOG)


def check_loadable(star: LoanStar) -> None:
    """Stop the run when any value cannot be stored, before anything is written."""
    violations = loadable_violations(star.classified)
    # A search for the first few would go through a feed without any in several jobs, one after the other.
    count = violations.count()
    if count:
        raise UnloadableValuesError(count, [tuple(r) for r in violations.limit(5).collect()])


def add_met_ids(change: Change, star: LoanStar, run: int) -> None:
    """Add to the index the first row of every id that no earlier run met, loaded or rejected."""
    met = (star.classified.where(F.col("id_prestamo").isNotNull() & ~F.col("duplicado"))
           .groupBy("id_prestamo").agg(F.min_by(F.struct(*FEED_ORDER, "valido"), F.struct(*FEED_ORDER)).alias("first"))
           .select("id_prestamo", "first.*", F.lit(run).cast("bigint").alias("id_log"),
                   F.floor(F.col("id_prestamo") / ID_BLOCK).alias("bloque")))
    known = known_ids(met, change.warehouse) if LOADED_IDS in change.contents else None
    if known is None:
        change.replace(LOADED_IDS, met, partition_by=["bloque"])
    else:
        change.add(LOADED_IDS, met.join(known.select("id_prestamo"), "id_prestamo", "left_anti"), partition_by=["bloque"])


def _last(table: DataFrame, column: str) -> int:
    return table.agg(F.max(column)).first()[0] or 0


def _close_run(change: Change, star: LoanStar, summary: RunSummary, rejects: DataFrame, run_ts: dt.datetime,
               source: str, title: str, author: str, history: DataFrame | None) -> None:
    """Write the log row, the id index and the report of a run, then commit it."""
    warehouse = change.warehouse
    log = warehouse.read("etl_log")
    if history is not None and not warehouse.exists("etl_log"):
        change.replace("etl_log", history)
        log = history
    row = next_log_row(log, run_ts, source, summary)
    add_met_ids(change, star, row.first().id_log)
    change.add("etl_log", row)
    lines = report_lines(warehouse.spark, summary, rejects, run_ts, source, title, author)
    change.write_text(REPORT_FOLDER, lines.orderBy("line_no").select("line"))
    change.commit()


def run_load(feed: DataFrame, warehouse: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS,
             source: str = DEFAULT_SOURCE, title: str = REPORT_TITLE, author: str = "",
             history: DataFrame | None = None, progress: Callable[[str], None] | None = None,
             also: dict[str, DataFrame] | None = None, clean: DataFrame | None = None) -> RunSummary:
    """Run the whole load once and return its counts and status.

    ``history`` seeds the run log the first time a warehouse is loaded.  ``progress`` is told
    each table's name once it is written.  The tables ``also`` are replaced in the same commit.
    ``clean`` is the cleaned ``feed``, if it is already known.
    """
    missing = missing_required_columns(feed)
    if missing:
        raise MissingColumnsError(f"feed lacks required columns {missing}")
    star = LoanStar(feed)
    if clean is not None:
        star.__dict__["clean"] = clean
    star.materialize(dimensions=False)
    check_loadable(star)
    summary = run_summary(star)
    star.materialize_dimensions()
    change = warehouse.change(progress)
    for name, table in (also or {}).items():
        change.replace(name, table)
    for name, d in star.dimensions.items():
        change.replace(name, d.table)
    change.replace("fact_prestamos", star.fact)
    rejects = cut_lineage(numbered_rejects(star, run_ts))
    change.replace("etl_errores", rejects)
    change.contents.pop(LOADED_IDS, None)
    _close_run(change, star, summary, rejects, run_ts, source, title, author, history)
    return summary


def known_ids(clean: DataFrame, warehouse: Warehouse, most_blocks: int = 1000) -> DataFrame | None:
    """The stored index of met ids, only the blocks that hold ids of ``clean`` unless these are very many."""
    if not warehouse.exists(LOADED_IDS):
        return None
    index = warehouse.read(LOADED_IDS)
    blocks = (clean.where(F.col("id_prestamo").isNotNull())
              .select(F.floor(F.col("id_prestamo") / ID_BLOCK).alias("b")).distinct().limit(most_blocks + 1).collect())
    return index.where(F.col("bloque").isin([r.b for r in blocks])) if len(blocks) <= most_blocks else index


def stored_dimensions(star: LoanStar, change: Change) -> dict[str, Dimension]:
    """Add the new members of a run's valid rows to the stored dimensions; stored ones keep key and spelling."""
    dims = {}
    for name in [*TEXT_DIMENSIONS, "dim_fecha"]:
        stored = change.warehouse.read(name)
        if name == "dim_fecha":
            dim = date_dimension(star.valid, order=[PLACE], start=stored)
        else:
            id_col, keys = TEXT_DIMENSIONS[name]
            dim = build_dimension(star.valid, keys, id_col, order=[PLACE], start=stored)
        dims[name] = replace(dim, lookup=cut_lineage(dim.lookup))
        change.add(name, dim.table.join(stored.select(dim.id_col), dim.id_col, "left_anti"))
    return dims


def add_files(feed: DataFrame, warehouse: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS,
              source: str = DEFAULT_SOURCE, title: str = REPORT_TITLE, author: str = "",
              history: DataFrame | None = None) -> RunSummary:
    """Add the rows of new feed files to the stored warehouse, as one run.

    Only ``feed`` and stored tables are read.  An id that an earlier run met, loaded or rejected,
    is a duplicate.  New members are numbered on from the largest stored key, in feed order.
    If the files come in feed order, the outcome equals one load of all of them.  The report
    covers this run only.
    """
    missing = missing_required_columns(feed)
    if missing:
        raise MissingColumnsError(f"feed lacks required columns {missing}")
    star = LoanStar(feed)
    star.materialize_clean()
    star.seen = known_ids(star.clean, warehouse)
    star.materialize(dimensions=False)
    check_loadable(star)
    summary = run_summary(star)
    change = warehouse.change()
    change.add("fact_prestamos", build_fact(star.valid, stored_dimensions(star, change)))
    last = _last(warehouse.read("etl_errores"), "id_error")
    rejects = cut_lineage(numbered_rejects(star, run_ts).withColumn("id_error", F.col("id_error") + F.lit(last)))
    change.add("etl_errores", rejects)
    _close_run(change, star, summary, rejects, run_ts, source, title, author, history)
    return summary


def fingerprint(df: DataFrame) -> tuple:
    """Order-independent signature of a table's rows: count and two hash sums."""
    cols = [F.col(c) for c in df.columns]
    row = df.agg(F.count(F.lit(1)),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")),
                 F.sum(F.xxhash64(F.lit(7), *cols).cast("decimal(38,0)"))).first()
    return tuple(row)


def full_refresh_rerun(feed: DataFrame, log: DataFrame, warehouse: Warehouse,
                       run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load twice with the same inputs; report per table the counts and whether contents match."""
    spark = feed.sparkSession
    run_load(feed, warehouse, run_ts, history=log)
    first = {t: fingerprint(warehouse.read(t)) for t in WAREHOUSE_TABLES}
    run_load(feed, warehouse, run_ts, history=log)
    second = {t: fingerprint(warehouse.read(t)) for t in WAREHOUSE_TABLES}
    rows = [(t, int(first[t][0]), int(second[t][0]), first[t] == second[t]) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "tabla string, filas_1 bigint, filas_2 bigint, iguales boolean")
