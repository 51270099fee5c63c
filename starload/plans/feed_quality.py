"""Row-level views and data-quality reports over a raw loan feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import fold
from starload.operators.validation import expected_total, reject_records, total_is_wrong
from starload.plans.star import LoanStar
from starload.schema import (FEED_ORDER, REASON_BAD_TOTAL, REASON_DUPLICATE, REQUIRED_COLUMNS,
                             TEXT_COLUMNS)

KEY = ["archivo_origen", "fila_csv"]


def clean_text_view(star: LoanStar) -> DataFrame:
    return star.clean.select(*KEY, *TEXT_COLUMNS)


def coerce_date_view(star: LoanStar) -> DataFrame:
    return star.clean.select(*KEY, "fecha_prestamo")


def coerce_numeric_view(star: LoanStar) -> DataFrame:
    return star.clean.select(*KEY, "dias_prestamo", "multa_diaria", "total_multa")


def date_parts_view(star: LoanStar) -> DataFrame:
    d = F.col("fecha_prestamo")
    return (star.clean.where(d.isNotNull())
            .select(*KEY, d.alias("fecha"), F.year(d).alias("anio"), F.month(d).alias("mes"),
                    F.dayofmonth(d).alias("dia")))


def cast_measures_view(star: LoanStar) -> DataFrame:
    return star.valid.select(*KEY, "id_prestamo", F.col("m_dias").alias("dias_prestamo"),
                             F.col("m_multa").alias("multa_diaria"),
                             F.col("m_total").alias("total_multa"))


def duplicate_key_view(star: LoanStar) -> DataFrame:
    return star.classified.select(*KEY, "id_prestamo", "duplicado",
                                  F.col("_primer_archivo_origen").alias("primer_archivo"),
                                  F.col("_primer_fila_csv").alias("primera_fila_csv"))


def amount_consistency_view(star: LoanStar) -> DataFrame:
    return star.clean.select(*KEY, expected_total().alias("esperado"), "total_multa",
                             total_is_wrong().alias("incorrecto"))


def validate_split_view(star: LoanStar) -> DataFrame:
    return star.classified.select(*KEY, "id_prestamo", "valido", "motivo")


def reject_records_view(star: LoanStar) -> DataFrame:
    return reject_records(star.classified)


def exact_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Contents (ten fields exactly as sent, null equal to null) sent two or more times."""
    pos = F.struct(*FEED_ORDER)
    g = feed.groupBy(*REQUIRED_COLUMNS).agg(
        F.count(F.lit(1)).alias("copias"), F.min(pos).alias("_first"),
        F.count_distinct("archivo_origen").alias("archivos"))
    return (g.where(F.col("copias") >= 2)
            .select("id_prestamo", "copias", F.col("_first.archivo_origen").alias("primer_archivo"),
                    F.col("_first.fila_csv").alias("primera_fila_csv"), "archivos"))


def conflicting_duplicate_ids(star: LoanStar) -> DataFrame:
    """Loan ids carried by rows with two or more distinct cleaned contents.

    Rows are first collapsed per (id, content) with partial aggregation, so a
    heavily repeated id is counted from small per-content groups.
    """
    content = F.struct(*REQUIRED_COLUMNS[1:])
    per = (star.clean.where(F.col("id_prestamo").isNotNull())
           .groupBy("id_prestamo", content.alias("c"))
           .agg(F.count(F.lit(1)).alias("n")))
    files = (star.clean.where(F.col("id_prestamo").isNotNull())
             .groupBy("id_prestamo").agg(F.count_distinct("archivo_origen").alias("archivos")))
    g = per.groupBy("id_prestamo").agg(F.sum("n").alias("filas"), F.count(F.lit(1)).alias("versiones"))
    return (g.where(F.col("versiones") >= 2).join(files, "id_prestamo")
            .select("id_prestamo", F.col("filas").cast("bigint"), "versiones", "archivos"))


def spelling_variants(star: LoanStar) -> DataFrame:
    """Spellings that the warehouse merges into one member, per text column."""
    pos = F.struct(*FEED_ORDER)
    parts = []
    for c in ["alumno", "carrera", "categoria", "sede"]:
        sp = (star.clean.groupBy(F.col(c).alias("grafia"))
              .agg(F.count(F.lit(1)).alias("filas"), F.min(pos).alias("_first")))
        w = Window.partitionBy(fold("grafia"))
        parts.append(sp.select(
            F.lit(c).alias("columna"), "grafia",
            F.min_by("grafia", "_first").over(w).alias("forma_principal"), "filas",
            F.count(F.lit(1)).over(w).alias("_k")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("_k") >= 2).drop("_k")


def _branch_groups(star: LoanStar) -> DataFrame:
    """Cleaned branch spellings with the group's first spelling in feed order."""
    pos = F.struct(*FEED_ORDER)
    sp = star.clean.groupBy("sede").agg(F.min(pos).alias("_first"))
    w = Window.partitionBy(fold("sede"))
    return sp.select("sede", F.min_by("sede", "_first").over(w).alias("sede_grupo"))


def late_arrivals(star: LoanStar, days: int = 3) -> DataFrame:
    """Per arrival day and branch, rows whose loan date is more than ``days`` before arrival."""
    rows = star.clean.select(F.to_date("recibido_en").alias("dia_recepcion"), "sede",
                             F.datediff(F.to_date("recibido_en"), "fecha_prestamo").alias("_d"))
    late = rows.where(F.col("_d") > days)
    per = late.groupBy("dia_recepcion", "sede").agg(F.count(F.lit(1)).alias("n"),
                                                    F.max("_d").alias("m"))
    return (per.join(_branch_groups(star), "sede")
            .groupBy("dia_recepcion", F.col("sede_grupo").alias("sede"))
            .agg(F.sum("n").cast("bigint").alias("tardios"), F.max("m").cast("int").alias("max_dias")))


def reject_rate_by_file(star: LoanStar) -> DataFrame:
    """Rows, rejects per reason and reject rate per feed file, one run over the whole feed."""
    g = star.classified.groupBy("archivo_origen").agg(
        F.min("recibido_en").alias("recibido_en"), F.count(F.lit(1)).alias("leidas"),
        F.count_if(F.col("motivo") == REASON_DUPLICATE).alias("duplicados"),
        F.count_if(F.col("motivo") == REASON_BAD_TOTAL).alias("incorrectos"))
    return g.withColumn("tasa", ((F.col("duplicados") + F.col("incorrectos")) / F.col("leidas"))
                        .cast("double"))


def reject_reasons_summary(star: LoanStar) -> DataFrame:
    """Rejects per branch group and reason, with the share of the branch's rows."""
    per = star.classified.groupBy("sede", "motivo").agg(F.count(F.lit(1)).alias("n"))
    g = (per.join(_branch_groups(star), "sede")
         .groupBy("sede_grupo", "motivo").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("sede_grupo")
    return (g.withColumn("filas_sede", F.sum("n").over(w))
            .where(F.col("motivo").isNotNull())
            .select(F.col("sede_grupo").alias("sede"), "motivo",
                    F.col("n").cast("bigint").alias("rechazos"),
                    F.col("filas_sede").cast("bigint"),
                    (F.col("n") / F.col("filas_sede")).cast("double").alias("tasa")))


def file_arrival_gaps(feed: DataFrame) -> DataFrame:
    """Calendar days without an arriving file, with the length of their empty run."""
    days = feed.select(F.to_date("recibido_en").alias("d")).where(F.col("d").isNotNull()).distinct()
    nxt = Window.orderBy("d")
    gaps = (days.withColumn("_next", F.lead("d").over(nxt))
            .where(F.datediff("_next", "d") > 1)
            .select(F.explode(F.sequence(F.date_add("d", 1), F.date_sub("_next", 1))).alias("dia"),
                    (F.datediff("_next", "d") - 1).cast("int").alias("dias_sin_archivo")))
    return gaps


def required_null_audit(feed: DataFrame) -> DataFrame:
    from starload.operators.cleaning import null_audit

    return null_audit(feed)


