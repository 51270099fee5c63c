"""Column-at-a-time cleaning of a loan feed, and the missing-value audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import (clean_text, is_missing, parse_date, parse_id, parse_measure,
                                parse_number, strip_outer)
from starload.schema import MISSING_LABEL, NUMERIC_COLUMNS, REQUIRED_COLUMNS, TEXT_COLUMNS

KEEP = ["archivo_origen", "fila_csv", "recibido_en"]


def normalize_header_name(name: str) -> str:
    """Header names compare stripped and lower-cased."""
    return name.strip().lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its stripped, lower-cased form."""
    return df.toDF(*[normalize_header_name(c) for c in df.columns])


def missing_required_columns(df: DataFrame) -> list[str]:
    """Required columns absent from a frame after header normalization."""
    present = {normalize_header_name(c) for c in df.columns}
    return [c for c in REQUIRED_COLUMNS if c not in present]


def clean_feed(feed: DataFrame, missing_label: str = MISSING_LABEL) -> DataFrame:
    """Typed view of a raw feed; one row per feed row, nothing dropped.

    * ``id_prestamo``: the stripped id as a 64-bit integer (null if not whole).
    * ``fecha_prestamo``: the loan date, time of day dropped.
    * text columns: stripped, missing values replaced by ``missing_label``.
    * numbers: doubles, as the total-fine rule compares them.
    * ``m_dias``, ``m_multa``, ``m_total``: the storage form of the measures,
      read exactly from the text: days truncated toward zero, fines rounded
      half away from zero to cents (null when out of the storage range).
    * ``_x_dias``, ``_x_multa``, ``_x_total``: the same values before the
      storage cast, for the range check.
    """
    keep = [c for c in KEEP if c in feed.columns]
    parsed = ["id_prestamo", "fecha_prestamo"] + NUMERIC_COLUMNS
    stripped = feed.select(*keep, *TEXT_COLUMNS,
                           *[strip_outer(c).alias(f"_s_{c}") for c in parsed])
    # Each number is read from its text once; the storage forms derive from it.
    read = stripped.select(
        *keep,
        parse_id("_s_id_prestamo", stripped=True).alias("id_prestamo"),
        parse_date("_s_fecha_prestamo", stripped=True).alias("fecha_prestamo"),
        *[clean_text(c, missing_label).alias(c) for c in TEXT_COLUMNS],
        *[parse_number(f"_s_{c}", stripped=True).alias(c) for c in NUMERIC_COLUMNS],
        parse_measure("_s_multa_diaria", stripped=True).alias("_x_multa"),
        parse_measure("_s_total_multa", stripped=True).alias("_x_total"),
        parse_measure("_s_dias_prestamo", 10, stripped=True).alias("_dias"))
    return read.select(
        *keep, "id_prestamo", "fecha_prestamo", *TEXT_COLUMNS, *NUMERIC_COLUMNS,
        F.col("_dias").try_cast("int").alias("m_dias"),
        F.col("_x_multa").try_cast("decimal(10,2)").alias("m_multa"),
        F.col("_x_total").try_cast("decimal(10,2)").alias("m_total"),
        "_x_multa", "_x_total", _toward_zero(F.col("_dias")).alias("_x_dias"))


def _toward_zero(x):
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x))


def null_audit(feed: DataFrame) -> DataFrame:
    """Missing values per required column, before cleaning; warns, drops nothing.

    A value is missing when null or a missing-value token; the date and the
    three numbers also count values that do not parse.  ``advertencia`` is
    true on every row when any column has a missing value.
    """
    def missing(c):
        m = is_missing(c)
        if c == "fecha_prestamo":
            m = m | parse_date(c).isNull()
        elif c in NUMERIC_COLUMNS:
            m = m | parse_number(c).isNull()
        return F.count_if(m).alias(c)

    counts = feed.agg(*[missing(c) for c in REQUIRED_COLUMNS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in REQUIRED_COLUMNS)
    long = counts.selectExpr(f"stack({len(REQUIRED_COLUMNS)}, {pairs}) as (columna, nulos)")
    return long.withColumn("advertencia", F.max(F.col("nulos") > 0).over(Window.partitionBy()))
