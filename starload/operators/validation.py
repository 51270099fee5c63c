"""The two load rules and the split of a feed into valid rows and rejects.

Rule 1 (duplicate id): a row whose id already appeared in an earlier row of
the feed order, valid or rejected, is a duplicate; the first row is kept.
Rule 2 (total fine): a row passing rule 1 whose days times daily fine,
computed in double precision, is not exactly its total is rejected; any
missing number fails the rule.  The first failing rule is the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.ordering import positions
from starload.schema import FEED_ORDER, PLACE, REASON_BAD_TOTAL, REASON_DUPLICATE, REQUIRED_COLUMNS
from starload.session import cut_lineage


def expected_total(days: str = "dias_prestamo", rate: str = "multa_diaria") -> Column:
    return F.col(days) * F.col(rate)


def total_is_wrong(days: str = "dias_prestamo", rate: str = "multa_diaria",
                   total: str = "total_multa") -> Column:
    """True unless both sides are present and exactly equal (no tolerance)."""
    esperado = expected_total(days, rate)
    return ~F.coalesce(esperado.isNotNull() & F.col(total).isNotNull()
                       & (esperado == F.col(total)), F.lit(False))


def flag_duplicates(clean: DataFrame, order: Sequence[str] = FEED_ORDER,
                    key: str = "id_prestamo", within: Sequence[str] = (),
                    seen: DataFrame | None = None) -> DataFrame:
    """Add ``duplicado`` and the position of the first row with the same id.

    The first position per id is a grouped minimum of the rows' places as
    numbers, which stay in the column ``PLACE``.  Only ids that repeat are joined back.  They are
    written as a table first: the planner then knows whether it may broadcast
    them, and otherwise joins two scans, of which it can split the rows of a
    hot id (such as a placeholder id) over many tasks.  Null ids are never
    duplicates.  ``primer_*`` columns name the first row for every row.
    With ``within`` (for example the file name) ids only repeat inside the
    same value of those columns, as when each file is loaded by its own run.
    ``seen`` holds ids met before this feed, one row each with ``order``
    columns; all rows with such an id are duplicates of that row.
    """
    order = list(order)
    keys = list(within) + [key]
    pos = F.struct(*order)
    places = positions(clean, order)
    placed = places.add(clean, PLACE)
    firsts = (placed.where(F.col(key).isNotNull())
              .groupBy(*keys).agg(F.min(PLACE).alias("_at"), F.count(F.lit(1)).alias("_n")))
    if seen is None:
        repeated = places.columns(firsts.where("_n > 1").select(*keys, "_at", F.lit(False).alias("_seen")), "_at", "_first")
    else:
        before = seen.select(key, pos.alias("_before"))
        repeated = places.columns(firsts.join(before, key, "left").where("_n > 1 or _before is not null"), "_at", "_first").select(
            *keys, F.coalesce("_before", "_first").alias("_first"), F.col("_before").isNotNull().alias("_seen"))
    joined = placed.join(cut_lineage(repeated), keys, "left")
    first = F.coalesce(F.col("_first"), pos)
    out = joined.withColumn("duplicado", F.coalesce(F.col("_seen") | (pos > F.col("_first")), F.lit(False)))
    for c in order:
        out = out.withColumn(f"_primer_{c}", first[c])
    return out.drop("_first", "_seen")


def classify(clean: DataFrame, order: Sequence[str] = FEED_ORDER,
             within: Sequence[str] = (), seen: DataFrame | None = None) -> DataFrame:
    """Add ``motivo`` (reject reason or null) and ``valido`` to a cleaned feed."""
    flagged = flag_duplicates(clean, order, within=within, seen=seen)
    motivo = (F.when(F.col("duplicado"), F.lit(REASON_DUPLICATE))
              .when(total_is_wrong(), F.lit(REASON_BAD_TOTAL)))
    return (flagged.withColumn("motivo", motivo)
            .withColumn("valido", F.col("motivo").isNull()))


def reject_payload() -> Column:
    """The cleaned row as JSON text: ten names, nulls kept as JSON null."""
    fields = [F.date_format("fecha_prestamo", "yyyy-MM-dd").alias("fecha_prestamo")
              if c == "fecha_prestamo" else F.col(c) for c in REQUIRED_COLUMNS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def reject_records(classified: DataFrame) -> DataFrame:
    """One row per reject: position, integer id, reason and the cleaned row."""
    return (classified.where(~F.col("valido"))
            .select("archivo_origen", "fila_csv",
                    F.col("id_prestamo").alias("id_registro"),
                    F.col("motivo").alias("descripcion_error"),
                    reject_payload().alias("datos_originales")))
