"""Checks that replace database constraints: loadable values, unique and foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import fold
from starload.schema import MAX_FINE, TEXT_LIMITS

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def loadable_violations(classified: DataFrame) -> DataFrame:
    """Rows whose values the warehouse cannot store, one row per row and rule.

    ``id``: the id is missing or not a 64-bit whole number (any row).  For
    valid rows only: ``fecha`` (no loan date), ``largo`` (cleaned text longer
    than its column, counted in characters) and ``rango`` (a fine beyond
    99999999.99 after rounding to cents, or days outside a 32-bit integer).
    ``classified`` is a classified feed as :func:`classify` returns it.
    """
    valid = F.col("valido")
    too_long = reduce(lambda a, b: a | b,
                      [F.length(c) > n for c, n in TEXT_LIMITS.items()])
    fine_limit = F.lit(MAX_FINE).cast("decimal(38,10)")
    out_of_range = (
        (F.abs(F.col("_x_multa")) > fine_limit) | (F.abs(F.col("_x_total")) > fine_limit)
        | (F.col("_x_dias") < INT_MIN) | (F.col("_x_dias") > INT_MAX))
    rules = F.array_compact(F.array(
        F.when(F.col("id_prestamo").isNull(), F.lit("id")),
        F.when(valid & F.col("fecha_prestamo").isNull(), F.lit("fecha")),
        F.when(valid & too_long, F.lit("largo")),
        F.when(valid & F.coalesce(out_of_range, F.lit(False)), F.lit("rango"))))
    return (classified.select("archivo_origen", "fila_csv", F.explode(rules).alias("regla")))


def key_violations(table: DataFrame, name: str, key: list[str], clave: str,
                   folded: bool = False) -> DataFrame:
    """Null keys and key values occurring more than once in ``table``."""
    parts = [(fold(c) if folded else F.col(c)) for c in key]
    shown = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key])
    g = (table.groupBy(*[p.alias(f"_k{i}") for i, p in enumerate(parts)])
         .agg(F.count(F.lit(1)).alias("veces"), F.min(shown).alias("valor"),
              F.max(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])).alias("_null")))
    return (g.where((F.col("veces") > 1) | F.col("_null"))
            .select(F.lit(name).alias("tabla"), F.lit(clave).alias("clave"), "valor", "veces"))


# Keys checked after a load: table, key columns, label, compared under the member collation.
WAREHOUSE_KEYS = [
    ("dim_alumno", ["id_alumno"], "id_alumno", False),
    ("dim_alumno", ["alumno"], "alumno", True),
    ("dim_carrera", ["id_carrera"], "id_carrera", False),
    ("dim_carrera", ["carrera"], "carrera", True),
    ("dim_libro", ["id_libro"], "id_libro", False),
    ("dim_libro", ["libro", "categoria"], "libro | categoria", True),
    ("dim_sede", ["id_sede"], "id_sede", False),
    ("dim_sede", ["sede"], "sede", True),
    ("dim_fecha", ["id_fecha"], "id_fecha", False),
    ("dim_fecha", ["fecha"], "fecha", False),
    ("fact_prestamos", ["id_prestamo"], "id_prestamo", False),
    ("etl_errores", ["id_error"], "id_error", False),
]


def unique_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary- and natural-key violations over the warehouse tables."""
    parts = [key_violations(tables[t], t, k, label, folded) for t, k, label, folded in WAREHOUSE_KEYS]
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEYS = [("id_fecha", "dim_fecha"), ("id_alumno", "dim_alumno"), ("id_carrera", "dim_carrera"),
                ("id_libro", "dim_libro"), ("id_sede", "dim_sede")]


def foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose dimension key is null or has no member, one row per key."""
    fact = tables["fact_prestamos"]
    parts = []
    for col, dim in FOREIGN_KEYS:
        members = tables[dim].select(col)
        orphans = fact.select("id_prestamo", col).join(members, col, "left_anti")
        parts.append(orphans.select("id_prestamo", F.lit(col).alias("columna"),
                                    F.col(col).cast("bigint").alias("valor")))
    return reduce(DataFrame.unionByName, parts)
