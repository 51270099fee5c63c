"""Dimension members with surrogate keys numbered by first appearance.

A member is one natural key; text parts compare under the member collation,
so spellings differing only in case or accents are one member, stored with
the spelling of its first row.  Keys run 1..n in the feed order of each
member's first row.  Members are never updated by a later row.

The work is set-based: distinct spellings with their first position (a
partially aggregated grouping), members grouped from the spellings, keys
from :func:`dense_number`, and a spelling-to-key lookup that joins the feed
on plain strings, so no per-row collation lookup is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import fold
from starload.operators.ordering import dense_number, first_place
from starload.schema import FEED_ORDER


@dataclass
class Dimension:
    """A built dimension: its table and the lookup from spellings to keys."""

    table: DataFrame
    lookup: DataFrame
    id_col: str
    keys: list[str]


def _member_keys(keys: Sequence[str], folded: bool):
    return [(fold(c) if folded else F.col(c)).alias(f"_k_{c}") for c in keys]


def _places(order: Sequence[str]):
    if len(order) == 1:
        return [F.col("_first").alias("_o0")]
    return [F.col("_first")[o].alias(f"_o{i}") for i, o in enumerate(order)]


def build_dimension(rows: DataFrame, keys: Sequence[str], id_col: str, folded: bool = True,
                    order: Sequence[str] = FEED_ORDER, start: DataFrame | None = None) -> Dimension:
    """Build a dimension from ``rows`` (usually the valid feed rows).

    ``start`` is an existing dimension table with the same columns.  When it
    is given, its members keep their keys and spellings and only unmatched
    members are added, numbered from its largest key + 1 in ``rows`` order.
    """
    keys = list(keys)
    order = list(order)
    kcols = [f"_k_{c}" for c in keys]
    present = rows.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys]))
    spellings = present.groupBy(*keys).agg(first_place(order).alias("_first"))
    members = (spellings.groupBy(*_member_keys(keys, folded))
               .agg(F.min_by(F.struct(*keys), "_first").alias("_m"), F.min("_first").alias("_first")))
    flat = members.select(*kcols, *[F.col("_m")[c].alias(c) for c in keys],
                          *_places(order))
    if start is not None:
        known = start.select(id_col, *keys, *_member_keys(keys, folded))
        flat = flat.join(known.select(*kcols), kcols, "left_anti")
        base = start.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    prefix = [f"_o{i}" for i in range(len(order) - 1)]
    numbered = dense_number(flat, prefix, f"_o{len(order) - 1}", id_col)
    if start is not None:
        numbered = numbered.withColumn(id_col, F.col(id_col) + F.lit(base))
        numbered = numbered.select(id_col, *keys, *kcols).unionByName(known)
    table = numbered.select(id_col, *keys)
    if folded:
        lookup = (spellings.select(*keys, *_member_keys(keys, folded))
                  .join(numbered.select(id_col, *kcols), kcols)
                  .select(*keys, id_col))
    else:
        lookup = table
    return Dimension(table=table, lookup=lookup, id_col=id_col, keys=keys)


def date_dimension(rows: DataFrame, date_col: str = "fecha_prestamo",
                   order: Sequence[str] = FEED_ORDER, start: DataFrame | None = None) -> Dimension:
    """Date members (one per loan date seen), with year, month and day of month."""
    src = rows.select(F.col(date_col).alias("fecha"), *order)
    base = None if start is None else start.select("id_fecha", "fecha")
    dim = build_dimension(src, ["fecha"], "id_fecha", folded=False, order=order, start=base)
    table = dim.table.select(
        "id_fecha", "fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
        F.dayofmonth("fecha").alias("dia"))
    return Dimension(table=table, lookup=table.select("fecha", "id_fecha"), id_col="id_fecha",
                     keys=["fecha"])


def member_spellings(rows: DataFrame, specs: dict[str, tuple[str, list[str]]], date_col: str | None,
                     order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Distinct spellings of all dimensions' members, keyed by ``dim``, with the first place of each."""
    entries = []
    for name, (_, keys) in specs.items():
        k2 = F.col(keys[1]) if len(keys) > 1 else F.lit("")
        entries.append(F.struct(F.lit(name).alias("dim"), F.col(keys[0]).alias("k1"), k2.alias("k2")))
    if date_col is not None:
        entries.append(F.struct(F.lit("dim_fecha").alias("dim"),
                                F.date_format(date_col, "yyyy-MM-dd").alias("k1"), F.lit("").alias("k2")))
    exploded = rows.select(*order, F.explode(F.array(*entries)).alias("e")).select(
        *order, "e.dim", "e.k1", "e.k2").where(F.col("k1").isNotNull() & F.col("k2").isNotNull())
    return exploded.groupBy("dim", "k1", "k2").agg(first_place(order).alias("_first"))


def members_of(spellings: DataFrame) -> DataFrame:
    """One row per member: its first spelling and place, and the list of all its spellings.

    The spellings travel with their member.  Joining them to it again would compare collated
    text, which is slow to sort.
    """
    return (spellings.groupBy("dim", fold("k1").alias("_f1"), fold("k2").alias("_f2"))
            .agg(F.min_by(F.struct("k1", "k2"), "_first").alias("_m"), F.min("_first").alias("_first"),
                 F.collect_list(F.struct("k1", "k2")).alias("_spellings"))
            .select("dim", "_m.k1", "_m.k2", "_first", "_spellings"))


def numbered_members(members: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Members from :func:`members_of`, numbered 1..n per dimension by first appearance."""
    flat = members.select("dim", "k1", "k2", "_spellings", *_places(order))
    prefix = ["dim"] + [f"_o{i}" for i in range(len(order) - 1)]
    return dense_number(flat, prefix, f"_o{len(order) - 1}", "id", segment=["dim"]).select(
        "dim", "id", "k1", "k2", "_spellings")


def spelling_lookup(numbered: DataFrame) -> DataFrame:
    """The member key of every spelling of every dimension."""
    return numbered.select("dim", "id", F.inline("_spellings")).select("dim", "k1", "k2", "id")


def named_dimensions(numbered: dict[str, DataFrame], lookup: dict[str, DataFrame],
                     specs: dict[str, tuple[str, list[str]]], date_col: str | None) -> dict[str, Dimension]:
    """Dimensions with their own column names, from the members and spelling lookup of each."""
    out = {}
    for name, (id_col, keys) in specs.items():
        cols = [F.col("k1").alias(keys[0])] + ([F.col("k2").alias(keys[1])] if len(keys) > 1 else [])
        table = numbered[name].select(F.col("id").alias(id_col), *cols)
        lk = lookup[name].select(*cols, F.col("id").alias(id_col))
        out[name] = Dimension(table=table, lookup=lk, id_col=id_col, keys=list(keys))
    if date_col is not None:
        fecha = F.to_date("k1", "yyyy-MM-dd")
        table = numbered["dim_fecha"].select(
            F.col("id").alias("id_fecha"), fecha.alias("fecha"), F.year(fecha).alias("anio"),
            F.month(fecha).alias("mes"), F.dayofmonth(fecha).alias("dia"))
        out["dim_fecha"] = Dimension(table=table, lookup=table.select("fecha", "id_fecha"),
                                     id_col="id_fecha", keys=["fecha"])
    return out


def build_dimensions(rows: DataFrame, specs: dict[str, tuple[str, list[str]]], date_col: str | None,
                     order: Sequence[str] = FEED_ORDER) -> dict[str, Dimension]:
    """Build several dimensions from the same rows in one pass.

    ``specs`` maps a table name to (key column, natural key of one or two
    text columns); ``date_col`` adds the date dimension ``dim_fecha``.  All
    members travel through one spelling aggregation, one member grouping,
    and one numbering, keyed by the table name, so the plan
    has a handful of shuffles however many dimensions are built.  Date
    members pass as 'yyyy-MM-dd' text, which the collation leaves unchanged.
    """
    numbered = numbered_members(members_of(member_spellings(rows, specs, date_col, order)), order)
    lookup = spelling_lookup(numbered)
    names = [*specs, *(["dim_fecha"] if date_col is not None else [])]
    return named_dimensions({n: numbered.where(F.col("dim") == n) for n in names},
                            {n: lookup.where(F.col("dim") == n) for n in names}, specs, date_col)
