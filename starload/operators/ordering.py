"""Order-dependent numbering and running totals without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row to one task.
These operators cut the order into buckets of at most ``width`` consecutive
positions, number rows inside each bucket with a partitioned window, and add
the running total of earlier buckets, which come from a table with one row
per bucket.  Only that small table passes through a global window.

The order is given as ``prefix`` columns (compared first, for example a file
name) and one whole-number ``pos`` column; (prefix, pos) must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20


@dataclass
class Positions:
    """Places in an order as single whole numbers, and back.

    The smallest place of a group, as one number, is found in a hash table.  As a struct of a
    file name and a position it would need a sort of all rows.  Null positions come first in
    their group.  ``groups`` has one row per prefix (such as a file): its number and lowest position.
    """

    groups: DataFrame
    width: int
    order: list[str]

    def add(self, df: DataFrame, out: str) -> DataFrame:
        """Add the place of each row as the number ``out``."""
        named = self.groups.select(*[F.col(c).alias(f"_g_{c}") for c in self.order[:-1]], "_group", "_low")
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in self.order[:-1]])
        inside = F.coalesce(F.col(self.order[-1]) - F.col("_low") + 1, F.lit(0))
        return (df.join(F.broadcast(named), same)
                .withColumn(out, F.col("_group") * F.lit(self.width) + inside).drop(*named.columns))

    def columns(self, df: DataFrame, place: str, out: str) -> DataFrame:
        """Replace the number ``place`` by the struct ``out`` of the order's columns."""
        named = self.groups.select(*[F.col(c).alias(f"_g_{c}") for c in self.order[:-1]], "_group", "_low")
        inside = F.col(place) % F.lit(self.width)
        last = F.when(inside > 0, inside - 1 + F.col("_low")).alias(self.order[-1])
        kept = [c for c in df.columns if c != place]
        return (df.withColumn("_group", F.expr(f"{place} div {self.width}")).join(F.broadcast(named), "_group")
                .select(*kept, F.struct(*[F.col(f"_g_{c}").alias(c) for c in self.order[:-1]], last).alias(out)))


def positions(df: DataFrame, order: Sequence[str]) -> Positions:
    """Number the places of ``df`` in ``order``: some prefix columns, then one whole number."""
    from starload.session import cut_lineage

    *prefix, last = order
    groups = df.groupBy(*prefix).agg(F.min(last).alias("_low"), F.max(last).alias("_high"))
    numbered = cut_lineage(groups.select(
        *prefix, (F.row_number().over(Window.orderBy(*prefix)) - 1).cast("bigint").alias("_group"),
        F.coalesce("_low", F.lit(0)).cast("bigint").alias("_low"), (F.col("_high") - F.col("_low")).alias("_span")))
    widest = numbered.agg(F.max("_span")).first()[0] or 0
    return Positions(numbered.drop("_span"), int(widest) + 2, list(order))


def first_place(order: Sequence[str]) -> Column:
    """The first place of a group in ``order``, as a struct of its columns or the only one."""
    return F.min(order[0] if len(order) == 1 else F.struct(*order))


def dense_number(df: DataFrame, prefix: Sequence[str], pos: str, out: str,
                 segment: Sequence[str] = (), width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = 1..n in (prefix, pos) order, restarting per ``segment``.

    ``segment`` columns must be a leading part of ``prefix``.  Positions must
    be unique within the order; ties would make the numbering arbitrary.
    """
    prefix = list(prefix)
    segment = list(segment)
    bucketed = df.withColumn("_bk", F.floor(F.col(pos) / F.lit(width)))
    keys = prefix + ["_bk"]
    sizes = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*segment).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys).orderBy(pos)
    return (bucketed.withColumn("_rn", F.row_number().over(inside))
            .join(offsets, keys)
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_bk", "_rn", "_off"))


def running_sum(df: DataFrame, segment: Sequence[str], pos: str, value: Column | str, out: str,
                inclusive: bool = True, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = sum of ``value`` over earlier rows of the same segment in pos order.

    With ``inclusive`` the row's own value is counted too.  Null values count as 0.
    """
    segment = list(segment)
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    bucketed = df.withColumn("_v", v).withColumn("_bk", F.floor(F.col(pos) / F.lit(width)))
    keys = segment + ["_bk"]
    totals = bucketed.groupBy(*keys).agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*segment).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, end)
    return (bucketed.withColumn("_loc", F.coalesce(F.sum("_v").over(inside), F.lit(0)))
            .join(offsets, keys)
            .withColumn(out, F.col("_off") + F.col("_loc"))
            .drop("_v", "_bk", "_loc", "_off"))


def running_max(df: DataFrame, segment: Sequence[str], pos: str, value: Column | str, out: str,
                width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = largest non-null ``value`` over this and earlier rows of the segment."""
    segment = list(segment)
    v = F.col(value) if isinstance(value, str) else value
    bucketed = df.withColumn("_v", v).withColumn("_bk", F.floor(F.col(pos) / F.lit(width)))
    keys = segment + ["_bk"]
    tops = bucketed.groupBy(*keys).agg(F.max("_v").alias("_t"))
    before = Window.partitionBy(*segment).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(*keys, F.max("_t").over(before).alias("_off"))
    inside = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (bucketed.withColumn("_loc", F.max("_v").over(inside))
            .join(offsets, keys)
            .withColumn(out, F.greatest(F.col("_off"), F.col("_loc")))
            .drop("_v", "_bk", "_loc", "_off"))


def rank_by(df: DataFrame, order: Sequence[Column], out: str, method: str = "rank",
            num_partitions: int | None = None) -> DataFrame:
    """Add a global ``rank``, ``dense_rank`` or ``row_number`` in ``order``.

    The frame is range-partitioned on the order, so equal values always land
    in one partition and partition ids follow the order.  Ranks are computed
    inside each partition and shifted by the rows (or distinct values) of
    earlier partitions, which come from a table with one row per partition.
    The partitioned frame is checkpointed so that its partition ids cannot
    change if a task is re-run.
    """
    from starload.session import cut_lineage

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    parted = cut_lineage(parted)
    local_fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    local = parted.withColumn("_loc", local_fn().over(Window.partitionBy("_pid").orderBy(*order)))
    if method == "dense_rank":
        size = F.max("_loc")
    else:
        size = F.count(F.lit(1))
    sizes = local.groupBy("_pid").agg(size.alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_loc")).cast("int"))
            .drop("_pid", "_loc", "_off"))
