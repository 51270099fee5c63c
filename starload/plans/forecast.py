"""Daily loan demand per branch for the coming weeks, from the loan history.

The forecast is a seasonal average: for each branch and weekday, the mean
number of loaded loans on that weekday over the last ``weeks`` weeks of
history, with days without loans counted as zero.  Counts are aggregated
from the fact by branch and date key before anything else, so the work after
the first aggregation is proportional to branches × days, not loans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.star import LoanStar


def daily_branch_loans(star: LoanStar) -> DataFrame:
    """Loaded loans per branch key and loan date."""
    per = star.fact.groupBy("id_sede", "id_fecha").agg(F.count(F.lit(1)).alias("prestamos"))
    return per.join(star.dim("dim_fecha").select("id_fecha", "fecha"), "id_fecha").drop("id_fecha")


def _days(start, end):
    return F.explode(F.sequence(start, end, F.expr("interval 1 day")))


def forecast_branch_demand(star: LoanStar, horizon: int = 28, weeks: int | None = None,
                           until: dt.date | None = None) -> DataFrame:
    """Forecast loans per branch for ``horizon`` days after ``until`` (default: the last loan date).

    The forecast for a weekday is its mean over the whole history, or over the last ``weeks``
    where given.  Only history up to ``until`` is used, so passing an earlier date gives a
    back-test against the days that follow it.
    """
    daily = daily_branch_loans(star)
    if until is not None:
        daily = daily.where(F.col("fecha") <= F.lit(until))
    span = daily.agg(F.min("fecha").alias("first"), F.max("fecha").alias("last")).first()
    end = span["last"]
    if end is None:
        return star.fact.sparkSession.createDataFrame([], "sede string, fecha date, prevision double")
    end_lit = F.lit(end)
    start = F.lit(span["first"] if weeks is None else max(span["first"], end - dt.timedelta(days=weeks * 7 - 1)))
    branches = star.dim("dim_sede").select("id_sede", "sede")
    grid = branches.select("id_sede", _days(start, end_lit).alias("fecha"))
    recent = daily.where(F.col("fecha") >= start)
    filled = grid.join(recent, ["id_sede", "fecha"], "left").select(
        "id_sede", F.dayofweek("fecha").alias("dow"), F.coalesce("prestamos", F.lit(0)).alias("n"))
    profile = filled.groupBy("id_sede", "dow").agg(F.avg("n").alias("prevision"))
    future = branches.select("id_sede", "sede", _days(F.date_add(end_lit, 1), F.date_add(end_lit, horizon))
                             .alias("fecha"))
    return (future.withColumn("dow", F.dayofweek("fecha")).join(profile, ["id_sede", "dow"])
            .select("sede", "fecha", F.col("prevision").cast("double")))
