"""Analytical queries over the loan star schema.

Every query aggregates the (large) fact table by member keys first and only
then joins the (small) dimensions, so the fact is shuffled at most once per
query, with map-side partial aggregation, and dimension joins touch one row
per group instead of one row per loan.  Text groupings that merge members
differing only in case or accents use the member collation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import fold
from starload.functions.numeric import rounded_mean
from starload.operators.ordering import rank_by
from starload.operators.validation import total_is_wrong
from starload.plans.star import LoanStar

SUM2 = "decimal(20,2)"


def _sum2(c: str = "total_multa"):
    return F.sum(c).cast(SUM2)


def book_groups(star: LoanStar, column: str) -> DataFrame:
    """Map each book member to its group label for ``column`` ('libro' or 'categoria').

    Members whose ``column`` differs only in case or accents form one group,
    labelled with the spelling of the group's lowest ``id_libro``.
    """
    books = star.dim("dim_libro")
    w = Window.partitionBy(fold(column))
    return books.select(
        "id_libro", F.min_by(column, "id_libro").over(w).alias(f"{column}_grupo"),
        F.min("id_libro").over(w).alias(f"id_{column}_grupo"))


# --- the inspection queries over a loaded warehouse -------------------------

def loan_count(star: LoanStar) -> DataFrame:
    """Number of loans in the fact table."""
    return star.fact.agg(F.count(F.lit(1)).alias("total_prestamos"))


def reject_count(star: LoanStar) -> DataFrame:
    """Number of rows the run rejected, for either reason."""
    return star.rejects.agg(F.count(F.lit(1)).alias("total_errores"))


def latest_run(log: DataFrame) -> DataFrame:
    """The newest run-log row: latest time, then largest id; null times last."""
    return log.orderBy(F.col("fecha_ejecucion").desc_nulls_last(), F.col("id_log").desc()).limit(1)


def fines_by_program(star: LoanStar) -> DataFrame:
    """Summed fines per programme member, largest first."""
    per = star.fact.groupBy("id_carrera").agg(_sum2().alias("total_multas"))
    return (per.join(star.dim("dim_carrera"), "id_carrera")
            .select("carrera", "total_multas")
            .orderBy(F.col("total_multas").desc(), F.col("carrera")))


def fines_by_category(star: LoanStar) -> DataFrame:
    """Summed fines per book category, case and accent variants merged."""
    per = star.fact.groupBy("id_libro").agg(F.sum("total_multa").alias("t"))
    return (per.join(book_groups(star, "categoria"), "id_libro")
            .groupBy("id_categoria_grupo", "categoria_grupo")
            .agg(_sum2("t").alias("total_multas"))
            .select(F.col("categoria_grupo").alias("categoria"), "total_multas")
            .orderBy(F.col("total_multas").desc(), F.col("categoria")))


def avg_days_by_branch(star: LoanStar) -> DataFrame:
    """Mean stored loan days per branch, four places, largest first."""
    per = star.fact.groupBy("id_sede").agg(F.sum("dias_prestamo").alias("s"),
                                           F.count(F.lit(1)).alias("n"))
    return (per.join(star.dim("dim_sede"), "id_sede")
            .select("sede", rounded_mean(F.col("s"), F.col("n"), 4, 0, "decimal(24,4)")
                    .alias("promedio_dias"))
            .orderBy(F.col("promedio_dias").desc(), F.col("sede")))


def top_books_by_fines(star: LoanStar, k: int = 5) -> DataFrame:
    """The ``k`` titles with the largest summed fines, across categories."""
    per = star.fact.groupBy("id_libro").agg(F.sum("total_multa").alias("t"))
    return (per.join(book_groups(star, "libro"), "id_libro")
            .groupBy("id_libro_grupo", "libro_grupo").agg(_sum2("t").alias("total_multa"))
            .select(F.col("libro_grupo").alias("libro"), "total_multa")
            .orderBy(F.col("total_multa").desc(), F.col("libro")).limit(k))


def loan_detail(star: LoanStar) -> DataFrame:
    """Every loan with its descriptive values, oldest first, then by loan id."""
    f = star.fact
    for name in ["dim_fecha", "dim_alumno", "dim_carrera", "dim_libro", "dim_sede"]:
        d = star.dim(name)
        f = f.join(d, d.columns[0])
    return (f.orderBy("fecha", "id_prestamo")
            .select("fecha", "alumno", "carrera", "libro", "categoria", "sede", "total_multa"))


def loans_by_branch(star: LoanStar) -> DataFrame:
    """Loaded loans per branch, largest first."""
    per = star.fact.groupBy("id_sede").agg(F.count(F.lit(1)).alias("total_prestamos"))
    return (per.join(star.dim("dim_sede"), "id_sede").select("sede", "total_prestamos")
            .orderBy(F.col("total_prestamos").desc(), F.col("sede")))


# --- trend and share reports ------------------------------------------------

def _by_date_and_branch(star: LoanStar) -> DataFrame:
    per = star.fact.groupBy("id_fecha", "id_sede").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_multa").alias("t"),
        F.sum("dias_prestamo").alias("d"))
    return per.join(star.dim("dim_fecha"), "id_fecha").join(star.dim("dim_sede"), "id_sede")


def fines_by_month_and_branch(star: LoanStar) -> DataFrame:
    """Loans, fines and mean days per loan-date month and branch."""
    g = (_by_date_and_branch(star).groupBy("anio", "mes", "id_sede", "sede")
         .agg(F.sum("n").alias("prestamos"), F.sum("t").alias("t"), F.sum("d").alias("d")))
    return g.select("anio", "mes", "sede", "prestamos", F.col("t").cast(SUM2).alias("total_multas"),
                    rounded_mean(F.col("d"), F.col("prestamos"), 4, 0, "decimal(24,4)")
                    .alias("promedio_dias"))



def _month_of_loan(star: LoanStar) -> DataFrame:
    return star.dim("dim_fecha").select("id_fecha", F.trunc("fecha", "month").alias("mes"))


def student_activity_by_program(star: LoanStar) -> DataFrame:
    """Loans and distinct student members per degree programme and loan month.

    Loans are first counted per (date, programme, student) on the map side,
    so the distinct count groups at most one row per student and day.
    """
    per = (star.fact.groupBy("id_fecha", "id_carrera", "id_alumno").agg(F.count(F.lit(1)).alias("n"))
           .join(_month_of_loan(star), "id_fecha"))
    g = per.groupBy("id_carrera", "mes").agg(F.count_distinct("id_alumno").alias("estudiantes"),
                                             F.sum("n").alias("prestamos"))
    return g.join(star.dim("dim_carrera"), "id_carrera").select("carrera", "mes", "estudiantes", "prestamos")


def category_demand_by_program(star: LoanStar) -> DataFrame:
    """Share of each programme's loans per book category and half-year, for acquisitions.

    Loans without an id or a date do not count.  Categories that differ only in case or accents
    are one.
    """
    terms = star.dim("dim_fecha").where(F.col("fecha").isNotNull()).select(
        "id_fecha", F.year("fecha").alias("anio"), F.when(F.month("fecha") <= 6, 1).otherwise(2).alias("semestre"))
    groups = book_groups(star, "categoria").select("id_libro", "id_categoria_grupo", F.col("categoria_grupo").alias("categoria"))
    per = (star.fact.where(F.col("id_prestamo").isNotNull()).groupBy("id_fecha", "id_carrera", "id_libro")
           .agg(F.count(F.lit(1)).alias("n")).join(terms, "id_fecha").join(groups, "id_libro")
           .groupBy("id_carrera", "anio", "semestre", "id_categoria_grupo", "categoria").agg(F.sum("n").alias("prestamos")))
    whole = per.groupBy("id_carrera", "anio", "semestre").agg(F.sum("prestamos").alias("prestamos_carrera"))
    return (per.join(whole, ["id_carrera", "anio", "semestre"]).join(star.dim("dim_carrera"), "id_carrera")
            .select("carrera", "anio", "semestre", "categoria", "prestamos", "prestamos_carrera",
                    (100 * F.col("prestamos") / F.col("prestamos_carrera")).alias("pct_prestamos")))


def lost_loans(star: LoanStar) -> DataFrame:
    """Loans that are not stored although the feed has a row for them whose total is right.

    This happens when the first row of an id has a wrong total, so that later rows count as
    duplicates.  Lists the first row, the first right one and the number of right ones.
    """
    place, right = F.struct("archivo_origen", "fila_csv"), ~total_is_wrong()
    per = (star.classified.where(F.col("id_prestamo").isNotNull()).groupBy(F.col("id_prestamo").cast("bigint").alias("id_prestamo"))
           .agg(F.min(place).alias("first"), F.min(F.when(right, place)).alias("good"),
                F.count_if(right).alias("filas_correctas"), F.max("valido").alias("stored")))
    return per.where("not stored and filas_correctas > 0").select(
        "id_prestamo", F.col("first.archivo_origen").alias("primer_archivo"), F.col("first.fila_csv").alias("primera_fila_csv"),
        F.col("good.archivo_origen").alias("archivo_correcto"), F.col("good.fila_csv").alias("fila_correcta"), "filas_correctas")


def title_turnover(star: LoanStar) -> DataFrame:
    """Loans per title and month, placed on each title's own timeline.

    Titles group book members by title alone (case and accents aside).
    ``mes_indice`` counts months since the title's first loaned month,
    ``meses_sin_prestamo`` the empty months before this one since the
    previous loaned month, and ``meses_hasta_fin`` the months from this one
    to the last month of the feed, so a title whose last row has a large
    ``meses_hasta_fin`` has stopped circulating.  Windows run per title over
    one row per loaned month, however many loans a title has.
    """
    per = (star.fact.groupBy("id_fecha", "id_libro").agg(F.count(F.lit(1)).alias("n"))
           .join(_month_of_loan(star), "id_fecha")
           .join(book_groups(star, "libro"), "id_libro")
           .groupBy("id_libro_grupo", "libro_grupo", "mes").agg(F.sum("n").alias("prestamos")))
    last = star.dim("dim_fecha").agg(F.max(F.trunc("fecha", "month"))).first()[0]
    title = Window.partitionBy("id_libro_grupo")
    return per.select(
        F.col("libro_grupo").alias("libro"), "mes", "prestamos",
        F.months_between("mes", F.min("mes").over(title)).cast("int").alias("mes_indice"),
        F.coalesce(F.months_between("mes", F.lag("mes").over(title.orderBy("mes"))).cast("int") - 1,
                   F.lit(0)).alias("meses_sin_prestamo"),
        F.months_between(F.lit(last), "mes").cast("int").alias("meses_hasta_fin"))


def branch_fine_collection_rate(star: LoanStar) -> DataFrame:
    """Share of fined loans and mean fine of fined loans per branch and loan month.

    A loan is fined when its total fine is above zero.  The mean is rounded
    half away from zero to cents and is null for a month without fines.
    """
    fined = F.col("total_multa") > 0
    per = (star.fact.groupBy("id_fecha", "id_sede")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(fined).alias("f"),
                F.sum(F.when(fined, F.col("total_multa"))).alias("t"))
           .join(_month_of_loan(star), "id_fecha"))
    g = per.groupBy("id_sede", "mes").agg(F.sum("n").alias("prestamos"), F.sum("f").alias("multados"),
                                          F.sum("t").alias("t"))
    return g.join(star.dim("dim_sede"), "id_sede").select(
        "sede", "mes", "prestamos", "multados",
        (F.col("multados") / F.col("prestamos")).alias("tasa_multados"),
        F.when(F.col("multados") > 0, rounded_mean(F.col("t"), F.col("multados"), 2, 2, "decimal(22,2)"))
        .alias("multa_promedio"))

def date_rollup_loans(star: LoanStar) -> DataFrame:
    """Loans and fines per day, month, year and in total (rollup of the loan date)."""
    per = (star.fact.groupBy("id_fecha").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("total_multa").alias("t"))
           .join(star.dim("dim_fecha"), "id_fecha"))
    return (per.rollup("anio", "mes", "dia")
            .agg(F.sum("n").alias("prestamos"), F.sum("t").cast(SUM2).alias("total_multas")))


def branch_share_of_fines(star: LoanStar) -> DataFrame:
    """Each branch's percentage of all loaded fines and loans."""
    per = (star.fact.groupBy("id_sede").agg(F.sum("total_multa").alias("t"),
                                            F.count(F.lit(1)).alias("n"))
           .join(star.dim("dim_sede"), "id_sede"))
    everything = Window.partitionBy()
    total_t = F.sum("t").over(everything)
    total_n = F.sum("n").over(everything)
    return per.select(
        "sede", F.col("t").cast(SUM2).alias("total_multas"),
        F.when(total_t != 0, F.col("t").cast("double") * 100.0 / total_t.cast("double"))
        .alias("pct_multas"),
        (F.col("n") * 100.0 / total_n).cast("double").alias("pct_prestamos"))


def weekday_loan_profile(star: LoanStar) -> DataFrame:
    """Loans and mean fine per branch and ISO weekday (1 = Monday) of the loan date."""
    per = _by_date_and_branch(star).withColumn(
        "dia_semana", ((F.dayofweek("fecha") + 5) % 7 + 1).cast("int"))
    g = per.groupBy("id_sede", "sede", "dia_semana").agg(F.sum("n").alias("prestamos"),
                                                         F.sum("t").alias("t"))
    return g.select("sede", "dia_semana", "prestamos",
                    rounded_mean(F.col("t"), F.col("prestamos"), 4, 2, "decimal(14,4)")
                    .alias("multa_media"))


def running_fines_by_branch(star: LoanStar) -> DataFrame:
    """Daily fines per branch with the running total over that branch's loan dates."""
    per = _by_date_and_branch(star)
    to_date = Window.partitionBy("id_sede").orderBy("fecha").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.select("sede", "fecha", F.col("t").cast(SUM2).alias("multas_dia"),
                      F.sum(F.col("t").cast(SUM2)).over(to_date).cast("decimal(30,2)")
                      .alias("acumulado"))


def daily_loans_gap_fill(star: LoanStar) -> DataFrame:
    """Loans per branch and calendar day, zero-filled, with a trailing 7-day mean."""
    per = _by_date_and_branch(star)
    span = per.agg(F.min("fecha"), F.max("fecha")).first()
    branches = star.fact.select("id_sede").distinct().join(star.dim("dim_sede"), "id_sede")
    if span[0] is None:
        return per.select("sede", "fecha", F.col("n").alias("prestamos"),
                          F.lit(0.0).alias("media_7")).limit(0)
    calendar = branches.select("id_sede", "sede", F.explode(
        F.sequence(F.lit(span[0]), F.lit(span[1]))).alias("fecha"))
    counts = per.select("id_sede", "fecha", "n")
    filled = (calendar.join(counts, ["id_sede", "fecha"], "left")
              .withColumn("prestamos", F.coalesce("n", F.lit(0)).cast("bigint")))
    week = Window.partitionBy("id_sede").orderBy("fecha").rowsBetween(-6, Window.currentRow)
    return filled.select("sede", "fecha", "prestamos",
                         F.avg("prestamos").over(week).cast("double").alias("media_7"))


def distinct_students_per_branch(star: LoanStar, approximate: bool = False) -> DataFrame:
    """Distinct student members and loans per branch and loan month.

    The approximate count keeps one sketch of bounded size per branch and month.
    """
    months = star.dim("dim_fecha").select("id_fecha", F.trunc("fecha", "month").alias("mes"))
    loans = star.fact.select("id_fecha", "id_sede", "id_alumno").join(months, "id_fecha")
    if approximate:
        name = "estudiantes_aprox"
        g = loans.groupBy("id_sede", "mes").agg(
            F.approx_count_distinct("id_alumno", 0.01).cast("double").alias(name), F.count(F.lit(1)).alias("prestamos"))
    else:
        name = "estudiantes"
        g = (loans.groupBy("id_sede", "mes", "id_alumno").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("id_sede", "mes").agg(F.count(F.lit(1)).alias(name), F.sum("n").alias("prestamos")))
    return g.join(star.dim("dim_sede"), "id_sede").select("sede", "mes", name, "prestamos")


def program_category_cube(star: LoanStar) -> DataFrame:
    """Loans and fines for every programme and category, with subtotals and total."""
    per = (star.fact.groupBy("id_carrera", "id_libro")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_multa").alias("t"))
           .join(star.dim("dim_carrera"), "id_carrera")
           .join(book_groups(star, "categoria"), "id_libro"))
    g = (per.cube("carrera", F.col("categoria_grupo").alias("categoria"))
         .agg(F.grouping_id().alias("nivel"), F.sum("n").alias("prestamos"),
              F.sum("t").cast(SUM2).alias("total_multas")))
    return g.select("carrera", "categoria", F.col("nivel").cast("int"), "prestamos", "total_multas")


# --- members and their behaviour ------------------------------------------

def _students_named(star: LoanStar, keep_missing: bool) -> DataFrame:
    students = star.dim("dim_alumno")
    if keep_missing:
        return students
    return students.where(F.col("alumno") != F.lit(star.missing_label))


def student_fine_ranking(star: LoanStar, umbral: str = "500.00") -> DataFrame:
    """Students whose summed fines reach ``umbral``, ranked by total (1, 1, 3)."""
    per = (star.fact.groupBy("id_alumno").agg(F.count(F.lit(1)).alias("prestamos"),
                                              _sum2().alias("total_multas"))
           .where(F.col("total_multas") >= F.lit(umbral).cast(SUM2)))
    ranked = rank_by(per, [F.col("total_multas").desc()], "rango", "rank")
    return (ranked.join(star.dim("dim_alumno"), "id_alumno")
            .select("alumno", "prestamos", "total_multas", "rango"))


def repeat_borrowers(star: LoanStar) -> DataFrame:
    """Student and book members with two or more loans, first and last dates."""
    per = (star.fact.join(star.dim("dim_fecha").select("id_fecha", "fecha"), "id_fecha")
           .groupBy("id_alumno", "id_libro")
           .agg(F.count(F.lit(1)).alias("prestamos"), F.min("fecha").alias("primera"),
                F.max("fecha").alias("ultima"))
           .where(F.col("prestamos") >= 2))
    return (per.join(star.dim("dim_alumno"), "id_alumno").join(star.dim("dim_libro"), "id_libro")
            .select("alumno", "libro", "categoria", "prestamos", "primera", "ultima"))


def student_program_conflicts(star: LoanStar) -> DataFrame:
    """Named students whose loans carry two or more programmes, main one flagged."""
    per = star.fact.groupBy("id_alumno", "id_carrera").agg(F.count(F.lit(1)).alias("prestamos"))
    w = Window.partitionBy("id_alumno")
    top = Window.partitionBy("id_alumno").orderBy(F.col("prestamos").desc(), F.col("id_carrera"))
    marked = (per.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2)
              .withColumn("principal", F.row_number().over(top) == 1))
    return (marked.join(_students_named(star, False), "id_alumno")
            .join(star.dim("dim_carrera"), "id_carrera")
            .select("alumno", "carrera", "prestamos", "principal"))


def book_category_conflicts(star: LoanStar) -> DataFrame:
    """Book members whose title also appears under another category."""
    per = star.fact.groupBy("id_libro").agg(F.count(F.lit(1)).alias("prestamos"))
    members = per.join(star.dim("dim_libro"), "id_libro")
    w = Window.partitionBy(fold("libro"))
    return (members.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2)
            .select("id_libro", "libro", "categoria", "prestamos"))


def new_students_by_month(star: LoanStar) -> DataFrame:
    """Student cohorts by month of first loan, and how many borrow in a later month."""
    months = (star.fact.join(star.dim("dim_fecha"), "id_fecha")
              .groupBy("id_alumno").agg(F.min(F.trunc("fecha", "month")).alias("cohorte"),
                                        F.max(F.trunc("fecha", "month")).alias("_ultimo")))
    named = months.join(_students_named(star, False).select("id_alumno"), "id_alumno")
    return (named.groupBy("cohorte")
            .agg(F.count(F.lit(1)).alias("nuevos"),
                 F.count_if(F.col("_ultimo") > F.col("cohorte")).alias("regresan")))


def student_loan_history(star: LoanStar) -> DataFrame:
    """Per student member, all loans ordered by date then id: ids, dates, titles."""
    rows = (star.fact.join(star.dim("dim_fecha").select("id_fecha", "fecha"), "id_fecha")
            .join(star.dim("dim_libro").select("id_libro", "libro"), "id_libro")
            .select("id_alumno", F.struct("fecha", "id_prestamo", "libro").alias("p")))
    g = rows.groupBy("id_alumno").agg(F.array_sort(F.collect_list("p")).alias("h"))
    return (g.join(star.dim("dim_alumno"), "id_alumno")
            .select("alumno", F.size("h").cast("bigint").alias("prestamos"),
                    F.transform("h", lambda x: x["id_prestamo"]).alias("ids"),
                    F.transform("h", lambda x: x["fecha"]).alias("fechas"),
                    F.transform("h", lambda x: x["libro"]).alias("libros")))


def top_books_per_branch(star: LoanStar, k: int = 3) -> DataFrame:
    """Per branch, the book members with the ``k`` highest loan counts (dense ranks)."""
    per = star.fact.groupBy("id_sede", "id_libro").agg(F.count(F.lit(1)).alias("prestamos"))
    w = Window.partitionBy("id_sede").orderBy(F.col("prestamos").desc())
    ranked = per.withColumn("rango", F.dense_rank().over(w)).where(F.col("rango") <= k)
    return (ranked.join(star.dim("dim_sede"), "id_sede").join(star.dim("dim_libro"), "id_libro")
            .select("sede", "libro", "categoria", "prestamos", F.col("rango").cast("int")))


def fine_outliers(star: LoanStar, sigmas: float = 3.0) -> DataFrame:
    """Loans whose total fine exceeds their category's mean by more than ``sigmas`` deviations."""
    groups = book_groups(star, "categoria")
    loans = star.fact.select("id_prestamo", "id_libro", "total_multa").join(groups, "id_libro")
    stats = loans.groupBy("id_categoria_grupo").agg(
        F.avg(F.col("total_multa").cast("double")).alias("m"),
        F.stddev_pop(F.col("total_multa").cast("double")).alias("s"))
    x = F.col("total_multa").cast("double")
    return (loans.join(stats, "id_categoria_grupo")
            .where((F.col("s") > 0) & (x > F.col("m") + F.lit(sigmas) * F.col("s")))
            .select("id_prestamo", F.col("categoria_grupo").alias("categoria"), "total_multa",
                    ((x - F.col("m")) / F.col("s")).alias("z")))


def approx_fine_quantiles(star: LoanStar, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total fines per category."""
    loans = star.fact.select("id_libro", "total_multa").join(book_groups(star, "categoria"), "id_libro")
    g = loans.groupBy("id_categoria_grupo", "categoria_grupo").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("total_multa").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select(F.col("categoria_grupo").alias("categoria"), "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_books(star: LoanStar, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all loans, with their loan counts.

    Counts are gathered per book member with map-side partial aggregation
    (memory bounded by the number of members per task) and merged per title.
    """
    per = star.fact.groupBy("id_libro").agg(F.count(F.lit(1)).alias("n"))
    titles = (per.join(book_groups(star, "libro"), "id_libro")
              .groupBy("id_libro_grupo", "libro_grupo").agg(F.sum("n").alias("n")))
    total = Window.partitionBy()
    return (titles.withColumn("_all", F.sum("n").over(total))
            .where(F.col("n") >= F.lit(share) * F.col("_all"))
            .select(F.col("libro_grupo").alias("libro"), F.col("n").cast("bigint").alias("prestamos_aprox")))


def _keep_hash(key: str, seed: int):
    """A uniform number in [0, 1) fixed by the key and seed, independent of partitioning."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(float(2 ** 63))


def sampled_fine_estimate(star: LoanStar, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Total fines per branch estimated from a seeded Bernoulli sample of loans."""
    kept = star.fact.where(_keep_hash("id_prestamo", seed) < F.lit(fraction))
    per = kept.groupBy("id_sede").agg(F.count(F.lit(1)).alias("muestra"),
                                      F.sum("total_multa").alias("t"))
    branches = star.fact.select("id_sede").distinct()
    return (branches.join(per, "id_sede", "left").join(star.dim("dim_sede"), "id_sede")
            .select("sede", F.coalesce("muestra", F.lit(0)).cast("bigint").alias("muestra"),
                    (F.coalesce(F.col("t").cast("double"), F.lit(0.0)) / F.lit(fraction))
                    .alias("total_estimado")))


def stratified_loan_sample(star: LoanStar, k: int = 50, seed: int = 42, salts: int = 64) -> DataFrame:
    """Up to ``k`` loans per branch chosen uniformly at random for a given seed.

    Loans are ordered by a seeded hash of their id; the ``k`` smallest per
    branch are kept.  The choice is made first inside ``salts`` slices of each
    branch, then over the slice winners, so a branch holding a large share of
    the loans never lands in a single window task.
    """
    u = _keep_hash("id_prestamo", seed)
    loans = star.fact.select("id_sede", "id_prestamo", "total_multa").withColumn("_u", u)
    sliced = loans.withColumn("_s", F.pmod(F.xxhash64("id_prestamo"), F.lit(salts)))
    first = Window.partitionBy("id_sede", "_s").orderBy("_u", "id_prestamo")
    winners = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy("id_sede").orderBy("_u", "id_prestamo")
    chosen = winners.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
    return (chosen.join(star.dim("dim_sede"), "id_sede")
            .select("sede", "id_prestamo", "total_multa"))


def calendar_bounds(df: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest value of a date column (two scalars)."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]



# --- borrowing networks -----------------------------------------------------

def _named_student_titles(star: LoanStar) -> DataFrame:
    """Distinct (named student, title group) pairs of loaded loans."""
    titles = book_groups(star, "libro")
    return (star.fact.select("id_alumno", "id_libro")
            .join(_students_named(star, False).select("id_alumno"), "id_alumno")
            .join(titles, "id_libro")
            .select("id_alumno", "id_libro_grupo", "libro_grupo").distinct())


def book_co_borrowing(star: LoanStar, min_students: int = 2) -> DataFrame:
    """Pairs of titles borrowed by the same named students, counted by shared students."""
    from starload.operators.graph import cooccurrence

    pairs = _named_student_titles(star)
    counts = cooccurrence(pairs, "id_alumno", "id_libro_grupo").where(F.col("n") >= min_students)
    names = pairs.select("id_libro_grupo", "libro_grupo").distinct()
    na = names.select(F.col("id_libro_grupo").alias("item_a"), F.col("libro_grupo").alias("x"))
    nb = names.select(F.col("id_libro_grupo").alias("item_b"), F.col("libro_grupo").alias("y"))
    j = counts.join(na, "item_a").join(nb, "item_b")
    return j.select(F.least("x", "y").alias("libro_a"), F.greatest("x", "y").alias("libro_b"),
                    F.col("n").cast("bigint").alias("estudiantes"))


def book_rank_co_borrow(star: LoanStar) -> DataFrame:
    """Titles ranked by weighted PageRank over the co-borrowing graph."""
    from starload.operators.graph import weighted_pagerank

    edges = book_co_borrowing(star).select(F.col("libro_a").alias("src"), F.col("libro_b").alias("dst"),
                                           F.col("estudiantes").cast("double").alias("w"))
    scores = weighted_pagerank(edges)
    ranked = rank_by(scores, [F.col("s").desc(), F.col("node")], "rango", "row_number")
    return ranked.select(F.col("node").alias("libro"), F.col("s").alias("puntaje"), "rango")


def student_book_components(star: LoanStar) -> DataFrame:
    """Named students grouped into components linked through shared book members."""
    from starload.operators.graph import connected_components

    named = _students_named(star, False)
    links = star.fact.select("id_alumno", "id_libro").join(named.select("id_alumno"), "id_alumno")
    comps = connected_components(links, "id_alumno", "id_libro")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return (comps.join(sizes, "component").join(named, F.col("node") == F.col("id_alumno"))
            .select("id_alumno", "alumno", F.col("component").alias("componente"), "tamano"))
