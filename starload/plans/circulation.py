"""Reports on students and copies over time: copies needed, misspelt names and programme histories."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.plans.analytics import book_groups
from starload.plans.star import LoanStar
from starload.schema import MISSING_LABEL


def _dated_loans(star: LoanStar) -> DataFrame:
    """Loans that have an id and a date, with the date."""
    loans = star.fact.where(F.col("id_prestamo").isNotNull())
    return loans.join(star.dim("dim_fecha").select("id_fecha", "fecha"), "id_fecha")


def _known(label: str) -> Column:
    return F.lower(F.col(label)) != MISSING_LABEL


def copies_needed(star: LoanStar) -> DataFrame:
    """The most copies of each title out on one day, per branch, and the first such day.

    A loan is out from its date on for ``dias_prestamo`` days.  Starts and ends are first summed per
    day, so even the busiest title has no more rows than the calendar has days.  Titles are grouped
    across categories, case and accents; loans without a title or branch are left out.
    """
    loans = _dated_loans(star).where("dias_prestamo > 0")
    steps = loans.select("id_sede", "id_libro", F.inline(F.array(
        F.struct(F.col("fecha").alias("dia"), F.lit(1).alias("cambio")),
        F.struct(F.expr("date_add(fecha, dias_prestamo)").alias("dia"), F.lit(-1).alias("cambio")))))
    titles = book_groups(star, "libro").where(_known("libro_grupo")).select("id_libro", "id_libro_grupo", "libro_grupo")
    daily = (steps.groupBy("id_sede", "id_libro", "dia").agg(F.sum("cambio").alias("cambio"))
             .join(titles, "id_libro").groupBy("id_sede", "id_libro_grupo", "libro_grupo", "dia").agg(F.sum("cambio").alias("cambio")))
    so_far = Window.partitionBy("id_sede", "id_libro_grupo").orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    most = (daily.withColumn("fuera", F.sum("cambio").over(so_far)).groupBy("id_sede", "id_libro_grupo", "libro_grupo")
            .agg(F.min(F.struct((-F.col("fuera")).alias("menos"), "dia")).alias("pico")))
    return most.join(star.dim("dim_sede").where(_known("sede")), "id_sede").select(
        "sede", F.col("libro_grupo").alias("libro"), (-F.col("pico.menos")).cast("bigint").alias("ejemplares"),
        F.col("pico.dia").alias("primer_dia"))


def plain_letters(text: Column) -> Column:
    """Text in lower case without accents, for Latin letters."""
    marked = [chr(c) for c in range(0xC0, 0x250) if unicodedata.decomposition(chr(c)) and chr(c) == chr(c).lower()]
    plain = [unicodedata.normalize("NFD", c)[0] for c in marked]
    return F.translate(F.lower(text), "".join(marked), "".join(plain))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether one letter added, dropped or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = F.expr(f"length({a}) = length({b}) and exists(sequence(1, greatest(length({a}) - 1, 1)), i -> {a} = "
                     f"concat(left({b}, i - 1), substring({b}, i + 1, 1), substring({b}, i, 1), substring({b}, i + 2)))")
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b) == 1) | swapped)


def name_typos(star: LoanStar) -> DataFrame:
    """Pairs of students whose names differ by one typing error, the one with more loans first.

    Two such names become equal when one letter is left out of each, or of the longer one.  Names
    are compared only if they share such a shortened form, of which a name has one per letter, so
    no two arbitrary names meet.  Case and accents don't matter.
    """
    loans = _dated_loans(star).groupBy("id_alumno").agg(F.count(F.lit(1)).alias("prestamos"))
    names = star.dim("dim_alumno").where(_known("alumno")).join(loans, "id_alumno").withColumn("llano", plain_letters(F.col("alumno")))
    forms = names.select("id_alumno", "llano", F.explode(F.expr(
        "array_distinct(transform(sequence(0, length(llano)), i -> if(i = 0, llano, concat(left(llano, i - 1), substring(llano, i + 1)))))"
    )).alias("forma"))
    left = forms.select("forma", F.col("id_alumno").alias("a"), F.col("llano").alias("llano_a"))
    right = forms.select("forma", F.col("id_alumno").alias("b"), F.col("llano").alias("llano_b"))
    pairs = left.join(right, "forma").where(F.col("a") < F.col("b")).where(one_edit_apart("llano_a", "llano_b")).select("a", "b").distinct()
    one = names.select(F.col("id_alumno").alias("a"), F.struct("prestamos", "alumno").alias("uno"))
    two = names.select(F.col("id_alumno").alias("b"), F.struct("prestamos", "alumno").alias("dos"))
    first = F.col("uno.prestamos") >= F.col("dos.prestamos")
    return (pairs.join(one, "a").join(two, "b")
            .select(F.when(first, F.col("uno")).otherwise(F.col("dos")).alias("mas"), F.when(first, F.col("dos")).otherwise(F.col("uno")).alias("menos"))
            .select(F.col("mas.alumno").alias("alumno"), F.col("menos.alumno").alias("variante"), F.col("mas.prestamos").alias("prestamos"),
                    F.col("menos.prestamos").alias("prestamos_variante")))


def program_history(star: LoanStar) -> DataFrame:
    """Periods in which a student belonged to one degree programme, and the loans made in each.

    The programme on a loan date is that of the day's loan with the largest id, missing programmes
    aside.  A period begins where the programme changes and lasts until the day before the next;
    the last has no end.  ``otros`` counts its loans that name another programme or none.  Loans
    are first counted per student, day and programme, which bounds what one student's rows can be.
    """
    programs = star.dim("dim_carrera").select("id_carrera", "carrera", _known("carrera").alias("conocida"))
    students = star.dim("dim_alumno").where(_known("alumno"))
    counts = (_dated_loans(star).groupBy("id_alumno", "fecha", "id_carrera")
              .agg(F.count(F.lit(1)).alias("n"), F.max("id_prestamo").alias("ultimo"))
              .join(programs, "id_carrera").join(students.select("id_alumno"), "id_alumno"))
    same_day = Window.partitionBy("id_alumno", "fecha")
    known = F.when(F.col("conocida"), F.col("id_carrera"))
    daily = counts.withColumn("actual", F.max_by(known, F.when(F.col("conocida"), F.col("ultimo"))).over(same_day)).withColumn(
        "dia", F.unix_date("fecha"))
    order = Window.partitionBy("id_alumno").orderBy("dia")
    before = F.last("actual", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -1))
    changes = daily.withColumn("inicio", F.when(F.col("actual").isNotNull() & ~F.col("actual").eqNullSafe(before), F.col("fecha")))
    until = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = changes.withColumn("desde", F.max("inicio").over(until)).withColumn("periodo", F.max_by("actual", "inicio").over(until))
    periods = placed.where("desde is not null").groupBy("id_alumno", "desde", "periodo").agg(
        F.sum("n").alias("prestamos"), F.sum(F.when(F.col("id_carrera") == F.col("periodo"), 0).otherwise(F.col("n"))).alias("otros"))
    following = F.lead("desde").over(Window.partitionBy("id_alumno").orderBy("desde"))
    return (periods.withColumn("hasta", F.date_sub(following, 1)).join(students, "id_alumno")
            .join(programs.select(F.col("id_carrera").alias("periodo"), "carrera"), "periodo")
            .select("alumno", "desde", "hasta", "carrera", "prestamos", "otros"))
