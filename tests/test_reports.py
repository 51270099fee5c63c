from decimal import Decimal

import pytest

from starload.plans import analytics as A
from starload.plans.star import LoanStar
from tests.conftest import feed_frame
from tests.fixtures import SAMPLE


@pytest.fixture(scope="module")
def star(spark):
    return LoanStar(feed_frame(spark, SAMPLE))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_and_dimensions(star):
    assert (A.loan_count(star).first()[0], A.reject_count(star).first()[0]) == (6, 2)
    sizes = {n: star.dim(n).count() for n in ["dim_alumno", "dim_carrera", "dim_libro", "dim_sede", "dim_fecha"]}
    assert sizes == {"dim_alumno": 4, "dim_carrera": 3, "dim_libro": 4, "dim_sede": 2, "dim_fecha": 4}


def test_fines(star):
    assert rows(A.fines_by_program(star)) == [("LAW", Decimal("29.50")), ("ART", Decimal("15.00")), ("MED", Decimal("10.00"))]
    assert rows(A.fines_by_category(star)) == [
        ("Travel", Decimal("25.00")), ("Science", Decimal("17.50")), ("Theatre", Decimal("12.00"))]
    assert rows(A.top_books_by_fines(star)) == [
        ("Maps", Decimal("25.00")), ("Masks", Decimal("12.00")), ("Bones", Decimal("10.00")), ("Tides", Decimal("7.50"))]


def test_branches(star):
    assert rows(A.avg_days_by_branch(star)) == [("Hill", Decimal("6.0000")), ("Harbour", Decimal("5.0000"))]
    assert rows(A.loans_by_branch(star)) == [("Harbour", 4), ("Hill", 2)]
    exact = {r.sede: r.estudiantes for r in A.distinct_students_per_branch(star).collect()}
    near = {r.sede: (r.estudiantes_aprox, r.prestamos) for r in A.distinct_students_per_branch(star, approximate=True).collect()}
    assert exact == {"Harbour": 3, "Hill": 2} and near == {"Harbour": (3.0, 4), "Hill": (2.0, 2)}


def test_loan_detail_is_oldest_first(star):
    found = A.loan_detail(star).collect()
    assert [str(r.fecha) for r in found] == ["2026-03-02", "2026-03-02", "2026-03-03", "2026-03-05", "2026-03-05", "2026-03-09"]
    assert found[-1].total_multa == Decimal("10.00")


def test_category_demand(star):
    got = {(r.carrera, r.categoria): (r.anio, r.semestre, r.prestamos, r.prestamos_carrera, round(r.pct_prestamos, 2))
           for r in A.category_demand_by_program(star).collect()}
    assert got == {("LAW", "Science"): (2026, 1, 1, 3, 33.33), ("LAW", "Travel"): (2026, 1, 1, 3, 33.33),
                   ("LAW", "Theatre"): (2026, 1, 1, 3, 33.33), ("ART", "Science"): (2026, 1, 1, 2, 50.0),
                   ("ART", "Travel"): (2026, 1, 1, 2, 50.0), ("MED", "Science"): (2026, 1, 1, 1, 100.0)}


def test_lost_loans(spark):
    wrong, right = ("9", "2026-03-09", "E", "M", "B", "S", "2", "2", "H", "5"), ("9", "2026-03-09", "E", "M", "B", "S", "2", "2", "H", "4")
    feed = feed_frame(spark, [*SAMPLE, wrong, right, right])
    assert rows(A.lost_loans(LoanStar(feed))) == [(9, "feed.csv", 10, "feed.csv", 11, 2)]
