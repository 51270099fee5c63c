from decimal import Decimal

from pyspark.sql import functions as F

from starload.plans import analytics as A
from starload.plans.star import LoanStar
from starload.schema import REASON_BAD_TOTAL, REASON_DUPLICATE
from tests.conftest import feed_frame
from tests.fixtures import EDGE


def classes(star):
    return {r.fila_csv: r.motivo for r in star.classified.select("fila_csv", "motivo").collect()}


def test_edge_feed_classification(spark):
    star = LoanStar(feed_frame(spark, EDGE))
    got = classes(star)
    assert got == {
        2: None, 3: None, 4: REASON_BAD_TOTAL, 5: REASON_DUPLICATE, 6: REASON_DUPLICATE,
        7: REASON_BAD_TOTAL, 8: REASON_BAD_TOTAL, 9: None, 10: None, 11: REASON_BAD_TOTAL, 12: None,
    }


def test_edge_feed_dimensions(spark):
    star = LoanStar(feed_frame(spark, EDGE))
    students = sorted(tuple(r) for r in star.dim("dim_alumno").collect())
    assert students == [(1, "José Peña"), (2, "nan"), (3, "Student C")]
    books = sorted(tuple(r) for r in star.dim("dim_libro").collect())
    assert books == [(1, "Book A", "Cat X"), (2, "Book A", "Cat Y"), (3, 'Book, "C"', "Cat X"),
                     (4, "Book B", "Cat X")]
    dates = {r.fecha.isoformat(): r.id_fecha for r in star.dim("dim_fecha").collect()}
    assert dates == {"2026-01-05": 1, "2026-01-07": 2, "2026-01-08": 3, "2026-01-02": 4}


def test_edge_feed_fact_and_top_books(spark):
    star = LoanStar(feed_frame(spark, EDGE))
    fact = {r.id_prestamo: r for r in star.fact.collect()}
    assert sorted(fact) == [1, 2, 6, 7, 9]
    assert fact[7].dias_prestamo == 2
    assert fact[9].total_multa == Decimal("-10.00")
    assert all(v is not None for r in fact.values() for v in r)
    top = {r.libro: r.total_multa for r in A.top_books_by_fines(star).collect()}
    assert top["Book A"] == Decimal("15.00")


def test_counts_add_up(spark):
    star = LoanStar(feed_frame(spark, EDGE))
    n = star.classified.count()
    assert n == A.loan_count(star).first()[0] + A.reject_count(star).first()[0]


def test_whitespace_and_tokens(spark):
    # Tab, no-break space and ideographic space padding; a missing token; a date with a time.
    rows = [("10", " 2026-02-03 10:11:12\t", " Ana　", "P", "B", "C", "1", "1", "NA", "1"),
            ("11", "2026-02-30", "   ", "P", "B", "C", " 1 ", "2,5", "S", "1")]
    clean = {r.id_prestamo: r for r in LoanStar(feed_frame(spark, rows)).clean.collect()}
    assert clean[10].alumno == "Ana"
    assert clean[10].sede == "nan"
    assert str(clean[10].fecha_prestamo) == "2026-02-03"
    assert clean[11].fecha_prestamo is None
    assert clean[11].alumno == ""
    assert clean[11].dias_prestamo == 1.0
    assert clean[11].multa_diaria is None


def test_placeholder_id_is_ordinary(spark):
    rows = [("0", "2026-01-01", "A", "P", "B", "C", "1", "1", "S", "1")] * 3
    got = classes(LoanStar(feed_frame(spark, rows)))
    assert got == {2: None, 3: REASON_DUPLICATE, 4: REASON_DUPLICATE}


def test_partition_count_changes_nothing(spark):
    feed = feed_frame(spark, EDGE)
    one = sorted(tuple(r) for r in LoanStar(feed.coalesce(1)).fact.collect())
    many = sorted(tuple(r) for r in LoanStar(feed.repartition(7)).fact.collect())
    assert one == many
    assert F is not None
