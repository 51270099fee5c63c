"""Monthly programme, title and fine reports against brute force over a small feed.

All names and values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from starload.plans import analytics as A
from starload.plans.star import LoanStar
from tests.conftest import feed_frame

# Two months apart for 'Book A', a case variant of its title, a zero fine,
# a rejected wrong total and a repeated id.
FEED = [
    ("1", "2026-01-05", "Ana", "P1", "Book A", "Cat X", "2", "5", "North", "10"),
    ("2", "2026-01-20", "Ana", "P1", "BOOK A", "Cat Y", "1", "0", "North", "0"),
    ("3", "2026-01-21", "Luis", "P1", "Book B", "Cat X", "3", "1.5", "South", "4.5"),
    ("4", "2026-03-02", "Luis", "P2", "Book A", "Cat X", "2", "5", "North", "10"),
    ("5", "2026-03-03", "Eva", "P2", "Book B", "Cat X", "1", "5", "North", "7"),
    ("4", "2026-03-04", "Eva", "P2", "Book B", "Cat X", "1", "5", "North", "5"),
    ("6", "2026-04-09", "Eva", "P1", "Book B", "Cat X", "4", "0.25", "North", "1"),
]


def star(spark):
    return LoanStar(feed_frame(spark, FEED))


def test_student_activity_by_program(spark):
    got = {(r.carrera, r.mes): (r.estudiantes, r.prestamos)
           for r in A.student_activity_by_program(star(spark)).collect()}
    assert got == {("P1", dt.date(2026, 1, 1)): (2, 3), ("P2", dt.date(2026, 3, 1)): (1, 1),
                   ("P1", dt.date(2026, 4, 1)): (1, 1)}


def test_title_turnover(spark):
    got = {(r.libro, r.mes): (r.prestamos, r.mes_indice, r.meses_sin_prestamo, r.meses_hasta_fin)
           for r in A.title_turnover(star(spark)).collect()}
    assert got == {
        ("Book A", dt.date(2026, 1, 1)): (2, 0, 0, 3),
        ("Book A", dt.date(2026, 3, 1)): (1, 2, 1, 1),
        ("Book B", dt.date(2026, 1, 1)): (1, 0, 0, 3),
        ("Book B", dt.date(2026, 4, 1)): (1, 3, 2, 0),
    }


def test_branch_fine_collection_rate(spark):
    got = {(r.sede, r.mes): (r.prestamos, r.multados, r.tasa_multados, r.multa_promedio)
           for r in A.branch_fine_collection_rate(star(spark)).collect()}
    assert got == {
        ("North", dt.date(2026, 1, 1)): (2, 1, 0.5, Decimal("10.00")),
        ("South", dt.date(2026, 1, 1)): (1, 1, 1.0, Decimal("4.50")),
        ("North", dt.date(2026, 3, 1)): (1, 1, 1.0, Decimal("10.00")),
        ("North", dt.date(2026, 4, 1)): (1, 1, 1.0, Decimal("1.00")),
    }
