import datetime as dt

from starload.plans import forecast as FC
from starload.plans.star import LoanStar
from tests.conftest import feed_frame


def _weekly_feed(spark, days=84):
    # made-up loans with a fixed weekly pattern: Sala Norte lends 3 on Mondays, 1 on other
    # weekdays and none on Sundays; Sala Sur lends 2 every day
    rows, n = [], 0
    start = dt.date(2026, 1, 5)
    for d in range(days):
        day = start + dt.timedelta(days=d)
        counts = {"Sala Norte": 3 if day.weekday() == 0 else (0 if day.weekday() == 6 else 1), "Sala Sur": 2}
        for sede, c in counts.items():
            for _ in range(c):
                n += 1
                rows.append((str(n), day.isoformat(), f"Alumno {n % 9}", "IDGS", "Libro", "Cat", "2", "5",
                             sede, "10"))
    return LoanStar(feed_frame(spark, rows)).materialize(), start + dt.timedelta(days=days - 1)


def test_back_test_reproduces_a_weekly_pattern(spark):
    star, last = _weekly_feed(spark)
    until = last - dt.timedelta(days=28)
    got = {(r.sede, r.fecha): r.prevision for r in FC.forecast_branch_demand(star, until=until).collect()}
    actual = {(r.id_sede, r.fecha): r.prestamos for r in FC.daily_branch_loans(star).collect()}
    names = {r.id_sede: r.sede for r in star.dim("dim_sede").collect()}
    assert len(got) == 2 * 28
    assert min(f for _, f in got) == until + dt.timedelta(days=1)
    for (sede, fecha), value in got.items():
        key = next(k for k, v in names.items() if v == sede)
        assert value == actual.get((key, fecha), 0)


def test_forecast_starts_after_the_last_loan(spark):
    star, last = _weekly_feed(spark, days=20)
    rows = FC.forecast_branch_demand(star, horizon=7).collect()
    assert sorted({r.fecha for r in rows}) == [last + dt.timedelta(days=i) for i in range(1, 8)]
