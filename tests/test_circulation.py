import datetime as dt
import itertools
import random
import unicodedata
from collections import Counter, defaultdict

from starload.plans.circulation import copies_needed, name_typos, program_history
from starload.plans.star import LoanStar
from tests.conftest import feed_frame

DAY = dt.timedelta(days=1)
FIRST = dt.date(2026, 1, 1)


def star_of(spark, records):
    return LoanStar(feed_frame(spark, records)).materialize().complete()


def loan(i, day, student="Ada Fern", program="LAW", title="Maps", category="Travel", days=1, branch="Hill"):
    return (str(i), str(FIRST + day * DAY), student, program, title, category, str(days), "0", branch, "0")


def test_copies_equal_a_count_of_every_day(spark):
    rnd = random.Random(1)
    records = [loan(i, rnd.randrange(40), title=rnd.choice(["Maps", "MAPS", "Máps", "Tides", "NaN"]), category=rnd.choice("AB"),
                    days=rnd.randrange(-1, 15), branch=rnd.choice(["Hill", "Quay", "nan"])) for i in range(1, 300)]
    out = defaultdict(Counter)
    label = next(r[4] for r in records if r[4].lower() not in ("tides", "nan"))
    for _, day, _, _, title, _, days, _, branch, _ in records:
        if title != "NaN" and branch != "nan":
            for k in range(int(days)):
                out[branch, "Tides" if title == "Tides" else label][dt.date.fromisoformat(day) + k * DAY] += 1
    want = {(*key, max(c.values()), min(d for d in c if c[d] == max(c.values()))) for key, c in out.items()}
    assert {tuple(r) for r in copies_needed(star_of(spark, records)).collect()} == want


def edited(a, b):
    plain = ["".join(c for c in unicodedata.normalize("NFD", x.lower()) if not unicodedata.combining(c)) for x in (a, b)]
    a, b = sorted(plain, key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def test_typos_equal_a_comparison_of_all_names(spark):
    rnd = random.Random(2)
    names = {"".join(rnd.choice("aáb") for _ in range(rnd.randrange(1, 7))).title() for _ in range(120)}
    members = {}
    for n in sorted(names, key=lambda _: rnd.random()):
        members.setdefault("".join(c for c in unicodedata.normalize("NFD", n.lower()) if not unicodedata.combining(c)), n)
    loans = {n: rnd.randrange(1, 4) for n in members.values()}
    order = list(loans)
    records = [loan(i, 0, student=n) for i, n in enumerate((n for n in order for _ in range(loans[n])), 1)] + [loan(999, 0, student=None)]
    want = set()
    for a, b in itertools.combinations(order, 2):
        if edited(a, b):
            a, b = (a, b) if loans[a] >= loans[b] else (b, a)
            want.add((a, b, loans[a], loans[b]))
    assert len(want) > 50
    assert [tuple(r) for r in name_typos(star_of(spark, records)).collect() if tuple(r) not in want] == []
    assert name_typos(star_of(spark, records)).count() == len(want)


def test_every_loan_lies_in_the_period_valid_on_its_date(spark):
    rnd = random.Random(3)
    records = [loan(i, rnd.randrange(30), student=rnd.choice(["Ada", "Bo", "Cy", "nan"]), program=rnd.choice(["LAW", "ART", "nan"])) for i in range(1, 120)]
    want = set()
    for student in ("Ada", "Bo", "Cy"):
        own = [(dt.date.fromisoformat(r[1]), int(r[0]), r[3]) for r in records if r[2] == student]
        periods = []
        for day in sorted({d for d, _, _ in own}):
            known = [(i, p) for d, i, p in own if d == day and p != "nan"]
            if known and (not periods or periods[-1][1] != max(known)[1]):
                periods.append((day, max(known)[1]))
        for (start, program), following in zip(periods, [*periods[1:], None]):
            end = following[0] - DAY if following else None
            inside = [p for d, _, p in own if d >= start and (end is None or d <= end)]
            want.add((student, start, end, program, len(inside), sum(p != program for p in inside)))
    assert {tuple(r) for r in program_history(star_of(spark, records)).collect()} == want
