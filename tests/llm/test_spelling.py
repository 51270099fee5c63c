import itertools
import random
from collections import Counter

from starload.llm.spelling import letter_runs, one_edit_pairs, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_the_machine_accepts_exactly_the_pairs_one_edit_apart():
    rnd = random.Random(1)
    for _ in range(200):
        words = sorted({"".join(rnd.choice("abc") for _ in range(rnd.randrange(0, 6))) for _ in range(rnd.randrange(1, 60))})
        pairs = one_edit_pairs(words)
        assert len(pairs) == len({frozenset(p) for p in pairs})
        assert {frozenset(p) for p in pairs} == {frozenset(p) for p in itertools.combinations(words, 2) if near(*p)}


def test_variants_equal_a_comparison_of_all_words(spark):
    rnd = random.Random(2)
    counts = Counter()
    while len(counts) < 400:
        counts["".join(rnd.choice("abé") for _ in range(rnd.randrange(1, 10)))] += rnd.choice([1, 2, 2, 25, 300])
    counts["z" * 3000] = 40
    counts["z" * 1400 + "y" + "z" * 1599] = 2
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 3
    df = spark.createDataFrame(rows, "word string, n string").repartition(6)
    words = {w: n for w, n in counts.items() if n >= 2}
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 10 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    want = {(w, form[w], root(w), n, len(close[w]), words.get(form[w])) for w, n in words.items()}
    assert {tuple(r) for r in spelling_variants(df).collect()} == want
    assert any(form[w] and form[form[w]] for w in words)
    assert spelling_variants(df.limit(0)).count() == 0


def test_runs_are_whole_and_lower_cased_in_ascii_only(spark):
    df = spark.createDataFrame([(1, "Überall1ABCDEFGÉ,short abcdefgh", "a"), (2, None, "b"), (3, "", None)],
                               "doc_id bigint, text string, run string")
    assert sorted(map(tuple, letter_runs(df).collect())) == [(1, "abcdefgh"), (1, "abcdefgÉ"), (1, "Überall")]
