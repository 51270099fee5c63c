import random

import numpy as np

from starload.llm.repeated_passages import (GAP_COST, LONGEST_GAP, PERIOD, SEED, chains, drop_passages, repeated_passages, repetitions,
                                            spread)


def prose(rnd, n):
    return [rnd.choice(["the", "of", *(f"w{i}" for i in range(3000))]) for _ in range(n)]


def test_shared_passages_are_found_and_cut(spark):
    rnd = random.Random(3)
    shared = [prose(rnd, n) for n in (51, 60, 90, 200)]
    rows, want = [], set()
    for i in range(160):
        text = prose(rnd, rnd.randrange(0, 500))
        if i % 4 == 1:
            k = i // 4 % 4
            own = list(shared[k])
            if k and i > 20:
                own[len(own) // 2] = "edited"
                del own[len(own) // 2 + 3]
            at = rnd.randrange(len(text) + 1)
            text[at:at] = own
            if i > 16:
                want.add((i, at, len(own), 1 + 4 * k))
        rows.append((i, " \n".join(text).upper() if i % 3 else " ".join(text), "k"))
    rows += [(900, None, "k"), (901, "", "k"), (902, "w " * 100_000, "k"), (903, " ".join(prose(rnd, 45)), "k"), (None, rows[5][1], "k")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, other string")
    found = repeated_passages(df)
    got = {(r.doc_id, r.other_id): (r.first_word, r.n_words) for r in found.collect()}
    assert {i for i, _ in got} == {i for i, _, _, _ in want} and {(i, other) for i, _, _, other in want} <= set(got)
    for i, at, n, other in want:
        assert abs(got[i, other][0] - at) <= 3 and abs(got[i, other][1] - n) <= 6
    left = {r.doc_id: r.text for r in drop_passages(df, found).collect()}
    assert len(left) == len(rows)
    for i, text, _ in rows:
        if i is not None:
            assert left[i] == text if i not in {w[0] for w in want} else len(left[i].split()) < len(text.split()) - 45
    assert repeated_passages(df.limit(0)).count() == 0


def test_a_long_copy_is_one_passage(spark):
    text = " ".join(prose(random.Random(1), 5000))
    df = spark.createDataFrame([(3, text), (1, text), (2, text.upper()), (2, text.upper())], "doc_id bigint, text string")
    got = sorted(map(tuple, repeated_passages(df).collect()))
    assert got == [(2, 0, 5000, 1, 0, 5000, 1.0), (3, 0, 5000, 1, 0, 5000, 1.0)]


def test_best_chain_equals_all_predecessors():
    rnd = np.random.default_rng(2)
    for _ in range(60):
        x = np.sort(rnd.choice(300, 25, replace=False))
        y = np.where(rnd.random(25) < 0.7, x + 5, rnd.integers(0, 300, 25))
        scores = []
        for k in range(25):
            gains = [scores[i] - GAP_COST * (x[k] - x[i] + y[k] - y[i]) for i in range(k)
                     if y[i] < y[k] and max(x[k] - x[i], y[k] - y[i]) <= LONGEST_GAP]
            scores.append(SEED + max([0, *gains]))
        last = int(np.argmax(scores))
        found = chains(x, y)
        assert scores[last] == SEED or max(scores[b] for _, b in found) >= scores[last] - 1e-9


def test_an_equal_passage_beside_a_changed_part(spark):
    rnd = random.Random(5)
    rows, want = [], set()
    for gap in (24, 34, 60):
        start, end = prose(rnd, 30), prose(rnd, 60)
        rows += [(gap + k, " ".join(prose(rnd, 80) + start + prose(rnd, gap + k) + end + prose(rnd, 80))) for k in (0, 1)]
        want.add((gap + 1, 111 + gap, 60, gap, 110 + gap, 60, 1.0))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert set(map(tuple, found.collect())) == want


def test_passages_with_scattered_edits(spark):
    rnd = random.Random(8)
    rows, pairs = [], 0
    for n, edits in [(60, 6), (60, 9), (60, 11), (100, 15), (100, 19)]:
        for _ in range(40):
            own = prose(rnd, n)
            other = list(own)
            # The ends stay equal, so that the whole passage counts.
            for at in rnd.sample(range(3, n - 3), edits):
                other[at] = f"edit{at}"
            rows += [(2 * pairs + k, " ".join(prose(rnd, 70) + part + prose(rnd, 70))) for k, part in enumerate((own, other))]
            pairs += 1
    found = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id == r.other_id + 1 and r.similarity >= 0.8 for r in found)
    per_kind = [len({r.doc_id for r in found if r.doc_id // 80 == k}) for k in range(5)]
    assert min(per_kind) >= 38, per_kind


def test_earlier_documents_with_parts_of_a_passage(spark):
    rnd = random.Random(4)
    rows, want = [], set()
    for k, cuts in enumerate([[(0, 30), (30, 60)], [(0, 40), (20, 60)], [(0, 25), (15, 45), (35, 60)], [(0, 48), (12, 60)]]):
        own = prose(rnd, 60)
        parts = [own[a:b] for a, b in cuts] + [own, own, own]
        rows += [(10 * k + i, " ".join(prose(rnd, 70) + part + prose(rnd, 70))) for i, part in enumerate(parts)]
        want |= {(10 * k + len(cuts) + i, 70, 60, 10 * k + len(cuts), 70, 60, 1.0) for i in (1, 2)}
    assert set(map(tuple, repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())) == want


def test_edited_copies_are_compared_with_few_documents(spark):
    """Every copy has edits of its own; comparing all of them would give one row per pair."""
    rnd = random.Random(9)
    whole = prose(rnd, 400)
    rows = []
    for i in range(120):
        text = list(whole)
        for at in rnd.sample(range(400), 12):
            text[at] = f"edit{i}"
        rows.append((i, " ".join(text)))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in got} == set(range(1, 120))
    assert len(got) < 2 * len(rows)


def test_parts_in_earlier_documents_do_not_hide_a_whole_passage(spark):
    rnd = random.Random(10)
    passage = prose(rnd, 56)
    texts = [passage[:30], passage[26:], passage, passage]
    rows = [(i, " ".join(prose(rnd, 80) + part + prose(rnd, 80))) for i, part in enumerate(texts)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.other_id, r.n_words) for r in got] == [(3, 2, 56)]


def test_repetitions_equal_a_walk_back():
    rnd = random.Random(11)
    texts = [[rnd.randrange(3) for _ in range(rnd.randrange(4))] * rnd.randrange(1, 9) + [9] * rnd.randrange(3) for _ in range(80)]
    want = []
    for text in texts:
        for i in range(len(text)):
            period = next((p for p in range(1, min(i, PERIOD) + 1) if text[i] == text[i - p]), 0)
            start = i
            while period and start >= period and text[start] == text[start - period]:
                start -= 1
            want.append((i - start - 1) // period + 1 if period else 0)
    got = repetitions(np.array([w for t in texts for w in t], dtype=np.uint64), np.array([i for t in texts for i in range(len(t))]))
    assert got.tolist() == want


def test_a_few_words_over_and_over_are_one_passage(spark):
    rnd = random.Random(12)
    rows, want = [], set()
    for k, words in enumerate([["so"], ["on", "and"], ["la", "di", "da"]]):
        for i in range(30):
            before = prose(rnd, rnd.randrange(5, 90))
            rows.append((100 * k + i, " ".join(before + words * 100 + prose(rnd, 20))))
            if i:
                want.add((100 * k + i, len(before), 100 * len(words), 100 * k, first, 100 * len(words), 1.0))
            else:
                first = len(before)
    assert set(map(tuple, repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())) == want


def test_overlapping_stretches_match_once_along_their_width():
    rows = [(1, 0, 5, 7, 10, 10), (1, 0, 12, 14, 9, 9), (1, 0, 40, 42, 0, 0), (1, 0, 41, 50, 3, 5), (2, 0, 5, 7, 0, 0), (2, 0, 5, 7, 0, 0)]
    got = list(zip(*(c.tolist() for c in spread(*(np.array(c) for c in zip(*rows))))))
    whole = [(1, 0, x, x + 2) for x in (5, 9, 13, 17, 21)]
    assert got == [*whole, (1, 0, 40, 42), (1, 0, 41, 50), (1, 0, 44, 55), (2, 0, 5, 7)]


def test_texts_are_not_repeated_for_each_document_that_shares_a_passage(spark):
    shared = " ".join(f"w{k}" for k in range(80))
    docs = spark.createDataFrame([(k, f"a{k} {shared} b{k}") for k in range(5)], "doc_id bigint, text string")
    found = repeated_passages(docs)
    assert sorted((r.doc_id, r.other_id, r.first_word, r.n_words) for r in found.collect()) == [(k, 0, 1, 80) for k in range(1, 5)]
    above_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[0]
    assert "words#" in above_join and "text#" not in above_join
