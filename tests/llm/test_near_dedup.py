import random
from itertools import combinations

from starload.llm.near_dedup import near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_components_equal_brute_force_at_every_block_size(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.randrange(40, 160))]
        for _ in range(rnd.randrange(1, 25)):
            copy = list(base)
            for _ in range(rnd.randrange(0, 5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = brute_force(rows, 85)
    assert len({c for _, c, _ in want.values()}) < len(rows)
    assert result(near_duplicates(df, percent=85)) == want
    assert result(near_duplicates(df, percent=85, block=5)) == want


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE  two"), (6, "one two three"),
            (7, "É a b c d e"), (8, "é a b c d e"), (9, "x " * 30000), (10, "x " * 40000)]
    df = spark.createDataFrame([(i, t, "k", 0) for i, t in rows], "doc_id bigint, text string, id string, n int")
    assert result(near_duplicates(df, percent=85)) == brute_force(rows, 85)
    assert near_duplicates(df.limit(0)).count() == 0
    assert near_duplicates(df.unionByName(df), percent=85).count() == len(rows)
