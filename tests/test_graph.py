import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd

from starload.operators.graph import (_cooccurrence, connected_components, cooccurrence, edge_components,
                                      weighted_pagerank)


def incidence(n_entities=300, n_items=40, seed=3):
    rnd = random.Random(seed)
    rows = set()
    for e in range(n_entities):
        rows.add((e, 0))  # one item held by everyone, like a hot title
        for _ in range(rnd.randrange(0, 6)):
            rows.add((e, rnd.randrange(n_items)))
    return sorted(rows)


def test_cooccurrence_matches_pair_counting(spark):
    rows = incidence()
    df = spark.createDataFrame(rows + rows[:10], "e long, item long")
    got = {(min(r.item_a, r.item_b), max(r.item_a, r.item_b)): r.n for r in cooccurrence(df, "e", "item").collect()}
    by_entity = {}
    for e, i in rows:
        by_entity.setdefault(e, set()).add(i)
    want = Counter()
    for items in by_entity.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_weighted_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    edges = {(a, b): float(rnd.randrange(1, 9)) for a in range(12) for b in range(a + 1, 12) if rnd.random() < 0.4}
    df = spark.createDataFrame([(f"n{a:02d}", f"n{b:02d}", w) for (a, b), w in edges.items()],
                               "src string, dst string, w double")
    got = {r.node: r.s for r in weighted_pagerank(df).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), v in edges.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = v
    m = w / w.sum(axis=0, keepdims=True)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        s = 0.15 / len(nodes) + 0.85 * m @ s
    for n in nodes:
        assert abs(got[f"n{n:02d}"] - s[idx[n]]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    links = sorted({(rnd.randrange(60), 1000 + rnd.randrange(25)) for _ in range(70)})
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "s long, b long"), "s", "b").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, b in links:
        parent[find(s)] = find(b)
    groups = {}
    for s, _ in links:
        groups.setdefault(find(s), set()).add(s)
    want = {s: min(g) for g in groups.values() for s in g}
    assert got == want


def test_cooccurrence_mixes_light_and_heavy_entities(spark):
    """One entity above the direct-pairing limit, many light ones, repeated rows."""
    from collections import Counter
    from itertools import combinations

    from starload.operators.graph import SMALL, cooccurrence

    rows = [(0, i) for i in range(SMALL + 40)]
    rows += [(e, (e * 7 + k) % 300) for e in range(1, 60) for k in range(e % 9)]
    rows += rows[:25]
    df = spark.createDataFrame(rows, "e long, i long")
    got = {(r.item_a, r.item_b): r.n for r in cooccurrence(df, "e", "i").collect()}
    held = {}
    for e, i in set(rows):
        held.setdefault(e, set()).add(i)
    want = Counter()
    for items in held.values():
        want.update(combinations(sorted(items), 2))
    assert got == dict(want)


def test_components_of_a_chain_of_two_thousand_links(spark):
    n = 2000
    chain = spark.range(n).selectExpr("id as s", "concat('t', id) as b").union(
        spark.range(n).selectExpr("id + 1 as s", "concat('t', id) as b"))
    out = connected_components(chain, "s", "b")
    assert out.count() == n + 1
    assert [r[0] for r in out.select("component").distinct().collect()] == [0]


def test_edge_components_keep_separate_groups_apart(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (2, 8), (8, 2), (4, 4)], "x bigint, y bigint")
    got = {r.node: r.component for r in edge_components(edges, "x", "y").collect()}
    assert got == {3: 3, 5: 3, 9: 3, 2: 2, 8: 2}


def test_edge_components_of_no_edges(spark):
    assert edge_components(spark.createDataFrame([], "x bigint, y bigint"), "x", "y").count() == 0


def test_counting_pairs_keeps_one_table_of_the_catalogue():
    n = 3000
    batches = [pd.DataFrame({"e": np.repeat(np.arange(2000), 3) + 2000 * k, "i": np.tile([0, 7, n - 1], 2000)}) for k in range(3)]
    tracemalloc.start()
    counts = pd.concat(_cooccurrence(0, n, 0, n)(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(counts.itertuples(index=False, name=None)) == [(0, 7, 6000), (0, n - 1, 6000), (7, n - 1, 6000)]
    assert peak < 1.5 * 8 * n * n


def test_weighted_pagerank_of_no_edges(spark):
    assert weighted_pagerank(spark.createDataFrame([], "src string, dst string, w double")).count() == 0


def test_weighted_pagerank_gives_equal_nodes_equal_scores(spark):
    edges = [(f"leaf{a}", f"hub{b}", 1.0 + b * b) for a in range(60) for b in range(9)]
    df = spark.createDataFrame(edges, "src string, dst string, w double").repartition(7)
    assert len({r.s for r in weighted_pagerank(df).collect() if r.node.startswith("leaf")}) == 1
