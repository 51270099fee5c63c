"""Graph operators on DataFrames: co-occurrence counts, weighted PageRank, components.

Co-occurrence is the matrix product AᵀA of the sparse entity-item incidence
matrix A.  Rows are hash-partitioned by entity; each task multiplies its own
slice of A with numpy and emits at most one partial count per item pair,
which Spark sums with a partially aggregated grouping.  A batch of entities
costs time for the pairs that it holds, however many items the catalogue
has, and no pair of a single entity leaves its task.  Item sets are assumed to be of moderate size
(a fixed catalogue); larger sets are processed block pair by block pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.ordering import rank_by
from starload.session import cut_lineage

BLOCK = 2048
CHUNK = 4096
# Entities holding at most this many items are counted together; each larger one is counted by itself.
SMALL = 256
# Up to this many nodes, every task of a ranking step gets the scores of all of them.
SHARED_NODES = 1 << 20
# Scores are summed as whole multiples of this fraction of 1, so that the order of the sum does not matter.
SCORE_UNITS = 2.0 ** 60


def _count_small_entities(acc: np.ndarray, codes: np.ndarray, items: np.ndarray, lo_a: int, lo_b: int) -> None:
    """Add the item pairs of entities holding few items to ``acc``, the counts of (block a) x (block b).

    Each entity's items are paired with each other inside numpy, at most SMALL squared pairs per
    entity, and only the counts of these pairs are touched.
    """
    order = np.argsort(codes, kind="stable")
    codes, items = codes[order], items[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    sizes = np.diff(np.r_[starts, len(codes)])
    row_size = np.repeat(sizes, sizes)
    row_start = np.repeat(starts, sizes)
    left = np.repeat(np.arange(len(codes)), row_size)
    offset = np.arange(len(left)) - np.repeat(np.cumsum(row_size) - row_size, row_size)
    right = np.repeat(row_start, row_size) + offset
    a, b = items[left].astype(np.int64) - lo_a, items[right].astype(np.int64) - lo_b
    height, width = acc.shape
    keep = (a >= 0) & (a < height) & (b >= 0) & (b < width) & (items[left] < items[right])
    np.add.at(acc.reshape(-1), a[keep] * width + b[keep], 1)


def _count_large_entity(acc: np.ndarray, items: np.ndarray, lo_a: int, lo_b: int) -> None:
    """Add the item pairs of one entity, whose ``items`` are distinct, to ``acc``."""
    height, width = acc.shape
    a = items[(items >= lo_a) & (items < lo_a + height)] - lo_a
    b = items[(items >= lo_b) & (items < lo_b + width)] - lo_b
    acc[np.ix_(a, b)] += 1


def _cooccurrence(lo_a: int, hi_a: int, lo_b: int, hi_b: int):
    """mapInPandas function: per task, item-pair counts over its entities."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((hi_a - lo_a, hi_b - lo_b), dtype=np.int64)
        pending = []
        pending_rows = 0

        def flush(frames):
            if not frames:
                return
            df = pd.concat(frames, ignore_index=True)
            if df.empty:
                return
            codes, _ = pd.factorize(df["e"])
            items = df["i"].to_numpy()
            sizes = np.bincount(codes)
            light = sizes[codes] <= SMALL
            if light.any():
                _count_small_entities(acc, codes[light], items[light], lo_a, lo_b)
            for code in np.flatnonzero(sizes > SMALL):
                _count_large_entity(acc, items[codes == code], lo_a, lo_b)

        for b in batches:
            if b.empty:
                continue
            pending.append(b)
            pending_rows += len(b)
            if pending_rows >= CHUNK:
                df = pd.concat(pending, ignore_index=True)
                last = df["e"].iloc[-1]
                done, carry = df[df["e"] != last], df[df["e"] == last]
                flush([done])
                pending, pending_rows = [carry], len(carry)
        flush(pending)
        a, b = np.nonzero(acc)
        out = pd.DataFrame({"a": a + lo_a, "b": b + lo_b, "n": acc[a, b]})
        yield out[out["a"] < out["b"]]
    return run


def cooccurrence(incidence: DataFrame, entity: str, item: str) -> DataFrame:
    """For each unordered pair of items, the number of entities holding both.

    ``incidence`` lists (entity, item) memberships; repeats are ignored.
    Returns (item_a, item_b, n) with item_a < item_b in item-index order and
    n >= 1, items given back by their original values.
    """
    pairs = incidence.select(F.col(entity).alias("e"), F.col(item).alias("_item")).distinct()
    items = rank_by(pairs.select("_item").distinct(), [F.col("_item")], "_i", "row_number")
    items = cut_lineage(items.withColumn("i", (F.col("_i") - 1).cast("int")).drop("_i"))
    n_items = items.count()
    if n_items < 2:
        return items.select(F.col("_item").alias("item_a"), F.col("_item").alias("item_b"), F.lit(0).cast("bigint").alias("n")).limit(0)
    coded = pairs.join(items, "_item").select(F.col("e").cast("string").alias("e"), "i")
    coded = cut_lineage(coded)
    parts = []
    bounds = [(lo, min(lo + BLOCK * 4, n_items)) for lo in range(0, n_items, BLOCK * 4)]
    for ia, (lo_a, hi_a) in enumerate(bounds):
        for lo_b, hi_b in bounds[ia:]:
            sliced = coded.repartition("e").sortWithinPartitions("e")
            parts.append(sliced.mapInPandas(_cooccurrence(lo_a, hi_a, lo_b, hi_b),
                                            "a long, b long, n long"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    summed = counts.groupBy("a", "b").agg(F.sum("n").alias("n"))
    ia = items.select(F.col("i").alias("a"), F.col("_item").alias("item_a"))
    ib = items.select(F.col("i").alias("b"), F.col("_item").alias("item_b"))
    return summed.join(ia, "a").join(ib, "b").select("item_a", "item_b", "n")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      check_every: int = 5) -> DataFrame:
    """Scores s solving s = (1-d)/N + d * sum_j s_j * w_ij / W_j over undirected weighted edges.

    ``edges`` has (src, dst, w) once per unordered pair.  Nodes are the ends
    of the edges.  Iteration starts at 1/N and stops once the summed absolute
    change of one step is below ``tol``; the change is measured every
    ``check_every`` steps, where the lineage is also cut.  Steps work on
    numbers for the nodes, and the links stay where they are as long as the
    scores of all nodes fit into each task.  Nodes with equal links get
    exactly equal scores, so that a ranking can tell ties.
    """
    edges = cut_lineage(edges.select("src", "dst", "w"))
    ends = edges.select(F.col("src").alias("name")).union(edges.select("dst")).where("name is not null").distinct()
    names = cut_lineage(rank_by(ends, [F.col("name")], "node", "row_number"))
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("node"), F.lit(0.0).alias("s"))
    numbered = (edges.join(names.select(F.col("name").alias("src"), F.col("node").alias("a")), "src")
                .join(names.select(F.col("name").alias("dst"), F.col("node").alias("b")), "dst"))
    both = cut_lineage(numbered.select(F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), "w"),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), "w")))))
    totals = both.groupBy("src").agg(F.sum("w").alias("_W"))
    links = cut_lineage(both.join(totals, "src").select(
        "src", "dst", (F.col("w") / F.col("_W")).alias("share")))
    ranks = cut_lineage(names.select("node", F.lit(1.0 / n).alias("s")))

    def step(r: DataFrame) -> DataFrame:
        scores = r.withColumnRenamed("node", "src")
        contrib = (links.join(F.broadcast(scores) if n <= SHARED_NODES else scores, "src")
                   .groupBy("dst").agg((F.sum(F.rint(F.col("s") * F.col("share") * F.lit(SCORE_UNITS)).cast("bigint"))
                                          / F.lit(SCORE_UNITS)).alias("c")))
        return contrib.select(F.col("dst").alias("node"),
                              (F.lit((1 - damping) / n) + F.lit(damping) * F.col("c")).alias("s"))

    change = tol
    while change >= tol:
        current = ranks
        for _ in range(check_every - 1):
            current = step(current)
        before = cut_lineage(current)
        after = cut_lineage(step(before))
        change = (after.join(before.withColumnRenamed("s", "_old"), "node")
                  .agg(F.sum(F.abs(F.col("s") - F.col("_old")))).first()[0]) or 0.0
        ranks = after
    return ranks.join(names, "node").select(F.col("name").alias("node"), "s")


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id in its component.

    Alternates two steps that rewire edges towards smaller neighbours until
    every edge points straight at its component's smallest node: first each
    node ties its larger neighbours to the smallest node it sees, then each
    node ties itself and its smaller neighbours to the smallest of those.
    The number of rounds grows with the logarithm of the component size, not
    with the length of its chains, and there is no limit on rounds.  Minima are
    partially aggregated and joined back, so a node with very many edges is
    never gathered in one task.  Returns (node, component), without nodes that
    have no edge to another node.
    """
    def stars(e: DataFrame) -> DataFrame:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()

    def state(e: DataFrame):
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = cut_lineage(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                          .where("u != v").distinct())
    before = state(current)
    while before[0]:
        current = cut_lineage(stars(current))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``left`` node of a bipartite graph with the smallest ``left`` id in its component.

    Every right node ties its left nodes to the smallest of them, which keeps
    components intact, and ``edge_components`` resolves the ties.  Returns
    (node, component).
    """
    links = cut_lineage(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct())
    first = links.groupBy("r").agg(F.min("l").alias("m"))
    tied = edge_components(links.join(first, "r").where("l != m"), "l", "m")
    nodes = links.select(F.col("l").alias("node")).distinct()
    return nodes.join(tied, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
