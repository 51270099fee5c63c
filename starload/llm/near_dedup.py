"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

1. Each document gets a signature: per hash function, the smallest and the largest
   value over its word shingles, so one evaluation gives two signature values.
   Documents with the same shingle set form a class and are represented by their
   smallest id from here on.
2. Signatures are cut into bands.  Representatives sharing a band are tied to the
   smallest id of that band, and the connected ties form families: every pair
   that can be linked lies within one family, but for a chance below 1e-5 per
   pair at the threshold and far less above it.
3. Families are compared block by block on their full shingle sets, and each task
   returns no more links than a spanning forest of its rows, so neither copies
   nor pairs are ever listed.
4. The confirmed links give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import binary_column, distinct_per_text, mix, shingle_hashes, word_chunks
from starload.operators.graph import edge_components
from starload.session import cut_lineage

SHINGLE = 5
BANDS, BAND_ROWS = 40, 8
BLOCK = 256
CELLS = 1024
SIGNATURE = "id bigint, n bigint, low bigint, high bigint, bands array<bigint>"
EDGE = "a bigint, b bigint"
# Bits of the filter that spares most texts the shuffle to their family: 2 MB, whatever the input.
FILTER_BITS = 1 << 24


def _min_max(shingles: np.ndarray, starts: np.ndarray, functions: int) -> np.ndarray:
    """Smallest and largest value of each text under each hash function, minima first."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(7).integers(1, 1 << 31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.empty((2 * functions, len(starts)), dtype=np.uint32)
    for k, factor in enumerate(factors):
        values = short * factor
        np.minimum.reduceat(values, starts, out=out[k])
        np.maximum.reduceat(values, starts, out=out[functions + k])
    return out


def _signatures(shingle: int, bands: int, rows: int):
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_chunks(batch.column(1)):
                values, bounds = distinct_per_text(*shingle_hashes(words, shingle))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sizes), bands), dtype=np.uint64)
                digest = np.zeros((2, len(sizes)), dtype=np.uint64)
                if len(full):
                    starts = bounds[full]
                    parts = _min_max(values, starts, bands * rows // 2).reshape(bands, rows, len(full))
                    key = (parts.astype(np.uint64) * factors[:, None]).sum(axis=1, dtype=np.uint64)
                    keys[full] = mix(key + np.arange(bands, dtype=np.uint64)[:, None]).T
                    digest[0, full] = np.add.reduceat(values, starts)
                    digest[1, full] = np.add.reduceat(mix(values ^ factors[0]), starts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes.astype(np.int64)),
                     *(pa.array(d.view(np.int64)) for d in digest), lists],
                    names=["id", "n", "low", "high", "bands"])
    return run


def filter_slot() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1


def id_filter(ids: DataFrame) -> np.ndarray:
    """One bit for each possible slot of an id, set where an id of ``ids`` falls."""
    parts = (ids.select(filter_slot().alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    width = 4096
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in parts:
        bits[(r.part - 1) * width:r.part * width] = np.frombuffer(bytes(r.bits), dtype=np.uint8)
    return bits


def _shingle_sets(shingle: int, wanted: Broadcast):
    """(id, sorted distinct shingle hashes) of the rows whose slot is set in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            slot = batch.column(2).to_numpy(zero_copy_only=False) - 1
            batch = batch.filter(pa.array((bits[slot >> 3] >> (slot & 7)) & 1 > 0))
            for first, words in word_chunks(batch.column(1)):
                values, bounds = distinct_per_text(*shingle_hashes(words, shingle))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), binary_column(values, bounds)],
                    names=["id", "shingles"])
    return run


def _forest(ids: list[int], sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the rows as all confirmed links between them would.

    ``side`` is the block of each row; if there are two, only pairs across them are
    compared.  The difference of coarse counts of two sets never exceeds their real
    difference, so it rules pairs out safely before their sets are intersected.
    """
    sizes = np.array([len(s) for s in sets])
    left = np.flatnonzero(side == side.min())
    right = np.flatnonzero(side == side.max())
    two = side.min() != side.max()
    pairs: list[tuple[int, int]]
    if len(ids) <= 4:
        pairs = [(i, j) for i in left for j in right if two or i < j]
    else:
        counts = np.stack([np.minimum(np.bincount((s % np.uint64(CELLS)).astype(np.int64), minlength=CELLS), 255)
                           for s in sets]).astype(np.uint8)
        other, found = counts[right], []
        for i in left:
            apart = (np.maximum(other, counts[i]) - np.minimum(other, counts[i])).sum(axis=1, dtype=np.int64)
            both = (sizes[i] + sizes[right] - apart) // 2
            union = sizes[i] + sizes[right] - both
            near = np.flatnonzero((100 * both >= percent * union) & (two | (right > i)))
            found.append(np.stack([np.full(len(near), i), right[near], -1000 * both[near] // union[near]]))
        found = np.concatenate(found, axis=1)
        pairs = list(zip(*found[:2, np.argsort(found[2], kind="stable")].tolist()))
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for i, j in pairs:
        if (a := root(i)) != (b := root(j)):
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[a] = b
                links.append((ids[i], ids[j]))
    return links


def _confirmed_links(percent: int):
    """Per task group (consecutive rows with the same family and blocks), its confirmed links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, side = None, [], [], []

        def close() -> list[tuple[int, int]]:
            return _forest(ids, sets, np.array(side), percent) if len(ids) > 1 else []

        for batch in batches:
            links: list[tuple[int, int]] = []
            names = ["family", "i", "j", "id", "block"]
            keys = zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in names))
            for (family, i, j, key, block), value in zip(keys, batch.column("shingles")):
                if group != (family, i, j):
                    links += close()
                    group, ids, sets, side = (family, i, j), [], [], []
                ids.append(key)
                sets.append(np.frombuffer(value.as_buffer(), dtype=np.uint64).copy())
                side.append(block)
            yield _edges(links)
        yield _edges(close())
    return run


def _edges(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    shingle: int = SHINGLE, bands: int = BANDS, band_rows: int = BAND_ROWS,
                    block: int = BLOCK) -> DataFrame:
    """Group documents linked by near-equal sets of word shingles.

    Two documents are linked if their sets' intersection is at least ``percent``
    hundredths of the union.  Returns one row per document: the id, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``
    (whether it is that smallest id).  Null and empty texts, and texts of white space,
    have empty sets and are linked with nothing.  A text with fewer words than a
    shingle has its whole sequence as its only shingle.  Rows with a null id are
    left out, since nothing could refer to them; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = cut_lineage(texts.mapInArrow(_signatures(shingle, bands, band_rows), SIGNATURE))
    filled = signed.where("n > 0")
    classes = filled.groupBy("n", "low", "high").agg(F.min("id").alias("head"))
    members = cut_lineage(filled.select("id", "n", "low", "high").join(classes, ["n", "low", "high"])
                          .select("id", "head"))
    # A smaller set cannot reach the threshold with a different one.
    least = math.ceil(percent / (100 - percent)) if percent < 100 else None
    if least is None:
        linked = members.select(F.col("head").alias("node"), F.col("head").alias("component"))
    else:
        linked = _linked_heads(texts, filled.where(F.col("n") >= least).join(
            classes.select(F.col("head").alias("id")), "id", "left_semi"), percent, shingle, block)
    found = members.join(linked.withColumnRenamed("node", "head").distinct(), "head", "left").select(
        "id", F.coalesce("component", "head").alias("component_id"))
    return (signed.select("id", F.col("n").alias("n_shingles")).distinct().join(found.distinct(), "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    (F.col("component_id") == F.col("id")).alias("kept")))


def _linked_heads(texts: DataFrame, heads: DataFrame, percent: int, shingle: int, block: int) -> DataFrame:
    """(node, component) of the class representatives that have a confirmed link."""
    banded = heads.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ties = banded.join(shared, "band").where("id != first").select("id", "first")
    families = edge_components(ties, "id", "first").select(
        F.col("node").alias("id"), F.col("component").alias("family"))
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    wanted = texts.sparkSession.sparkContext.broadcast(id_filter(families))
    sets = texts.select("id", "text", filter_slot()).mapInArrow(_shingle_sets(shingle, wanted), "id bigint, shingles binary")
    tasks = (sets.join(placed, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "id", "shingles"))
    links = (tasks.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
             .mapInArrow(_confirmed_links(percent), EDGE))
    return edge_components(links, "a", "b")
