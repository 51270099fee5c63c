"""Phrases whose words occur together more often than apart, by prefix-free parsing.

Texts are cut into chunks at words whose hash meets a condition, so equal passages
give equal chunks wherever they stand.  Neighbouring chunks overlap by one word less
than the longest phrase, so every phrase lies inside a chunk; the chunk in which it
starts owns it.  Equal chunks are counted once, in a dictionary of chunks with their
frequencies, and phrases are then counted inside distinct chunks, weighted by these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import CHUNK_BYTES, hash_words, number_words, text_buffers
from starload.session import cut_lineage

TRIGGER = 48
FLUSH_BYTES = 8 << 20
ROWS = 1 << 16
UNKNOWN = "und"
# A-Z are lower-cased; phrases end at . , ; : ! ? and at line breaks; tabs are spaces.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[*b".,;:!?\x0a\x0b\x0c\x0d"]] = 10
FOLDED[9] = 32


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A string column of the given, possibly overlapping, parts of ``data``."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(taken)).cast(pa.string())


def _parse(longest: int):
    """Cut texts into overlapping chunks; ``own`` is the number of words at which its phrases start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            row = 0
            while row < batch.num_rows:
                end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
                end = min(max(end, row + 1), batch.num_rows)
                part = FOLDED[data[offsets[row]:offsets[end]]]
                words = hash_words(part, offsets[row:end + 1] - offsets[row])
                cut = words.hashes % np.uint64(TRIGGER) == 0
                cut[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
                first = np.flatnonzero(cut)
                if len(first):
                    text = np.searchsorted(words.bounds, first, side="right") - 1
                    after = np.r_[first[1:], len(cut)]
                    last = np.minimum(after + longest - 1, words.bounds[text + 1]) - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("lang").take(pa.array(text + row)), pa.array((after - first).astype(np.int32)),
                         _slices(part, words.starts[first], words.ends[last])], names=["lang", "own", "chunk"])
                row = end
    return run


def _windows(chunks: pa.Table, longest: int) -> Iterator[pa.RecordBatch]:
    """Distinct windows of distinct chunks with their weighted counts, in alphabetical order.

    A window is a word with the words that follow it in its piece, ``longest`` at most.
    """
    data, offsets = text_buffers(chunks["chunk"].combine_chunks())
    words = number_words(data, offsets)
    order = pc.sort_indices(words.table)
    alphabet = words.table.take(order).cast(pa.string())
    # Code 0 stands for no word.
    rank = np.empty(len(order), dtype=np.int64)
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    codes = rank[words.codes]
    lengths = np.diff(words.bounds)
    chunk = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    breaks = np.cumsum(data[offsets[0]:offsets[-1]] == 10, dtype=np.int32)[words.starts]
    linked = np.r_[(chunk[1:] == chunk[:-1]) & (breaks[1:] == breaks[:-1]), False]
    starts = np.flatnonzero(np.arange(len(codes)) - words.bounds[:-1][chunk] < chunks["own"].to_numpy()[chunk])
    langs = chunks["lang"].combine_chunks().dictionary_encode()
    columns = [langs.indices.to_numpy()[chunk[starts]].astype(np.int64)]
    more, at = np.ones(len(starts), dtype=bool), starts
    for _ in range(longest):
        columns.append(np.where(more, codes[at], 0))
        more = more & linked[at]
        at = np.minimum(at + 1, len(codes) - 1)
    ranks = columns[0]
    for column in columns[1:]:
        _, ranks = np.unique(ranks * (len(alphabet) + 1) + column, return_inverse=True)
    order = np.argsort(ranks, kind="stable")
    heads = np.flatnonzero(np.r_[True, np.diff(ranks[order]) > 0])
    sums = np.add.reduceat(chunks["times"].to_numpy()[chunk[starts[order]]], heads)
    for at in range(0, len(heads), ROWS):
        some = order[heads[at:at + ROWS]]
        parts = [alphabet.take(pa.array(c[some] - 1, mask=c[some] == 0)) for c in columns[1:]]
        # A space behind every word keeps windows that begin with the same words together in order.
        window = pc.binary_join_element_wise(*parts, "", " ", null_handling="skip")
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(columns[0][some])), window, pa.array(sums[at:at + ROWS])],
                                         names=["lang", "window", "times"])


def _count_windows(longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= FLUSH_BYTES:
                yield from _windows(pa.Table.from_batches(held), longest)
                held, size = [], 0
        if held:
            yield from _windows(pa.Table.from_batches(held), longest)
    return run


def _sum_prefixes(longest: int, least: int):
    """Counts of all phrases from sorted windows, each phrase being the start of neighbouring windows.

    Phrases below ``least`` are left out, unless they are the first or last of their length in
    a batch, as the batch beside it may hold more of their windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, window = batch.column("lang"), batch.column("window")
            times = batch.column("times").to_numpy()
            words = number_words(*text_buffers(window))
            lengths = np.diff(words.bounds)
            key = lang.dictionary_encode().indices.to_numpy()
            new = np.zeros(len(times), dtype=bool)
            new[0] = True
            for size in range(longest + 1):
                if size:
                    place = np.minimum(words.bounds[:-1] + size - 1, len(words.codes) - 1)
                    key = np.where(lengths >= size, words.codes[place], -1)
                new[1:] |= key[1:] != key[:-1]
                heads = np.flatnonzero(new)
                sums = np.add.reduceat(times, heads)
                kept = (sums >= least) | (size == 0)
                kept[[0, -1]] = True
                kept &= lengths[heads] >= size
                rows = pa.array(heads[kept])
                phrases = [" ".join(w.split(" ", size)[:size]) for w in window.take(rows).to_pylist()]
                yield pa.RecordBatch.from_arrays([lang.take(rows), pa.array(phrases, pa.string()), pa.array(sums[kept])],
                                                 names=["lang", "phrase", "times"])
    return run


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Occurrences of every phrase of up to ``longest`` words that occurs ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by one space) and ``times``.  The number of all
    words of a language stands under the empty phrase.  Phrases never cross ``.,;:!?`` or a
    line break.  A null language counts as ``und``; null and empty texts have no words.
    Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    dictionary = (texts.mapInArrow(_parse(longest), "lang string, own int, chunk string")
                  .groupBy("lang", "own", "chunk").agg(F.count(F.lit(1)).alias("times")))
    # Sorted over all partitions, windows show the counts of phrases of every length at once, and a
    # phrase with very many continuations spreads over partitions.
    windows = dictionary.mapInArrow(_count_windows(longest), "lang string, window string, times bigint")
    return (windows.repartitionByRange("lang", "window").sortWithinPartitions("lang", "window")
            .mapInArrow(_sum_prefixes(longest, least), "lang string, phrase string, times bigint")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
            .where((F.col("times") >= least) | (F.col("phrase") == "")))


def _joined(words: str, start: str, length: str) -> str:
    return f"array_join(slice({words}, {start}, {length}), ' ')"


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words occur together than apart.

    A phrase of two to ``longest`` words with ``a`` occurrences is cut after each of its words;
    ``l`` and ``r`` count its two parts, and 1,000,000 * a * a / (l * r), rounded down, scores the
    cut.  The lowest score counts, at a tie that of the earliest cut.  A phrase is left out if
    ``covered_percent`` of its occurrences or more lie inside one longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``, best first; ties go to the larger ``a``, then to the smaller phrase.  See
    :func:`phrase_counts` for nulls, empty texts and repeated rows.  An empty table gives no rows.
    """
    counts = cut_lineage(phrase_counts(docs, longest, least, text_col, lang_col))
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    known = counts.where("phrase != ''")
    phrases = known.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    cuts = phrases.selectExpr("lang", "phrase", "times as a", "words", "explode(sequence(1, size(words) - 1)) as k").selectExpr(
        "lang", "phrase", "a", "k", f"{_joined('words', '1', 'k')} as head",
        f"{_joined('words', 'k + 1', 'size(words) - k')} as tail")
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r"))
    # Decimals hold the products of three counts exactly.
    exact = {c: f"cast({c} as decimal(16, 0))" for c in "alr"}
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn(
        "score", F.expr(f"({exact['a']} * {exact['a']} * cast(1000000 as decimal(7, 0))) div ({exact['l']} * {exact['r']})"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(words) > 2").selectExpr(
        "lang", "times", "words", "explode(sequence(2, size(words) - 1)) as length").selectExpr(
        "lang", "times", "words", "length", "explode(sequence(1, size(words) - length + 1)) as start").selectExpr(
        "lang", "times", f"{_joined('words', 'start', 'length')} as phrase")
    cover = inner.groupBy("lang", "phrase").agg(F.max("times").alias("cover"))
    left = (best.join(cover, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("cover") < covered_percent * F.col("a"), F.lit(True)))
            .selectExpr("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # A first ranking within parts leaves few rows for the ranking of a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
