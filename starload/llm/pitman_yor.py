"""Language-model scores of texts from a hierarchical Pitman-Yor model of words.

The word before a token leads to one of a fixed number of context restaurants, where every
token is a customer.  Words are dishes; each table of a context restaurant sends one
customer to the parent restaurant that all contexts share, and the parent keeps some
probability for words it has never served.  How many tables serve a word is sampled by
Gibbs seating, and predictive probabilities are averaged over several samples.

All tokens are shuffled once, so that a task has every token of its words.  What tasks
need of each other are only totals of bounded size: tables per context, and counts of
the few words so frequent that their tokens are spread over all tasks by context.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import mix, word_chunks
from starload.session import cut_lineage

CONTEXTS = 4096
END = np.uint64(0x5851F42D4C957F2D)
STRENGTH = 1.0
# A word with more than this share of all tokens is spread over tasks.
FREQUENT = 1 / 1024
BLOCK_TOKENS = 1_500_000
TOKEN = (np.uint64, np.uint16, np.int64)
# Per text: id, tokens, known tokens, base score and score.
SUMS = (np.int64, np.uint32, np.uint32, np.float64, np.float32)
HELD_SUMS = 2_000_000
# Keys of totals that belong to no context; frequent words follow them.
TOKENS, WORDS, TABLES, ONCE, TWICE, SERVED_ONCE, SERVED_TWICE = range(2 * CONTEXTS, 2 * CONTEXTS + 7)
FREQUENT_FROM = 2 * CONTEXTS + 7


class Totals(NamedTuple):
    """What all tasks know of the whole corpus."""

    customers: np.ndarray
    tables: np.ndarray
    frequent: np.ndarray
    frequent_count: np.ndarray
    frequent_tables: np.ndarray
    tokens: float
    words: float
    all_tables: float
    discount: float
    parent_discount: float


def _pack(columns: tuple[np.ndarray, ...], types: tuple) -> bytes:
    """Columns byte plane by byte plane, compressed; whole numbers as differences of neighbours."""
    planes = []
    for column, t in zip(columns, types):
        column = column.astype(t)
        column = column if t in (np.float64, np.float32) else np.diff(column, prepend=t(0))
        planes.append(column.view(np.uint8).reshape(-1, t().itemsize).T.tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(packed: bytes, types: tuple) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    size, at, out = len(data) // sum(t().itemsize for t in types), 0, []
    for t in types:
        end = at + size * t().itemsize
        column = np.ascontiguousarray(data[at:end].reshape(-1, size).T).view(t)[:, 0]
        out.append(column if t in (np.float64, np.float32) else np.cumsum(column, dtype=t))
        at = end
    return tuple(out)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hash, context (its lowest bit marks texts to learn from) and text id of runs of tokens."""
    for batch in batches:
        ids, learned = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint16)
        for first, words in word_chunks(batch.column(1)):
            hashes = np.insert(words.hashes, words.bounds[1:], END)
            sizes = np.diff(words.bounds) + 1
            before = np.r_[END, hashes[:-1]]
            text = np.repeat(np.arange(first, first + len(sizes)), sizes)
            yield hashes, (mix(before) % np.uint64(CONTEXTS)).astype(np.uint16) << np.uint16(1) | learned[text], ids[text]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that are frequent in some run of tokens; word 0 counts all tokens."""
    for hashes, _, _ in _tokens(batches):
        words, counts = np.unique(hashes, return_counts=True)
        many = counts > FREQUENT * len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[np.uint64(0), words[many]].view(np.int64)),
                                          pa.array(np.r_[len(hashes), counts[many]])], names=["word", "n"])


def _dealt(frequent: np.ndarray, parts: int):
    """Tokens in blocks, one per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            words, contexts, ids = (np.concatenate([h[c] for h in held]) if held else np.zeros(0, TOKEN[c]) for c in range(3))
            key = words ^ np.where(np.isin(words, frequent), mix((contexts >> 1).astype(np.uint64) + np.uint64(1)), np.uint64(0))
            part = (mix(key) % np.uint64(parts)).astype(np.int32)
            order = np.lexsort((ids, contexts, words, part))
            words, contexts, ids, part = words[order], contexts[order], ids[order], part[order]
            cuts = np.searchsorted(part, np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts))
            blocks = [_pack((words[a:b], contexts[a:b], ids[a:b]), TOKEN) for a, b in zip(cuts[used], cuts[used + 1])]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(blocks, pa.binary())], names=["part", "tokens"])

        for tokens in _tokens(batches):
            held.append(tokens)
            if sum(len(h[0]) for h in held) > BLOCK_TOKENS:
                yield flush()
        yield flush()
    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All blocks of a part as one row, so that no later scan divides it."""
    part, blocks = None, []

    def close() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*(_unpack(b, TOKEN) for b in blocks))]
        order = np.lexsort((columns[2], columns[1], columns[0]))
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([_pack(tuple(c[order] for c in columns), TOKEN)], pa.binary())],
                                          names=["part", "tokens"])

    for batch in batches:
        for own, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != part and blocks:
                yield close()
                blocks = []
            part = own
            blocks.append(block)
    if blocks:
        yield close()


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables that customers of one dish open, sitting down one after another.

    ``pull`` is the weight of a new table.  From the 32nd on, customers come in groups of a
    sixteenth of those seated, and each group decides by the tables that it finds.
    """
    tables = (customers > 0).astype(np.float64)
    rows, seated = np.flatnonzero(customers > 1), 1
    while len(rows):
        group = np.minimum(max(1, seated // 16), customers[rows] - seated)
        chance = pull[rows] / (pull[rows] + seated - discount * tables[rows])
        tables[rows] += rng.binomial(group, chance) if group.max() > 1 else rng.random(len(rows)) < chance
        seated += max(1, seated // 16)
        rows = rows[customers[rows] > seated]
    return tables


class _Part:
    """Customers of a part's words: one pair for each word and context."""

    def __init__(self, words: np.ndarray, contexts: np.ndarray, totals: Totals, seed: int):
        self.totals, self.rng = totals, np.random.default_rng(seed)
        plain = contexts >> 1
        new_word = np.r_[True, words[1:] != words[:-1]] if len(words) else np.zeros(0, bool)
        new_pair = new_word.copy()
        new_pair[1:] |= plain[1:] != plain[:-1]
        distinct = words[new_word]
        self.pair = np.cumsum(new_pair, dtype=np.int32) - np.int32(1)
        self.pair_word, self.pair_context = np.cumsum(new_word[new_pair]) - 1, plain[new_pair].astype(np.int64)
        self.customers = np.bincount(self.pair, contexts & 1, len(self.pair_word)).astype(np.int64)
        self.count = np.bincount(self.pair_word, self.customers, len(distinct))
        place = np.minimum(np.searchsorted(totals.frequent, distinct), max(0, len(totals.frequent) - 1))
        self.spread = totals.frequent[place] == distinct if len(totals.frequent) else np.zeros(len(distinct), bool)
        self.place = place[self.spread]
        self.own_count = self.count.copy()
        self.count[self.spread] = totals.frequent_count[self.place]
        self.tables = (self.customers > 0).astype(np.float64)

    def served(self) -> np.ndarray:
        """Customers that each word has in the parent restaurant."""
        out = np.bincount(self.pair_word, self.tables, len(self.count))
        out[self.spread] = self.totals.frequent_tables[self.place]
        return out

    def parent(self) -> np.ndarray:
        """The parent's probability of each word; words never served share what it keeps for them."""
        t, served = self.totals, self.served()
        new = STRENGTH + t.parent_discount * t.words
        return np.where(served > 0, np.maximum(served - t.parent_discount, 1e-3), new) / (STRENGTH + t.all_tables)

    def sweep(self) -> None:
        pull = (STRENGTH + self.totals.discount * self.totals.tables[self.pair_context]) * self.parent()[self.pair_word]
        self.tables = seat(self.customers, pull, self.totals.discount, self.rng)

    def predictive(self) -> np.ndarray:
        """Probability of each pair's word in its context."""
        t = self.totals
        back = (STRENGTH + t.discount * t.tables[self.pair_context]) * self.parent()[self.pair_word]
        return (self.customers - t.discount * self.tables + back) / (STRENGTH + t.customers[self.pair_context])


def _summed(totals: Totals, sweeps: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(FREQUENT_FROM + 2 * len(totals.frequent))
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, contexts, _ = _unpack(packed.as_py(), TOKEN)
                part = _Part(words, contexts, totals, seed + number)
                for _ in range(sweeps):
                    part.sweep()
                sums[:CONTEXTS] += np.bincount(part.pair_context, part.customers, CONTEXTS)
                sums[CONTEXTS:2 * CONTEXTS] += np.bincount(part.pair_context, part.tables, CONTEXTS)
                served = np.bincount(part.pair_word, part.tables, len(part.count))
                alone = served[~part.spread]
                sums[TOKENS:FREQUENT_FROM] += [
                    part.customers.sum(), (alone > 0).sum(), part.tables.sum(), (part.customers == 1).sum(),
                    (part.customers == 2).sum(), (alone == 1).sum(), (alone == 2).sum()]
                np.add.at(sums, FREQUENT_FROM + part.place, part.own_count[part.spread])
                np.add.at(sums, FREQUENT_FROM + len(totals.frequent) + part.place, served[part.spread])
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["key", "value"])
    return run


def _update(parts: DataFrame, totals: Totals, sweeps: int, seed: int) -> Totals:
    """Totals after every task has seated its customers anew."""
    size = len(totals.frequent)
    sums = np.zeros(FREQUENT_FROM + 2 * size)
    found = parts.mapInArrow(_summed(totals, sweeps, seed), "key bigint, value double").groupBy("key").agg(F.sum("value").alias("value"))
    for r in found.collect():
        sums[r.key] = r.value
    counts = sums[FREQUENT_FROM:FREQUENT_FROM + size]

    def discount(once: float, twice: float) -> float:
        return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))

    return Totals(sums[:CONTEXTS], sums[CONTEXTS:2 * CONTEXTS], totals.frequent, counts, sums[FREQUENT_FROM + size:],
                  sums[TOKENS], sums[WORDS] + (counts > 0).sum(), sums[TABLES], discount(sums[ONCE], sums[TWICE]),
                  discount(sums[SERVED_ONCE], sums[SERVED_TWICE]))


def _added(sums: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sums of the same texts added up."""
    ids, *values = (np.concatenate(c) for c in zip(*sums))
    distinct, text = np.unique(ids, return_inverse=True)
    return distinct, *(np.bincount(text, v, len(distinct)) for v in values)


def _scored(totals: Totals, samples: int, seed: int, parts: int):
    """Sums over each text's tokens in the parts of a task, packed by the part that adds them up."""
    def dealt(sums: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = _added(sums)
        to = (mix(columns[0].view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        cuts = np.searchsorted(to[order], np.arange(parts + 1))
        used = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(
            [_pack(tuple(c[order[cuts[k]:cuts[k + 1]]] for c in columns), SUMS) for k in used], pa.binary())], names=["part", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, contexts, ids = _unpack(packed.as_py(), TOKEN)
                part = _Part(words, contexts, totals, seed + number)
                del words, contexts
                mean = np.zeros(len(part.pair_word))
                part.sweep()
                for _ in range(samples):
                    part.sweep()
                    mean += part.predictive() / samples
                base = np.log10((part.count + 0.5) / (totals.tokens + 0.5 * (totals.words + 1)))[part.pair_word]
                known = part.count[part.pair_word] > 0
                distinct = np.unique(ids)
                text, size = np.searchsorted(distinct, ids).astype(np.int32), len(distinct)
                held.append((distinct, np.bincount(text, minlength=size), np.bincount(text, known[part.pair], size),
                             np.bincount(text, base[part.pair], size), np.bincount(text, np.log10(mean)[part.pair], size)))
                if sum(len(h[0]) for h in held) > HELD_SUMS:
                    yield dealt(held)
                    held = []
        if held:
            yield dealt(held)
    return run


def _totalled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from all sums of a part."""
    names = ["id", "n_tokens", "n_known", "base_score", "score"]
    part, held = None, []

    def close() -> pa.RecordBatch:
        ids, tokens, known, base, score = _added(held)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, tokens.astype(np.int64), known.astype(np.int64), base, score)], names=names)

    for batch in batches:
        for own, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            if own != part and held:
                yield close()
                held = []
            part = own
            held.append(_unpack(packed.as_py(), SUMS))
    if held:
        yield close()


def language_model_scores(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                          samples: int = 4, seed: int = 11) -> DataFrame:
    """Score every text by a model learned from the rows for which the condition ``learn`` holds.

    Tokens are lower-cased words and one end per text.  Returns per id: ``n_tokens``,
    ``n_known`` (tokens that the learned texts have), ``train_tokens`` (their number of tokens),
    ``base_score`` (log10 probability from smoothed word counts alone), ``score`` (log10
    probability by the model) and ``perplexity`` per token.  Null and empty texts consist of their
    end.  Rows of equal id are scored as one text, rows with a null id are left out, and a null
    condition does not hold.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learned")).where("id is not null")
    counted = texts.mapInArrow(_candidates, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total = counted.where("word = 0").first()
    many = counted.where((F.col("word") != 0) & (F.col("n") > FREQUENT * (total.n if total else 0))).collect()
    frequent = np.sort(np.array([r.word for r in many], dtype=np.int64).view(np.uint64))
    # A part is held whole while its customers are seated, so parts are smaller than usual partitions.
    parts = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokens = cut_lineage(texts.mapInArrow(_dealt(frequent, parts), "part int, tokens binary").repartition(parts, "part")
                         .sortWithinPartitions("part").mapInArrow(_gathered, "part int, tokens binary"))
    none = np.zeros(len(frequent))
    totals = Totals(np.zeros(CONTEXTS), np.zeros(CONTEXTS), frequent, none, none, 0.0, 0.0, 1.0, 0.5, 0.5)
    for k in range(rounds):
        # The first round only counts, with one table for every word of a context.
        totals = _update(tokens, totals, min(k, 1) * 2, seed + k * 1_000_003)
    sums = tokens.mapInArrow(_scored(totals, samples, seed, parts), "part int, sums binary")
    return (sums.repartition(parts, "part").sortWithinPartitions("part")
            .mapInArrow(_totalled, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(int(totals.tokens)).cast("bigint").alias("train_tokens"),
                    "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))
