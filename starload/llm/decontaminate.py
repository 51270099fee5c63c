"""Documents that contain benchmark items, found by ranked retrieval and confirmed on word runs.

The benchmark is the index and every passage of the corpus is a query.  Items are
scored by BM25, and an item is retrieved if a passage scores so high that it may hold
the wanted share of the item's word runs; the limit follows from the item's own
heaviest words, so retrieval loses nothing.  Block-max WAND walks the postings and
skips items, and whole blocks of them, whose bounds stay below their limits.  Retrieved
items count if the passage holds enough of the whole item and of both its question and
its answer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import Words, hash_words, mix, shingle_hashes, text_buffers, word_chunks

SHINGLE = 5
K1, B = 1.2, 0.75
BLOCK = 16
SLOTS = 1 << 20
# Items are tested in so many groups before their postings are walked.
GROUPS = 16
# Characters of benchmark text indexed at once; a larger benchmark takes further passes.
INDEX_CHARS = 20_000_000
LEAK = "item_id bigint, score double, overlap double, question_overlap double, answer_overlap double"


class Postings(NamedTuple):
    """Items with a word, in order, with each one's share of the item's limit and the blocks' bounds."""

    items: list[int]
    parts: list[float]
    ends: list[int]
    bounds: list[float]
    most: float


class Item(NamedTuple):
    item_id: int
    question: np.ndarray
    answer: np.ndarray
    limit: float


class BenchmarkIndex:
    """Inverted index of benchmark items; shares of at least 1 in sum retrieve an item."""

    def __init__(self, ids: list[int], texts: list[str], overlap: float):
        words = hash_words(*text_buffers(pa.array(texts, pa.large_string())))
        runs, run_bounds = shingle_hashes(words, SHINGLE)
        sizes = np.diff(words.bounds)
        # Fewer words than one run cannot be told from chance.
        used = np.flatnonzero(sizes >= SHINGLE)
        self.longest = int(sizes[used].max(initial=0))
        self.items: list[Item] = []
        weights: dict[int, list[tuple[int, float]]] = {}
        own = [np.unique(words.hashes[words.bounds[i]:words.bounds[i + 1]], return_counts=True) for i in used]
        terms, spread = np.unique(np.concatenate([t for t, _ in own]) if own else np.zeros(0, np.uint64), return_counts=True)
        rarity = np.log(1 + (len(used) - spread + 0.5) / (spread + 0.5))
        mean = sizes[used].mean() if len(used) else 1
        for i, (distinct, counts) in zip(used, own):
            weight = rarity[np.searchsorted(terms, distinct)] * counts * (K1 + 1) / (
                counts + K1 * (1 - B + B * sizes[i] / mean))
            item_runs = runs[run_bounds[i]:run_bounds[i + 1]]
            # Each missing word costs at least one run, so no more than these can be missing.
            missing = int((1 - overlap) * len(item_runs) + 1e-9)
            limit = weight.sum() - np.sort(weight)[len(weight) - missing:].sum()
            cut = (len(item_runs) + 1) // 2
            for term, part in zip(distinct.tolist(), (weight / max(limit, 1e-9)).tolist()):
                weights.setdefault(term, []).append((len(self.items), part))
            self.items.append(Item(ids[i], np.unique(item_runs[:cut]), np.unique(item_runs[cut:]), float(limit)))
        self.postings = {}
        for term, found in weights.items():
            parts = [p for _, p in found]
            self.postings[term] = Postings(
                [n for n, _ in found], parts, [found[min(k + BLOCK, len(found)) - 1][0] for k in range(0, len(found), BLOCK)],
                [max(parts[k:k + BLOCK]) for k in range(0, len(parts), BLOCK)], max(parts))
        self._bounds()

    def _bounds(self) -> None:
        """Bound of each word for the quick test of passages.

        The commonest words share one constant, the most that any single item gets from them.
        """
        common, totals = set(), [0.0] * len(self.items)
        for term, p in sorted(self.postings.items(), key=lambda x: (-len(x[1].items), x[0])):
            if any(totals[i] + part > 0.6 for i, part in zip(p.items, p.parts)):
                break
            common.add(term)
            for i, part in zip(p.items, p.parts):
                totals[i] += part
        self.always = max(totals, default=0.0)
        rare = [term for term in self.postings if term not in common]
        # Words that share a slot share the larger bounds; row 0 is that of all other words.
        taken, rows = np.unique(np.array(rare, dtype=np.uint64) & np.uint64(SLOTS - 1), return_inverse=True)
        self.rows = np.zeros(SLOTS, dtype=np.int32)
        self.rows[taken.astype(np.int64)] = np.arange(1, len(taken) + 1)
        self.most = np.zeros((len(taken) + 1, GROUPS))
        for row, term in zip(rows, rare):
            for item, part in zip(self.postings[term].items, self.postings[term].parts):
                self.most[row + 1, item % GROUPS] = max(self.most[row + 1, item % GROUPS], part)

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """(item number, summed shares) of all items that a passage with these words retrieves."""
        lists = [self.postings[t] for t in terms if t in self.postings]
        place = [0] * len(lists)
        found = []
        while True:
            order = sorted((p.items[at], k) for k, (p, at) in enumerate(zip(lists, place)) if at < len(p.items))
            bound, pivot = 0.0, -1
            for n, (_, k) in enumerate(order):
                bound += lists[k].most
                if bound >= 0.999999:
                    pivot = n
                    break
            if pivot < 0:
                return found
            item = order[pivot][0]
            while pivot + 1 < len(order) and order[pivot + 1][0] == item:
                pivot += 1
            ahead = [k for _, k in order[:pivot + 1]]
            blocks = [(lists[k], bisect_left(lists[k].ends, item)) for k in ahead]
            blocks = [(p, b) for p, b in blocks if b < len(p.ends)]
            if sum(p.bounds[b] for p, b in blocks) >= 0.999999:
                if order[0][0] == item:
                    total = sum(lists[k].parts[place[k]] for k in ahead)
                    if total >= 0.999999:
                        found.append((item, total))
                    item += 1
            else:
                item = min([p.ends[b] + 1 for p, b in blocks] + [i for i, _ in order[pivot + 1:pivot + 2]])
            for k in ahead:
                place[k] = bisect_left(lists[k].items, item, place[k])

    def leaks(self, words: Words) -> Iterator[tuple[int, int, float, float, float, float]]:
        """(text number, item id, score and overlaps) for every passage that holds an item."""
        if not self.items:
            return
        step = self.longest
        rows = self.rows[(words.hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        places = np.flatnonzero(rows)
        sums = np.zeros((len(places) + 1, GROUPS))
        np.cumsum(self.most[rows[places]], axis=0, out=sums[1:])
        lengths = np.diff(words.bounds)
        counts = np.maximum(1, -(-lengths // step) - 1)
        text = np.repeat(np.arange(len(counts)), counts)
        first = words.bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * step
        last = np.minimum(first + 2 * step, words.bounds[text + 1])
        within = sums[np.searchsorted(places, last)] - sums[np.searchsorted(places, first)]
        for k in np.flatnonzero(within.max(axis=1) + self.always >= 0.999):
            own = words.hashes[first[k]:last[k]]
            if len(own) < SHINGLE:
                continue
            retrieved = self.retrieve(np.unique(own).tolist())
            if retrieved:
                runs, _ = shingle_hashes(words._replace(hashes=own, bounds=np.array([0, len(own)])), SHINGLE)
                for n, total in retrieved:
                    item = self.items[n]
                    question, answer = np.isin(item.question, runs), np.isin(item.answer, runs)
                    held = (question.sum() + answer.sum()) / (len(question) + len(answer))
                    yield (int(text[k]), item.item_id, total * item.limit, float(held), float(question.mean()),
                           float(answer.mean()) if len(answer) else float(question.mean()))


def _search(index, overlap: float, part_overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, words in word_chunks(batch.column(1)):
                best: dict[tuple[int, int], tuple[float, ...]] = {}
                for text, item, score, held, question, answer in index.value.leaks(words):
                    if held >= overlap and min(question, answer) >= part_overlap:
                        found = (score, held, question, answer)
                        best[text, item] = max(best.get((text, item), found), found)
                rows = pa.array([start + text for text, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), pa.array([item for _, item in best], pa.int64()),
                     *(pa.array([v[c] for v in best.values()], pa.float64()) for c in range(4))],
                    names=["id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", overlap: float = 0.8,
                    part_overlap: float = 0.5) -> DataFrame:
    """List the benchmark items that each document contains.

    Returns one row per document and item: the id, ``item_id``, the best passage's BM25
    ``score``, and the shares of the item's five-word runs found in that passage, for the
    whole item (``overlap``), its first half (``question_overlap``) and its second half
    (``answer_overlap``).  Case and white space do not count.  Null and empty texts, items
    of fewer than five words and rows with a null id give no rows; repeated rows count
    once.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("text")).where(
        "item is not null and text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars * 5 // 4 // INDEX_CHARS
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {LEAK}"
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        index = texts.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([r.item for r in rows], [r.text for r in rows], overlap))
        leaks = texts.mapInArrow(_search(index, overlap, part_overlap), schema)
        found = leaks if found is None else found.unionByName(leaks)
    best = F.max(F.struct("overlap", "score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("id", "item_id").agg(best).select(
        F.col("id").alias(id_col), "item_id", "best.score", "best.overlap", "best.question_overlap", "best.answer_overlap")
