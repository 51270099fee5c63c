"""Passages that documents share, word for word or nearly so, found by collinear chaining.

1. A run of five words is a seed if the smallest of its word hashes is its first or last.
   That depends on nothing outside the run, so an edit spoils only the seeds it touches, and
   two documents that share eight words in a row share a seed.  Where a few words repeat
   over and over, seeds also tell how often they came before, so that each stands for one place.
2. Each seed is matched with the first document that has it, so a passage in many
   documents gives one match per document and seed, not one per pair.  Where seeds next to
   each other lead to different documents, runs of them are matched with the first document
   that has the whole run, up to almost the length of the shortest passage.
3. Matches of two documents are chained in order; longer gaps cost more, and each match
   follows the best one among those a bounded gap before it.
4. Chains are aligned word by word from their first match to both sides, and every part of
   the alignment that is long and similar enough is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.near_dedup import filter_slot, id_filter
from starload.llm.words import BASE, BASE_INVERSE, mix, shingle_hashes, word_chunks
from starload.session import cut_lineage

SEED = 5
GAP_COST = 0.1
LONGEST_GAP = 48
# Seeds in a run, and the widest gap between them, which an edit may leave.
RUNS, RUN_GAP = (2, 4, 8), 16
# A longer chain stands for one inside it if it has matches in this share of the stretches of words
# in which that one has some.
COVER, STRETCH = 0.7, 8
# Longest run of words whose repetitions are told apart.
PERIOD = 16
# Words from one match to the next where a whole run of seeds is matched.
STEP = 4
# Words beside a chain that its alignment may reach.
MARGIN = 64
# After words that differ, so many equal ones are looked for among the next EDIT.
EDIT, AGREE = LONGEST_GAP + 8, 3
CHAIN = "id bigint, start int, finish int, other bigint, other_start int, other_finish int"


def repetitions(runs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often each run came right before, in steps of its shortest period; ``places`` are those in its text."""
    times = np.zeros(len(runs), dtype=np.uint64)
    for period in range(min(PERIOD, len(runs) - 1), 0, -1):
        again = np.flatnonzero((runs[period:] == runs[:-period]) & (places[period:] >= period)) + period
        if len(again):
            starts = np.r_[True, np.diff(again) > 1]
            since = np.arange(len(again)) - np.flatnonzero(starts)[np.cumsum(starts) - 1]
            times[again] = since // period + 1
    return times


def _seeds(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, words in word_chunks(batch.column(1)):
                runs, bounds = shingle_hashes(words, SEED)
                first_word = np.arange(len(runs)) + np.repeat(words.bounds[:-1] - bounds[:-1], np.diff(bounds))
                padded = np.r_[words.hashes, np.zeros(SEED, dtype=np.uint64)]
                inner = np.minimum.reduce([padded[first_word + k] for k in range(1, SEED - 1)])
                chosen = np.minimum(padded[first_word], padded[first_word + SEED - 1]) <= inner
                chosen &= np.repeat(np.diff(words.bounds) >= least, np.diff(bounds))
                times = repetitions(runs, np.arange(len(runs)) - np.repeat(bounds[:-1], np.diff(bounds)))
                runs = np.where(times > 0, mix(runs + times), runs)
                places = np.flatnonzero(chosen)
                text = np.searchsorted(bounds, places, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[places].view(np.int64)), pa.array(ids[first + text]),
                     pa.array((places - bounds[text]).astype(np.int32))], names=["seed", "id", "place"])
    return run


def _with_first(names: list[str]):
    """Rows whose key several documents have, with what the first row of that key says.

    Rows come sorted by key and document, which are their first columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of the last key so far: its first row if given out already, or all rows of its only document.
        held, given = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy() for c in batch.columns]
            if held:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            key, ids = columns[:2]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            counts = np.diff(np.r_[starts, len(key)])
            several = ids[starts + counts - 1] != ids[starts]
            rows = np.repeat(several, counts)
            rows[:given] = False
            first = np.repeat(starts, counts)[rows]
            yield pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in columns] + [pa.array(c[first]) for c in columns[1:]],
                                             names=names)
            given = int(several[-1])
            held = [c[starts[-1]:starts[-1] + 1 if given else None] for c in columns]
    return run


def _matched(rows: DataFrame) -> DataFrame:
    """Join rows of (key, id, place, ...) with the first document that has the key, in one sort."""
    key, *values = rows.columns
    schema = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema]
    schema += ["other" + part[2:] if part.startswith("id ") else f"other_{part}" for part in schema[1:]]
    return rows.repartition(key).sortWithinPartitions(key, *values).mapInArrow(
        _with_first([part.split()[0] for part in schema]), ", ".join(schema))


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Best chains of matches at places ``x`` (ascending) and ``y``, as (first, last) match numbers.

    Each match belongs to one chain at most, and single matches are no chain.
    """
    if len(x) > 1 and np.ptp(y - x) == 0 and np.diff(x).max() <= LONGEST_GAP and np.diff(x).min() > 0:
        return [(0, len(x) - 1)]
    scores, before = np.full(len(x), float(SEED)), [-1] * len(x)
    near = 0
    dx, dy = np.diff(x), np.diff(y)
    # A match in line with the one before follows that one, if no other near it reaches as far.
    reach = np.maximum.accumulate(y + (np.r_[0, np.cumsum(dx > LONGEST_GAP)] << 32))
    ahead = np.r_[True, (np.diff(reach) > 0) & (dx > 0)]
    in_line = np.r_[False, (dx == dy) & (dx > 0) & (dx <= LONGEST_GAP) & ahead[:-1]].tolist()
    for k in range(1, len(x)):
        while x[k] - x[near] > LONGEST_GAP:
            near += 1
        if in_line[k]:
            gain = scores[k - 1] - GAP_COST * 2 * (x[k] - x[k - 1])
            if gain > 0:
                scores[k], before[k] = SEED + gain, k - 1
        elif near < k:
            dx, dy = x[k] - x[near:k], y[k] - y[near:k]
            gains = np.where((dx > 0) & (dy > 0) & (dy <= LONGEST_GAP), scores[near:k] - GAP_COST * (dx + dy), 0)
            i = int(gains.argmax())
            if gains[i] > 0:
                scores[k], before[k] = SEED + gains[i], near + i
    used = [False] * len(x)
    found = []
    for last in np.argsort(-scores, kind="stable").tolist():
        first = k = last
        while k >= 0 and not used[k]:
            used[k] = True
            first, k = k, before[k]
        if first != last:
            found.append((first, last))
    return found


def widest(found: list[tuple]) -> list[tuple]:
    """Chains without those that a longer one, or an equally long one before it, covers about as well.

    Each is (first place, last place, stretches with a match of its two documents, ...), ordered by document.
    """
    kept: list[tuple] = []
    starts, ends = np.zeros(len(found), dtype=np.int64), np.zeros(len(found), dtype=np.int64)
    for chain in sorted(found, key=lambda c: c[0] - c[1]):
        start, end, matched = chain[:3]
        around = np.flatnonzero((starts[:len(kept)] <= start) & (ends[:len(kept)] >= end))
        span = [start // STRETCH, end // STRETCH + 1]
        own = np.diff(np.searchsorted(matched, span))
        if not any(np.diff(np.searchsorted(kept[k][2], span)) >= COVER * own for k in around):
            starts[len(kept)], ends[len(kept)] = start, end
            kept.append(chain)
    return kept


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by their first one, in parts that hold all rows of their documents."""
    kept: list[list[np.ndarray]] = []
    for batch in batches:
        if batch.num_rows:
            columns = [c.to_numpy() for c in batch.columns]
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if kept and (last or kept[0][0][0] != columns[0][0]):
                kept.append([c[:last] for c in columns])
                yield [np.concatenate(parts) for parts in zip(*kept)]
                kept = []
            elif last:
                yield [c[:last] for c in columns]
            kept.append([c[last:] for c in columns])
    if kept:
        yield [np.concatenate(parts) for parts in zip(*kept)]


def _cuts(*keys: np.ndarray) -> np.ndarray:
    """Bounds of consecutive rows with equal keys."""
    change = np.zeros(len(keys[0]) - 1, dtype=bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]])


def _mixed_runs(least: int):
    """Runs of a document's shared seeds whose first documents, or the places in them, do not go together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x, seeds, others, y in _documents(batches):
            once = _cuts(ids, x)[:-1]
            ids, x, seeds, others = ids[once], x[once].astype(np.int64), seeds[once].view(np.uint64), others[once]
            shift = y[once] - x
            mixed = np.r_[0, np.cumsum((others[1:] != others[:-1]) | (shift[1:] != shift[:-1]))]
            new = ids[1:] != ids[:-1]
            apart = np.r_[0, np.cumsum(new | (np.diff(x) > RUN_GAP))]
            along = x + (np.r_[0, np.cumsum(new)] << 32)
            up, down = (np.cumprod(np.full(len(x), base, dtype=np.uint64), dtype=np.uint64) for base in (BASE, BASE_INVERSE))
            sums = np.r_[np.uint64(0), np.cumsum(seeds * up, dtype=np.uint64)]
            starts = np.arange(len(x))
            # A passage's outer seeds are at most three words from its ends.
            whole = np.searchsorted(along, along + (least - SEED - 3), side="right") - 1
            for last in (*(starts + n - 1 for n in RUNS), whole):
                first = starts[last < len(x)]
                last = last[first]
                chosen = (last > first) & (mixed[last] > mixed[first]) & (apart[last] == apart[first])
                first, last = first[chosen], last[chosen]
                keys = mix((sums[last + 1] - sums[first]) * down[first] + (last - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[first]), pa.array(x[first].astype(np.int32)),
                     pa.array((x[last] - x[first]).astype(np.int32))], names=["run", "id", "place", "span"])
    return run


def _run_matches(shared: DataFrame, least: int) -> DataFrame:
    """Stretches that match the first document that has a whole run of seeds."""
    runs = (shared.select("id", "place", "seed", "other", "other_place").repartition("id").sortWithinPartitions("id", "place")
            .mapInArrow(_mixed_runs(least), "run bigint, id bigint, place int, span int"))
    return _matched(runs).where("id > other").select("id", "other", "place", "other_place", "span", "other_span")


def spread(ids: np.ndarray, others: np.ndarray, x: np.ndarray, y: np.ndarray, span: np.ndarray,
           other_span: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matches of matched stretches, as distinct (id, other, x, y) in this order.

    Stretches equally wide on both sides have matches all along, so that a chain does not break;
    those that overlap in the same way count as one.  Others match at both ends.
    """
    uneven = np.flatnonzero(span != other_span)
    ids, others = np.r_[ids, ids[uneven]], np.r_[others, others[uneven]]
    x, y = np.r_[x, x[uneven] + span[uneven]], np.r_[y, y[uneven] + other_span[uneven]]
    ends = x + np.r_[np.where(span == other_span, span, 0), np.zeros(len(uneven), dtype=span.dtype)]
    order = np.lexsort((x, y - x, others, ids))
    ids, others, x, y, ends = ids[order], others[order], x[order].astype(np.int64), y[order].astype(np.int64), ends[order]
    shift = y - x
    cuts = _cuts(ids, others, shift)
    lines = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)) << 32
    reached = np.maximum.accumulate(lines + ends)
    starts = np.flatnonzero(np.r_[True, (lines + x)[1:] > reached[:-1]])
    lengths = (reached - lines)[np.r_[starts[1:], len(x)] - 1] - x[starts]
    counts = -(-lengths // STEP) + 1
    steps = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    x = np.repeat(x[starts], counts) + np.minimum(steps, np.repeat(lengths, counts))
    ids, others, y = np.repeat(ids[starts], counts), np.repeat(others[starts], counts), x + np.repeat(shift[starts], counts)
    order = np.lexsort((y, x, others, ids))
    return ids[order], others[order], x[order], y[order]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)],
                                      schema=schema)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.int64() if "bigint" in c else pa.int32()) for c in CHAIN.split(", ")])
    for columns in _documents(batches):
        ids, others, x, y = spread(*columns)
        cuts = _cuts(ids, others)
        found: dict[int, list[tuple]] = {}
        for low, high in zip(cuts.tolist(), cuts[1:].tolist()):
            if high - low > 1:
                stretches = None
                for a, b in chains(x[low:high], y[low:high]):
                    stretches = np.unique(x[low:high] // STRETCH) if stretches is None else stretches
                    found.setdefault(int(ids[low]), []).append((int(x[low + a]), int(x[low + b]), stretches, low + a, low + b))
        yield _table([(ids[a], x[a], x[b] + SEED, others[a], y[a], y[b] + SEED)
                      for own in found.values() for *_, a, b in (widest(own) if len(own) > 1 else own)], schema)


def _word_hashes(wanted: Broadcast):
    """Ids and word hashes, four bytes each, of the texts whose slot is set in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7)) & 1 > 0))
            for first, words in word_chunks(batch.column(1)):
                hashes = (words.hashes >> np.uint64(32)).astype(np.uint32)
                n = len(words.bounds) - 1
                data = pa.Array.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer((4 * words.bounds).astype(np.int32)), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), data], names=["id", "words"])
    return run


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal words at the start, looked for in growing steps."""
    done, step, n = 0, EDIT, min(len(a), len(b))
    while done < n:
        differ = a[done:min(n, done + step)] != b[done:min(n, done + step)]
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done, step = done + step, 2 * step
    return n


def _equal_runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs of words of both sides as (place in a, place in b, words), aligned from their start on."""
    i = j = 0
    runs = []
    # Sums that tell runs of AGREE words apart.
    p, q = (sum((s[k:len(s) - AGREE + 1 + k] * (BASE >> np.uint64(k)) for k in range(AGREE)))
            if len(s) >= AGREE else np.zeros(0, np.uint64) for s in (a.astype(np.uint64), b.astype(np.uint64)))
    while i < len(a) and j < len(b):
        run = _first_difference(a[i:], b[j:])
        if run:
            runs.append((i, j, run))
        i, j = i + run, j + run
        di, dj = np.nonzero(p[i:i + EDIT - AGREE + 1, None] == q[j:j + EDIT - AGREE + 1])
        if not len(di):
            break
        k = int(np.argmin(np.maximum(di, dj) * EDIT + np.minimum(di, dj)))
        within = min(int(di[k]), int(dj[k]))
        if within:
            runs += [(i + t, j + t, 1) for t in np.flatnonzero(a[i:i + within] == b[j:j + within]).tolist()]
        i, j = i + int(di[k]), j + int(dj[k])
    return runs


def similar_parts(runs: list[tuple[int, int, int]], least: int, similarity: float) -> list[tuple[int, int, int, int, int]]:
    """Parts of an alignment that are long and similar enough, as (place in a, words, place in b, words, equal words).

    The part with most equal words over different ones comes first, then those on both sides of it.
    """
    parts, waiting = [], [np.array(runs, dtype=np.int64).reshape(-1, 3)]
    while waiting:
        x, y, n = waiting.pop().T
        same = np.r_[0, np.cumsum(n)]
        best = (-1, 0, 0)
        for first in range(len(n)):
            if same[-1] - same[first] < similarity * least:
                break
            equal, own, longer = same[first + 1:] - same[first], (x + n)[first:] - x[first], (y + n)[first:] - y[first]
            longer = np.maximum(own, longer)
            score = np.where((own >= least) & (equal >= similarity * longer), 2 * equal - longer, -1)
            last = int(score.argmax())
            best = max(best, (int(score[last]), -first, first + last))
        if best[0] >= 0:
            first, last = -best[1], best[2]
            parts.append((int(x[first]), int(x[last] + n[last] - x[first]), int(y[first]), int(y[last] + n[last] - y[first]),
                          int(same[last + 1] - same[first])))
            rows = np.stack([x, y, n], axis=1)
            waiting += [rows[:first], rows[last + 1:]]
    return parts


def _aligned(least: int, similarity: float):
    schema = pa.schema([("id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("other", pa.int64()),
                        ("other_first_word", pa.int64()), ("other_n_words", pa.int64()), ("similarity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            rows = []
            for key, start, other, other_start, side, offset, words in zip(*(c.to_pylist() for c in batch.columns)):
                own = (offset, np.frombuffer(words, dtype=np.uint32))
                if side == 0:
                    left = own
                    continue
                (p, a), (q, b) = left, own
                back = [(p - i - n, q - j - n, n) for i, j, n in reversed(_equal_runs(a[:p][::-1], b[:q][::-1]))]
                ahead = [(p + i, q + j, n) for i, j, n in _equal_runs(a[p:], b[q:])]
                if back and ahead and all(back[-1][side] + back[-1][2] == ahead[0][side] for side in (0, 1)):
                    ahead[0] = (*back[-1][:2], back.pop()[2] + ahead[0][2])
                runs = back + ahead
                if sum(n for _, _, n in runs) < similarity * least:
                    continue
                rows += [(key, start - p + i, n, other, other_start - q + j, m, same / max(n, m))
                         for i, n, j, m, same in similar_parts(runs, least, similarity)]
            yield _table(rows, schema)
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50,
                      similarity: float = 0.8) -> DataFrame:
    """List passages of at least ``least`` words that an earlier document has too.

    Returns one row per passage: the id, ``first_word`` (from 0) and ``n_words``, and the same for
    the document of smaller id that it repeats (``other_id``, ``other_first_word``,
    ``other_n_words``), with ``similarity``, the share of equal words.  Case and white space do not
    count.  The first document with a passage has no row for it, nor do repeats within one
    document.  Null, empty and shorter texts have no rows, and rows with a null id are left out;
    repeated rows count once, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where(
        F.col("id").isNotNull() & (F.length("text") > 2 * least - 2))
    shared = cut_lineage(_matched(texts.mapInArrow(_seeds(least), "seed bigint, id bigint, place int")))
    single = shared.where("id > other").selectExpr("id", "other", "place", "other_place", "0 as span", "0 as other_span")
    found = cut_lineage(single.union(_run_matches(shared, least)).repartition("id").sortWithinPartitions("id")
                        .mapInArrow(_chained, CHAIN).distinct())
    keys = ["id", "start", "other", "other_start"]
    sides = found.select(F.col("id").alias("doc"), *keys, F.lit(0).alias("side"), F.col("start").alias("begin"), F.col("finish").alias("end"))
    sides = sides.unionByName(found.select(F.col("other").alias("doc"), *keys, F.lit(1).alias("side"),
                                           F.col("other_start").alias("begin"), F.col("other_finish").alias("end")))
    wanted = texts.sparkSession.sparkContext.broadcast(id_filter(sides.select(F.col("doc").alias("id"))))
    held = texts.select("id", "text", filter_slot()).mapInArrow(_word_hashes(wanted), "doc bigint, words binary")
    # Each chain's part of the words, with a margin on both sides.  Texts are read before the join, which
    # repeats a document for each of its chains.
    before = F.least("begin", F.lit(MARGIN))
    part = F.substring("words", 4 * (F.col("begin") - before) + 1, 4 * (before + F.col("end") - F.col("begin") + MARGIN))
    slices = held.join(sides, "doc").select(*keys, "side", before.alias("offset"), part.alias("words"))
    passages = (slices.repartition("id").sortWithinPartitions(*keys, "side").mapInArrow(
        _aligned(least, similarity), "id bigint, first_word bigint, n_words bigint, other bigint, other_first_word bigint,"
                                     " other_n_words bigint, similarity double"))
    return passages.distinct().withColumnRenamed("id", id_col).withColumnRenamed("other", "other_id")


def _without(place: int, schema: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = batch.column(batch.num_columns - 1).to_pylist(), batch.column(place).to_pylist()
            for row, cuts in enumerate(spans):
                if cuts:
                    _, words = next(word_chunks(batch.column(place).slice(row, 1)))
                    kept = np.ones(len(words.data), dtype=bool)
                    for cut in cuts:
                        kept[words.starts[cut["first_word"]]:words.ends[cut["first_word"] + cut["n_words"] - 1]] = False
                    texts[row] = words.data[kept].tobytes().decode()
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema)
    return run


def drop_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the given passages from the texts; all rows and columns stay, and other texts as they are."""
    spans = passages.groupBy(F.col(id_col).alias("_doc")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))
    held = docs.join(spans, docs[id_col] == F.col("_doc"), "left").drop("_doc")
    return held.mapInArrow(_without(docs.columns.index(text_col), docs.columns), docs.schema)
