"""Toxicity of texts, scored by a bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words.  A word enters as a learned vector of its
own and the mean of learned vectors of its character runs, so inflected and unseen forms
of a word are known by their parts.  Attention weighs the window's states into one value,
and a text is as toxic as its most toxic window.

Labels mark whole texts, so training is in two steps: first every window has its text's
label, then only the most toxic window of each toxic text counts as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import Words, mix, word_chunks

WINDOW, STRIDE = 32, 16
UNITS = 8
BUCKETS = 1 << 15
RUN = 4
# Texts or words that must share a word or a run of characters before it gets a vector of its own.
SHARED = 5
CACHED = 150_000
BATCH = 4096
# Size of the vectors of character runs, which are averaged before they reach the gates.
RUN_SIZE = 12


class ToxicityModel(NamedTuple):
    """Vectors of words (the inputs to three gates in both directions) and of character runs, and all weights."""

    words: np.ndarray
    characters: np.ndarray
    mixed: np.ndarray
    recurrent: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    threshold: float


def _character_runs(words: Words, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte runs of the picked words, and where each word's begin.

    With two boundaries before and one after it, every word has a run.
    """
    lengths = words.ends[picked] - words.starts[picked] + 3
    begin = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(picked)), lengths)
    place = np.arange(len(owner)) - begin[owner]
    inner = (place > 1) & (place < lengths[owner] - 1)
    data = np.full(len(owner), 32, dtype=np.uint32)
    data[inner] = words.data[(words.starts[picked][owner] + place - 2)[inner]]
    data[(data >= 65) & (data <= 90)] += 32
    packed = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    runs = (packed * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64)
    inside = place[:-3] < lengths[owner[:-3]] - RUN + 1
    return runs[inside], np.cumsum(lengths - RUN + 1) - (lengths - RUN + 1)


class _Vocabulary(NamedTuple):
    """Distinct words: their buckets, and their character runs from ``starts`` on."""

    buckets: np.ndarray
    runs: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _vocabulary(words: Words, hashes: np.ndarray, first: np.ndarray) -> _Vocabulary:
    """Buckets and runs of words, given their hashes and where each is found first."""
    runs, starts = _character_runs(words, first) if len(first) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    counts = np.diff(np.r_[starts, len(runs)])
    return _Vocabulary((mix(hashes) % np.uint64(BUCKETS)).astype(np.int64), runs, starts, counts)


def _totals(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values of each group."""
    return np.stack([np.bincount(groups, column, size) for column in values.T], axis=1).astype(np.float32)


def _average_runs(model: ToxicityModel, known: _Vocabulary) -> np.ndarray:
    owner = np.repeat(np.arange(len(known.buckets)), known.counts)
    return _totals(owner, np.take(model.characters, known.runs, axis=0), len(known.buckets)) / known.counts[:, None]


def _inputs(model: ToxicityModel, known: _Vocabulary, runs: np.ndarray | None = None) -> np.ndarray:
    """Gate inputs of every word, and last those of the padding, which leaves all states as they are."""
    out = np.zeros((len(known.buckets) + 1, 6 * UNITS), dtype=np.float32)
    if len(known.buckets):
        np.take(model.words, known.buckets, axis=0, out=out[:-1])
        out[:-1] += (_average_runs(model, known) if runs is None else runs) @ model.mixed
    out[-1, :UNITS] = out[-1, 3 * UNITS:4 * UNITS] = 30
    return out


def _windows(numbers: np.ndarray, bounds: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows, and the text of each; empty texts have none.

    A word said several times in a row counts once, as endless repeats would swamp the states.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, 1 + -(-np.maximum(0, lengths - WINDOW) // STRIDE), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    place = first[:, None] + np.arange(WINDOW)
    said = np.r_[False, numbers[1:] == numbers[:-1], True]
    inside = ~said[np.minimum(place, len(numbers))]
    inside[:, 0] = True
    inside &= place < bounds[text + 1][:, None]
    return np.where(inside, numbers[np.minimum(place, max(0, len(numbers) - 1))] if len(numbers) else 0, padding), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _run(inputs: np.ndarray, windows: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """States of one direction, step by step."""
    state = np.zeros((len(windows), UNITS), dtype=np.float32)
    for step in range(windows.shape[1]):
        own = np.take(inputs, windows[:, step], axis=0)
        past = state @ recurrent
        gates = _sigmoid(own[:, :2 * UNITS] + past[:, :2 * UNITS])
        hold, reset = gates[:, :UNITS], gates[:, UNITS:]
        fresh = np.tanh(own[:, 2 * UNITS:] + reset * past[:, 2 * UNITS:])
        if keep is not None:
            keep.append((state, hold, reset, fresh, past[:, 2 * UNITS:]))
        state = fresh + hold * (state - fresh)
        yield state


def _logits(model: ToxicityModel, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Toxicity of every window."""
    out = np.empty(len(windows), dtype=np.float32)
    heads = np.stack([model.attention, model.output[:-1]], axis=1)
    sides = [np.ascontiguousarray(inputs[:, :3 * UNITS]), np.ascontiguousarray(inputs[:, 3 * UNITS:])]
    for start in range(0, len(windows), BATCH):
        own = windows[start:start + BATCH]
        values = np.zeros((WINDOW, len(own), 2), dtype=np.float32)
        for step, state in enumerate(_run(sides[0], own, model.recurrent[0])):
            values[step] = state @ heads[:UNITS]
        for step, state in enumerate(_run(sides[1], own[:, ::-1], model.recurrent[1])):
            values[WINDOW - 1 - step] += state @ heads[UNITS:]
        weights = np.where(own.T == len(inputs) - 1, np.float32(-1e9), values[:, :, 0])
        weights = np.exp(weights - weights.max(axis=0))
        out[start:start + BATCH] = (weights * values[:, :, 1]).sum(axis=0) / weights.sum(axis=0) + model.output[-1]
    return out


class _Inputs:
    """Gate inputs of the words met so far, so that each is worked out once."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.hashes, self.rows = np.zeros(0, dtype=np.uint64), np.zeros((0, 6 * UNITS), dtype=np.float32)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Inputs with the padding's last, and the row of each word of the chunk."""
        distinct, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        within = place < len(self.hashes)
        new[within] = self.hashes[place[within]] != distinct[within]
        inputs = np.empty((len(distinct) + 1, 6 * UNITS), dtype=np.float32)
        fresh = _inputs(self.model, _vocabulary(words, distinct[new], first[new]))
        inputs[:-1][new], inputs[-1] = fresh[:-1], fresh[-1]
        inputs[:-1][~new] = self.rows[place[~new]]
        if len(self.hashes) > CACHED:
            self.hashes, self.rows = distinct, inputs[:-1]
        else:
            self.rows = np.insert(self.rows, place[new], fresh[:-1], axis=0)
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
        return inputs, number


class _Adaptive:
    """Gradient descent whose steps shrink with the gradients seen so far."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.seen, self.rate = values, np.full(values.shape, 1e-6, dtype=np.float32), rate

    def step(self, slope: np.ndarray, rows=slice(None)) -> None:
        self.seen[rows] += slope * slope
        self.values[rows] -= self.rate * slope / np.sqrt(self.seen[rows])


def _gradients(model: ToxicityModel, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray):
    """Slopes of the mean logistic loss for the inputs, recurrent weights, attention and output."""
    size, kept = len(windows), ([], [])
    forward = np.stack(list(_run(inputs[:, :3 * UNITS], windows, model.recurrent[0], kept[0])))
    backward = np.stack(list(_run(inputs[:, 3 * UNITS:], windows[:, ::-1], model.recurrent[1], kept[1])))[::-1]
    states = np.concatenate([forward, backward], axis=2)
    weights = np.where(windows.T == len(inputs) - 1, np.float32(-1e9), states @ model.attention)
    weights = np.exp(weights - weights.max(axis=0))
    weights /= weights.sum(axis=0)
    values = states @ model.output[:-1]
    pooled = (weights * values).sum(axis=0)
    error = (_sigmoid(pooled + model.output[-1]) - labels).astype(np.float32) / size
    to_value = weights * error
    to_weight = to_value * (values - pooled)
    attention = np.einsum("tb,tbk->k", to_weight, states)
    output = np.r_[np.einsum("tb,tbk->k", to_value, states), error.sum()]
    to_states = to_value[:, :, None] * model.output[:-1] + to_weight[:, :, None] * model.attention
    to_inputs = np.empty((WINDOW, size, 6 * UNITS), dtype=np.float32)
    recurrent = np.zeros_like(model.recurrent)
    for side, own in enumerate(kept):
        carried = np.zeros((size, UNITS), dtype=np.float32)
        for step in range(WINDOW - 1, -1, -1):
            place = step if side == 0 else WINDOW - 1 - step
            state, hold, reset, fresh, past = own[step]
            slope = carried + to_states[place, :, side * UNITS:(side + 1) * UNITS]
            to_fresh = slope * (1 - hold) * (1 - fresh * fresh)
            to_hold = slope * (state - fresh) * hold * (1 - hold)
            to_reset = to_fresh * past * reset * (1 - reset)
            to_inputs[place, :, side * 3 * UNITS:(side + 1) * 3 * UNITS] = np.concatenate([to_hold, to_reset, to_fresh], axis=1)
            through = np.concatenate([to_hold, to_reset, to_fresh * reset], axis=1)
            recurrent[side] += state.T @ through
            carried = slope * hold + through @ model.recurrent[side].T
    return to_inputs, recurrent, attention, output


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, and the sum of the values of each."""
    distinct, place = np.unique(rows, return_inverse=True)
    return distinct, _totals(place, values, len(distinct))


def train(texts: list[str], toxic: list[int], epochs: tuple[int, int] = (2, 8), batch: int = 256, windows_per_text: int = 12,
          seed: int = 3) -> ToxicityModel:
    """Fit a model on texts and whether they are toxic."""
    rng = np.random.default_rng(seed)

    def random(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.2, shape).astype(np.float32)

    model = ToxicityModel(np.zeros((BUCKETS, 6 * UNITS), np.float32), np.zeros((BUCKETS, RUN_SIZE), np.float32),
                          random(RUN_SIZE, 6 * UNITS), random(2, UNITS, 3 * UNITS),
                          random(2 * UNITS), random(2 * UNITS + 1), 0.0)
    labels = np.array(toxic, dtype=np.float32)
    if not 0 < labels.sum() < len(labels):
        model.output[:] = 0
        return model._replace(threshold=5.0 if not labels.sum() else -5.0)
    _, words = next(word_chunks(pa.array(texts, pa.large_string()), 1 << 40))
    hashes, first, numbers = np.unique(words.hashes, return_index=True, return_inverse=True)
    known = _vocabulary(words, hashes, first)
    # What only a few texts have would teach the network to know these texts again.
    of_text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    spread = np.bincount(np.unique(numbers * len(texts) + of_text) // len(texts), minlength=len(hashes))
    own_word = np.bincount(known.buckets, weights=spread, minlength=BUCKETS) >= SHARED
    own_run = np.bincount(known.runs, minlength=BUCKETS) >= SHARED
    windows, text = _windows(numbers, words.bounds, len(known.buckets))
    steps = [_Adaptive(model.words, 0.1), _Adaptive(model.characters, 0.1), _Adaptive(model.mixed, 0.05), _Adaptive(model.recurrent, 0.05),
             _Adaptive(model.attention, 0.05), _Adaptive(model.output, 0.05)]
    checked = np.arange(len(texts)) % 5 == 0
    order = rng.permutation(len(windows))
    rank = np.empty(len(windows), dtype=np.int64)
    by_text = order[np.argsort(text[order], kind="stable")]
    rank[by_text] = np.arange(len(windows)) - np.searchsorted(text, text[by_text])
    pool = np.flatnonzero(~checked[text] & (rank < windows_per_text))
    every = np.flatnonzero(~checked[text])
    for focused, rounds in enumerate(epochs):
        for _ in range(rounds):
            used = pool
            if focused:
                scores = _logits(model, _inputs(model, known), windows[every])
                ordered = np.lexsort((-scores, text[every]))
                top = ordered[np.r_[True, np.diff(text[every][ordered]) > 0]]
                clean = np.flatnonzero(labels[text[every]] == 0)
                # The clean windows that look most toxic teach most.
                clean = clean[np.argsort(-scores[clean])[:6 * len(top)]]
                used = every[np.union1d(top, clean)]
            used = rng.permutation(used)
            for start in range(0, len(used), batch):
                own = used[start:start + batch]
                number, place = np.unique(windows[own], return_inverse=True)
                number = number[number < len(known.buckets)]
                lengths = known.counts[number]
                begin = np.cumsum(lengths) - lengths
                runs = known.runs[np.arange(lengths.sum()) + np.repeat(known.starts[number] - begin, lengths)]
                part = _Vocabulary(known.buckets[number], runs, begin, lengths)
                averages = _average_runs(model, part)
                slopes = _gradients(model, _inputs(model, part, averages), place.reshape(len(own), WINDOW), labels[text[own]])
                rows, sums = _sums(place.reshape(len(own), WINDOW).T.ravel(), slopes[0].reshape(-1, 6 * UNITS))
                to_words = sums[rows < len(number)]
                rows, sums = _sums(part.buckets, to_words)
                steps[0].step(sums[own_word[rows]], rows[own_word[rows]])
                rows, sums = _sums(runs, np.repeat(to_words @ model.mixed.T / lengths[:, None], lengths, axis=0))
                steps[1].step(sums[own_run[rows]], rows[own_run[rows]])
                for step, slope in zip(steps[2:], (averages.T @ to_words, *slopes[1:])):
                    step.step(slope)
    held = np.flatnonzero(checked[text])
    scores = np.full(len(texts), -np.inf)
    np.maximum.at(scores, text[held], _logits(model, _inputs(model, known), windows[held]))
    return model._replace(threshold=_threshold(scores[checked], labels[checked]))


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """Value that splits toxic from clean texts with the fewest errors, in the middle of the widest such gap."""
    used = np.isfinite(scores)
    order = np.argsort(scores[used])
    scores, labels = scores[used][order], labels[used][order]
    if not len(scores):
        return 0.0
    errors = np.r_[0, np.cumsum(labels)] + np.r_[np.cumsum((1 - labels)[::-1])[::-1], 0]
    edges = np.r_[scores[0] - 1, scores, scores[-1] + 1]
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(edges[best + 1] - edges[best])]
    return float(edges[k] + edges[k + 1]) / 2


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
             texts_per_label: int = 1500, longest: int = 20_000) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled texts.

    At most about ``texts_per_label`` texts of either label are drawn by a hash of the id, none of
    them longer than ``longest`` characters, which bounds what reaches the driver.  Rows without text
    or label teach nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        (F.length("text") > 0) & (F.length("text") <= longest))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1_000_000))
    limit = F.when(F.col("toxic") == 1, 1e6 * texts_per_label / counts.get(1, 1)).otherwise(
        1e6 * texts_per_label / counts.get(0, 1))
    # The drawn labels are few, so texts stay where they are.
    sample = (texts.join(F.broadcast(known.where(drawn < limit)), "id").select("id", "text", "toxic").toPandas()
              .sort_values(["id", "text", "toxic"]))
    return train(sample["text"].tolist(), sample["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 (clean) to 1 (toxic), to every row.

    All overlapping windows of the whole text are scored.  Null and empty texts and texts of
    white space score 0.  All rows and columns are kept; a column called ``score`` is replaced.
    """
    kept = docs.drop("score")
    place = kept.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = _Inputs(shared.value)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for start, words in word_chunks(batch.column(place)):
                inputs, numbers = met.of(words)
                most = np.full(len(words.bounds) - 1, -np.inf)
                windows, text = _windows(numbers, words.bounds, len(inputs) - 1)
                np.maximum.at(most, text, _logits(shared.value, inputs, windows))
                scores[start:start + len(most)] = 1 / (1 + np.exp(np.minimum(500, shared.value.threshold - most)))
                scores[start:start + len(most)][np.diff(words.bounds) == 0] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    schema = kept.select("*", F.lit(None).cast("double").alias("score")).schema
    return kept.mapInArrow(run, schema)
