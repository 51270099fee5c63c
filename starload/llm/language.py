"""Language identification from averaged hashed subword embeddings.

Every byte n-gram of a word, its boundaries included, is hashed to one of a fixed
number of embeddings.  A text is the mean of its embeddings, classified by a linear
softmax.  Both are trained by stochastic gradient descent on a bounded sample.  A
temperature calibrates the probabilities on held-back texts, and texts whose
probability stays below what nearly all held-back texts reach are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import SPACE, text_buffers

BUCKETS = 1 << 16
DIMENSIONS = 16
LENGTHS = (2, 3, 4)
PASSAGE_BYTES = 300
CHUNK_BYTES = 1 << 19
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``scores`` holds each embedding's contribution to every language's logit."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding numbers of all subwords of consecutive texts, with the text of each."""
    data = data[offsets[0]:offsets[-1]].copy()
    data[(data >= 65) & (data <= 90)] += 32
    space = SPACE[data]
    data[space] = 32
    # A space on both sides of each text marks its outer word boundaries.
    at = np.arange(len(data)) + 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets) + 2)
    padded = np.full(len(text), 32, dtype=np.uint32)
    padded[at] = data
    gap = padded == 32
    numbers, texts = [], []
    rolling = padded * np.uint32(0x9E3779B1)
    for n in range(2, max(LENGTHS) + 1):
        # Only the ends of a subword may be boundaries, and it stays within its text.
        rolling = (rolling[:-1] ^ (rolling[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + padded[n - 1:]
        if n in LENGTHS:
            inside = text[:len(rolling)] == text[n - 1:]
            for i in range(1, n - 1):
                inside &= ~gap[i:i + len(rolling)]
            if n == 2:
                inside &= ~(gap[:-1] & gap[1:])
            keep = np.flatnonzero(inside)
            mixed = rolling[keep] * np.uint32(0xC2B2AE3D)
            numbers.append(mixed >> np.uint32(16))
            texts.append(text[keep])
    return np.concatenate(numbers), np.concatenate(texts)


def _passages(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Training texts cut into passages of similar length, so that short texts are learned too."""
    column = pa.array(texts, pa.large_string())
    data, offsets = text_buffers(column)
    cuts = [np.arange(a, max(b - PASSAGE_BYTES // 2, a + 1), PASSAGE_BYTES) for a, b in zip(offsets, offsets[1:])]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in cuts])
    numbers, passage = _subwords(data, np.r_[np.concatenate(cuts), offsets[-1]])
    order = np.argsort(passage, kind="stable")
    bounds = np.searchsorted(passage[order], np.arange(len(owner) + 1))
    return numbers[order], bounds, labels[owner], owner


def train(texts: list[str], languages: list[str], epochs: int = 3, rate: float = 20.0, batch: int = 64,
          rejected: float = 0.001, seed: int = 1) -> LanguageModel:
    """Fit a model on texts and their languages, by descent on passages in random order."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1, np.float32), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    numbers, bounds, labels, owner = _passages(texts, np.searchsorted(names, languages))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    held = owner % 5 == 0
    full = np.diff(bounds) > 0
    trained = np.flatnonzero(~held & full)
    steps = max(1, epochs * len(trained) // batch)
    done = 0
    for _ in range(epochs):
        rng.shuffle(trained)
        for start in range(0, len(trained), batch):
            rows = trained[start:start + batch]
            pace = rate * max(0.05, 1 - done / steps)
            done += 1
            sizes = bounds[rows + 1] - bounds[rows]
            first = np.r_[0, np.cumsum(sizes)[:-1]]
            used = numbers[np.arange(sizes.sum()) + np.repeat(bounds[rows] - first, sizes)]
            mean = np.add.reduceat(embeddings[used], first) / sizes[:, None]
            slope = _softmax(mean @ weights + bias)
            slope[np.arange(len(rows)), labels[rows]] -= 1
            back = (slope @ weights.T / sizes[:, None] * pace / len(rows) * batch / 8).astype(np.float32)
            weights -= (pace / 40) * mean.T @ slope / len(rows)
            bias -= (pace / 40) * slope.mean(axis=0)
            np.subtract.at(embeddings, used, np.repeat(back, sizes, axis=0))
    scores = np.ascontiguousarray((embeddings @ weights).T)
    check = np.flatnonzero(held & full)
    if not len(check):
        return LanguageModel(names, scores, bias, 1.0, 0.0)
    logits = np.stack([np.add.reduceat(s[numbers], bounds[:-1][full]) for s in scores], axis=1)
    logits = (logits / np.diff(bounds)[full][:, None] + bias)[np.isin(np.flatnonzero(full), check)]
    truth = labels[check]
    options = np.geomspace(0.1, 10, 40)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-9).mean() for t in options]
    temperature = float(options[int(np.argmin(losses))])
    sure = _softmax(logits / temperature)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    least = min(0.5, float(np.quantile(right, rejected))) if len(right) else 0.0
    return LanguageModel(names, scores, bias, temperature, least)


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def predict(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language number and calibrated probability of every whole text."""
    data, offsets = text_buffers(column)
    rows = len(offsets) - 1
    totals = np.zeros((rows, len(model.languages)))
    counts = np.zeros(rows)
    row, at = 0, int(offsets[0])
    while row < rows:
        # Long texts are summed piece by piece; a piece ends at the chunk's last space.
        end = int(np.searchsorted(offsets, at + CHUNK_BYTES, side="right")) - 1
        if end > row:
            pieces, owners = np.r_[at, offsets[row + 1:end + 1]], np.arange(row, end)
        else:
            stop = at + CHUNK_BYTES
            gaps = np.flatnonzero(SPACE[data[at:stop]])
            pieces, owners = np.array([at, at + int(gaps[-1]) + 1 if len(gaps) else stop]), np.array([row])
        numbers, text = _subwords(data, pieces)
        counts[owners] += np.bincount(text, minlength=len(owners))
        for k, score in enumerate(model.scores):
            totals[owners, k] += np.bincount(text, weights=score[numbers], minlength=len(owners))
        row, at = (end, int(offsets[end])) if end > row else (row, int(pieces[1]))
    sure = _softmax((totals / np.maximum(counts, 1)[:, None] + model.bias) / model.temperature)
    return sure.argmax(axis=1), sure.max(axis=1)


def train_on(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
             sample_rows: int = 2000, longest: int = 20_000) -> LanguageModel:
    """Fit a model on a bounded sample of labelled rows.

    At most about ``sample_rows`` rows are drawn, the same number per language, by a
    hash of the id.  Texts of more than ``longest`` characters are not drawn, which bounds
    what reaches the driver.  Rows without text or language teach nothing.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= longest))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = {lang: min(1.0, sample_rows / len(counts) / n) for lang, n in counts.items()}
    drawn = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(x) for lang, s in share.items() for x in (lang, s * 1_000_000)])
    sample = labelled.where(drawn < limit[F.col("lang")]).toPandas().sort_values(["id", "text"])
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row.

    The whole text counts.  Null texts and texts without a letter get ``und`` and score 0,
    and are rejected; so are texts whose score is below the model's ``least``.  All rows and
    columns are kept; columns with those three names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    place = kept.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = pa.array(own.languages)
        for batch in batches:
            best, sure = predict(own, batch.column(place))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(sure)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    added = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    for field in added:
        field.nullable = True
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (kept.mapInArrow(run, added)
            .withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(letters, F.col("score")).otherwise(0.0))
            .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < model.least)))
