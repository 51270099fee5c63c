"""Quality rules that compare what a text is made of with what its language is made of.

Every text has two histograms: one over classes of characters, one over the most common
words of all languages.  The same histograms of all sound texts of a language, each text
counting the same, are that language's reference.  A text whose Jensen-Shannon distance from
every language's reference is large is not prose: a table, a word list, capitals, noise.
Short texts differ from any reference by chance, so each distance has a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.words import CHUNK_BYTES, SPACE, WordCodes, number_words, text_buffers

UNKNOWN = "und"
SYMBOLS = b"#*$%&|<>"
# Classes of characters, told from their first byte in UTF-8; inner bytes have class 0.
CLASSES = {
    "space": b" \t", "line break": b"\n\r\x0b\x0c", "digit": b"0123456789", "sentence mark": b".,;:!?",
    "quote or bracket": b"\"'()[]{}-_`", "other symbol": b"#*$%&|<>@^~=+/\\",
    "capital": bytes(range(65, 91)), "letter": bytes(range(97, 123)), "other letter": bytes(range(0xC2, 0xE0)),
    "other script": bytes(range(0xE0, 0xF5)),
}
CLASS = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(CLASSES.values(), 1):
    CLASS[list(_bytes)] = _number
FLUSH_WORDS = 200_000


class References(NamedTuple):
    """Per language, the shares of the character classes and of the common words (others last)."""

    languages: list[str]
    characters: np.ndarray
    words: np.ndarray
    common: list[str]


class Texts(NamedTuple):
    """Consecutive texts of a batch from ``row`` on: their numbered words and counts per text."""

    row: int
    words: WordCodes
    characters: np.ndarray
    counts: dict[str, np.ndarray]


def repeated_words(words: WordCodes, window: int = 3) -> np.ndarray:
    """Words of each text inside a run of ``window`` words that occurs twice or more in it."""
    lengths = np.diff(words.bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.arange(max(len(text) - window + 1, 0))
    starts = starts[text[starts] == text[starts + window - 1]]
    inside = np.zeros(len(text) + 1, dtype=np.int64)
    if len(starts):
        ranks = text[starts]
        for i in range(window):
            _, ranks = np.unique(ranks * len(words.table) + words.codes[starts + i], return_inverse=True)
        again = starts[np.bincount(ranks)[ranks] > 1]
        np.add.at(inside, again, 1)
        np.add.at(inside, again + window, -1)
    return np.bincount(text[np.cumsum(inside)[:-1] > 0], minlength=len(lengths))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _texts(column: pa.Array) -> Iterator[Texts]:
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        part, own = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        n = end - row
        text = np.repeat(np.arange(n), np.diff(own))
        characters = np.bincount(text * (len(CLASSES) + 1) + CLASS[part], minlength=n * (len(CLASSES) + 1)).reshape(n, -1)
        words = number_words(part, own)
        symbols = np.isin(part, np.frombuffer(SYMBOLS, np.uint8))
        letters = ~SPACE[part] & ((part & 0xC0) != 0x80)
        yield Texts(row, words, characters[:, 1:], {
            "n_words": np.diff(words.bounds),
            "word_chars": np.bincount(text[letters], minlength=n),
            "n_symbols": np.bincount(text[symbols], minlength=n),
            "n_dup_lines": np.array([repeated_lines(part[a:b].tobytes()) for a, b in zip(own, own[1:])]),
            "n_repeat_words": repeated_words(words),
        })
        row = end


def _fails(counts: dict[str, np.ndarray], least_words: int, repeat_percent: int) -> np.ndarray:
    """Texts that are too short or mostly repeat themselves."""
    return (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > repeat_percent * counts["n_words"])


def distances(shares: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every row of shares from every reference."""
    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    out = np.empty((len(shares), len(references)))
    for i, reference in enumerate(references):
        out[:, i] = entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2
    return np.sqrt(np.clip(out, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _common_words(texts: Texts, common: pa.Array) -> np.ndarray:
    """How often each text has each common word; all its other words are counted last."""
    place = pc.fill_null(pc.index_in(pc.ascii_lower(texts.words.table), value_set=common), len(common)).to_numpy()
    n = len(texts.characters)
    text = np.repeat(np.arange(n), np.diff(texts.words.bounds))
    size = len(common) + 1
    return np.bincount(text * size + place[texts.words.codes], minlength=n * size).reshape(n, size)


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", common_words: int = 100,
                     most_languages: int = 256, least_words: int = 50, repeat_percent: int = 50) -> References:
    """Learn every language's reference from all sound texts: long enough and not mostly repetition.

    The common words are the ``common_words`` most frequent ones of each language.  A null language counts
    as ``und``.  Of more than ``most_languages`` values only the most frequent get a reference, which bounds
    what reaches the driver.  Without sound texts there are no references, and no text is rejected for them.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], int] = {}

        def rows() -> pa.RecordBatch:
            names, found = zip(*totals) if totals else ((), ())
            batch = pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(found, pa.string()), pa.array(totals.values(), pa.int64())],
                names=["lang", "word", "n"])
            totals.clear()
            return batch

        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            names, lang = lang.dictionary.to_pylist(), lang.indices.to_numpy()
            for texts in _texts(batch.column("text")):
                own = texts.words
                sound = ~_fails(texts.counts, least_words, repeat_percent)
                lengths = np.diff(own.bounds)
                owner = np.repeat(np.where(sound, lang[texts.row:texts.row + len(sound)], -1), lengths)
                table = pc.ascii_lower(own.table).to_pylist()
                keys, n = np.unique(owner[owner >= 0] * len(table) + own.codes[owner >= 0], return_counts=True)
                for key, count in zip(keys.tolist(), n.tolist()):
                    entry = names[key // len(table)], table[key % len(table)]
                    totals[entry] = totals.get(entry, 0) + count
                if len(totals) > FLUSH_WORDS:
                    yield rows()
        yield rows()

    counted = texts.mapInArrow(words, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    # A first ranking within parts leaves few rows for the ranking of a whole language.
    order = [F.desc("n"), F.asc("word")]
    parts = counted.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(64)))
    few = parts.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        F.col("place") <= common_words)
    top = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= common_words)
    ranked = top.withColumn("most", F.max("n").over(Window.partitionBy("lang"))).orderBy(F.desc("most"), "lang").limit(
        most_languages * common_words).collect()
    common = pa.array(sorted({r.word for r in ranked}), pa.large_string())
    languages = sorted({r.lang for r in ranked})

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), len(CLASSES) + len(common) + 2))
        for batch in batches:
            lang = pc.fill_null(pc.index_in(batch.column("lang"), value_set=pa.array(languages, pa.string())), -1).to_numpy()
            for texts in _texts(batch.column("text")):
                own = lang[texts.row:texts.row + len(texts.characters)]
                sound = ~_fails(texts.counts, least_words, repeat_percent) & (own >= 0)
                both = np.hstack([_shares(texts.characters), _shares(_common_words(texts, common)), np.ones((len(own), 1))])
                np.add.at(sums, own[sound], both[sound])
        some = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array([languages[i] for i in some], pa.string()),
                                          pa.array(list(sums[some]), pa.list_(pa.float64()))], names=["lang", "sums"])

    rows = []
    if languages:
        rows = (texts.mapInArrow(profiles, "lang string, sums array<double>")
                .select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
                .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "sum"))), lambda x: x["sum"]).alias("sums"))
                .orderBy("lang").collect())
    if not rows:
        return References([], np.zeros((0, len(CLASSES))), np.zeros((0, 1)), [])
    sums = np.array([r.sums for r in rows])
    shares = sums[:, :-1] / sums[:, -1:]
    return References([r.lang for r in rows], shares[:, :len(CLASSES)], shares[:, len(CLASSES):], common.to_pylist())


def judge_quality(docs: DataFrame, references: References, text_col: str = "text", least_words: int = 50,
                  repeat_percent: int = 50, most_character_distance: float = 0.3, character_chars: int = 200,
                  most_word_distance: float = 0.5, divergence_words: int = 100) -> DataFrame:
    """Add the measures and the verdict ``kept`` to every row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (lines equal to an earlier one) and ``n_repeat_words`` (words in a run of three that occurs twice or
    more) describe the whole text.  ``base_failed`` marks texts with fewer than ``least_words`` words or
    more than ``repeat_percent`` percent repeated words.  ``character_distance`` and ``word_distance`` are
    those from the nearest language; the first counts from ``character_chars`` characters on, the second
    from ``divergence_words`` words on.  Null and empty texts have no words and fail.  All rows and columns
    are kept, repeated rows alike; columns with these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*names, "base_failed", "character_distance", "word_distance", "kept"]
    rest = docs.drop(*added)
    place = rest.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        common = pa.array(own.common, pa.large_string())
        for batch in batches:
            for texts in _texts(batch.column(place)):
                failed = _fails(texts.counts, least_words, repeat_percent)
                characters, words = np.zeros(len(failed)), np.zeros(len(failed))
                if own.languages:
                    from_characters = distances(_shares(texts.characters), own.characters)
                    from_words = distances(_shares(_common_words(texts, common)), own.words)
                    nearest = np.argmin(from_characters + from_words, axis=1)
                    rows = np.arange(len(failed))
                    characters, words = from_characters[rows, nearest], from_words[rows, nearest]
                strange = (characters > most_character_distance) & (texts.characters.sum(axis=1) >= character_chars)
                strange |= (words > most_word_distance) & (texts.counts["n_words"] >= divergence_words)
                part = batch.slice(texts.row, len(failed))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(texts.counts[c].astype(np.int64)) for c in names), pa.array(failed),
                     pa.array(characters), pa.array(words), pa.array(~failed & ~strange)],
                    names=[*part.schema.names, *added])

    schema = rest.select("*", *[F.lit(0).cast("bigint").alias(c) for c in names], F.lit(False).alias("base_failed"),
                         F.lit(0.0).alias("character_distance"), F.lit(0.0).alias("word_distance"), F.lit(False).alias("kept")).schema
    for field in schema:
        field.nullable = True
    return rest.mapInArrow(run, schema)
