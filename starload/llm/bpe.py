"""Byte-pair encoding with word ends, and its decoding.

Texts are normalised (NFC, lower case, white space dropped) and cut into words, and
each word's symbols are merged by rank: a priority queue holds the ranks of
neighbouring symbols in a doubly linked list, and entries whose symbols have
changed since are skipped.  The vocabulary file is the JSON format of word-level
BPE tokenizers with the end-of-word suffix ``</w>``.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Separators that str.split() knows and the white-space class of the tokenizer does not.
CONTROL_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")
SHIFT = 20
CACHED = 200_000
ROWS_PER_BATCH = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        model = config["model"]
        ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        ids.update(self.special)
        self.strings = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.strings[i] = token
        self.merges = {(ids[a] << SHIFT) + ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        end = model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = [ids[s] for s in symbols]
        self.last = [ids[s + end] for s in symbols]
        pattern = next(p["pattern"]["Regex"] for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.seen: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        data = word.encode("utf-8", "replace")
        symbols = [self.inner[b] for b in data[:-1]]
        symbols.append(self.last[data[-1]])
        size, merges = len(symbols), self.merges
        if size == 1:
            return symbols
        # An entry is the rank and, in its low bits, the place of the left symbol.
        bits = size.bit_length()
        queue = []
        for place in range(size - 1):
            if found := merges.get((symbols[place] << SHIFT) + symbols[place + 1]):
                queue.append((found[0] << bits) + place)
        heapify(queue)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        low = (1 << bits) - 1
        while queue:
            entry = heappop(queue)
            left = entry & low
            right = after[left]
            if symbols[left] < 0 or right >= size:
                continue
            found = merges.get((symbols[left] << SHIFT) + symbols[right])
            if not found or found[0] != entry >> bits:
                continue
            symbols[left], symbols[right] = found[1], -1
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if found := merges.get((symbols[left] << SHIFT) + symbols[following]):
                    heappush(queue, (found[0] << bits) + left)
            if (previous := before[left]) >= 0:
                if found := merges.get((symbols[previous] << SHIFT) + symbols[left]):
                    heappush(queue, (found[0] << bits) + previous)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> tuple[bytes, str]:
        """Ids (as 32-bit integers) and decoded string of a run without white space."""
        ids = [i for word in self.words.findall(piece) for i in self.merge(word)]
        if len(self.seen) >= CACHED:
            self.seen.clear()
        out = self.seen[piece] = (array("i", ids).tobytes(), self.decode(ids))
        return out

    def _pieces(self, text: str) -> Iterator[tuple[bytes, str]]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts = SPACES.split(text) if CONTROL_SEPARATORS.search(text) else text.split()
        seen = self.seen
        return (seen.get(p) or self._piece(p) for p in parts if p)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids (as 32-bit integers) of a text, and their decoded text."""
        if self.marks is None or not any(mark in text for mark in self.special):
            found = list(self._pieces(text))
        else:
            found = []
            for part in self.marks.split(text):
                if part in self.special:
                    found.append((array("i", [self.special[part]]).tobytes(), part))
                else:
                    found += self._pieces(part)
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found])

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings of the ids, one space between them."""
        return " ".join([self.strings[i] for i in ids])


@lru_cache(maxsize=1)
def _coder(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def encode_decode(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of token ids) and ``decoded`` (their text) to every row.

    Strings of special tokens in a text become those tokens.  Null and empty texts have
    no ids and an empty decoded text.  All rows and columns are kept; columns called
    ``ids`` or ``decoded`` are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop("ids", "decoded")
    place = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(start, ROWS_PER_BATCH)
                coded = [coder.encode(t.as_py() or "") for t in batch.column(place)]
                offsets = array("i", [0])
                for data, _ in coded:
                    offsets.append(offsets[-1] + len(data) // 4)
                ids = b"".join([data for data, _ in coded])
                lists = pa.ListArray.from_arrays(
                    pa.Array.from_buffers(pa.int32(), len(offsets), [None, pa.py_buffer(offsets)]),
                    pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, pa.py_buffer(ids)]))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array([d for _, d in coded], pa.string())],
                                                 names=[*batch.schema.names, "ids", "decoded"])

    schema = kept.select("*", F.lit(None).cast("array<int>").alias("ids"), F.lit(None).cast("string").alias("decoded"))
    return kept.mapInArrow(run, schema.schema)
