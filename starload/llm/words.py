"""Word hashing over whole Arrow text columns.

Words are runs of bytes outside ASCII white space (0x20, 0x09-0x0D), with A-Z
lower-cased.  Hashes come from modular prefix sums of a polynomial over the
column's own bytes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random odd value per byte; upper-case letters share their lower-case value."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    out = []
    for base in (BASE, BASE_INVERSE):
        p = np.full(length, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Words(NamedTuple):
    """Words of consecutive texts.

    ``hashes``, ``starts`` and ``ends`` have one entry per word (byte positions
    in ``data``); text i holds words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; nulls become empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of texts whose bytes lie one after another in ``data``."""
    lo = offsets[0]
    data, offsets = data[lo:offsets[-1]], offsets - lo
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    space = SPACE[data]
    before = np.ones(n + 1, dtype=bool)
    before[1:] = space
    starts = np.flatnonzero(~space & (before[:-1] | edge[:-1]))
    after = np.ones(n + 1, dtype=bool)
    after[:-1] = space
    ends = np.flatnonzero(~space & (after[1:] | edge[1:])) + 1
    up, down = _powers(CHUNK_BYTES if n <= CHUNK_BYTES else n)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * up[:n], out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def word_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Words]]:
    """Words of a column in runs of whole texts of about ``chunk_bytes``, with the first row of each."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, hash_words(data, offsets[row:end + 1])
        row = end


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with their bounds per text.

    A text with fewer words has its whole sequence as its only run; a text without
    words has none.
    """
    lengths = np.diff(words.bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.r_[0, np.cumsum(counts)]
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.r_[words.hashes, np.zeros(size, dtype=np.uint64)]
    total = len(words.hashes)
    runs = np.zeros(total, dtype=np.uint64)
    for i in range(size):
        runs += padded[i:i + total] * factors[i]
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    out = runs[first]
    for row in np.flatnonzero((lengths > 0) & (lengths < size)):
        own = words.hashes[words.bounds[row]:words.bounds[row + 1]]
        out[bounds[row]] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, with their bounds."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(bounds)))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text, holding its slice of ``values``."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds.astype(np.int64) * width)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


class WordCodes(NamedTuple):
    """Words of consecutive texts as numbers into ``table``, a table of distinct words.

    ``codes`` and ``starts`` (byte positions) have one entry per word; text i holds
    words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    table: pa.Array


def number_words(data: np.ndarray, offsets: np.ndarray) -> WordCodes:
    """Number the distinct words of texts whose bytes lie one after another in ``data``, case kept."""
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    inside = ~SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    first = first[:-1]
    first[1:] |= ~inside[:-1]
    starts = np.flatnonzero(inside & first)
    # Without the white space between them, the words are a ready-made string column.
    places = np.r_[0, np.cumsum(inside)]
    ends = np.r_[places[starts], places[-1]].astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends),
                                             pa.py_buffer(np.ascontiguousarray(data[inside])))
    coded = words.dictionary_encode()
    return WordCodes(coded.indices.to_numpy().astype(np.int64), starts, np.searchsorted(starts, offsets),
                     coded.dictionary)
