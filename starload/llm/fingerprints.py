"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every place, the polynomial hash of all characters
before it, modulo two primes.  The difference of two entries tells whether any two spans
are equal.  A fingerprint keeps the entries at up to 32 evenly spaced places, so two
fingerprints alone still answer span equality on their common places, and a binary search
finds how far two texts agree from either end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
SPANS = 32
GROUP_CHARS = 1 << 20
FIELDS = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string,"
          " near_edited double, near_next double")


@lru_cache(maxsize=4)
def _powers(size: int, prime: int, base: int) -> np.ndarray:
    """Powers of the base from 0 on, ``size`` (a power of two) of them."""
    out = np.ones(size, dtype=np.uint64)
    done, factor = 1, base
    while done < size:
        out[done:2 * done] = out[:done] * np.uint64(factor) % np.uint64(prime)
        done, factor = 2 * done, factor * factor % prime
    return out


def _step(length: int) -> int:
    """Smallest power of two that cuts a text into at most SPANS spans."""
    return 1 << max(0, -(-length // SPANS) - 1).bit_length()


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprint of each text: its length and its prefix hashes at every step and at its end, in hex."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    steps = np.array([_step(n) for n in lengths.tolist()], dtype=np.int64)
    counts = -(-lengths // steps)
    owner = np.repeat(np.arange(len(texts)), counts)
    ends = np.minimum((np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + 1) * steps[owner], lengths[owner])
    size = 1 << max(10, int(lengths.max(initial=1)).bit_length())
    hashes = []
    for prime, base in zip(PRIMES, BASES):
        prefix = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _powers(size, prime, base)[place] % np.uint64(prime), out=prefix[1:])
        hashes.append((prefix[starts[owner] + ends] - prefix[starts[owner]]) % np.uint64(prime))
    digits = ((hashes[0] << np.uint64(32)) | hashes[1]).astype(">u8").tobytes().hex()
    bounds = (np.r_[0, np.cumsum(counts)] * 16).tolist()
    return [f"{n:x}:{digits[a:b]}" for n, a, b in zip(lengths.tolist(), bounds, bounds[1:])]


def _places(fingerprint: str) -> tuple[int, list[tuple[int, int]]]:
    """Length, and the prefix hashes from place 0 on."""
    length, _, digits = fingerprint.partition(":")
    values = [int(digits[i:i + 16], 16) for i in range(0, len(digits), 16)]
    return int(length, 16), [(0, 0), *((v >> 32, v & 0xFFFFFFFF) for v in values)]


def likeness(one: str, other: str) -> float:
    """Share of the longer text (0 to 1) that agrees from the start or, for equal lengths, from the end.

    The extent of the agreement is found by binary search on span equality, to the step of the
    fingerprints.
    """
    if one == other:
        return 1.0
    (n, a), (m, b) = _places(one), _places(other)
    step = max(_step(n), _step(m))
    a, b = a[::step // _step(n)], b[::step // _step(m)]
    start, high = 0, min(n, m) // step
    while start < high:
        middle = (start + high + 1) // 2
        start, high = (middle, high) if a[middle] == b[middle] else (start, middle - 1)
    if n != m or not n:
        return start * step / max(n, m, 1)
    end, high = start, len(a) - 1
    while end < high:
        middle = (end + high) // 2
        equal = all((x - p - y + q) % prime == 0 for x, p, y, q, prime in zip(a[-1], a[middle], b[-1], b[middle], PRIMES))
        end, high = (end, middle) if equal else (middle + 1, high)
    return (start * step + max(0, n - end * step)) / n


def _packed(bounds: np.ndarray):
    """Rows in ordered ranges of ids; the first row of a range also goes to the range before, as its guest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            part = np.searchsorted(bounds, ids, side="right") - 1
            guests = np.flatnonzero(bounds[part] == ids)
            rows = np.r_[np.arange(len(ids)), guests]
            texts = [press.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(1)]
            to = np.r_[part, (part[guests] - 1) % len(bounds)].astype(np.int32)
            guest = np.r_[np.zeros(len(ids), dtype=bool), np.ones(len(guests), dtype=bool)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(to), pa.array(guest), pa.array(ids[rows]), pa.array([texts[r] for r in rows], pa.binary())],
                names=["part", "guest", "id", "packed"])
    return run


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _described(ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """Results of all texts but the last, which only follows."""
    own = fingerprints(texts)
    edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
    changed = fingerprints(edited)
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:len(edited)], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
        pa.array(own[:-1], pa.string()), pa.array(changed, pa.string()),
        pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
        pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64()),
    ], names=["id", *(f.split()[0] for f in FIELDS.split(", "))])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a range with the one after it; the range's guest follows its last row."""
    press = zstandard.ZstdDecompressor()
    ids: list[int] = []
    texts: list[str] = []
    chars, part = 0, None
    for batch in batches:
        for own, guest, key, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if guest and own != part:
                continue
            text = press.decompress(packed).decode("utf-8", "surrogatepass")
            ids.append(key)
            texts.append(text)
            chars += len(text)
            part = None if guest else own
            if guest or chars > GROUP_CHARS and len(ids) > 1:
                yield _described(ids, texts)
                ids, texts = ([], []) if guest else (ids[-1:], texts[-1:])
                chars = sum(map(len, texts))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a version of it whose second half comes from the next document.

    In the edited text, the last half of the characters (rounded down) is replaced by as many
    from the start of the next document by id; the first follows the last.  Returns per row the
    id, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness (0 to 1) of the text's
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``).  Null texts count as empty.  Rows of equal id follow each other.
    Rows with a null id are left out, as they have no place in the order; other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.min("id").alias("low"), F.percentile_approx(
        "id", [k / parts for k in range(1, parts)] or [0.5], 10_000).alias("cuts")).first()
    bounds = np.unique(np.array([] if cuts.low is None else [cuts.low, *cuts.cuts], dtype=np.int64))
    return (texts.mapInArrow(_packed(bounds), "part int, guest boolean, id bigint, packed binary")
            .repartitionById(max(1, len(bounds)), F.col("part")).sortWithinPartitions("part", "guest", "id", "packed")
            .mapInArrow(_compared, f"id bigint, {FIELDS}").withColumnRenamed("id", id_col))
