"""Hashed word shingles of many texts at once, with NumPy over an Arrow batch.

A *word* is a maximal run of bytes other than the six ASCII white-space
characters, with A-Z lower-cased. A *shingle* is a run of ``width``
consecutive words; a shorter text has one shingle, its whole word sequence.
Words and shingles are represented by 64-bit hashes that depend only on their
bytes, so every executor gives the same text the same numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier has an inverse modulo 2**64, which lets a word's hash be cut out of a running sum.
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[65:91] = values[97:123]
    return values


_BYTE_VALUES = _byte_values()


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest run so far is kept for the next batch."""
    have = _powers_of.get(base)
    if have is None or len(have) < n:
        out = np.full(n, np.uint64(base), dtype=np.uint64)
        out[:1] = 1
        have = _powers_of[base] = np.multiply.accumulate(out)
    return have[:n]


def slices(batch: pa.RecordBatch, text_col: str, most: int = 2_000_000):
    """Cut a batch into runs of rows with about ``most`` bytes of text, so that memory stays bounded."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).cast(pa.int64()))
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets where each begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, separators: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes in reading order, number of words of each text); ``separators`` flags the bytes between words."""
    raw, offsets = text_buffer(texts)
    n = len(raw)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~separators[raw]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    ends[:-1] &= ~inside[1:]
    ends[last] = inside[last]
    at, to = np.flatnonzero(begins), np.flatnonzero(ends)
    counts = np.searchsorted(at, offsets[1:]) - np.searchsorted(at, offsets[:-1])
    return word_hashes(raw, at, to), counts


def word_hashes(raw: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes from ``at`` to ``to``, the last one included, without regard to the case of A-Z."""
    running = _BYTE_VALUES[raw]
    running *= _powers(_STEP, len(raw))
    np.cumsum(running, out=running)
    before = running[at - 1]
    before[at == 0] = 0
    return mix((running[to] - before) * _powers(_STEP_INVERSE, len(raw))[at] + (to - at).astype(np.uint64))


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each text, ascending; number of them per text)."""
    hashes, counts = words(texts)
    kept = np.maximum(counts - width + 1, np.minimum(counts, 1))
    if not len(hashes):
        return np.empty(0, np.uint64), kept
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))
    out = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        out *= np.uint64(_STEP)
        here = max(0, len(out) - k)
        out[:here] += np.where(left[:here] > k, hashes[k:], np.uint64(k + 1))
        out[here:] += np.uint64(k + 1)
        out ^= out >> np.uint64(32)
    out = mix(out[(left >= width) | (left == np.repeat(counts, counts))])
    stops = np.cumsum(kept)
    for a, b in zip((stops - kept).tolist(), stops.tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[(stops - kept)[kept > 0]] = True
    upto = np.append(0, np.cumsum(new))
    return out[new], upto[stops] - upto[stops - kept]
