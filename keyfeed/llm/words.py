"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

Texts are read as UTF-8 bytes, so nothing is decoded and no Python object is made per
word.  A word's hash depends on its bytes alone and is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at a time; numpy needs many times as much memory for them.
SLICE_BYTES = 512 << 10
_rng = np.random.default_rng(20250301)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTE[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

# White space: space and the control characters 0x09 to 0x0D.
SPACES = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
# Everything in ASCII that is neither a letter nor a digit; other characters count as letters.
NON_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of several texts: text i has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray  # text i has the bytes bounds[i] to bounds[i + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 16 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def byte_windows(data: np.ndarray, size: int | np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of strings of bytes: of ``size`` from each of ``starts``, or from every possible start."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    if starts is None:
        n = max(len(data) - size + 1, 0)
        return mix((sums[size:size + n] - sums[:n]) * powers(_BASE_INVERSE, len(data))[:n])
    return mix((sums[starts + size] - sums[starts]) * powers(_BASE_INVERSE, len(data))[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the bounds of each text in them (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes of text each, at least one row."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total + size > limit and i > start:
            yield start, i
            total, start = 0, i
        total += size
    if start < len(column):
        yield start, len(column)


def find_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """The words between ``separators``; ``lower`` reads A-Z as a-z."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(bounds), np.int64), none, none, data, bounds)
    inside = ~separators[data]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[filled] = inside[filled]
    closes[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTE)[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def word_prefixes(words: Words, size: int, lower: bool = True) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word."""
    table = _LOWER if lower else _BYTE
    hashes = np.zeros(len(words.starts), np.uint64)
    for k in range(size):
        at = words.starts + k
        inside = at < words.ends
        hashes[inside] = (hashes[inside] + table[words.data[at[inside]]]) * np.uint64(_BASE)
    return mix(hashes)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive hashes, one for each start that has so many."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _SHINGLE_BASE
        out += hashes[k:n + k]
    return mix(out)
