"""Split texts into chunks that tokenizers treat alone, and keep the results of known chunks.

A chunk begins at a space that follows a visible character and lasts to the next such space.
Vocabularies that hold no token with a space after another character never join two chunks,
so each different chunk is tokenised once in a process, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keyfeed.llm.words import byte_windows, text_bytes

CUT = re.compile(rb"(?<=[!-~]) (?=[!-~])")
SPACE = 32
MARK = "▁"  # stands for a space in pieces
TOGETHER = 200


class Chunks(NamedTuple):
    """Chunks of one or more texts: chunk i has the bytes ``starts[i]`` to ``starts[i] + sizes[i]``."""

    text: np.ndarray  # the number of the text that each chunk lies in, ascending
    starts: np.ndarray
    sizes: np.ndarray
    data: np.ndarray


def parts(data: np.ndarray, bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int, int, bool]]:
    """(text, from, to, whether the text begins here) of texts cut into parts of about ``limit`` bytes."""
    for text in np.flatnonzero(np.diff(bounds)).tolist():
        start, end = int(bounds[text]), int(bounds[text + 1])
        at = start
        while end - at > 2 * limit:
            cut = CUT.search(data, at + limit, end)
            if not cut:
                break
            yield text, at, cut.start(), at == start
            at = cut.start()
        yield text, at, end, at == start


def find_chunks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[Chunks]:
    """The chunks of all texts, each text with a space put before it.

    Yields chunks of about ``limit`` bytes at once, so a long text may be spread over several
    yields.  Null and empty texts have no chunks.
    """
    data, bounds = text_bytes(texts)
    group: list[tuple[int, int, int, bool]] = []
    for part in parts(data, bounds, limit):
        if group and part[2] - group[0][1] > limit:
            yield _chunks(data, group)
            group = []
        group.append(part)
    if group:
        yield _chunks(data, group)


def _chunks(data: np.ndarray, group: list[tuple[int, int, int, bool]]) -> Chunks:
    text, first, _, opens = (np.array(c) for c in zip(*group))
    base = group[0][1]
    inside = np.insert(data[base:group[-1][2]], (first - base)[opens], SPACE)
    first = first - base + np.cumsum(opens) - opens
    begins = inside == SPACE
    # No chunk begins after white space, nor after characters that may be white space.
    before = inside[:-1] <= SPACE
    before[1:] |= (inside[1:-1] >= 0x80) & (inside[:-2] == 0xC2)
    before[2:] |= (inside[2:-1] >= 0x80) & (inside[:-3] >= 0xE1) & (inside[:-3] <= 0xE3)
    begins[1:] &= ~before
    begins[first] = True
    starts = np.flatnonzero(begins)
    return Chunks(text[np.searchsorted(first, starts, "right") - 1], starts, np.diff(starts, append=len(inside)), inside)


def joined(chunks: list[str]) -> list[str]:
    """The chunks as fewer, longer texts, which tokenizers read faster.

    White space at the end of a chunk could join that of the next, so a text ends there.
    """
    texts: list[list[str]] = [[]]
    for chunk in chunks:
        texts[-1].append(chunk)
        if len(texts[-1]) == TOGETHER or chunk[-1] == MARK or chunk[-1].isspace():
            texts.append([])
    return ["".join(t) for t in texts if t]


class Known:
    """Numbers of the chunks seen so far, found by hash."""

    def __init__(self, most: int, learn: Callable[[list[str]], None], forget: Callable[[], None]):
        """``learn`` is told of new chunks, which get the next numbers; ``forget`` drops all."""
        self.most, self.learn, self.forget = most, learn, forget
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, chunks: Chunks) -> np.ndarray:
        """The number of every chunk."""
        hashes = byte_windows(chunks.data, chunks.sizes, chunks.starts)
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.most and len(self.hashes):
            self.hashes, self.numbers = self.hashes[:0], self.numbers[:0]
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            raw, picked = chunks.data.tobytes(), example[new]
            a, b = chunks.starts[picked], chunks.starts[picked] + chunks.sizes[picked]
            self.learn([raw[i:j].decode() for i, j in zip(a.tolist(), b.tolist())])
            self.numbers = np.insert(self.numbers, at[new], np.arange(len(self.hashes), len(self.hashes) + len(picked)))
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            at = np.searchsorted(self.hashes, distinct)
        return self.numbers[at][back]


class Lists:
    """Lists of numbers, one after another, that grow at the end."""

    def __init__(self, kind):
        self.values, self.bounds = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.bounds[rows + 1] - self.bounds[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The lists of ``rows``, joined."""
        sizes = self.sizes(rows)
        ends = np.cumsum(sizes)
        places = np.repeat(self.bounds[rows] - (ends - sizes), sizes)
        places += np.arange(len(places))
        return self.values[places]
