"""Encode and decode texts with merge-type SentencePiece vocabularies.

Encoding starts from single characters.  An agenda holds every pair of neighbours whose union
is a piece; the pair of the best score is merged first, the leftmost among equals, and the new
piece's pairs join the agenda.  Characters without a piece become their UTF-8 bytes.  The
agendas of many chunks are worked off side by side: each step merges the best pair of every
chunk.  Every new chunk is checked against the sentencepiece library.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyfeed.llm.chunks import MARK, Known, Lists, find_chunks, joined
from keyfeed.llm.words import SLICE_BYTES, slices

CHARACTERS = 0x110000
KEPT_CHUNKS = 1_000_000
# Chunks of more characters have an agenda of their own.
SIDE_BY_SIDE = 64
NO_PAIR = np.int64(1) << 62


class PieceModel:
    """The pieces of a vocabulary and the pairs that merge into them.

    A symbol is a piece's id, or -1 - c for the character c that is no piece.
    """

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        ids, scores = {}, {}
        self.bytes: list[bytes] = []  # what each id stands for
        self.is_byte = np.array([lib.is_byte(i) for i in range(size)])
        self.is_control = np.array([lib.is_control(i) for i in range(size)])
        for i in range(size):
            piece = lib.id_to_piece(i)
            if self.is_byte[i]:
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif self.is_control[i] or lib.is_unknown(i):
                self.bytes.append(b"" if self.is_control[i] else " ⁇ ".encode())
            else:
                if MARK in piece.lstrip(MARK) or lib.is_unused(i):
                    raise ValueError(f"piece {piece!r} is not supported")
                ids[piece], scores[piece] = i, lib.get_score(i)
                self.bytes.append(piece.replace(MARK, " ").encode())
        # Pieces whose first space is left out where a text begins with them.
        self.opens = np.zeros(size, bool)
        self.opens[[i for piece, i in ids.items() if piece[0] == MARK]] = True
        if self.is_byte.sum() != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.symbols = -1 - np.arange(CHARACTERS)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i

        def symbol(part: str) -> int | None:
            return int(self.symbols[ord(part)]) if len(part) == 1 else ids.get(part)

        rank = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((self.key(left, right), rank[scores[piece]], i))
        pairs.append((NO_PAIR, 0, 0))  # never found
        self.keys, self.ranks, self.unions = np.array(sorted(pairs), np.int64).T.copy()
        self.neighbours = np.array(sorted({ord(a) * CHARACTERS + ord(b) for p in ids for a, b in zip(p, p[1:])}) + [NO_PAIR])

    @staticmethod
    def key(left, right):
        return (left + CHARACTERS) * (2 * CHARACTERS) + right + CHARACTERS

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row in the table of pairs, -1 for symbols that don't merge."""
        key = self.key(left, right)
        row = np.searchsorted(self.keys, key)
        return np.where(self.keys[row] == key, row, -1)

    @cached_property
    def table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.unions.tolist())))

    def merge(self, symbols: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every run; returns the places of those left, and these.

        ``run`` numbers the runs of symbols, ascending.
        """
        place = np.arange(len(symbols))
        found = []
        row = np.full(len(symbols), -1)
        inner = np.flatnonzero(run[1:] == run[:-1])
        row[inner] = self.pair(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            agenda = np.where(row >= 0, (self.ranks[row] << 32) | place, NO_PAIR)
            best = np.minimum.reduceat(agenda, starts)
            going = np.repeat(best < NO_PAIR, np.diff(starts, append=len(run)))
            found.append((place[~going], symbols[~going]))
            best = best[best < NO_PAIR]
            symbols, run, row, place = symbols[going], run[going], row[going], place[going]
            at = np.searchsorted(place, best & 0xFFFFFFFF)
            symbols[at] = self.unions[row[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, run, row, place = symbols[left], run[left], row[left], place[left]
            at -= np.arange(len(at))
            for i in (at, at[at > 0] - 1):
                row[i] = -1
                i = i[i + 1 < len(run)]
                i = i[run[i] == run[i + 1]]
                row[i] = self.pair(symbols[i], symbols[i + 1])
        places, symbols = (np.concatenate(c) for c in zip(*found)) if found else (place, symbols)
        order = np.argsort(places)
        return places[order], symbols[order]

    def merge_alone(self, symbols: list[int]) -> list[int]:
        """Merge one long run of symbols."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda = []

        def propose(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                union = self.table.get(self.key(symbols[i], symbols[after[i]]))
                if union:
                    heapq.heappush(agenda, (union[0], i, symbols[i], symbols[after[i]], union[1]))

        for i in range(len(symbols)):
            propose(i)
        while agenda:
            _, i, left, right, union = heapq.heappop(agenda)
            j = after[i] if symbols[i] is not None else len(symbols)
            if j == len(symbols) or symbols[i] != left or symbols[j] != right:
                continue  # one of the two was merged before
            symbols[i], symbols[j] = union, None
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            propose(before[i])
            propose(i)
        return [s for s in symbols if s is not None]

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, each of which begins with a space, and how many each has."""
        text = "".join(chunks).replace(" ", MARK)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        chunk = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, chunks), np.int64, len(chunks)))
        # Characters that are neighbours in no piece are never merged, so a run ends between them.
        key = points[:-1] * CHARACTERS + points[1:]
        apart = (self.neighbours[np.searchsorted(self.neighbours, key)] != key) | (chunk[1:] != chunk[:-1])
        run = np.concatenate([[0], np.cumsum(apart)])[:len(points)]
        symbols = self.symbols[points]
        long = np.bincount(run, minlength=1)[run] > SIDE_BY_SIDE
        short = np.flatnonzero(~long)
        places, merged = self.merge(symbols[short], run[short])
        places, merged = [short[places]], [merged]
        for one in np.unique(run[long]):
            at = np.searchsorted(run, [one, one + 1])
            alone = self.merge_alone(symbols[at[0]:at[1]].tolist())
            places.append(np.full(len(alone), at[0]))
            merged.append(np.array(alone, np.int64))
        places, merged = np.concatenate(places), np.concatenate(merged)
        order = np.argsort(places, kind="stable")
        merged, owner = merged[order], chunk[places[order]]
        bare = np.flatnonzero(merged < 0)
        if len(bare):
            distinct, back = np.unique(merged[bare], return_inverse=True)
            spelled = [self.byte_ids[list(chr(-1 - int(c)).encode())] for c in distinct]
            size = np.ones(len(merged), np.int64)
            size[bare] = np.array([len(s) for s in spelled])[back]
            at = (np.cumsum(size) - size)[bare]
            merged, owner = np.repeat(merged, size), np.repeat(owner, size)
            for k in range(4):
                has = size[bare] > k
                merged[at[has] + k] = np.array([s[k] if len(s) > k else 0 for s in spelled])[back[has]]
        return merged, np.bincount(owner, minlength=len(chunks))

    def check(self, chunks: list[str], ids: np.ndarray) -> None:
        """Raise unless the library gives the same ids."""
        # The library puts the first space by itself, but not before an empty text.
        theirs = [x for text in joined(chunks) for x in (self.library.encode(text[1:]) if len(text) > 1 else self.symbols[[ord(MARK)]].tolist())]
        if theirs != ids.tolist():
            raise ValueError("the sentencepiece library encodes these texts in another way")


def one_mark_a_byte(error: UnicodeError) -> tuple[str, int]:
    """Bytes that are no UTF-8 give one replacement character each."""
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("one mark a byte", one_mark_a_byte)


class PieceEncoder:
    """Encodes texts, each different chunk once."""

    def __init__(self, model: bytes):
        self.model = PieceModel(model)
        self.spelling = Lists(np.uint8)
        self.spelling.add(np.frombuffer(b"".join(self.model.bytes), np.uint8), np.array([len(b) for b in self.model.bytes]))
        self.known = Known(KEPT_CHUNKS, self.learn, self.forget)
        self.forget()

    def forget(self) -> None:
        self.ids = Lists(np.int32)

    def learn(self, chunks: list[str]) -> None:
        ids, sizes = self.model.encode(chunks)
        self.model.check(chunks, ids)
        self.ids.add(ids, sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the bounds of each text in them."""
        found, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for chunks in find_chunks(texts):
            rows = self.known.find(chunks)
            found.append(self.ids.take(rows))
            sizes += np.bincount(chunks.text, self.ids.sizes(rows), len(texts)).astype(np.int64)
        return np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each list of ids, without the space that encoding puts first."""
        raw = self.spelling.take(ids).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.spelling.sizes(ids))])[bounds]
        first = np.append(ids, 0)[bounds[:-1]]
        for text in np.flatnonzero(self.model.is_control[first] & (np.diff(bounds) > 0)).tolist():
            # Control pieces spell nothing; the piece after them is the first.
            own = ids[bounds[text]:bounds[text + 1]]
            own = own[~self.model.is_control[own]]
            first[text] = own[0] if len(own) else 0
        opens = self.model.opens[first].tolist()
        ends = ends.tolist()
        return [raw[a + (skip and b > a):b].decode("utf-8", "one mark a byte") for a, b, skip in zip(ends, ends[1:], opens)]


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this process, which keeps its chunks from task to task."""
    return PieceEncoder(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, the ids of each text and the text that they decode to.

    ``model`` holds a SentencePiece model of type BPE with pieces for single bytes.  There is
    one row for each row of ``docs``; null and empty texts have no ids and decode to an empty
    text.  Texts are encoded whole, without begin or end ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for a, b in slices(batch.column("text"), 4 * SLICE_BYTES):
                part = batch.slice(a, b - a)
                # Encoding makes no difference between a space and the mark that stands for it.
                ids, bounds = encoder.encode(pc.replace_substring(part.column("text"), MARK, " "))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                     pa.array(encoder.decode(ids, bounds), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in a folder that defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8), one row per document.
    """
    found = encode(spark.read.parquet(f"{folder}/documents.parquet"), read_model(tokenizer_dir))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
