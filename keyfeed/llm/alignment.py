"""Align the tokens of two vocabularies over the same texts, and count which tokens end together.

Each tokenisation gives a dictionary from the byte offsets where its tokens end to the tokens'
places.  Offsets in both dictionaries, in order, cut the two lists of ids into groups that
cover the same bytes.  The last tokens of a group end together: they are linked.

Both vocabularies leave chunks apart (see ``chunks``), so each different chunk is aligned once
in a process and a text's alignment is that of its chunks.

Of two tokens that end together, one ends with all bytes of the other.  So the vocabularies
alone say which pairs can ever be linked, a few hundred thousand, and a table of their counts
has a bounded size whatever the corpus.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfeed.llm.chunks import Known, Lists, find_chunks, joined
from keyfeed.llm.pieces import PieceModel, read_model
from keyfeed.llm.words import SLICE_BYTES, slices
from keyfeed.session import stage

KEPT_CHUNKS = 400_000


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: visible ones of Latin-1 for
    themselves, and those from U+0100 on for all others, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    alphabet = byte_alphabet()
    return [bytes(alphabet[c] for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]


def linkable(a: list[bytes], b: list[bytes]) -> dict[tuple[int, int], int]:
    """A number for each pair of an ``a`` and a ``b`` id of which one ends with the other's bytes."""
    ids_a, ids_b = defaultdict(list), defaultdict(list)
    for ids, tokens in ((ids_a, a), (ids_b, b)):
        for i, token in enumerate(tokens):
            if token:
                ids[token].append(i)
    pairs = {}
    for i, token in enumerate(a):
        for k in range(len(token)):
            for j in ids_b.get(token[k:], ()):
                pairs[i, j] = len(pairs)
    for j, token in enumerate(b):
        for k in range(1, len(token)):
            for i in ids_a.get(token[k:], ()):
                pairs[i, j] = len(pairs)
    return pairs


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``a`` and the ``b`` tokens that end together, in order.

    The arguments say at which byte each token ends.
    """
    at_a, at_b = dict(zip(ends_a, range(len(ends_a)))), dict(zip(ends_b, range(len(ends_b))))
    common = sorted(at_a.keys() & at_b.keys())
    return np.array([at_a[end] for end in common], np.int64), np.array([at_b[end] for end in common], np.int64)


class Aligner:
    """Aligns texts, each different chunk once."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_str(definition), PieceModel(model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        if self.a.normalizer is not None:
            raise ValueError("the tokenizer changes texts before it splits them")
        bytes_a = token_bytes(self.a)
        self.sizes_a = np.array([len(t) for t in bytes_a])
        self.spelling = Lists(np.uint8)  # of the b ids
        self.spelling.add(np.frombuffer(b"".join(self.b.bytes), np.uint8), np.array([len(t) for t in self.b.bytes]))
        pairs = linkable(bytes_a, self.b.bytes)
        self.pairs = np.array([[i << 32 | j for i, j in pairs], list(pairs.values())])
        self.pairs = self.pairs[:, np.argsort(self.pairs[0])]
        self.most = max(len(bytes_a), len(self.b.bytes))
        written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(self.most)]
        self.written = Lists(np.uint8)
        self.written.add(np.frombuffer(b"".join(written), np.uint8), np.array([len(t) for t in written]))
        self.known = Known(KEPT_CHUNKS, self.learn, self.forget)
        self.forget()

    def forget(self) -> None:
        self.groups, self.links = Lists(np.uint8), Lists(np.int32)
        self.counts = Lists(np.int32)  # a tokens, b tokens, and whether the bytes differ

    def encode_a(self, chunks: list[str]) -> np.ndarray:
        """The ``a`` ids of all chunks."""
        return np.fromiter(chain.from_iterable([e.ids for e in self.a.encode_batch_fast(joined(chunks), add_special_tokens=False)]), np.int64)

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks, one after another, as one text."""
        n = len(chunks)
        raw = [c.encode() for c in chunks]
        sizes = np.array([len(r) for r in raw])
        a, (b, sizes_b) = self.encode_a(chunks), self.b.encode(chunks)
        self.b.check(chunks, b)
        ends_a = np.cumsum(self.sizes_a[a])
        chunk_a, chunk_b = np.searchsorted(np.cumsum(sizes), ends_a), np.repeat(np.arange(n), sizes_b)
        spelled = self.spelling.take(b).tobytes()
        differs = np.zeros(n, bool)
        if spelled != b"".join(raw):
            ends = np.cumsum(np.bincount(chunk_b, self.spelling.sizes(b), n)).astype(np.int64).tolist()
            differs = np.array([spelled[i:j] != r for i, j, r in zip([0, *ends], ends, raw)])
            a, ends_a, chunk_a = (x[~differs[chunk_a]] for x in (a, ends_a, chunk_a))
            b, chunk_b = (x[~differs[chunk_b]] for x in (b, chunk_b))
        # Every chunk begins where it does in the joined chunks, also beside one that differs.
        own = self.spelling.sizes(b)
        before = np.cumsum(sizes) - sizes
        first = np.searchsorted(chunk_b, np.arange(n))
        ends_b = np.cumsum(own)
        ends_b += (before - np.concatenate([[0], ends_b])[first])[chunk_b]
        last_a, last_b = common_ends(ends_a.tolist(), ends_b.tolist())

        # Ids in writing order: those of a group's a tokens, then those of its b tokens.
        row_a, row_b = a.copy(), b.copy()
        row_a[last_a] += self.most
        row_b[last_b] += 2 * self.most
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        rows = np.zeros(len(a) + len(b), np.int64)
        rows[np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = row_a
        rows[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = row_b
        group_sizes = np.bincount(chunk_a, self.written.sizes(row_a), n) + np.bincount(chunk_b, self.written.sizes(row_b), n)
        self.groups.add(self.written.take(rows), group_sizes)
        linked = np.searchsorted(self.pairs[0], a[last_a] << 32 | b[last_b])
        self.links.add(self.pairs[1][linked], np.bincount(chunk_a[last_a], minlength=n))
        self.counts.add(np.stack([np.bincount(chunk_a, minlength=n), np.bincount(chunk_b, minlength=n), differs]).T.ravel(), np.full(n, 3))

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """n_a, n_b, groups and links of each text."""
        n = len(texts)
        groups, links, counts = [b""], [np.zeros(0, np.int32)], np.zeros((3, n), np.int64)
        group_sizes, link_sizes = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for chunks in find_chunks(texts):
            rows = self.known.find(chunks)
            groups.append(self.groups.take(rows).tobytes())
            links.append(self.links.take(rows))
            for total, sizes in ((group_sizes, self.groups.sizes(rows)), (link_sizes, self.links.sizes(rows)),
                                 *zip(counts, self.counts.take(rows).reshape(-1, 3).T)):
                total += np.bincount(chunks.text, sizes, n).astype(np.int64)
        same = counts[2] == 0
        links = np.concatenate(links)[np.repeat(same, link_sizes)]
        raw, ends = b"".join(groups), np.concatenate([[0], np.cumsum(group_sizes)]).tolist()
        text = [raw[a:b - 1] if b > a and ok else b"" for a, b, ok in zip(ends, ends[1:], same.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(counts[0] * same), pa.array(counts[1] * same), pa.array(text, pa.binary()).cast(pa.string()),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(link_sizes * same)]), pa.int32()), pa.array(links))],
            names=["n_a", "n_b", "groups", "links"])


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this process, which keeps its chunks from task to task."""
    return Aligner(definition, model)


def align_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """doc_id, n_a, n_b, groups and links of each text.

    Vocabulary a is a byte-level BPE tokenizer given by its JSON text and reads a space and the
    text; b is a SentencePiece model and puts the space itself.  ``groups`` lists the ids of
    each group like ``a1,a2|b1;a3|b2,b3``; ``links`` holds the number that ``linkable`` gives
    to each linked pair.  Null and empty texts, and those whose bytes a vocabulary does not
    keep, have no tokens and an empty ``groups``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for batch in batches:
            for a, b in slices(batch.column("text"), 4 * SLICE_BYTES):
                part = batch.slice(a, b - a)
                found = own.align(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.columns], names=["doc_id", *found.schema.names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links array<int>")


def link_counts(aligned: DataFrame, pairs: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
    """How many links of the corpus each linkable pair has, and whether none of its b id has more."""
    found = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    counts = np.zeros(len(pairs), np.int64)
    counts[found["pair"].to_numpy()] = found["count"].to_numpy()
    b = np.fromiter((j for _, j in pairs), np.int64, len(pairs))
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, counts)
    return counts, counts == most[b]


def rate_links(aligned: DataFrame, pairs: dict[tuple[int, int], int]) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of the links.

    n_best is the number of a text's links whose pair has the highest count of its b id in the
    whole corpus, ties included; count_sum adds up the counts of all its links.
    """
    counts, best = (aligned.sparkSession.sparkContext.broadcast(x) for x in link_counts(aligned, pairs))
    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            ends = links.offsets.to_numpy()
            own = links.values.to_numpy()[:ends[-1] if len(ends) else 0]
            sums = [np.concatenate([[0], np.cumsum(table.value[own], dtype=np.int64)]) for table in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()) for s in sums)], names=schema.names)

    return aligned.mapInArrow(run, schema)


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The byte-level tokenizer's JSON text, from a folder that defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def align_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two vocabularies over all documents and rate the links by their counts.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 (of the
    groups written like ``a1,a2|b1;a3|b2,b3``; empty without tokens), one row per document.
    """
    definition, model = read_definition(tokenizer_dir), read_model(tokenizer_dir)
    aligned = align_texts(spark.read.parquet(f"{folder}/documents.parquet"), definition, model)
    digests = stage(aligned.select(
        "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), F.size("links").cast("long").alias("n_links"),
        F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links"), "aligned")
    pairs = linkable(token_bytes(Tokenizer.from_str(definition)), PieceModel(model).bytes)
    return rate_links(digests, pairs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
