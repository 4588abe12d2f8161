"""Remove passages of words that another document already has.

A passage counts as repeated from ``size`` consecutive words on.  Windows of half that length
are compared first, and only one of each stretch of neighbouring windows: the one with the
smallest hash within every full window, which equal windows choose alike.  Those that occur in
one document alone end there; the others are extended to twice their length and compared
again.  Texts are never gathered by passage: documents send hashes, and get back those of
their windows that survive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm.words import Words, find_words, mix, slices, windows
from keyfeed.session import prefer_small_batches, settle, stage


def full_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of ``size`` words within one text begins, and its text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(text[:max(len(text) - size + 1, 0)] == text[size - 1:])
    return start, text[start]


def choose_seeds(words: Words, size: int) -> np.ndarray:
    """For each start of ``size`` words: the smallest hash of the half-sized windows inside."""
    half = -(-size // 2)
    hashes = windows(words.hashes, half)
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = hashes[:n].copy()
    for k in range(1, size - half + 1):
        np.minimum(least, hashes[k:n + k], out=least)
    return least


def listed(hashes: np.ndarray, text: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each hash is in the list that ``column`` holds for its text."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy().view(np.uint64)
    own = np.repeat(np.arange(len(column)), sizes)
    salt = mix(np.arange(1, len(column) + 1, dtype=np.uint64))
    out = np.zeros(len(hashes), bool)
    some = np.flatnonzero((sizes > 0)[text])
    out[some] = np.isin(hashes[some] ^ salt[text[some]], values ^ salt[own])
    return out


def pairs(batch: pa.RecordBatch, hashes: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
    """(hash, doc_id) rows without neighbouring repeats."""
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[new].view(np.int64)), batch.column("doc_id").take(pa.array(text[new]))], names=["hash", "doc_id"])


def per_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Run ``work`` on record batches of a bounded size of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                yield work(batch.slice(a, b - a))

    return run


def seen_elsewhere(found: DataFrame, earlier_only: bool) -> DataFrame:
    """Per document: those of its hashes that another document has, or one with a smaller id.

    ``found`` is written first, so that it is computed and shuffled once for both sides.
    """

    def compare() -> DataFrame:
        rows = stage(found, "windows")
        mine, other = rows.alias("mine"), rows.alias("other")
        differs = F.col("other.doc_id") < F.col("mine.doc_id") if earlier_only else F.col("other.doc_id") != F.col("mine.doc_id")
        return (mine.join(other, (F.col("mine.hash") == F.col("other.hash")) & differs, "left_semi")
                .groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")))

    return settle(found.sparkSession, "repeated", compare)


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, hashes): per document, the windows of ``size`` words that an earlier one has."""
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    def seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        start, text = full_windows(words, size)
        return pairs(batch, choose_seeds(words, size)[start], text)

    def extended(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        start, text = full_windows(words, size)
        alive = listed(choose_seeds(words, size)[start], text, batch.column("hashes"))
        return pairs(batch, windows(words.hashes, size)[start[alive]], text[alive])

    survivors = seen_elsewhere(texts.mapInArrow(per_slice(seeds), "hash long, doc_id long"), earlier_only=False)
    candidates = texts.join(survivors, "doc_id").mapInArrow(per_slice(extended), "hash long, doc_id long")
    return seen_elsewhere(candidates, earlier_only=True)


def removed_words(words: Words, size: int, hashes: pa.Array) -> np.ndarray:
    """Whether each word lies in a listed window of its text."""
    start, text = full_windows(words, size)
    hit = start[listed(windows(words.hashes, size)[start], text, hashes)]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, hit, 1)
    np.add.at(edges, hit + size, -1)
    return np.cumsum(edges)[:-1] > 0


def with_windows(docs: DataFrame, size: int) -> DataFrame:
    """All rows with the list of their repeated windows as ``__repeated``; empty where there are none."""
    prefer_small_batches(docs.sparkSession)
    repeated = repeated_windows(docs, size).withColumnRenamed("hashes", "__repeated")
    return (docs.join(repeated, "doc_id", "left")
            .withColumn("__repeated", F.coalesce("__repeated", F.array().cast("array<long>"))))


def drop_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other columns stay as they are.

    Of each passage the document with the smallest doc_id keeps its copy.  A document of which
    nothing is left is dropped.  Rows with a null id stay whole, as do texts without repeats;
    a null text stays null.
    """
    columns = docs.columns

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        removed = removed_words(words, size, batch.column("__repeated"))
        texts, keep = batch.column("text").to_pylist(), np.ones(len(batch), bool)
        sums = np.concatenate([[0], np.cumsum(removed)])
        for i in np.flatnonzero(np.diff(sums[words.first])):
            a, b = words.first[i], words.first[i + 1]
            begin, end = words.bounds[i], words.bounds[i + 1]
            ends = np.append(words.starts[a + 1:b], end)
            kept = np.repeat(~removed[a:b], ends - words.starts[a:b])
            raw = words.data[words.starts[a]:end][kept]
            texts[i] = (words.data[begin:words.starts[a]].tobytes() + raw.tobytes()).decode()
            keep[i] = len(raw) > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], names=columns).filter(pa.array(keep))

    return with_windows(docs, size).select(*columns, "__repeated").mapInArrow(per_slice(cut), docs.schema)


def cut_repeated_words(spark: SparkSession, folder: str, size: int = 13) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has.

    Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by one
    space), one row per input row.  Null and empty texts have no words.
    """

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        removed = removed_words(words, size, batch.column("__repeated"))
        sums = np.concatenate([[0], np.cumsum(removed)])[words.first]
        raw, keep, digests = words.data.tobytes(), (~removed).tolist(), []
        for i, (a, b) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist())):
            found = raw[a:b].split()
            if sums[i + 1] > sums[i]:
                found = compress(found, keep[words.first[i]:words.first[i + 1]])
            digests.append(hashlib.sha256(b" ".join(found)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(sums), pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return with_windows(docs, size).select("doc_id", "text", "__repeated").mapInArrow(
        per_slice(digest), "doc_id long, n_words long, n_removed long, kept_sha256 string")
