"""Remove every byte that belongs to a string of 200 bytes found anywhere else in the corpus.

The seed of a window is the half-sized string inside that has the smallest hash, the first one
if it occurs twice.  Neighbouring start positions form a stretch while their windows' seed is at
the same place.  Equal windows have equal seeds, so only stretches with equal seeds can hold them.  A stretch that occurs twice is repeated as a
whole.  The different stretches of one seed are put into a suffix array, where equal windows
are neighbours.  Seeds with very many different stretches compare their windows by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm.repeats import listed, per_slice
from keyfeed.llm.suffixes import suffix_array
from keyfeed.llm.words import byte_windows, mix, text_bytes
from keyfeed.session import stage

PLACE_BITS = np.uint64(31)
SORTED_TOGETHER = 16_000  # bytes of stretches in one suffix array, or one seed's if it has more
MOST_STRETCHES = 2_000  # of one seed in a suffix array


class Stretches(NamedTuple):
    """Runs of start positions; each covers data[first:last + size]."""

    seeds: np.ndarray
    names: np.ndarray  # hashes of the covered bytes
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values, from minima of aligned blocks."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    blocks = np.pad(values, (0, -len(values) % size), constant_values=np.iinfo(values.dtype).max).reshape(-1, size)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[size - 1:size - 1 + n])


def find_stretches(texts: pa.Array, size: int) -> Stretches:
    """The stretches of all texts, in order."""
    data, bounds = text_bytes(texts)
    half = size // 2
    hashes = byte_windows(data, half)
    # The high bits choose the seed, the low ones tell its place.
    marked = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    seeds = (sliding_minimum(marked, size - half + 1) & np.uint64(2**31 - 1)).astype(np.int64)
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(lengths)), np.maximum(lengths - size + 1, 0))
    before = np.cumsum(np.maximum(lengths - size + 1, 0)) - np.maximum(lengths - size + 1, 0)
    starts = bounds[text] + np.arange(len(text)) - before[text]
    own = seeds[starts]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (text[1:] != text[:-1])
    first, last = starts[new], starts[np.append(new[1:], True)[:len(new)]]
    own = hashes[own]
    names = byte_windows(data, last + size - first, first) ^ mix((last - first).astype(np.uint64))
    return Stretches(own[new], names, text[new], first, last, data, bounds)


def counted(batch: pa.RecordBatch, text: np.ndarray, *hashes: np.ndarray) -> list[pa.Array]:
    """Each text's distinct hashes with its doc_id, and how often the text has them."""
    order = np.lexsort((*hashes, text))
    text, hashes = text[order], [h[order] for h in hashes]
    new = np.ones(len(text), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in (text, *hashes)], axis=0)
    times = np.diff(np.append(np.flatnonzero(new), len(text)))
    return [*(pa.array(h[new].view(np.int64)) for h in hashes), batch.column("doc_id").take(pa.array(text[new])), pa.array(times, pa.int32())]


def sort_stretches(size: int):
    """Find the repeated windows of stretches that come sorted by seed."""

    def repeated(names: list[int], texts: list[bytes]) -> pa.RecordBatch:
        # Stretches end at their last window's end, so only starts with enough bytes left count.
        joined, ends = b"\0".join(texts), np.cumsum([len(t) + 1 for t in texts]) - 1
        order = np.array(suffix_array(joined), np.int64)
        owner = np.searchsorted(ends, order)
        full = np.append(ends, 0)[owner] - order >= size
        order, owner = order[full], owner[full]
        places = order.tolist()
        same = np.array([joined[a:a + size] == joined[b:b + size] for a, b in zip(places, places[1:])], bool)
        hit = np.append(same, False) | np.insert(same, 0, False)
        offset = order - (ends[owner] - np.array([len(t) for t in texts])[owner])
        owner, offset = owner[hit], offset[hit].astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(np.array(names, np.int64)[owner]), pa.array(offset), pa.array(offset)], names=["name", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, total, seed = [], [], 0, None
        for batch in batches:
            for s, name, covered in zip(*(c.to_pylist() for c in batch.columns)):
                if s != seed and total > SORTED_TOGETHER:
                    yield repeated(names, texts)
                    names, texts, total = [], [], 0
                seed = s
                names.append(name)
                texts.append(covered)
                total += len(covered)
        if texts:
            yield repeated(names, texts)

    return run


def hash_windows(size: int):
    """(hash, name, place) of every window of stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, covered in zip(batch.column("name").to_pylist(), batch.column("covered").to_pylist()):
                hashes = byte_windows(np.frombuffer(covered, np.uint8), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), name)), pa.array(np.arange(len(hashes), dtype=np.int32))], names=["hash", "name", "place"])

    return run


def repeated_ranges(docs: DataFrame, size: int, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """(doc_id, names, lows, highs): per document, stretches and which of their windows are repeated."""
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())

    def seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        s = find_stretches(batch.column("text"), size)
        return pa.RecordBatch.from_arrays(counted(batch, s.text, s.seeds), names=["hash", "doc_id", "times"])

    def survivors(batch: pa.RecordBatch) -> pa.RecordBatch:
        s = find_stretches(batch.column("text"), size)
        alive = listed(s.seeds, s.text, batch.column("hashes"))
        return pa.RecordBatch.from_arrays(counted(batch, s.text[alive], s.names[alive], s.seeds[alive]), names=["name", "seed", "doc_id", "times"])

    def covered(batch: pa.RecordBatch) -> pa.RecordBatch:
        s = find_stretches(batch.column("text"), size)
        wanted = np.flatnonzero(listed(s.names, s.text, batch.column("hashes")))
        wanted = wanted[np.unique(s.names[wanted], return_index=True)[1]]
        raw = s.data.tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array(s.seeds[wanted].view(np.int64)), pa.array(s.names[wanted].view(np.int64)),
             pa.array([raw[a:b + size] for a, b in zip(s.first[wanted].tolist(), s.last[wanted].tolist())], pa.binary())], names=["seed", "name", "covered"])

    all_seeds = stage(texts.mapInArrow(per_slice(seeds), "hash long, doc_id long, times int"), "seeds")
    mine, other = all_seeds.alias("mine"), all_seeds.alias("other")
    again = (F.col("mine.hash") == F.col("other.hash")) & ((F.col("mine.times") > 1) | (F.col("mine.doc_id") != F.col("other.doc_id")))
    lists = mine.join(other, again, "left_semi").groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))
    alive = stage(texts.join(lists, "doc_id").mapInArrow(per_slice(survivors), "name long, seed long, doc_id long, times int"), "stretches")

    kinds = (alive.groupBy("seed", "name").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("_last"), F.max("times").alias("_times"))
             .select("seed", "name", "doc_id", ((F.col("doc_id") != F.col("_last")) | (F.col("_times") > 1)).alias("whole")))
    kinds = stage(kinds, "kinds")
    mixed = kinds.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("whole").alias("whole")).where("kinds > 1 AND NOT whole")
    examples = kinds.drop("whole").join(mixed.select("seed", "kinds"), "seed")
    wanted = examples.groupBy("doc_id").agg(F.collect_list("name").alias("hashes"))
    pieces = texts.join(wanted, "doc_id").mapInArrow(per_slice(covered), "seed long, name long, covered binary")
    pieces = stage(pieces.dropDuplicates(["name"]), "pieces")

    many = mixed.where(F.col("kinds") > most_stretches).select("seed")
    ranges = "name long, low int, high int"
    sorted_out = (pieces.join(many, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed")
                  .mapInArrow(sort_stretches(size), ranges))
    hashed = stage(pieces.join(many, "seed", "left_semi").mapInArrow(hash_windows(size), "hash long, name long, place int"), "hashed")
    a, b = hashed.alias("a"), hashed.alias("b")
    differs = (F.col("a.name") != F.col("b.name")) | (F.col("a.place") != F.col("b.place"))
    counted_out = a.join(b, (F.col("a.hash") == F.col("b.hash")) & differs, "left_semi").select("name", F.col("place").alias("low"), F.col("place").alias("high"))
    whole = kinds.where("whole").select("name", F.lit(0).alias("low"), F.lit(2**30).alias("high"))
    found = stage(whole.union(sorted_out).union(counted_out), "ranges")
    return (alive.select("name", "doc_id").join(found, "name").groupBy("doc_id")
            .agg(F.collect_list(F.struct("name", "low", "high")).alias("found"))
            .select("doc_id", F.col("found.name").alias("names"), F.col("found.low").alias("lows"), F.col("found.high").alias("highs")))


def removed_bytes(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, their bounds, and whether each byte is repeated."""
    s = find_stretches(batch.column("text"), size)
    names, lows, highs = (batch.column(c) for c in ("names", "lows", "highs"))
    text = np.repeat(np.arange(len(batch)), np.diff(names.offsets.to_numpy()))
    salt = mix(np.arange(1, len(batch) + 1, dtype=np.uint64))
    wanted = names.flatten().to_numpy().view(np.uint64) ^ salt[text]
    own = s.names ^ salt[s.text]
    order = np.argsort(own, kind="stable")
    # A text may hold a stretch several times, and a stretch may have several ranges.
    start, end = np.searchsorted(own[order], wanted, "left"), np.searchsorted(own[order], wanted, "right")
    times = end - start
    which = np.repeat(np.arange(len(wanted)), times)
    at = order[np.repeat(start - (np.cumsum(times) - times), times) + np.arange(len(which))]
    low = s.first[at] + lows.flatten().to_numpy()[which]
    high = np.minimum(s.first[at] + highs.flatten().to_numpy()[which].astype(np.int64), s.last[at])
    edges = np.zeros(len(s.data) + 1, np.int64)
    np.add.at(edges, low, 1)
    np.add.at(edges, high + size, -1)
    return s.data, s.bounds, np.cumsum(edges)[:-1] > 0


def cut_repeated_bytes(docs: DataFrame, size: int = 200, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``; ``kept`` is what is left.

    A byte goes if it lies in any string of ``size`` bytes that also starts elsewhere, in the
    same document or another; all such strings go, the first one too.  Null texts are empty.
    Rows under one doc_id count as one document and aren't compared with each other; rows
    with a null id stay whole.
    """
    ranges = repeated_ranges(docs, size, most_stretches)
    empty = {"names": "array<long>", "lows": "array<int>", "highs": "array<int>"}
    rows = docs.select("doc_id", "text").join(ranges, "doc_id", "left").withColumns({c: F.coalesce(c, F.array().cast(t)) for c, t in empty.items()})

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds, gone = removed_bytes(batch, size)
        sums = np.concatenate([[0], np.cumsum(gone)])[bounds]
        begins = gone & ~np.insert(gone, 0, False)[:-1]
        starts = bounds[:-1][np.diff(bounds) > 0]
        begins[starts] = gone[starts]
        spans = np.concatenate([[0], np.cumsum(begins)])[bounds]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(np.diff(x), pa.int64()) for x in (bounds, sums, spans)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(per_slice(cut), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes, as a SHA-256 digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return cut_repeated_bytes(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
