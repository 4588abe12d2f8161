"""Group documents whose sets of five-word shingles are alike (Jaccard similarity).

Two sets that are alike enough share one of their rarest shingles, so each document is listed
only under the first part of its shingles in rare-first order (prefix filter).  Documents
listed together are compared if their sizes allow it (length filter), if enough shingles
follow the shared one (positional filter) and if both spread over hash buckets alike (suffix
filter).  Every remaining pair is verified once, on whole sets.

Thousands of near copies would give millions of such pairs.  As links are followed
transitively, most of them are not needed: first each document is compared with one of those
that it shares most lists with, then only pairs that are not yet in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm.words import find_words, mix, slices, windows
from keyfeed.session import prefer_small_batches, settle, stage

SHINGLE = 5
# Similarity asked for, as a fraction: 3/4.
PART, WHOLE = 3, 4
RARITY_BUCKETS = 1 << 22
RARITY_PARTS = 256
SPREAD_BUCKETS = 128
# How often sets are compared with one other of each list before all remaining pairs are.
ROUNDS = 2


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; none for a text without words.

    A text of fewer words than a shingle has is one shingle as a whole.
    """
    words = find_words(texts, lower=True)
    hashes = windows(words.hashes, SHINGLE)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(hashes[a:b - SHINGLE + 1])
        elif b > a:
            yield windows(words.hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    total = mix(shingles + np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total ^ np.uint64(len(shingles))]))[0].astype(np.int64))


def all_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            yield part, list(shingle_sets(part.column("text")))


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, set_id, n, spread): each document's set, its size and its counts by hash bucket."""

    def run(batches):
        for part, sets in all_sets(batches):
            spread = [np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=SPREAD_BUCKETS) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array(spread, pa.list_(pa.int32()))], names=["doc_id", "set_id", "n", "spread"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, n int, spread array<int>")


def rarity(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each hash bucket occur in all documents, as steps of some 6%.

    The number of buckets is fixed, so this fits anywhere; frequent shingles stand out from
    what they share a bucket with.  Any order keeps the join exact, a good one makes it fast:
    what near copies have in common should come after what sets each of them apart.
    """
    size = RARITY_BUCKETS // RARITY_PARTS

    def count(batches):
        counts = np.zeros(RARITY_BUCKETS, np.int32)
        for _, sets in all_sets(batches):
            np.add.at(counts, (np.concatenate(sets) % np.uint64(RARITY_BUCKETS)).astype(np.int64), 1)
        counts = np.minimum(counts, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RARITY_PARTS), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, RARITY_PARTS)], pa.binary())],
                                         names=["part", "counts"])

    def add(batches):
        totals = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        steps = [np.minimum(16 * np.log1p(t), 255).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(steps, pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow()
    ranks = np.zeros((RARITY_PARTS, size), np.uint8)
    for part, steps in zip(found["part"].to_pylist(), found["counts"].to_pylist()):
        ranks[part] = np.frombuffer(steps, np.uint8)
    return ranks.reshape(-1)


def prefixes(docs: DataFrame) -> DataFrame:
    """(shingle, set_id, n, position) for the rarest shingles of each document."""
    ranks = rarity(docs)

    def run(batches):
        for _, sets in all_sets(batches):
            rows = []
            for s in sets:
                if len(s):
                    size = len(s) - -(-PART * len(s) // WHOLE) + 1
                    order = np.argsort(ranks[(s % np.uint64(RARITY_BUCKETS)).astype(np.int64)], kind="stable")[:size]
                    rows.append((s[order].view(np.int64), np.full(size, set_id(s)), np.full(size, len(s), np.int32), np.arange(size, dtype=np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=["shingle", "set_id", "n", "position"])

    return docs.select("text").mapInArrow(run, "shingle long, set_id long, n int, position int")


def may_match(a: str, b: str):
    """Length and positional filter for two listings of one shingle.

    The latter need only hold at the first shingle that two sets share: there, none came before.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.position"), m - F.col(f"{b}.position"))
    return (WHOLE * F.least(n, m) >= PART * F.greatest(n, m)) & ((PART + WHOLE) * rest >= PART * (n + m))


def verify(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The (a, b) pairs of sets that are alike.

    ``sketches`` has the size, the spread and a document of each set.  Pairs that these allow
    are compared on whole sets, which are read from the texts of their documents alone.
    """
    a, b = (sketches.select(F.col("set_id").alias(k), F.struct("n", "spread", "doc_id").alias(f"own_{k}")) for k in "ab")
    n, m = F.col("own_a.n"), F.col("own_b.n")
    apart = F.aggregate(F.zip_with("own_a.spread", "own_b.spread", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    likely = stage(pairs.join(a, "a").join(b, "b").where((PART + WHOLE) * (n + m - apart) >= 2 * PART * (n + m))
                   .select("a", "b", F.array("own_a.doc_id", "own_b.doc_id").alias("docs")), "likely")
    needed = stage(likely.select(F.explode("docs").alias("doc_id")).distinct(), "needed")
    sets = stage(with_shingles(docs.join(needed, "doc_id", "left_semi")), "shingles")
    a, b = (sets.select(F.col("set_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    common, both = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return likely.select("a", "b").join(a, "a").join(b, "b").where((PART + WHOLE) * common >= PART * both).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, label): every linked node with the smallest node that it reaches.

    Nodes take the smallest label around them, then their label's label, until none changes.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label"))
    labels = stage(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        new = stage(labels.join(up, "label").join(near, F.col("node") == F.col("a"))
                    .select("node", F.least("up", "near").alias("label"), F.col("label").alias("old")), "labels")
        if new.where("label <> old").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")


def split_lists(lists: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists with each set's group, and the largest group of lists that have several."""
    labelled = stage(lists.join(groups, F.col("own.set_id") == F.col("node"), "left")
                     .select("shingle", "own", F.coalesce("label", "own.set_id").alias("label")), "labelled")
    # The set with the smallest part of itself before a shingle has the fewest shingles of its own, so most others resemble it.
    ahead = F.col("own.position") / F.col("own.n")
    sizes = labelled.groupBy("shingle", "label").agg(F.count("*").alias("size"), F.min(F.struct(ahead.alias("ahead"), "own")).alias("first"))
    largest = F.max(F.struct("size", (-F.col("first.ahead")).alias("lead"), "label", F.col("first.own").alias("first"))).alias("largest")
    return labelled, sizes.groupBy("shingle").agg(largest, F.count("*").alias("groups")).where("groups > 1").drop("groups")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Words are split at white space and lower-cased (A-Z).  Documents are linked when three
    quarters of all their distinct shingles are common to both; component_id is the smallest
    doc_id that a document reaches over links, its own included.  Null and empty texts are
    linked with nothing.  A row with a null doc_id links nothing and has a null component.
    """
    prefer_small_batches(docs.sparkSession)
    return settle(docs.sparkSession, "similar", lambda: group(docs.select(F.col("doc_id").cast("long"), "text")))


def group(docs: DataFrame) -> DataFrame:
    """The work of ``similar_documents``; stages large tables that only it needs."""
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    described = stage(describe(docs), "sets")
    named = described.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    sketches = stage(named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("spread").alias("spread")), "sketches")
    first = sketches.select("set_id", "doc_id")

    # Lists of one document alone are dropped.
    listings = prefixes(known)
    shared = listings.groupBy("shingle").count().where("count > 1").select("shingle")
    listing = F.struct("set_id", "n", "position").alias("own")
    lists = stage(listings.join(shared, "shingle").select("shingle", listing).distinct(), "lists")

    def pair(a: str, b: str):
        return F.least(f"{a}.set_id", f"{b}.set_id").alias("a"), F.greatest(f"{a}.set_id", f"{b}.set_id").alias("b")

    groups = docs.sparkSession.createDataFrame([], "node long, label long")
    tried = docs.sparkSession.createDataFrame([], "a long, b long")

    def joined(links: DataFrame) -> DataFrame:
        return components(links.union(groups.select(F.col("node").alias("a"), F.col("label").alias("b"))))

    for _ in range(ROUNDS):
        labelled, largest = split_lists(lists, groups)
        near = (labelled.join(largest, "shingle").where((F.col("label") != F.col("largest.label")) & may_match("own", "largest.first"))
                .groupBy("own.set_id", F.col("largest.first.set_id").alias("other")).agg(F.count("*").alias("shared")))
        best = near.groupBy("set_id").agg(F.max_by("other", F.struct("shared", "other")).alias("other"))
        new = stage(best.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct(), "pairs")
        groups = joined(verify(new.join(tried, ["a", "b"], "left_anti"), sketches, known))
        tried = tried.union(new)

    # What remains: pairs from different groups, at least one outside its list's largest group.
    labelled, largest = split_lists(lists, groups)
    mixed = labelled.join(largest, "shingle")
    one = mixed.where("label <> largest.label").select("shingle", F.col("own").alias("one"), F.col("label").alias("one_label"))
    rest = one.join(mixed.select("shingle", F.col("own").alias("other"), F.col("label").alias("other_label")), "shingle") \
        .where((F.col("one_label") != F.col("other_label")) & may_match("one", "other")).select(*pair("one", "other")).distinct()
    groups = joined(verify(rest.join(tried, ["a", "b"], "left_anti"), sketches, known))

    own = first.join(groups, F.col("set_id") == F.col("node"), "left").select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    smallest = own.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = own.join(smallest, "label").select("set_id", "component_id")
    return (described.join(found, "set_id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id")))


def with_shingles(docs: DataFrame) -> DataFrame:
    """(set_id, shingles) of each document."""

    def run(batches):
        for _, sets in all_sets(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to; see ``similar_documents``."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without those that resemble one with a smaller id, directly or over others."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
