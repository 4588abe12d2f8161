"""Approximate nearest neighbours over posting lists.

Vectors are dealt to lists by their nearest centroids.  Centroids come from balanced
clustering of a bounded sample, so lists are of similar length.  A vector between several
centroids joins the lists of all of them, so that a query near a border need not look far.
Centroids are found by walking a graph of their neighbours in memory.  A query reads only the
lists whose centroids are nearly as close as the closest one, and measures exact distances.

Equal vectors are stored once, with as many ids as a query can return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfeed.session import stage

SAMPLE = 20_000
LIST_SIZE = 200  # wanted vectors in a list of the sample
NEIGHBOURS = 16  # of each centroid in the graph
BEAM = 24  # centroids kept while walking
BORDER = 1.15  # a vector joins lists up to so many times as far as the nearest
REPLICAS = 4
REACH = 1.5  # a query reads lists up to so many times as far as the nearest
BLOCK = 4_096  # stored vectors, and queries, that meet in one task at a time


class Centroids(NamedTuple):
    points: np.ndarray
    graph: np.ndarray  # the nearest other centroids of each
    entries: np.ndarray  # where walks begin


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``, by the sum-of-squares identity."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_clusters(sample: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of clusters of at most ``size`` rows, by halving larger ones along their spread."""
    todo, done = [np.arange(len(sample))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(sample[rows].mean(axis=0))
            continue
        points = sample[rows]
        two = points[rng.choice(len(rows), 2, replace=False)]
        for _ in range(6):
            gap = squared(points, two)
            lean = gap[:, 0] - gap[:, 1]
            order = np.argsort(lean, kind="stable")
            # The border follows the data, but leaves a quarter to either side.
            cut = int(np.clip((lean < 0).sum(), len(rows) // 4, len(rows) - len(rows) // 4))
            two = np.stack([points[order[:cut]].mean(axis=0), points[order[cut:]].mean(axis=0)])
        todo += [rows[order[:cut]], rows[order[cut:]]]
    return np.array(done)


def fit(sample: np.ndarray, size: int = LIST_SIZE, seed: int = 5) -> Centroids:
    """Cluster a sample and link each centroid with its neighbours."""
    rng = np.random.default_rng(seed)
    points = balanced_clusters(sample, size, rng)
    n = len(points)
    graph = np.zeros((n, min(NEIGHBOURS, max(n - 1, 1))), np.int64)
    for a in range(0, n, 1024):
        gaps = squared(points[a:a + 1024], points)
        gaps[np.arange(len(gaps)), np.arange(a, a + len(gaps))] = np.inf
        near = np.argsort(gaps, axis=1, kind="stable")[:, :graph.shape[1]]
        graph[a:a + 1024] = near
    # A few links at random keep distant regions connected.
    if n > NEIGHBOURS:
        graph[:, -2:] = rng.integers(0, n, (n, 2))
    return Centroids(points, graph, rng.choice(n, min(n, BEAM), replace=False))


def nearest_centroids(c: Centroids, vectors: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the centroids found nearest to it, nearest first, and their distances.

    All vectors walk at once: each step visits the neighbours of the best centroid not yet
    left, and ends when all kept ones have been left.
    """
    rows = np.arange(len(vectors))
    kept = np.tile(c.entries, (len(vectors), 1))
    gaps = np.sqrt(squared(vectors, c.points[c.entries]))
    left = np.zeros(kept.shape, bool)
    while True:
        best = np.where(left, np.inf, gaps).argmin(axis=1)
        active = rows[~left[rows, best]]
        if not len(active):
            break
        left[active, best[active]] = True
        new = c.graph[kept[active, best[active]]]
        far = np.sqrt(np.maximum(((c.points[new] - vectors[active, None]) ** 2).sum(axis=2), 0))
        far[(new[:, :, None] == kept[active][:, None, :]).any(axis=2)] = np.inf
        same = (new[:, :, None] == new[:, None, :]) & np.tri(new.shape[1], k=-1, dtype=bool)
        far[same.any(axis=2)] = np.inf
        ids, dist = np.concatenate([kept[active], new], 1), np.concatenate([gaps[active], far], 1)
        was = np.concatenate([left[active], far == np.inf], 1)
        order = np.argsort(dist, axis=1, kind="stable")[:, :min(beam, len(c.points))]
        size = order.shape[1]
        if size != kept.shape[1]:
            kept, gaps, left = (np.pad(x[:, :size], ((0, 0), (0, max(0, size - x.shape[1])))) for x in (kept, gaps, left))
        kept[active] = np.take_along_axis(ids, order, 1)
        gaps[active] = np.take_along_axis(dist, order, 1)
        left[active] = np.take_along_axis(was, order, 1)
    order = np.argsort(gaps, axis=1, kind="stable")
    return np.take_along_axis(kept, order, 1), np.take_along_axis(gaps, order, 1)


def assign(rows: DataFrame, centroids: Centroids, ratio: float, most: int) -> DataFrame:
    """One row for each vector and list that it joins: up to ``most`` within ``ratio``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 1024):
                part = batch.slice(a, 1024)
                vectors = np.stack(part.column("vector").to_numpy(zero_copy_only=False))
                ids, gaps = nearest_centroids(centroids, vectors)
                chosen = gaps <= gaps[:, :1] * ratio
                chosen[:, most:] = False
                row, column = np.nonzero(chosen & np.isfinite(gaps))
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(ids[row, column].astype(np.int32))], names=[*out.schema.names, "list"])

    return rows.mapInArrow(run, rows.withColumn("list", F.lit(0)).schema)


def measure(k: int):
    """Distances between the queries and the stored vectors of one block of a list."""

    def run(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(stored):
            points, ids = np.stack(stored["vector"]), stored["vec_ids"].to_numpy()
            for key, q in zip(queries["vector_id"], queries["vector"]):
                gaps = np.sqrt(((points - q) ** 2).sum(axis=1))
                close = np.flatnonzero(gaps <= np.partition(gaps, k - 1)[k - 1]) if len(gaps) > k else np.arange(len(gaps))
                best = sorted({(gaps[i], v) for i in close for v in ids[i]})[:k]
                out += [(key, v, float(g)) for g, v in best]
        return pd.DataFrame(out, columns=["vector_id", "vec_id", "score"]).astype({"vector_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def search(vectors: DataFrame, is_query, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` says which rows to search for.  The
    score is the Euclidean distance; ties go to the smaller vec_id.  Null ids and vectors that
    are null, zero, of another length than most or with a null or non-finite component take
    no part.  Repeated rows of one id count once.  Clustering sees at most ``sample`` vectors.
    """
    found = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = (vectors.select(F.col("vec_id").cast("long"), found.alias("vector")).where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
            .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))))  # makes -0 equal to 0
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length.n).withColumn("vector_id", F.xxhash64("vector"))

    # Of equal vectors no more than k + 1 ids can matter: the smallest ones.
    order = Window.partitionBy("vector_id").orderBy("vec_id")
    smallest = rows.dropDuplicates(["vector_id", "vec_id"]).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    stored = stage(smallest.groupBy("vector_id").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("vec_ids")), "vectors")
    chosen = stored.orderBy(F.xxhash64("vector_id")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    centroids = fit(chosen.flatten().to_numpy().reshape(-1, length.n))

    lists = stage(assign(stored, centroids, BORDER, REPLICAS), "lists")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector_id").distinct()
    wanted = stored.join(queries.select("vector_id").distinct(), "vector_id", "left_semi").select("vector_id", "vector")
    asked = stage(assign(wanted, centroids, REACH, BEAM), "queries")

    # Long lists, and lists that many queries read, are split into blocks that meet pairwise.
    sizes = (lists.groupBy("list").agg(F.count("*").alias("stored")).join(asked.groupBy("list").agg(F.count("*").alias("asked")), "list")
             .select("list", F.ceil(F.col("stored") / BLOCK).cast("int").alias("parts"), F.ceil(F.col("asked") / BLOCK).cast("int").alias("query_parts")))
    stored_side = (lists.join(sizes, "list").withColumn("part", F.pmod(F.col("vector_id"), F.col("parts")).cast("int"))
                   .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1))))
    query_side = (asked.join(sizes, "list").withColumn("query_part", F.pmod(F.col("vector_id"), F.col("query_parts")).cast("int"))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    block = ["list", "part", "query_part"]
    near = (query_side.select(*block, "vector_id", "vector").groupBy(*block)
            .cogroup(stored_side.select(*block, "vector", "vec_ids").groupBy(*block))
            .applyInPandas(measure(k + 1), "vector_id long, vec_id long, score double")).distinct()
    by_vector = Window.partitionBy("vector_id").orderBy("score", "vec_id")
    best = near.withColumn("_n", F.row_number().over(by_vector)).where(F.col("_n") <= k + 1).drop("_n")
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(best, "vector_id").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding; see ``search``."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
