"""Whiten embeddings along the leading eigenvectors of their covariance.

Spark sums the covariance over all vectors; the matrix, whose size depends on the number of
dimensions alone, is then solved by spectrum slicing.  By Sylvester's law the factorisation
LDLᵀ of a shifted covariance has as many positive pivots as there are eigenvalues above the
shift, so counts isolate each leading eigenvalue between two shifts.  Rayleigh quotient
iteration then converges to its vector cubically, and two more counts, just below and just
above the value found, certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.session import stage

# Entries become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0 ** 40
DECIMAL = "decimal(38,0)"


def whole_numbers(vectors: pa.ListArray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of so many dimensions as rows of whole numbers, and the places of these rows.

    Vectors that are null or hold an entry that is null, not finite or 2**40 or more are left out.
    """
    bounds = vectors.offsets.to_numpy().astype(np.int64)
    rows = np.flatnonzero((np.diff(bounds) == dimensions) & vectors.is_valid().to_numpy(zero_copy_only=False))
    entries = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)[bounds[rows][:, None] + np.arange(dimensions)]
    usable = (np.abs(entries) < LARGEST).all(axis=1)
    return np.floor(SCALE * entries[usable]).astype(np.int64) + OFFSET, rows[usable]


class Sums(NamedTuple):
    n: int
    totals: np.ndarray  # of each dimension, exact


def add_up(embeddings: DataFrame, vector: str) -> Sums:
    """How many vectors there are, and their sum.  Those of the commonest length count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            vectors = batch.column(0)
            for size in np.unique(np.diff(vectors.offsets.to_numpy())).tolist():
                x, _ = whole_numbers(vectors, size)
                if size and len(x):
                    own = found.setdefault(size, [0, np.zeros(size, np.int64)])
                    own[0] += len(x)
                    own[1] += x.sum(axis=0)
        for size, (n, totals) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size), pa.int32()), pa.array(np.arange(size), pa.int32()), pa.array(np.full(size, n), pa.int64()), pa.array(totals)],
                names=["size", "dimension", "n", "total"])

    totals = (embeddings.select(vector).mapInArrow(run, "size int, dimension int, n long, total long")
              .groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    best = (totals.groupBy("size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("dimension", "total"))).alias("totals"))
            .orderBy(F.desc("n"), "size").first())
    return Sums(best.n, np.array([t.total for t in best.totals], np.int64)) if best else Sums(0, np.zeros(0, np.int64))


def covariance(embeddings: DataFrame, vector: str, sums: Sums) -> np.ndarray:
    """The covariance of the whole-number vectors, divisor n; centred before multiplying."""
    d, mean = len(sums.totals), sums.totals / max(sums.n, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((d, d))
        for batch in batches:
            centred = whole_numbers(batch.column(0), d)[0] - mean
            products += centred.T @ centred
        i, j = np.triu_indices(d)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(products[i, j])], names=["i", "j", "product"])

    found = embeddings.select(vector).mapInArrow(run, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    out = np.zeros((d, d))
    i, j, product = (found[c].to_numpy() for c in ("i", "j", "product"))
    out[i, j] = out[j, i] = product / max(sums.n, 1)
    return out


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: positive pivots of LDLᵀ.

    Each step takes the largest entry of the diagonal as pivot or, where an entry beside it is
    much larger, a block of two rows, which has one eigenvalue of either sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        k = int(np.argmax(np.diag(size)))
        i, j = divmod(int(np.argmax(size)), len(rest))
        if size[k, k] >= 0.64 * size[i, j]:  # bounds the growth of entries
            if size[k, k] == 0:
                break
            above += rest[k, k] > 0
            pivot = [k]
        else:
            above += 1
            pivot = [i, j]
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues above zero, falling, and their unit vectors as columns.

    Equal eigenvalues get vectors at right angles to each other.
    """
    d = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = 4 * d * np.finfo(float).eps * norm
    counts = {norm + tiny: 0, tiny: count_above(matrix, tiny)} if norm else {0.0: 0}
    values: list[float] = []
    vectors = np.zeros((d, 0))

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    def aside(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - vectors @ (vectors.T @ v)
        return v / np.linalg.norm(v)

    def solve_beside(shift: float, v: np.ndarray) -> np.ndarray:
        for aside_by in (tiny / 4, tiny / 2):
            try:
                return np.linalg.solve(matrix - (shift + aside_by) * np.eye(d), v)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                continue
        return v

    for number in range(1, min(most, max(counts.values())) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            middle = (low + high) / 2
            if (counts[low] > number or counts[high] < number - 1) and high - low > 2 * tiny:
                count(middle)  # not alone between the two shifts yet
                continue
            v = aside(np.random.default_rng(number).standard_normal(d))
            value, change = middle, np.inf
            for _ in range(50):
                v = aside(solve_beside(value, v))
                quotient = float(v @ matrix @ v)
                value, before, change = quotient, change, abs(quotient - value)
                if np.linalg.norm(matrix @ v - value * v) <= tiny / 4 and change >= before / 2:
                    break
            if count(value - tiny) >= number > count(value + tiny):
                break
            count(middle)  # the iteration went to another eigenvalue: come closer first
        values.append(value)
        vectors = np.column_stack([vectors, v])
    return np.array(values), vectors


def whiten(embeddings: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, n, deviation, and the ``whitened``, ``explained`` and ``identity_error`` of all components.

    Entries are read as whole numbers, floor(1024 c) + 100000.  ``deviation`` is the exact sum
    over dimensions of (n x - S)², S being the sum of all n vectors.  ``whitened`` holds the
    centred vector's projections on the leading eigenvectors, each divided by its standard
    deviation; ``explained`` the share of all variance that each has; ``identity_error`` the
    largest entry by which the covariance of ``whitened`` departs from the identity.

    Vectors take no part if they are null, hold an entry that is null, not finite or 2**40 or
    more, or are shorter or longer than most.  Repeated rows count and are returned each time.
    Directions without variance are no components, so equal vectors have empty arrays.
    """
    sums = add_up(embeddings, vector)
    matrix = covariance(embeddings, vector, sums)
    values, vectors = leading_eigenvectors(matrix, components)
    n, d, mean, directions = sums.n, len(sums.totals), sums.totals / max(sums.n, 1), vectors / np.sqrt(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = whole_numbers(batch.column(1), d)
            if not x.size:
                continue
            # Exact in 64 bits unless the numbers are too large for that.
            wide = float(np.abs(x - mean).max()) * n + 1
            exact = np.int64 if wide * wide * d < 2 ** 62 and float(np.abs(x).max()) * n < 2 ** 62 else object
            apart = x.astype(exact) * n - sums.totals.astype(exact)
            deviation = pa.array([int(v) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            projected = (x - mean) @ directions
            ends = np.arange(len(x) + 1) * len(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), deviation, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(projected.ravel()))],
                names=[key, "deviation", "whitened"])

    source = embeddings.select(key, vector)
    schema = embeddings.select(key, F.lit(0).cast(DECIMAL).alias("deviation"), F.array().cast("array<double>").alias("whitened")).schema
    done = stage(source.mapInArrow(run, schema), "whitened")
    return done.select(
        key, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit((values / max(np.trace(matrix), 1e-300)).tolist()).cast("array<double>").alias("explained"),
        F.lit(identity_error(done, len(values), n)).cast("double").alias("identity_error"))


def identity_error(whitened: DataFrame, components: int, n: int) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity, by its size."""

    def moments(centre: np.ndarray, mean_only: bool) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(components if mean_only else (components, components))
            for batch in batches:
                centred = batch.column(0).values.to_numpy().reshape(-1, components) - centre
                total += centred.sum(axis=0) if mean_only else centred.T @ centred
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["entry", "total"])

        found = whitened.select("whitened").mapInArrow(run, "entry int, total double").groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
        out = np.zeros(components if mean_only else components ** 2)
        out[found["entry"].to_numpy()] = found["total"].to_numpy() / n
        return out

    if not components:
        return 0.0
    mean = moments(np.zeros(components), True)
    return float(np.abs(moments(mean, False).reshape(components, components) - np.eye(components)).max())


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings along their first eight components; one row for each vector and component.

    Returns vec_id, component (from 1), n, deviation (null where it is too large for a long),
    whitened, explained and identity_error; see ``whiten``.
    """
    done = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    rows = done.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "_c"))
    return rows.select("vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "_c.whitened", "_c.explained", "identity_error")
