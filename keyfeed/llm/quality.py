"""Text-quality classifier: a factorisation machine over words and text structure.

A text's features are its hashed words, weighted so that the vector has length one, and a
few numbers on its structure: length, share of symbols and capitals, repeated words and
lines, word and line length.  Besides a weight, each feature has a short vector; the dot
product of two features' vectors weighs that pair.  The sum over all pairs takes linear
time, as half of (square of the sum minus sum of the squares).

Training runs in numpy on a bounded sample; scoring runs on all executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm import labelled
from keyfeed.llm.words import find_words, slices, windows

BUCKETS = 1 << 15
FACTORS = 6
BINS = 8  # each structure number is also told by the bin it falls in


class Features(NamedTuple):
    """Sparse rows: text i has the features ids[first[i]:first[i + 1]] with these values."""

    ids: np.ndarray
    values: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    edges: np.ndarray  # for each structure number, the borders of its bins


def structure(words, n: int) -> np.ndarray:
    """Numbers on the form of each text, one row a text; an empty text has zeros."""
    data, bounds, first = words.data, words.bounds, words.first
    size, count = np.diff(bounds), np.diff(first)

    def share(mask: np.ndarray, of: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(sums[ends]) / np.maximum(of, 1)

    symbol = (data > 32) & (data < 127) & ~np.isin(data, np.frombuffer(b"""abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,'"-""", np.uint8))
    distinct, pairs = np.zeros(n), np.zeros(n)
    both = windows(words.hashes, 2)
    for i in np.flatnonzero(count):
        distinct[i] = len(np.unique(words.hashes[first[i]:first[i + 1]])) / count[i]
        pairs[i] = len(np.unique(both[first[i]:max(first[i + 1] - 1, first[i])])) / max(count[i] - 1, 1)
    lengths = words.ends - words.starts
    return np.column_stack([
        np.log1p(count), share(lengths, count, first), share(lengths > 12, count, first),
        share(symbol, size, bounds), share((data >= 65) & (data <= 90), size, bounds),
        share((data >= 48) & (data <= 57), size, bounds), share(data == 10, count, bounds),
        share((data == 46) | (data == 44), count, bounds), share(data == 124, count, bounds), distinct, pairs])


def read_features(texts: pa.Array, edges: np.ndarray) -> Features:
    """The features of each text; ``edges`` are the borders of the structure numbers' bins."""
    n = len(texts)
    words = find_words(texts)
    form = structure(words, n)
    bins = np.column_stack([np.searchsorted(e, form[:, k], "right") + k * BINS for k, e in enumerate(edges)])
    # One entry for each text and bucket, weighted by the root of its count.
    text = np.repeat(np.arange(n), np.diff(words.first))
    keys, counts = np.unique(text * np.int64(BUCKETS) + (words.hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    text, value = keys // BUCKETS, np.sqrt(counts)
    norm = np.sqrt(np.bincount(text, value ** 2, minlength=n))
    text = np.concatenate([text, np.repeat(np.arange(n), bins.shape[1])])
    ids = np.concatenate([keys % BUCKETS, bins.ravel() + BUCKETS])
    value = np.concatenate([value / norm[keys // BUCKETS], np.full(bins.size, 1 / np.sqrt(bins.shape[1]))])
    order = np.argsort(text, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
    return Features(ids[order], value[order].astype(np.float32), first)


def log_odds(model: Model, x: Features) -> np.ndarray:
    """The machine's output for every row: linear part plus all pairwise interactions."""
    if len(x.first) < 2:
        return np.zeros(0)
    at, v = x.first[:-1], x.values  # every row has its structure bins, so no row is empty
    terms = model.factors[x.ids] * v[:, None]
    pairs = np.add.reduceat(terms, at) ** 2 - np.add.reduceat(terms ** 2, at)
    return model.bias + np.add.reduceat(model.weights[x.ids] * v, at) + pairs.sum(axis=1) / 2


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 12, seed: int = 11) -> Model:
    """Train on labelled texts.  Without both labels every text gets the share of label 1."""
    rng = np.random.default_rng(seed)
    chunks = [texts.slice(a, b - a) for a, b in slices(texts)]
    forms = np.concatenate([structure(find_words(c), len(c)) for c in chunks or [pa.array([""])]])
    edges = np.quantile(forms, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    parts = [read_features(c, edges) for c in chunks]
    size = BUCKETS + len(edges) * BINS
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(size, np.float32)
    factors = rng.normal(0, 0.02, (size, FACTORS)).astype(np.float32)
    if not parts or labels.min() == labels.max():
        return Model(bias, weights, factors * 0, edges)
    ids, values = np.concatenate([p.ids for p in parts]), np.concatenate([p.values for p in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))])
    seen_w, seen_f = np.full(size, 1e-2, np.float32), np.full(size, 1e-2, np.float32)
    order = np.arange(len(labels))
    for _ in range(epochs):
        rng.shuffle(order)
        for batch in np.array_split(order, -(-len(order) // 64)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            sizes = np.diff(first)[batch]
            x = Features(ids[at], values[at], np.concatenate([[0], np.cumsum(sizes)]))
            error = 1 / (1 + np.exp(-log_odds(Model(bias, weights, factors, edges), x))) - labels[batch]
            each = np.repeat(error, sizes).astype(np.float32) * x.values
            own = factors[x.ids]
            total = np.add.reduceat(own * x.values[:, None], x.first[:-1])
            slope_f = each[:, None] * (np.repeat(total, sizes, axis=0) - own * x.values[:, None])
            # Steps shrink with what a feature has moved so far.
            hit, back = np.unique(x.ids, return_inverse=True)
            slope_w = np.bincount(back, each) + 2e-3 * weights[hit]
            slope_f = np.column_stack([np.bincount(back, slope_f[:, f]) for f in range(FACTORS)]) + 2e-3 * factors[hit]
            seen_w[hit] += slope_w ** 2
            seen_f[hit] += (slope_f ** 2).mean(axis=1)
            weights[hit] -= 0.2 * slope_w / np.sqrt(seen_w[hit])
            factors[hit] -= 0.05 * slope_f / np.sqrt(seen_f[hit])[:, None]
            bias -= 0.02 * float(error.mean())
    return Model(bias, weights, factors, edges)


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """The chance of label 1 for every text.  Null texts count as empty."""
    out = [1 / (1 + np.exp(-log_odds(model, read_features(texts.slice(a, b - a), model.edges))))
           for a, b in slices(texts)]
    return np.concatenate(out) if out else np.zeros(0)


def score_quality(spark: SparkSession, folder: str, max_docs: int = 10_000, max_chars: int = 30_000_000) -> DataFrame:
    """Score the quality of every document; one of three folds is held out from training.

    Returns doc_id, held_out, score and predicted, one row per input row.  The model is
    fitted on at most ``max_docs`` labelled documents of ``max_chars`` characters in all.
    Null and empty texts get the score of a text without words.  Only ``text`` is read for
    a score.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    in_fold = labelled.fold(F.col("doc_id"), 3)
    rows = labelled.training_rows(docs, labels, "quality", in_fold != 1, max_docs, max_chars).toArrow().combine_chunks()
    model = fit(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()), rows["label"].to_numpy())
    return labelled.score_texts(docs, lambda texts: predict(model, texts), in_fold == 1)
