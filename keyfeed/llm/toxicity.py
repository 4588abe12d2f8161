"""Toxic-text classifier: a small convolutional network over hashed words.

Every word has a trainable vector, found by a hash of the word, plus one found by a hash
of its first letters, so that unseen forms of a known stem are recognised.  Filters of one,
two and three words slide over the text; each keeps its strongest response (max pooling),
and a logistic layer turns these into a score.

Training reads every labelled text, in several passes.  In each pass, all tasks start from the
same parameters and learn from their own texts; then each parameter moves by the mean of what
the tasks that changed it did.  Only parameters and counts, whose number is fixed, reach the driver.

Languages differ in how strongly their insults show, so each language gets its own decision
threshold.  The language is told from common words of the text itself.  Scores are shifted
so that 0.5 is the threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfeed.llm import labelled
from keyfeed.llm.words import NON_LETTERS, Words, find_words, slices, word_prefixes
from keyfeed.session import prefer_small_batches, staged

BUCKETS = 1 << 15
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
STEM_BYTES = 6
# Labelled texts in a file of the training table.
TEXTS_A_FILE = 4096
# Texts that are shuffled together within a pass.
TEXTS_A_ROUND = 10_000
# Changes of parameters are added up as whole numbers of this unit, so that their order does not matter.
UNIT = 2.0 ** -32
# Log-odds are counted in steps of this size to set the thresholds.
STEP = 0.01

# Frequent words that tell the languages apart.
COMMON_WORDS = {
    "en": "the of and to in that is was for with",
    "de": "der die und das den von mit nicht ist ein",
    "fr": "le les des et une dans est que pour sur",
    "es": "el los las por una con del y se para",
}


class Model(NamedTuple):
    words: np.ndarray  # a vector for each word bucket
    stems: np.ndarray  # a vector for each bucket of first letters
    filters: list[np.ndarray]  # for each width: position in the window, dimension, filter
    offsets: np.ndarray  # of each filter
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray  # log-odds for each language, and for none


class Tokens(NamedTuple):
    words: np.ndarray
    stems: np.ndarray
    first: np.ndarray


def read_tokens(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Bucket numbers of all words, and the language of each text."""
    words, stems, sizes, language = [], [], [np.zeros(1, np.int64)], []
    buckets = np.uint64(BUCKETS)
    for a, b in slices(texts):
        found = find_words(texts.slice(a, b - a), NON_LETTERS, lower=True)
        words.append((found.hashes % buckets).astype(np.int32))
        stems.append((word_prefixes(found, STEM_BYTES) % buckets).astype(np.int32))
        sizes.append(np.diff(found.first))
        language.append(languages(found))
    return Tokens(joined(words), joined(stems), np.cumsum(np.concatenate(sizes))), joined(language)


def joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def languages(found: Words) -> np.ndarray:
    """The language with most common words in each text; after the last one: no such word."""
    counts = []
    for listed in COMMON_WORDS.values():
        known = find_words(pa.array(listed.split())).hashes
        hits = np.concatenate([[0], np.cumsum(np.isin(found.hashes, known))])
        counts.append(np.diff(hits[found.first]))
    counts = np.array(counts)
    return np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), len(COMMON_WORDS))


def respond(model: Model, t: Tokens, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Per text and filter: the strongest response, at least 0, and with ``places`` where it begins (or -1)."""
    n_texts = len(t.first) - 1
    best = np.zeros((n_texts, len(model.offsets)), np.float32)
    where = np.full(best.shape, -1, np.int64)
    if not len(t.words):
        return best, where
    vectors = model.words[t.words] + model.stems[t.stems]
    filled = np.flatnonzero(np.diff(t.first))
    starts = t.first[filled]
    lengths = np.diff(t.first)[filled]
    left = np.repeat(t.first[1:][filled], lengths) - np.arange(len(t.words))  # words up to the text's end
    for k, (width, taps) in enumerate(zip(WIDTHS, model.filters)):
        out = vectors @ taps[0]
        for j in range(1, width):
            out[:-j] += (vectors @ taps[j])[j:]
        out += model.offsets[k * FILTERS:(k + 1) * FILTERS]
        out[left < width] = 0
        top = np.maximum.reduceat(out, starts, axis=0)
        best[filled, k * FILTERS:(k + 1) * FILTERS] = np.maximum(top, 0)
        for f in range(FILTERS if places else 0):
            hit = np.flatnonzero(out[:, f] == np.repeat(top[:, f], lengths))
            text = np.searchsorted(starts, hit, "right") - 1
            text, one = np.unique(text, return_index=True)
            on = top[text, f] > 0
            where[filled[text[on]], k * FILTERS + f] = hit[one][on]
    return best, where


def parameters(state: np.ndarray) -> tuple[Model, list[np.ndarray], list[np.ndarray]]:
    """A model whose arrays are views of ``state``, its dense arrays (bias last) and their mean squared slopes."""
    rest, at = state[2 * BUCKETS:].reshape(-1), 0
    views = []
    for shape in DENSE * 2:
        size = int(np.prod(shape))
        views.append(rest[at:at + size].reshape(shape))
        at += size
    dense, moments = views[:len(DENSE)], views[len(DENSE):]
    *filters, offsets, weights, bias = dense
    return Model(state[:BUCKETS], state[BUCKETS:2 * BUCKETS], filters, offsets, weights, float(bias[0]),
                 np.zeros(len(COMMON_WORDS) + 1)), dense, moments


DENSE = [*[(w, DIMENSIONS, FILTERS) for w in WIDTHS], (FILTERS * len(WIDTHS),), (FILTERS * len(WIDTHS),), (1,)]
STATE_ROWS = 2 * BUCKETS + -(-2 * sum(int(np.prod(shape)) for shape in DENSE) // DIMENSIONS)


def labelled_tokens(docs: DataFrame, labels: DataFrame, learn_from) -> DataFrame:
    """(words, stems, language, label, held) of every labelled text; a fifth is held to set the thresholds.

    ``words`` and ``stems`` are the bucket numbers of all words, two bytes each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                t, language = read_tokens(part.column("text"))
                ends = pa.py_buffer((2 * t.first).astype(np.int32))
                packed = [pa.Array.from_buffers(pa.binary(), b - a, [None, ends, pa.py_buffer(x.astype(np.int16))]) for x in (t.words, t.stems)]
                yield pa.RecordBatch.from_arrays([*packed, pa.array(language, pa.int32()), part.column("label"), part.column("held")],
                                                 names=["words", "stems", "language", "label", "held"])

    known = labelled.known_labels(labels, "toxic", learn_from)
    files = max(1, -(-known.count() // TEXTS_A_FILE))
    texts = labelled.probably_in(docs.select("doc_id", "text").where("text is not null and doc_id is not null"), known)
    rows = texts.repartition(files, "doc_id").join(known.repartition(files, "doc_id"), "doc_id")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    return (rows.sortWithinPartitions("doc_id", F.xxhash64("text")).select("text", "label", held.alias("held"))
            .mapInArrow(run, "words binary, stems binary, language int, label int, held boolean"))


def tokens_in(batch: pa.RecordBatch) -> Tokens:
    words, stems = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int16) for c in ("words", "stems"))
    sizes = pc.binary_length(batch.column("words")).to_numpy() // 2
    return Tokens(words, stems, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def log_odds(rows: DataFrame, share: float) -> np.ndarray:
    """For each bucket of words, then of stems: how much more often it occurs in toxic texts, in
    standard errors; few texts count little.  ``share`` of all texts are toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            t, labels = tokens_in(batch), batch.column("label").to_numpy()
            for a in range(0, len(labels), 500):  # some texts at a time, to save memory
                first = t.first[a:a + 501]
                text = np.repeat(np.arange(a, a + len(first) - 1), np.diff(first))
                for start, tokens in ((0, t.words), (BUCKETS, t.stems)):
                    pairs = np.unique(text * np.int64(BUCKETS) + tokens[first[0]:first[-1]])
                    for label in (0, 1):
                        found = pairs[labels[pairs // BUCKETS] == label] % BUCKETS
                        counts[label, start:start + BUCKETS] += np.bincount(found, minlength=BUCKETS)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["bucket", "clean", "toxic"])

    found = (rows.select("words", "stems", "label").mapInArrow(run, "bucket int, clean long, toxic long")
             .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    a, b = found["toxic"].to_numpy() + 4 * share, found["clean"].to_numpy() + 4 * (1 - share)
    z = np.zeros(2 * BUCKETS)
    z[found["bucket"].to_numpy()] = np.clip(np.log(a / share * (1 - share) / b) / np.sqrt(1 / a + 1 / b), -3, 6) / 3
    return z


def learn(state: np.ndarray, t: Tokens, labels: np.ndarray, balance: float, rate: float, rng: np.random.Generator) -> None:
    """Improve ``state`` in place on texts in random order; toxic ones weigh ``balance``."""
    model, dense, moments = parameters(state)
    bias, n_filters = dense[-1], len(model.offsets)
    chosen = rng.permutation(np.flatnonzero(np.diff(t.first)))
    for part in np.array_split(chosen, max(1, -(-len(chosen) // 32))):
        if not len(part):
            continue
        at = np.concatenate([np.arange(t.first[i], t.first[i + 1]) for i in part])
        first = np.concatenate([[0], np.cumsum(np.diff(t.first)[part])])
        batch = Tokens(t.words[at], t.stems[at], first)
        pooled, where = respond(model, batch, places=True)
        keep = (rng.random(n_filters) > 0.2) / 0.8  # dropout
        odds = (pooled * keep) @ model.weights + bias[0]
        error = (1 / (1 + np.exp(-odds)) - labels[part]) * np.where(labels[part] == 1, balance, 1.0) / len(part)
        towards = error[:, None] * (model.weights * keep)
        slopes = [np.zeros_like(x) for x in dense[:-1]]
        slopes[-1][:] = (pooled * keep).T @ error + 1e-4 * model.weights
        for k, width in enumerate(WIDTHS):
            for f in range(FILTERS):
                c = k * FILTERS + f
                rows = np.flatnonzero(where[:, c] >= 0)
                back = towards[rows, c].astype(np.float32)
                slopes[-2][c] = back.sum()
                for j in range(width):
                    word, stem = batch.words[where[rows, c] + j], batch.stems[where[rows, c] + j]
                    slopes[k][j, :, f] = back @ (model.words[word] + model.stems[stem])
                    step = (rate * 4) * back[:, None] * model.filters[k][j, :, f]
                    np.subtract.at(model.words, word, step)
                    np.subtract.at(model.stems, stem, step / 2)
        for x, slope, moment in zip(dense, slopes, moments):
            moment *= 0.95
            moment += 0.05 * slope ** 2
            x -= rate * 0.2 * slope / (np.sqrt(moment) + 1e-3)
        bias -= rate * float(error.sum())


def regrouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, the last one smaller, so that what is learned does not depend on how they arrive."""
    held, n = [], 0
    for batch in batches:
        while n + len(batch) >= rows:
            yield pa.concat_batches([*held, batch.slice(0, rows - n)])
            batch, held, n = batch.slice(rows - n), [], 0
        if len(batch):
            held.append(batch)
            n += len(batch)
    if held:
        yield pa.concat_batches(held)


def learn_everywhere(rows: DataFrame, state: np.ndarray, balance: float, rate: float, seed: int) -> np.ndarray:
    """One pass over all ``rows``: the state after the mean change of each of its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng = state.copy(), np.random.default_rng(seed)
        for batch in regrouped(batches, TEXTS_A_ROUND):
            learn(own, tokens_in(batch), batch.column("label").to_numpy(), balance, rate, rng)
        change = np.rint((own.astype(np.float64) - state) / UNIT).astype(np.int64)
        moved = np.flatnonzero(change.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(moved, pa.int32()), *[pa.array(change[moved, d]) for d in range(DIMENSIONS)]], names=["row", *columns])

    columns = [f"d{d}" for d in range(DIMENSIONS)]
    changes = rows.select("words", "stems", "label").mapInArrow(run, "row int, " + ", ".join(f"{c} long" for c in columns))
    found = changes.groupBy("row").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns]).toArrow()
    new = state.copy()
    total = np.column_stack([found[c].to_numpy() for c in columns])
    new[found["row"].to_numpy()] += (total * UNIT / found["n"].to_numpy()[:, None]).astype(np.float32)
    for moment in parameters(new)[2]:
        np.maximum(moment, 0, out=moment)  # rounding may leave a little less
    return new


def fit(docs: DataFrame, labels: DataFrame, learn_from, epochs: int = 6, seed: int = 7) -> Model:
    """Train on all labelled documents whose doc_id ``learn_from`` allows.

    Without both labels nothing tells texts apart, and each scores 0: not toxic.
    """
    prefer_small_batches(docs.sparkSession)
    with staged(labelled_tokens(docs, labels, learn_from), "labelled_tokens") as rows:
        sizes = {(r.held, r.label): r["count"] for r in rows.groupBy("held", "label").count().collect()}
        rng = np.random.default_rng(seed)
        state = np.zeros((STATE_ROWS, DIMENSIONS), np.float32)
        model, dense, _ = parameters(state)
        if len({label for _, label in sizes}) < 2:
            return model._replace(bias=-np.inf)
        # Held texts set the thresholds, if both parts have both labels.
        split = len(sizes) == 4
        seen, check = (rows.where("not held"), rows.where("held")) if split else (rows, rows)
        clean, toxic = (sum(n for (held, own), n in sizes.items() if own == label and not (split and held)) for label in (0, 1))
        share = toxic / (clean + toxic)
        state[:2 * BUCKETS] = rng.normal(0, 0.05, (2 * BUCKETS, DIMENSIONS))
        for taps in model.filters:
            taps[:] = rng.normal(0, 0.3, taps.shape)
        model.weights[:] = rng.normal(0, 0.1, len(model.weights))
        # The first dimension starts as what single words and stems say; one filter of each width reads it.
        known = log_odds(seen, share)
        model.words[:, 0], model.stems[:, 0] = known[:BUCKETS], known[BUCKETS:] / 2
        for k, taps in enumerate(model.filters):
            taps[:, 0, 0] = 1.0 / WIDTHS[k] ** 0.5
            model.offsets[k * FILTERS] = -0.5
            model.weights[k * FILTERS] = 1.0
        dense[-1][0] = np.log(share / (1 - share)) - 1.0
        for epoch in range(epochs):
            state = learn_everywhere(seen, state, min(4.0, 0.5 / share), 0.05 * 0.7 ** epoch, seed + epoch)
        model = parameters(state)[0]
        return model._replace(thresholds=calibrate(*count_odds(model, check)))


def count_odds(model: Model, rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds in steps, ascending, with the language and the numbers of clean and toxic texts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.clip(np.rint(log_odds_of(model, tokens_in(batch)) / STEP), -10_000, 10_000)
            yield pa.RecordBatch.from_arrays([pa.array(step.astype(np.int32)), batch.column("language"), batch.column("label")], names=["step", "language", "label"])

    found = (rows.select("words", "stems", "language", "label").mapInArrow(run, "step int, language int, label int")
             .groupBy("step", "language").agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
             .orderBy("step", "language").toArrow())
    return found["step"].to_numpy() * STEP, found["language"].to_numpy(), np.column_stack([found["clean"].to_numpy(), found["toxic"].to_numpy()])


def calibrate(odds: np.ndarray, language: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The threshold with the fewest errors for each language, drawn to the common one where labels are few."""

    def best(x: np.ndarray, n: np.ndarray) -> float:
        x, at = np.unique(x, return_index=True)
        clean, toxic = np.add.reduceat(n, at).T
        wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
        edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
        least = np.flatnonzero(wrong == wrong.min())
        return float(edges[least[len(least) // 2]])

    common = best(odds, counts)
    out = np.full(len(COMMON_WORDS) + 1, common)
    for k in range(len(out)):
        own = language == k
        clean, toxic = counts[own].sum(axis=0)
        if toxic and clean:
            trust = toxic / (toxic + 10)
            out[k] = trust * best(odds[own], counts[own]) + (1 - trust) * common
    return out


def log_odds_of(model: Model, t: Tokens) -> np.ndarray:
    """The uncalibrated log-odds of every text, in steps of a bounded number of words."""
    out = []
    n = len(t.first) - 1
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(t.first, t.first[start] + 200_000, "right")) - 1)
        a, b = t.first[start], t.first[end]
        out.append(respond(model, Tokens(t.words[a:b], t.stems[a:b], t.first[start:end + 1] - a))[0] @ model.weights + model.bias)
        start = end
    return np.concatenate(out) if out else np.zeros(0)


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """The score of every text, 0 to 1; 0.5 is its language's threshold.  Null texts count as empty."""
    out = []
    for a, b in slices(texts):
        t, language = read_tokens(texts.slice(a, b - a))
        out.append(1 / (1 + np.exp(model.thresholds[language] - log_odds_of(model, t))))
    return np.concatenate(out) if out else np.zeros(0)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one of five folds is held out from training.

    Returns doc_id, held_out, score and predicted, one row per input row.  Null and empty
    texts get the score of a text without words.  Only ``text`` is read for a score.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    in_fold = labelled.fold(F.col("doc_id"), 5)
    model = fit(docs, labels, in_fold != 0)
    return labelled.score_texts(docs, lambda texts: predict(model, texts), in_fold == 0)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns.

    Learns from the labels given; unless they show both kinds of document, all are kept.
    """
    model = fit(docs, labels, F.lit(True))

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array(predict(model, texts) < 0.5)

    return docs.where(clean("text"))
