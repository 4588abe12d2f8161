"""Shared steps of the text classifiers: choose labelled rows to learn from, score all texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the bitmap of labelled ids: 8 MB.
ID_BITS = 1 << 26


def fold(doc_id, parts: int):
    """The fold of a document: CRC-32 of its id's text, modulo ``parts``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def known_labels(labels: DataFrame, label: str, learn_from) -> DataFrame:
    """(doc_id, label) of the labelled documents that ``learn_from`` allows; of several labels, the largest."""
    return (labels.select("doc_id", F.col(label).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & learn_from)
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def probably_in(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``known``, and few others.

    A bitmap of hashed ids, whose size is fixed, tells them apart where the texts are read, so
    that a join needs to move few texts besides those that it keeps.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_BITS))
    page = 1 << 15  # bits that Spark puts into one bitmap
    pages = (known.select(place.alias("place")).groupBy(F.floor(F.col("place") / page).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("place") % page).alias("bits")).toArrow())
    bits = np.zeros((ID_BITS // page, page // 8), np.uint8)
    for k, own in zip(pages["page"].to_pylist(), pages["bits"].to_pylist()):
        bits[k] = np.frombuffer(own, np.uint8)
    bits = bits.reshape(-1)

    @F.arrow_udf("boolean")
    def listed(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return docs.where(listed(place))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, learn_from, max_docs: int,
                  max_chars: int) -> DataFrame:
    """(text, label) of labelled documents to fit a model on.

    ``learn_from`` says which doc_ids may be learned from.  Documents are taken in the
    order of a hash of their id, at most ``max_docs`` and at most ``max_chars`` characters
    in all, so that the sample fits on one machine however large the corpus is.  A document
    too large for the room left is passed over, and those after it still have their turn.
    Null ids, labels and texts are left out; a document with several labels has the largest.
    """

    def fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = max_chars
        for b in batches:
            fits = []
            for size in b.column("_size").to_pylist():
                fits.append(size <= room)
                room -= size * fits[-1]
            yield b.filter(pa.array(fits, pa.bool_())).select(["doc_id"])

    known = known_labels(labels, label, learn_from)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    order = ["_order", "doc_id"]
    sample = (texts.select("doc_id").distinct().join(known, "doc_id")
              .withColumn("_order", F.xxhash64("doc_id")).orderBy(*order).limit(max_docs))
    rows = texts.join(F.broadcast(sample), "doc_id")
    sizes = rows.groupBy(*order).agg(F.sum(F.length("text")).alias("_size")).repartition(1).sortWithinPartitions(*order)
    kept = sizes.select("doc_id", "_size").mapInArrow(fitting, sizes.select("doc_id").schema)
    return rows.join(F.broadcast(kept), "doc_id", "left_semi").select("text", "label")


def score_texts(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], held_out) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(score(b.column(2)), pa.float64())],
                names=["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
