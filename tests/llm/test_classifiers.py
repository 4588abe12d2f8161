"""Held-out accuracy of the text classifiers, and the whole corpus pipeline."""

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from keyfeed.llm import labelled, quality, toxicity
from conftest import data_dir


def area_under_curve(score, label):
    rank = np.argsort(np.argsort(score)) + 1
    good = label == 1
    return (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


@pytest.mark.parametrize("work, label, least", [(toxicity.score_toxicity, "toxic", 0.9), (quality.score_quality, "quality", 0.97)])
def test_held_out_documents_are_ranked_well(spark, work, label, least):
    folder = data_dir("sf0.1")
    scored = work(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = scored.where("held_out").join(labels, "doc_id").select("score", label).toPandas()
    assert area_under_curve(found.score.to_numpy(), found[label].to_numpy()) >= least


@pytest.mark.parametrize("work", [toxicity.score_toxicity, quality.score_quality])
def test_odd_rows_and_missing_labels(spark, tmp_path, work):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, ""), (None, "x"), (1, "some words")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = work(spark, str(tmp_path)).collect()
    assert len(rows) == 5
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_toxicity_stage_keeps_all_documents_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "more words"), (3, None), (None, "")], "doc_id long, text string")
    for rows in ([], [(1, None), (2, None)], [(8, 0), (9, 1)], [(1, 1), (2, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert toxicity.drop_toxic(docs, labels).count() == 4


def test_an_oversized_text_does_not_end_the_sample(spark):
    docs = spark.createDataFrame([(i, "x" * (500 if i % 9 == 0 else 10)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    for room, n in ((499, 35), (10_000, 40), (200, 20)):
        rows = labelled.training_rows(docs, labels, "toxic", F.lit(True), 100, room).collect()
        assert len(rows) == n and sum(len(r.text) for r in rows) <= room


def test_toxicity_stage_learns_beside_an_oversized_text(spark, tiny, tmp_path):
    docs, labels = spark.read.parquet(f"{tiny}/documents.parquet"), spark.read.parquet(f"{tiny}/labels.parquet")
    first = docs.join(labels.where("toxic is not null"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).first().doc_id
    table = docs.toPandas()
    table.loc[table.doc_id == first, "text"] = "word " * 5_200_000
    table.to_parquet(f"{tmp_path}/documents.parquet")
    grown = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = toxicity.drop_toxic(grown, labels).count()
    assert 0.8 * docs.count() <= kept < docs.count()


def test_pipeline_stages_keep_the_columns_and_pack_what_is_left(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, work in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(work(spark, docs, tiny), "test")
        assert docs.columns == columns
        assert 0.8 * before <= docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.run(spark, tiny)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_toxicity_learns_from_every_labelled_text(spark):
    """An insult that only the last of many labelled texts show is known; texts are made up for the test."""
    order = spark.range(9000).orderBy(F.xxhash64("id"), "id").toPandas().id.tolist()
    rows = [(i, f"{'blockhead' if n < 400 else 'grobian' if n >= 8500 else 'friend'} of the house number {n % 50}", int(n < 400 or n >= 8500)) for n, i in enumerate(order)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    kept = toxicity.drop_toxic(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert kept.where("text not like 'friend%'").count() == 0 and kept.count() == 8100


def test_only_texts_with_labels_are_picked_for_training(spark):
    docs = spark.range(-500, 4500).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    known = docs.where("doc_id % 50 = 0").select("doc_id", F.lit(1).alias("label"))
    picked = {r.doc_id for r in labelled.probably_in(docs, known).collect()}
    assert picked >= {r.doc_id for r in known.collect()} and len(picked) < 110
    assert labelled.probably_in(docs, known.limit(0)).count() == 0


def test_rows_are_learned_from_in_the_same_rounds_however_they_arrive():
    rows = pa.RecordBatch.from_arrays([pa.array(range(25))], names=["n"])
    for sizes in ([25], [1] * 25, [10, 15], [3, 0, 19, 3]):
        starts = [sum(sizes[:k]) for k in range(len(sizes))]
        found = toxicity.regrouped((rows.slice(a, n) for a, n in zip(starts, sizes)), 10)
        assert [b.column("n").to_pylist() for b in found] == [[*range(10)], [*range(10, 20)], [*range(20, 25)]]
