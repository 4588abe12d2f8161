"""Duplicate removal against plain Python versions, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyfeed.llm import byte_repeats, repeats, similar
from keyfeed.llm.suffixes import suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hashes string, n int"


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, periodic text, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 7))) for _ in range(300)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randrange(30, 120))] for _ in range(25)]
    for _ in range(25):  # near copies, some of copies
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(0, 3)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy)
    for text in texts[::7]:
        text[5:5] = texts[1][:40]
    found = [" ".join(t) for t in texts]
    found += ["x y " * 200, "x y " * 150, "Same  Words\nHERE", "same words here", "", None, "\t \n", "one", found[0] + " " + found[0]]
    found += ["long " + " ".join(f"w{i % 977}" for i in range(20_000))]
    order = list(range(len(found)))
    rng.shuffle(order)
    return [(i * 3 + 1, found[k], "clash", k) for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(8)
    for _ in range(3000):
        text = bytes(rng.choice(b"ab" if rng.random() < 0.5 else b"abcdef") for _ in range(rng.randrange(25)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most_stretches", [2000, 1])
def test_repeated_strings_go_everywhere(docs, rows, most_stretches):
    size = 40
    texts = {d: (t or "").encode() for d, t, *_ in rows}
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    want = {}
    for d, t in texts.items():
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[d] = (len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in byte_repeats.cut_repeated_bytes(docs, size, most_stretches).collect()}
    assert got == want
    assert any(w[1] for w in want.values())


def test_repeated_passages_stay_in_the_first_document(docs, rows, tmp_path):
    size = 13
    words = {d: WORD.findall(t or "") for d, t, *_ in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i:i + size]), d)
    kept = {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if first[tuple(w[i:i + size])] < d:
                gone[i:i + size] = [True] * size
        kept[d] = [x for x, g in zip(w, gone) if not g]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeats.cut_repeated_words(docs.sparkSession, str(tmp_path)).collect()}
    assert {d: (r.n_words, r.n_removed, r.kept_sha256) for d, r in got.items()} == {
        d: (len(words[d]), len(words[d]) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest()) for d, k in kept.items()}
    left = repeats.drop_repeated_passages(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    originals = {d: t for d, t, *_ in rows}
    for d, k in kept.items():
        if len(k) == len(words[d]):
            assert texts[d] == originals[d]
        elif k:
            assert WORD.findall(texts[d]) == k
        else:
            assert d not in texts


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_similar_documents_form_groups(docs, rows):
    sets = {}
    for d, t, *_ in rows:
        w = WORD.findall(lower(t))
        sets[d] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(group)
    kept = similar.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_what_near_copies_share_comes_after_their_own_words(spark):
    """Few lists hold two texts that are less alike than asked for; texts are made up for the test."""
    texts = [" ".join(f"w{i}x{k}" for k in range(2000)) for i in range(250)]
    common = " ".join(f"common{k}" for k in range(300))
    texts += [" ".join(f"own{i}x{k}" for k in range(100)) + " " + common for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert similar.prefixes(docs).groupBy("shingle").count().where("count > 1").count() <= 5


def test_sets_are_compared_with_the_one_that_has_least_of_its_own(spark):
    own = "struct<set_id: long, n: int, position: int>"
    rows = [(1, (set_id, 100, position)) for set_id, position in ((5, 9), (2, 12), (7, 3), (9, 20))]
    lists = spark.createDataFrame(rows, f"shingle long, own {own}")
    for groups, first in (([], 7), ([(2, 2), (5, 2), (9, 2)], 5)):
        _, largest = similar.split_lists(lists, spark.createDataFrame(groups, "node long, label long"))
        assert [r.largest["first"].set_id for r in largest.collect()] == [first]


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text, "", 0), (7, text, "", 0), (7, text, "", 0), (None, None, None, None)], SCHEMA)
    for work in (repeats.drop_repeated_passages, similar.keep_one_of_each_group):
        assert sorted(r.doc_id or 0 for r in work(docs).collect()) == [0, 0, 7, 7]
        assert work(docs.limit(0)).count() == 0
    assert [r.n_removed for r in byte_repeats.cut_repeated_bytes(docs).collect()] == [0, 0, 0, 0]
    assert byte_repeats.cut_repeated_bytes(docs.limit(0)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text")).coalesce(1)
    repeats.drop_repeated_passages(docs.limit(1))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 8_000_000
