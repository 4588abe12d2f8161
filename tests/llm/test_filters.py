"""Decontamination, URL reputation, licences, neighbours and packing on small built tables."""

import math
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfeed.llm import leaks, licenses, neighbours, packing, reputation


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_benchmark_leaks_are_found_and_clean_documents_left(spark):
    rng = random.Random(1)
    items = [sentence(rng, n) for n in (20, 45, 80)]
    changed = items[2].split()
    changed[30] = "other"
    texts = [sentence(rng, 50) + "\n" + items[0].upper() + " " + sentence(rng, 9), items[1], sentence(rng, 3) + " " + " ".join(changed),
             sentence(rng, 300), " ".join(items[1].split()[:12]), None, "", sentence(rng, 20) + " " + items[0] + " " + items[1]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, items[0], "")], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short"), (0, items[0])], "item_id long, text string")
    found = leaks.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (7, 0), (7, 1)}
    at = {(r.doc_id, r.item_id): r for r in found}
    assert (at[0, 0].start, at[0, 0].n_words, at[0, 0].similarity) == (50, 20, 1.0)
    assert math.isclose(at[2, 2].similarity, 71 / 81)
    assert {r.doc_id for r in leaks.drop_leaked(docs, benchmark).collect()} == {3, 4, 5, 6, None}
    assert leaks.find_leaks(docs.limit(0), benchmark).count() == 0
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_longest_rule_wins_and_odd_urls_are_split(spark):
    urls = ["HTTP://WWW.Example.com/en/a?x", "https://a.example.com/en/", "http://b.com/x#y", "http://b.com", "nothing", None, "x://h.net/es/1", "x://net/fr/?q=/a", "y://badexample.com/en/"]
    host, path = reputation.url_parts(F.col("url"))
    pages = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path"))
    got = [(r.host, r.path, r.rule, r.action) for r in reputation.apply_rules(pages, reputation.RULES).collect()]
    assert got == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("b.com", "/x", "com/", "allow"), ("b.com", "", None, None), ("", "", None, None), ("", "", None, None),
        ("h.net", "/es/1", "net/es/", "block"), ("net", "/fr/", "net/fr/", "block"), ("badexample.com", "/en/", "com/", "allow")]


def test_hosts_borrow_reputation_from_their_domain(spark):
    outcomes = [(f"h{k}.bad.org", 0) for k in range(9) for _ in range(20)] + [(f"h{k}.good.org", 1) for k in range(9) for _ in range(20)]
    outcomes += [("new.bad.org", None), ("new.good.org", None), ("one.good.org", 0)]
    rows = reputation.host_reputation(spark.createDataFrame(outcomes, "host string, good int")).collect()
    mean = {r.host: r.alpha / (r.alpha + r.beta) for r in rows}
    assert mean["h1.bad.org"] < mean["new.bad.org"] < 0.2 < 0.5 < mean["one.good.org"] < mean["new.good.org"] < mean["h1.good.org"]
    pages = spark.createDataFrame([("new.bad.org", "/"), ("new.good.org", "/")], "host string, path string")
    judged = reputation.judge(pages, spark.createDataFrame(outcomes, "host string, good int"), [])
    assert {r.host: r.verdict for r in judged.collect()} == {"new.bad.org": "block", "new.good.org": "allow"}


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    mit, gpl = "Released under the MIT License.", "this work is licensed under the GNU General Public License, version 3"
    rng = random.Random(2)
    files = [("LICENSE", mit), ("a/b/COPYING.txt", "x\n" + gpl), ("a/b/c/f.py", sentence(rng, 30)), ("a/f.py", None), ("a/b/g.py", "code\n# " + mit + "\nmore"),
             ("ab/f.py", ""), (None, gpl), (None, "")] + [(f"z/{i}", sentence(rng, 40)) for i in range(40)]
    got = {(r.path, r.n): (r.license, r.found_in) for r in licenses.find_licenses(
        spark.createDataFrame([(p, t, i) for i, (p, t) in enumerate(files)], "path string, text string, n int")).collect()}
    assert len(got) == len(files)
    assert got["a/b/c/f.py", 2] == ("GPL-3.0-only", "a/b")
    assert got["a/f.py", 3] == got["ab/f.py", 5] == ("MIT", "")
    assert got["a/b/g.py", 4] == ("MIT", "a/b/g.py")
    assert got[None, 6] == ("GPL-3.0-only", None) and got[None, 7] == (None, None)


def test_licence_headers_and_whole_licences_are_told_apart(spark):
    def gnu(kind, version, what="program"):
        return (f"# This {what} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {kind} Public License as published by\n"
                f"# the Free Software Foundation, either version {version} of the License, or\n# (at your option) any later version.\n#\n"
                f"# This {what} is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY.")

    rng = random.Random(5)
    texts = dict(licenses.whole_licenses())
    mit = " ".join(texts["MIT"].split())
    cases = [
        ("GPL-3.0-or-later", gnu("General", 3)), ("GPL-2.0-or-later", gnu("General", 2)), ("LGPL-2.1-or-later", gnu("Lesser General", 2.1, "library")),
        ("LGPL-3.0-or-later", gnu("Lesser General", 3)), ("AGPL-3.0-or-later", gnu("Affero General", 3)),
        ("MIT", mit[:mit.index("The above")]), ("MIT", "Released under the MIT License. " + sentence(rng, 25)),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
        ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
        *[("CC-BY-NC-4.0", f"{sentence(rng, k)} Licensed under CC BY-NC 4.0. {sentence(rng, 5)}") for k in range(3)],
        (None, "Released under the license of the house"), (None, "License"),
        *((spdx, "Copyright 2020 A. Person\n" + text) for spdx, text in texts.items())]
    files = [(f"{i}/f", sentence(rng, 30) + "\n" + text + "\n" + sentence(rng, 30)) for i, (_, text) in enumerate(cases)]
    files += [(f"z/{i}", sentence(rng, 40)) for i in range(200)]
    got = {r.path: r.license for r in licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [(got[f"{i}/f"], text[:60]) for i, (_, text) in enumerate(cases)] == [(spdx, text[:60]) for spdx, text in cases]


def test_nearest_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = (centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[500:900] = points[500]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (None, rows[0][1]), (5200, [1.0]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.search(table, F.col("vec_id") % 50 == 0, 10).toPandas()
    assert sorted(set(found.query_id)) == list(range(0, 3000, 50))
    exact = points.astype(float)
    hits = 0
    for q, part in found.sort_values("rank").groupby("query_id"):
        gaps = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        gaps[q] = np.inf
        best = np.lexsort((np.arange(3000), gaps))[:10]
        assert list(part["rank"]) == list(range(1, 11))
        assert np.allclose(gaps[part.vec_id], part.score, atol=1e-12)
        if 500 <= q < 900:
            assert list(part.vec_id) == list(best)
        hits += len(set(best) & set(part.vec_id))
    assert hits >= 0.9 * 600
    assert neighbours.search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_packing_keeps_every_token_in_full_sequences(spark):
    definition = packing.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(6)
    texts = [sentence(rng, rng.randrange(1, 60)) + rng.choice(["", " It's 20% étoile!", "\n<|endoftext|> x", " ﬁn İ Σ́"]) for _ in range(60)] + [None, "", "a " * 3000, "  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    pieces = packing.pack(docs, definition, 64).toPandas()
    for d, part in pieces.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(texts[d] or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert [i for row in part.ids for i in row] == ids
        assert (part.doc_tokens == len(ids)).all()
        assert [zlib.crc32(np.array(row, "<u4").tobytes()) for row in part.ids] == list(part.ids_crc32)
    assert set(pieces.doc_id) == set(range(len(texts)))
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]]
    assert sorted(pieces.groupby("sequence_id").length.sum())[1:] == [64] * (pieces.sequence_id.nunique() - 1)
    assert packing.pack(docs.limit(0), definition).count() == 0
