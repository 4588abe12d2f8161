"""Find the licence of every file of a source tree, from notices in it or in its directories.

Stretches of a file are compared with whole licences, file headers and short notices by
TF-IDF cosine, so that rare words such as a licence's name count and frequent ones don't.
A stretch has as many words as the text it is compared with; line breaks and comment signs
don't matter.  A file without a notice of its own has the licence of the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files as package_files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.words import NON_LETTERS, SLICE_BYTES, Words, find_words, slices

BUCKETS = 1 << 17

# What short notices call a licence, by SPDX identifier.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
]
GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))]
LATER = ["", " or later", " or any later version", ", or (at your option) any later version"]
PHRASES = ["Released under the {}", "Licensed under the {}", "This work is licensed under the {}"]

# Opening paragraphs and file headers.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Words that tell licences and their versions apart: a notice that has one is only found where it stands.
TELLING = frozenset("""apache mit isc bsd gnu gpl lgpl agpl lesser library affero mozilla mpl cc creative nc noncommercial
    sa sharealike 1 2 3 4 later""".split())
# Words that make another licence of one: a notice without them isn't found where one stands.
CHANGING = frozenset("lesser affero nc noncommercial sa sharealike nd noderivatives noderivs".split())


def short_notices() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of all headers and short notices."""
    names, found = list(NAMES), list(HEADERS)
    for short, kind, versions in GNU:
        for version in versions:
            for later in LATER:
                spdx = f"{short}-{version if '.' in version else version + '.0'}-{'or-later' if later else 'only'}"
                names.append((spdx, f"GNU {kind} Public License, version {version}{later}"))
                end = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version}"
                found += [(spdx, f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the
                    GNU {kind} Public License as published by the Free Software Foundation, {end}""") for what in ("program", "library")]
    found += [(spdx, phrase.format(name)) for spdx, name in names
              for phrase in (PHRASES if not name.startswith("CC ") else [p.replace("the ", "") for p in PHRASES])]
    found += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in sorted({spdx for spdx, _ in names})]
    return list(dict.fromkeys(found))


def whole_licenses() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of whole licences.

    Three are worded after a sister licence that differs in little but its name; they serve
    for comparison only.
    """
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
             for f in package_files("keyfeed.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    texts["AGPL-3.0-only"] = re.sub(r"(?i)(GNU\s+)(General\s+Public)", r"\1Affero \2", texts["GPL-3.0-only"])
    texts["CC-BY-4.0"] = texts["CC-BY-SA-4.0"].replace("ShareAlike", "")
    texts["CC-BY-NC-4.0"] = texts["CC-BY-SA-4.0"].replace("ShareAlike", "NonCommercial")
    return sorted(texts.items())


class Template(NamedTuple):
    license: str
    whole: bool  # a whole licence, which counts before any notice
    size: int  # in words
    needs: np.ndarray  # buckets of words that must be there
    bars: np.ndarray  # and of words that must not
    buckets: np.ndarray
    values: np.ndarray  # weights of the buckets' words, of length one


def bucket_of(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


def word_weights(files: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash bucket, counted over all files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0), 4 * SLICE_BYTES):
                words = find_words(batch.column(0).slice(a, b - a), NON_LETTERS, lower=True)
                text = np.repeat(np.arange(b - a), np.diff(words.first))
                counts[:-1] += np.bincount(np.unique(text * BUCKETS + bucket_of(words)) % BUCKETS, minlength=BUCKETS)
                counts[-1] += b - a
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1), pa.int32()), pa.array(counts)], names=["bucket", "count"])

    found = files.select("text").mapInArrow(run, "bucket int, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(BUCKETS + 1)
    counts[found["bucket"].to_numpy()] = found["count"].to_numpy()
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1


def templates(texts: list[tuple[str, str]], whole: bool, weights: np.ndarray) -> list[Template]:
    """What texts are compared with, the longest first."""
    telling, changing = (np.unique(bucket_of(find_words(pa.array(sorted(w))))) for w in (TELLING, CHANGING))
    out = []
    for spdx, text in texts:
        words = bucket_of(find_words(pa.array([text]), NON_LETTERS, lower=True))
        buckets, counts = np.unique(words, return_counts=True)
        values = counts * weights[buckets]
        needs, bars = (np.zeros(0, np.int64),) * 2 if whole else (np.intersect1d(buckets, telling), np.setdiff1d(changing, buckets))
        out.append(Template(spdx, whole, len(words), needs, bars, buckets, values / np.sqrt((values ** 2).sum())))
    return sorted(out, key=lambda t: -t.size)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def likeness(words: np.ndarray, first: np.ndarray, template: Template, weights: np.ndarray, least: float) -> np.ndarray:
    """For each text the cosine of its stretch most like the template; 0 where none reaches ``least``.

    Stretches begin at every word, for whole licences at every 32nd part of their length.
    """
    score = np.zeros(len(first) - 1)
    value = np.zeros(BUCKETS)
    value[template.buckets] = template.values
    weight = weights[words]
    dot = np.concatenate([[0], np.cumsum(weight * value[words])])
    square = np.concatenate([[0], np.cumsum(weight ** 2)])
    sizes = np.diff(first)
    width = np.minimum(sizes, template.size)
    step = max(1, template.size // 32) if template.whole else 1
    spare = sizes - width
    n = -(-spare // step) + 1
    text = np.repeat(np.arange(len(sizes)), n)
    start = first[text] + np.minimum(ranges(np.zeros(len(n), np.int64), n) * step, spare[text])
    end = start + width[text]
    # Repeated words only lengthen a stretch's vector, so this bound is never below the cosine.
    near = np.flatnonzero(dot[end] - dot[start] >= least * np.sqrt(square[end] - square[start]))
    for part in np.array_split(near, -(-len(near) * template.size // 1_000_000)) if len(near) else []:
        a, size = start[part], width[text[part]]
        stretch = np.repeat(np.arange(len(part)), size)
        found = words[ranges(a, size)]
        keys, counts = np.unique(stretch * BUCKETS + found, return_counts=True)
        length = np.sqrt(np.bincount(keys // BUCKETS, (counts * weights[keys % BUCKETS]) ** 2, len(part)))
        cosine = (dot[end[part]] - dot[a]) / length
        for need in template.needs:
            cosine[np.bincount(stretch[found == need], minlength=len(part)) == 0] = 0
        cosine[stretch[np.isin(found, template.bars)]] = 0
        np.maximum.at(score, text[part], np.where(cosine >= least, cosine, 0))
    return score


def match_notices(files: DataFrame, notices: list[tuple[str, str]], whole: list[tuple[str, str]], least: float) -> DataFrame:
    """Add ``license`` and ``score`` of the whole licence, else the notice, most like a stretch of ``text``; else nulls."""
    weights = word_weights(files)
    known = templates(whole, True, weights) + templates(notices, False, weights)
    needed = np.unique(np.concatenate([t.needs for t in known]))

    def match(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = find_words(texts, NON_LETTERS, lower=True)
        words, sizes = bucket_of(found), np.diff(found.first)
        text = np.repeat(np.arange(len(texts)), sizes)
        has = {need: np.bincount(text[words == need], minlength=len(texts)) > 0 for need in needed}
        score, best = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        settled = np.zeros(len(texts), bool)
        for k, template in enumerate(known):
            if not template.whole and known[k - 1].whole:
                settled = score > 0
            # Half of a licence or notice is not enough to tell it.
            open_ = ~settled & (sizes * 2 >= template.size) & (sizes > 0)
            for need in template.needs:
                open_ &= has[need]
            rows = np.flatnonzero(open_)
            if len(rows):
                first = np.concatenate([[0], np.cumsum(sizes[rows])])
                top = likeness(words[ranges(found.first[rows], sizes[rows])], first, template, weights, least)
                better = top > score[rows] + 1e-9
                best[rows[better]], score[rows[better]] = k, top[better]
        return best, score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text"), 4 * SLICE_BYTES):
                part = batch.slice(a, b - a)
                best, score = match(part.column("text"))
                none = score == 0
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in range(part.num_columns) if part.schema.names[c] != "text"),
                     pa.array([known[k].license for k in best], pa.string(), mask=none), pa.array(score, pa.float64(), mask=none)],
                    names=[*(c for c in part.schema.names if c != "text"), "license", "score"])

    schema = files.drop("text").withColumns({"license": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return files.mapInArrow(run, schema)


def directory_of(path: Column) -> Column:
    """All of a path before its last slash; empty at the top."""
    return F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*$", "")).when(path.isNotNull(), "")


def find_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.7) -> DataFrame:
    """(path, license, score, found_in, ...) of every row of ``files``; other columns are kept.

    ``files`` has path and text.  ``found_in`` is the file itself, or the directory whose
    licence file (LICENSE, LICENCE or COPYING, with any ending) it inherits from.  Of several
    licence files in one directory the best match counts.  Null and empty texts have no notice
    of their own; a null path inherits nothing.  Without a licence the three columns are null.
    ``notices`` (SPDX identifier, wording) replace the built-in notices and licences.
    """
    extra = [c for c in files.columns if c not in ("path", "text", "license", "score", "found_in")]
    own = match_notices(files.select("path", "text", *extra), notices or short_notices(), [] if notices else whole_licenses(), least)
    own = own.withColumn("_directory", directory_of(F.col("path")))
    is_license = F.regexp_extract("path", r"(?i)(?:^|/)(licen[sc]e|copying)(\.[^/]*)?$", 1) != ""
    grants = (own.where(is_license & F.col("license").isNotNull()).groupBy(F.col("_directory").alias("above"))
              .agg(F.max(F.struct("score", "license")).alias("_grant")))
    parts = F.split("_directory", "/")
    directories = own.select("_directory").where(F.col("path").isNotNull()).distinct()
    above = directories.select("_directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    nearest = above.join(grants, "above").groupBy("_directory").agg(F.max_by(F.struct("_grant", "above"), F.length("above")).alias("_from"))
    inherits = F.col("license").isNull()
    return own.join(nearest, "_directory", "left").select(
        "path", F.coalesce("license", "_from._grant.license").alias("license"),
        F.when(inherits, F.col("_from._grant.score")).otherwise(F.col("score")).alias("score"),
        F.when(inherits, F.col("_from.above")).otherwise(F.col("path")).alias("found_in"), *extra)
