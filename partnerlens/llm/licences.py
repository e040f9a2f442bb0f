"""Finding the licence of every file of a tree.

Lines that could state a licence are compared with short statements by the cosine of
their TF-IDF vectors, whose document frequencies are counted over all such lines.
Whole files, the comment blocks that open them and their paragraphs are compared in
the same way with full licence texts and notices, whose own terms set the weights.
A whole licence text, or a file named like one, speaks for its directory, and a file
that states no licence itself takes that of the nearest directory above it that has
one.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerlens.llm.common import read_table, saved

MIN_COSINE = 0.6
# The same for whole files, comment blocks and paragraphs, which hold many common words.
MIN_TEXT_COSINE = 0.8
# Names of files that speak for their directory even with a short statement.
LICENCE_NAMES = r"(?i)(^|/)(un)?(licen[cs]e|copying)([-._][^/]*)?$"

# How licences are stated in single lines, by SPDX identifier.
STATEMENTS = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Licensed under the BSD 3-Clause License."),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "ISC": ("Licensed under the ISC License.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, version 2.0."),
    "CC0-1.0": ("Released under CC0 1.0 into the public domain.",
                "Licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
    "proprietary": ("All rights reserved.",),
}
for _code, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    STATEMENTS[f"CC-{_code}-4.0"] = (
        f"Licensed under CC {_code} 4.0.",
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.")
TEMPLATES = {name: said if name == "proprietary" else (*said, f"SPDX-License-Identifier: {name}")
             for name, said in STATEMENTS.items()}

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) "
        "any later version.")
# Paragraphs that put a file under a licence whose text lies elsewhere, or begin its text.
NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                  "in compliance with the License. You may obtain a copy of the License at",
    "GPL-2.0": _GNU.format("General Public License", "2"),
    "GPL-3.0": _GNU.format("General Public License", "3"),
    "LGPL-2.1": _GNU.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU.format("Affero General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
               "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           'associated documentation files (the "Software"), to deal in the Software without restriction, including '
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
}
# Every template has one of these, in lower case.
CUES = ("licen", "permission", "redistribution", "rights reserved", "public domain")


class LicenceTexts:
    """Compares texts with full licence texts and notices."""

    def __init__(self, texts: dict[str, str], notices: dict[str, str]):
        self.names, self.full = [*texts, *notices], len(texts)
        counts = [Counter(self.terms(t)) for t in (*texts.values(), *notices.values())]
        seen = Counter(term for c in counts for term in c)
        self.idf = {term: log((len(counts) + 1) / n) + 1 for term, n in seen.items()}
        self.new = log(len(counts) + 1) + 1  # weight of a term that no licence has
        self.shares: dict[str, list[tuple[int, float]]] = {}
        for i, c in enumerate(counts):
            norm = sqrt(sum((n * self.idf[term]) ** 2 for term, n in c.items()))
            for term, n in c.items():
                self.shares.setdefault(term, []).append((i, n * self.idf[term] / norm))

    @staticmethod
    def terms(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    def nearest(self, text: str) -> tuple[float, str, bool]:
        """Cosine and name of the template most like a text, and whether it is a full one."""
        dots, square = [0.0] * len(self.names), 0.0
        for term, n in Counter(self.terms(text)).items():
            weight = n * self.idf.get(term, self.new)
            square += weight * weight
            for i, share in self.shares.get(term, ()):
                dots[i] += weight * share
        best = max(range(len(dots)), key=dots.__getitem__)
        return dots[best] / sqrt(square or 1.0), self.names[best], best < self.full

    def find(self, text: str, min_cosine: float = MIN_TEXT_COSINE) -> tuple[str | None, float | None, bool]:
        """Licence and cosine of a file, and whether the file is a licence text as a whole."""
        cosine, name, full = self.nearest(text)
        if full and cosine >= min_cosine:
            return name, cosine, True
        opening = re.match(r"(\s*(#|//|/?\*|--|;|%|<!--)[^\n]*(\n|$))+", text)
        parts = [opening[0]] if opening else []
        # a line without letters or digits, such as a bare comment mark, ends a paragraph
        parts += [p for p in re.split(r"\n[\W_]*\n", text) if any(cue in p.lower() for cue in CUES)]
        cosine, name, _ = max(map(self.nearest, parts), default=(0.0, None, False))
        return (name, cosine, False) if cosine >= min_cosine else (None, None, False)


def licence_texts() -> LicenceTexts:
    """The full texts that lie beside this module, with the notices."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return LicenceTexts({f.stem: f.read_text("utf-8") for f in files}, NOTICES)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def _has_cue(text: Column) -> Column:
    found = F.lit(False)
    for cue in CUES:
        found = found | F.contains(F.lower(text), F.lit(cue))
    return found


def stated_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, licence, cosine, whole) for each file that is or has something like a template.

    A file that is a licence text as a whole has that licence.  In others the best
    match counts, and of equal ones the first by name.
    """
    spark = files.sparkSession
    told = files.where(F.col("path").isNotNull() & _has_cue(F.col("text")))
    known = licence_texts()
    find = F.pandas_udf(lambda texts: pd.DataFrame(map(known.find, texts), columns=["licence", "cosine", "whole"]),
                        "licence string, cosine double, whole boolean")
    texts = told.select("path", find("text").alias("found")).select("path", "found.*").where("licence is not null")
    lines = saved(told.select("path", F.posexplode(F.split("text", "\n")).alias("line", "said"))
                  .where(_has_cue(F.col("said"))).select("path", "line", _terms(F.col("said")).alias("terms")))
    models = spark.createDataFrame([(n, i, t) for n, ts in TEMPLATES.items() for i, t in enumerate(ts)],
                                   "licence string, variant int, said string") \
        .select("licence", "variant", _terms(F.col("said")).alias("terms"))
    both = lines.select(F.array_distinct("terms").alias("terms")).unionAll(models.select(F.array_distinct("terms")))
    frequency = both.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    count = both.agg(F.count("*").alias("all"))
    idf = frequency.crossJoin(F.broadcast(count)).select("term", (F.log((F.col("all") + 1) / F.col("df")) + 1).alias("idf"))

    def weighed(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        terms = rows.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))
        terms = terms.join(idf, "term").select(*keys, "term", (F.col("tf") * F.col("idf")).alias("weight"))
        return terms, terms.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))

    line, line_norm = weighed(lines, ["path", "line"])
    model, model_norm = weighed(models, ["licence", "variant"])
    model = model.join(model_norm, ["licence", "variant"]).select(
        "licence", "variant", "term", (F.col("weight") / F.col("norm")).alias("share"))
    dot = line.join(F.broadcast(model), "term").groupBy("path", "line", "licence", "variant") \
        .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    said = (dot.join(line_norm, ["path", "line"]).withColumn("cosine", F.col("dot") / F.col("norm"))
            .where(F.col("cosine") >= min_cosine).select("path", "licence", "cosine", F.lit(False).alias("whole")))
    return (texts.unionByName(said).groupBy("path")
            .agg(F.min(F.struct((~F.col("whole")).alias("part"), (-F.col("cosine")).alias("far"), "licence")).alias("best"))
            .select("path", "best.licence", (-F.col("best.far")).alias("cosine"), (~F.col("best.part")).alias("whole")))


def licensed(files: DataFrame) -> DataFrame:
    """(path, licence, found_in, cosine, conflict) for every row of (path, text).

    ``found_in`` is "file", "directory", "conflict" or NULL, where no licence is known.
    A conflict is a nearest directory whose licence texts disagree; the file then has
    no licence, and ``conflict`` lists theirs.  A short text that only states a licence
    speaks for itself alone, unless it is named like a licence file.  NULL texts and
    paths state nothing; a path without a slash lies in the root.
    """
    stated = saved(stated_licences(files))
    parent = lambda c: F.regexp_replace(c, "/?[^/]*$", "")
    speaks = stated.where(F.col("whole") | F.rlike("path", F.lit(LICENCE_NAMES))).groupBy(parent(F.col("path")).alias("above")) \
        .agg(F.sort_array(F.collect_set("licence")).alias("of_directory"))
    folders = files.select(parent(F.col("path")).alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    nearest = folders.select("folder", F.posexplode(above).alias("depth", "above")).join(speaks, "above") \
        .groupBy("folder").agg(F.max_by("of_directory", "depth").alias("of_directory"))
    own, agreed = F.col("licence").isNotNull(), F.size("of_directory") == 1
    return (files.select("path", parent(F.col("path")).alias("folder")).join(stated, "path", "left")
            .join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", F.when(agreed, F.get("of_directory", F.lit(0)))).alias("licence"),
                    F.when(own, "file").when(agreed, "directory").when(F.col("of_directory").isNotNull(), "conflict")
                    .alias("found_in"), "cosine", F.when(~own & ~agreed, F.col("of_directory")).alias("conflict")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document, filed under its source and language."""
    docs = read_table(spark, folder, "documents")
    path = F.concat(F.coalesce("source", F.lit("unknown")), F.lit("/"), F.coalesce("lang", F.lit("unknown")),
                    F.lit("/"), F.col("doc_id"))
    found = licensed(docs.select(path.alias("path"), "text"))
    return found.select(F.substring_index("path", "/", -1).cast("long").alias("doc_id"), "path", "licence", "found_in", "cosine",
                        "conflict")
