"""Licence scans: passages of documents compared with licence templates by their word pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text_features import let
from quayside.sources.tables import table_path

#: Least Dice coefficient between the word pairs of a passage and a template.
LEAST_LIKENESS = 0.8

#: Licence notices as they commonly appear, by SPDX identifier where there is one.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("proprietary", "All rights reserved."),
]


def normalised(text: Column) -> Column:
    """Lower-case letters and digits, every other run of characters turned into one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _neighbours(words: Column) -> Column:
    """A hash of each word and the next, in order; a single word pairs with nothing."""
    return let(words, lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))))


def word_pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words of a normalised text; a single word pairs with nothing."""
    return F.array_distinct(_neighbours(F.split(text, " ")))


def _anchors(words: Sequence[str], places: Sequence[int], least: float) -> list[tuple[int, int]]:
    """Pairs of a template, with their places, of which every window that is like enough holds one.

    Such a window shares at least least / (2 - least) of the template's pairs.
    The pairs with the longest words are taken, which are rare in other text.
    """
    length = {pair: len(words[i]) + len(words[i + 1]) for i, pair in enumerate(places)}
    lacking = int(len(length) * (1 - least / (2 - least)) + 1e-9)
    chosen = set(sorted(length, key=length.get, reverse=True)[: lacking + 1])
    return [(pair, i) for i, pair in enumerate(places) if pair in chosen]


def _windows(text: Column, known: Column, anchors: Column, least: float) -> Column:
    """Notices within other text: the best windows of a template's length around its anchors, none overlapping another."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))

    def search(pieces: Column, pairs: Column) -> Column:
        places = F.filter(F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at"))),
                          lambda x: F.array_contains(anchors["pair"], x["pair"]))
        opened = F.array_distinct(F.flatten(F.transform(places, lambda x: F.transform(
            F.filter(anchors, lambda a: a["pair"] == x["pair"]),
            lambda a: F.struct(F.greatest(x["at"] - a["place"], F.lit(0)).alias("start"), a["template"].alias("template"))))))

        def score(x: Column) -> Column:
            template = F.get(known, x["template"])
            return let(F.array_distinct(F.slice(pairs, x["start"] + 1, template["words"] - 1)), lambda own: F.struct(
                (-2.0 * F.size(F.array_intersect(template["pairs"], own)) / (F.size(template["pairs"]) + F.size(own))).alias("unlike"),
                (-template["words"]).alias("shorter"), x["start"].alias("start"), x["template"].alias("template")))

        ranked = F.array_sort(F.filter(F.transform(opened, score), lambda x: x["unlike"] <= 1e-9 - least))
        apart = lambda x, y: (x["start"] - x["shorter"] <= y["start"]) | (y["start"] - y["shorter"] <= x["start"])
        best = F.aggregate(ranked, F.slice(ranked, 1, 0), lambda kept, x: F.when(
            F.forall(kept, lambda y: apart(x, y)), F.concat(kept, F.array(x))).otherwise(kept))
        in_order = F.array_sort(F.transform(best, lambda x: F.struct(x["start"].alias("start"), x.alias("window"))))
        return F.transform(in_order, lambda x: F.struct(
            F.get(known, x["window"]["template"])["licence"].alias("licence"), (-x["window"]["unlike"]).alias("likeness"),
            F.regexp_replace(F.array_join(F.slice(pieces, x["start"] + 1, -x["window"]["shorter"]), ""), r"\s+$", "").alias("passage")))

    return let(pieces, lambda pieces: let(
        _neighbours(F.transform(pieces, lambda piece: normalised(piece))), lambda pairs: search(pieces, pairs)))


def scan_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = LEAST_LIKENESS) -> DataFrame:
    """Find licence notices in every whole text.

    Each line, and each run of several lines between empty ones, is a passage.
    Two sets of word pairs can reach the likeness ``least`` only if their sizes
    differ by at most the factor (2 - least) / least; a passage is compared only
    with the templates within these bounds. In what is left, windows of a
    template's length are compared wherever one of its rarer word pairs occurs,
    which finds notices with other words around them, on one line or several.

    Returns one row per document: ``doc_id``, ``licences`` (distinct names in
    order of appearance, whole lines first, windows last), and ``notices`` with ``licence``,
    ``likeness`` and ``passage``. Null and empty texts, and texts without a
    notice, have empty arrays. Equally like templates: the first in order counts.
    """
    spread = (2 - least) / least + 1e-9
    prepared = docs.sparkSession.createDataFrame(list(templates), "licence string, text string").select(
        "licence", word_pairs(normalised(F.col("text"))).alias("pairs"), F.split(normalised(F.col("text")), " ").alias("words"),
        _neighbours(F.split(normalised(F.col("text")), " ")).alias("places")).collect()
    known = F.array(*(F.struct(
        F.lit(row.licence).alias("licence"), F.lit(row.pairs).alias("pairs"), F.lit(len(row.words)).alias("words")) for row in prepared))
    anchors = F.array(*(
        F.struct(F.lit(pair).cast("long").alias("pair"), F.lit(place).alias("place"), F.lit(k).alias("template"))
        for k, row in enumerate(prepared) if len(row.words) > 1 for pair, place in _anchors(row.words, row.places, least)))

    def best(passage: Column) -> Column:
        def compare(pairs: Column) -> Column:
            near = F.filter(known, lambda t: (F.size(t["pairs"]) <= spread * F.size(pairs)) & (F.size(pairs) <= spread * F.size(t["pairs"])))
            scored = F.transform(near, lambda t, i: F.struct(
                (2.0 * F.size(F.array_intersect(t["pairs"], pairs)) / (F.size(t["pairs"]) + F.size(pairs))).alias("likeness"),
                (-i).alias("order"), t["licence"].alias("licence")))
            return F.array_max(scored)

        return let(word_pairs(normalised(passage)), compare)

    text = F.coalesce("text", F.lit(""))
    blocks = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda block: F.contains(block, F.lit("\n")))
    passages = F.filter(F.concat(F.split(text, "\n"), blocks), lambda passage: F.length(passage) > 0)
    found = F.transform(passages, lambda passage: F.struct(best(passage).alias("match"), passage.alias("passage")))
    notices = F.transform(F.filter(found, lambda x: x["match"]["likeness"] >= least - 1e-9), lambda x: F.struct(
        x["match"]["licence"].alias("licence"), x["match"]["likeness"].alias("likeness"), x["passage"].alias("passage")))

    def with_windows(whole: Column) -> Column:
        rest = F.array_join(F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda block: F.when(
            F.array_contains(whole["passage"], block), "").otherwise(F.array_join(F.transform(
                F.split(block, "\n"), lambda line: F.when(F.array_contains(whole["passage"], line), "").otherwise(line)), "\n"))), "\n\n")
        return F.when(F.arrays_overlap(word_pairs(normalised(text)), anchors["pair"]), F.concat(
            whole, _windows(rest, known, anchors, least))).otherwise(whole)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), let(notices, with_windows).alias("notices")).select(
        "doc_id", F.array_distinct(F.col("notices.licence")).alias("licences"), "notices")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licences(spark.read.parquet(table_path(base_dir, "documents")))
