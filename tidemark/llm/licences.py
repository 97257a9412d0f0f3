"""Licence statements in whole documents, found by Dice similarity over word bigrams.

Documents are lower-case words, whatever lines they stand on. Two texts of m and n bigrams reach
similarity d only if they share at least n d / (2 - d), so a passage close to a template holds one
of the template's anchors, its longest bigrams. Each anchor in a text says where the statement would
start and end; the windows between such starts and ends are compared with the template in full.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIMILARITY = 0.8
#: Statements by which texts declare a licence, under the licences' SPDX names.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Available under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
     LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
     THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
     CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
     THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
     notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
     above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
     materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
     notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
     above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
     materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
     contributors may be used to endorse or promote products derived from this software without specific prior written
     permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
]


def split_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    def pairs(w: Column) -> Column:
        rest = F.greatest(F.size(w) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(w, 1, rest), F.slice(w, 2, rest), lambda a, b: F.concat_ws(" ", a, b)))

    return F.transform(F.array(words), pairs)[0]  # the array binds the words, which are then split once


def anchor_places(statements: dict[int, list[str]], least: float) -> dict[str, list[list[int]]]:
    """Anchors with (template, words before, words after) of each place; a text sharing `least` of a template's bigrams has one."""
    places = defaultdict(list)
    for template, words in statements.items():
        pairs = [" ".join(pair) for pair in zip(words, words[1:])]
        distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
        anchors = set(distinct[: len(distinct) - math.ceil(least * len(distinct) - 1e-9) + 1])
        for at, pair in enumerate(pairs):
            if pair in anchors:
                places[pair].append([template, at, len(words) - 1 - at])
    return dict(places)


def find_licences(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, licence, similarity, mentions) of every document that states a licence.

    `similarity` is that of its closest passage and `mentions` counts the passages that match the
    licence. A document of several lines is also one passage as a whole. Of passages that overlap only
    the one that explains most text counts, by bigrams shared less bigrams not shared, ties going to the
    first name: a full text so goes before a sentence in it that other licences have too. Null, empty and
    one-word texts match nothing.
    """
    spark, least = documents.sparkSession, similarity / (2 - similarity)
    known = (
        spark.createDataFrame(list(enumerate(templates)), "template int, named struct<licence: string, statement: string>")
        .select("template", "named.licence", split_words(F.col("named.statement")).alias("words"))
    )
    statements = {r.template: r.words for r in known.collect()}
    places = anchor_places(statements, least)
    lookup = F.create_map(*[F.lit(x) for item in places.items() for x in item])
    firsts = sorted({pair.split(" ")[0] for pair in places})
    reach = int(max(map(len, statements.values())) / least) * max(map(len, places.values()))

    def spots(w: Column) -> Column:
        def anchor(word: Column, i: Column) -> Column:
            pair = F.concat_ws(" ", word, F.get(w, i + 1))
            return F.when(word.isin(firsts) & pair.isin(list(places)), F.struct(i.alias("at"), pair.alias("pair")))

        return F.flatten(F.transform(F.filter(F.transform(w, anchor), lambda h: h.isNotNull()), lambda h: F.transform(
            F.element_at(lookup, h["pair"]),
            lambda p: F.struct(p[0].alias("template"), (h["at"] - p[1]).alias("start"), (h["at"] + p[2]).alias("end")))))

    def windows(found: Column, last: Column) -> Column:
        def ends(spot: Column, k: Column) -> Column:
            size = spot["end"] - spot["start"] + 1
            near = F.filter(F.slice(found, k + 1, F.lit(reach)), lambda o: (o["template"] == spot["template"])
                            & (o["end"] - spot["start"] + 1).between(size * least, size / least))
            return F.transform(near, lambda o: F.struct(
                spot["template"].alias("template"), F.greatest(spot["start"], F.lit(0)).alias("start"), F.least(o["end"], last).alias("end")))

        return F.flatten(F.transform(found, ends))

    whole = F.when(F.col("several"), F.transform("spots", lambda s: F.struct(
        s["template"].alias("template"), F.lit(-1).alias("start"), (F.size("words") - 1).alias("end")))).otherwise(F.slice("spots", 1, 0))
    passages = (
        documents.select("doc_id", F.col("text").rlike("[^\n]\n+[^\n]").alias("several"), F.inline(F.transform(
            F.array(split_words(F.col("text"))), lambda w: F.struct(w.alias("words"), spots(w).alias("spots")))))
        .where(F.size("spots") > 0)
        .select("doc_id", "words", F.inline(F.array_distinct(F.concat(windows(F.col("spots"), F.size("words") - 1), whole))))
        .select("doc_id", "template", "start", "end", F.slice(
            "words", F.greatest("start", F.lit(0)) + 1, F.col("end") - F.greatest("start", F.lit(0)) + 1).alias("passage"))
    )
    pairs = known.select("template", "licence", bigrams(F.col("words")).alias("stated"))
    compared = F.transform(F.array(bigrams(F.col("passage"))), lambda p: F.struct(
        F.size(F.array_intersect(p, "stated")).alias("shared"), (F.size(p) + F.size("stated")).alias("sizes")))[0]

    def closest(w: Column) -> Column:
        return ~F.exists("near", lambda v: (v < w) & (v["start"] <= w["end"]) & (w["start"] <= v["end"]))

    return (
        passages.join(F.broadcast(pairs), "template").select("doc_id", "licence", "start", "end", F.inline(F.array(compared)))
        .withColumn("dice", 2 * F.col("shared") / F.col("sizes")).where(F.col("dice") >= similarity)
        .groupBy("doc_id").agg(F.collect_set(F.struct(
            (F.col("sizes") - 3 * F.col("shared")).alias("unexplained"), "licence", "start", "end", "dice")).alias("near"))
        .select("doc_id", F.inline(F.filter("near", closest)))
        .groupBy("doc_id", "licence").agg(F.max("dice").alias("similarity"), F.count("*").alias("mentions"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the `documents` table in `folder`."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
