"""Nearest neighbours, benchmark leaks and licences against brute force and planted rows."""

from __future__ import annotations

import random
import textwrap

import numpy as np

from tidemark.llm.decontamination import common_subsequence, find_leaks
from tidemark.llm.licences import TEMPLATES, find_licences
from tidemark.llm.neighbours import nearest


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 32))
    vectors = centres[draw.integers(0, 30, 3_000)] + 0.4 * draw.standard_normal((3_000, 32))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_001, [0.0] * 32), (5_002, [float("nan")] * 32), (5_003, [None] * 32), (5_004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert set(found) == set(range(0, 3_000, 20))
    hits = 0
    for query, near in found.items():
        products = vectors @ vectors[query]
        best = sorted((i for i in range(3_000) if i != query), key=lambda i: (-products[i], i))[:20]
        hits += len({r.vec_id for r in near} & set(best))
        assert [r.rank for r in near] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in near] == sorted((-r.score, r.vec_id) for r in near)
        assert np.allclose([r.score for r in near], products[[r.vec_id for r in near]], rtol=1e-12)
    assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest(few.limit(0), few.limit(0)).count() == 0


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 4], [9, 1, 3, 9, 4]) == 3
    assert common_subsequence([1, 2], []) == 0


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    draw = random.Random(4)
    vocabulary = [f"term{i}" for i in range(3_000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=40))) for i in range(20)]
    documents = [(i, " ".join(draw.choices(vocabulary, k=300))) for i in range(300)]
    for i, text in items[:10]:
        words = text.split()
        if i % 2:
            words[5] = words[20] = "changed"
        documents.append((1_000 + i, f"{documents[i][1]} {' '.join(words).upper()}, {documents[i + 1][1]}"))
    documents += [(2_000, None), (2_001, ""), (2_002, "?!")]
    texts = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(texts, benchmark).collect()} == {(1_000 + i, i) for i in range(10)}
    assert find_leaks(texts, benchmark.limit(0)).count() == find_leaks(texts.limit(0), benchmark).count() == 0


def test_licence_statements(spark):
    rows = [
        (1, "Some code\nReleased under the MIT License.\nmore text"),
        (2, "licensed under the apache license version 2.0"),
        (3, "A licence to drive, and nothing else."), (4, None), (5, ""), (6, "MIT"),
        (7, "This work is licensed under the GNU General Public License, version 2.\n" * 3),
    ]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.licence, r.mentions) for r in found} == {1: ("MIT", 1), 2: ("Apache-2.0", 1), 7: ("GPL-2.0", 3)}
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_licence_statements_inside_and_across_lines(spark):
    notice = next(text for name, text in TEMPLATES if name == "MIT" and "AS IS" in text)
    header = next(text for name, text in TEMPLATES if name == "GPL-3.0" and "free software" in text)
    rows = [  # texts made up for the test
        (1, "Some words before. Released under the MIT License. More words after it on the same line."),
        (2, "Copyright 2020 A. Nobody\n\n" + textwrap.fill(" ".join(notice.split()), 80) + "\n\n" + "\n".join(f"code {i} follows" for i in range(300))),
        (3, textwrap.fill(header, 80) + "\n" + "\n".join(f"line {i} follows" for i in range(300))),
    ]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.licence, r.mentions) for r in found} == {1: ("MIT", 1), 2: ("MIT", 1), 3: ("GPL-3.0", 1)}


def test_every_licence_template_finds_its_own_licence(spark):
    rows = [(i, f"Made-up heading {i}\n{textwrap.fill(' '.join(text.split()), 80)}\nvalue {i} follows here") for i, (_, text) in enumerate(TEMPLATES)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.mentions) for r in found) == [(i, name, 1) for i, (name, _) in enumerate(TEMPLATES)]
