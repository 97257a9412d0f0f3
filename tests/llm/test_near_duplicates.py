"""Near-duplicate groups against a brute-force comparison of all shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidemark.llm import near_duplicates
from tidemark.llm.near_duplicates import long_lists, marked, near_duplicate_groups, pairs_apart, pairs_in_blocks, unsettled


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {doc: shingles(text) for doc, text in rows}
    component = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {doc: new if c == old else c for doc, c in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    draw = random.Random(5)
    vocabulary = [f"word{i}" for i in range(400)]
    shared = draw.choices(vocabulary, k=60)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "TWO\nwords", "a b c d e", "Ümlaut ümlaut"]
    for _ in range(12):
        origin = draw.choices(vocabulary, k=draw.choice([12, 90, 300]))
        texts.append(" ".join(origin))
        for edits in (0, 1, 2, 4, 9, 20):
            copy = list(origin)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy).upper())
    texts += [" ".join(draw.choices(vocabulary, k=150) + shared) for _ in range(40)]
    texts.append(" ".join(draw.choices(vocabulary, k=60_000)))
    ids = draw.sample(range(-50, 5_000), len(texts))
    return list(zip(ids, texts))


def test_groups_equal_brute_force(spark, rows):
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, sketch string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == brute_force(rows)


def test_large_group_without_its_original(spark):
    draw = random.Random(11)
    vocabulary = [f"word{i}" for i in range(5_000)]
    origin, rows = draw.choices(vocabulary, k=300), []
    for doc in range(200):
        copy = list(origin)
        for place in draw.sample(range(300), 5):
            copy[place] = draw.choice(vocabulary)
        rows.append((doc, " ".join(copy)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_common_passage_forms_few_pairs(spark):
    """2,000 short documents share most of their words without being near-duplicates, some others are."""
    draw = random.Random(17)
    vocabulary = [f"word{i}" for i in range(20_000)]
    passage = draw.choices(vocabulary, k=70)
    rows = [(doc, " ".join(passage + draw.choices(vocabulary, k=30))) for doc in range(2_000)]
    rows += [(2_000 + doc, f"{rows[doc][1]} one more") for doc in range(0, 60, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(documents).collect()}
    assert found == {doc: doc - 2_000 if doc >= 2_000 else doc for doc, _ in rows}
    sets = documents.mapInArrow(near_duplicates._full_sets, "doc_id long, shingles array<long>")
    assert pairs_apart(sets.withColumn("component", F.col("doc_id"))).count() < 100


def test_pairs_apart_hold_every_similar_pair(spark):
    draw, rows = random.Random(23), []
    for doc in range(300):
        base = random.Random(doc % 7).choices(range(1_000), k=60 + doc % 7)
        kept = base[: draw.randrange(40, len(base) + 1)]
        rows.append((doc, doc, sorted(set(kept + draw.choices(range(1_000, 9_000), k=draw.randrange(15))))))
    sets = spark.createDataFrame(rows, "doc_id long, component long, shingles array<long>")
    found = {tuple(r) for r in pairs_apart(sets).collect()}
    similar = {(a, b) for (a, _, x), (b, _, y) in combinations(rows, 2)
               if 100 * len(set(x) & set(y)) >= 75 * len(set(x) | set(y))}
    assert similar and similar <= found


def test_kept_marks_one_document_of_each_group(spark, rows):
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("kept <> (doc_id = component_id)").count() == 0
    assert groups.where("kept").count() == len({c for _, c in brute_force(rows).values()})


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_marked_texts_hold_all_wanted_and_few_others(spark):
    texts = spark.range(-100, 20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    wanted = texts.where("doc_id % 10 = 0").select("doc_id")
    passed = marked(texts, wanted)
    assert passed.join(wanted, "doc_id").count() == wanted.count()
    assert passed.count() < 1.1 * wanted.count()


def test_a_document_meets_its_component_once_for_all_lists(spark):
    entries = spark.createDataFrame(
        [(value, doc, 10) for value in (1, 2) for doc in range(30)] + [(3, 0, 10)], "value long, doc_id long, n_shingles long")
    lists = long_lists(entries)
    assert lists.count() == 30
    components = spark.createDataFrame([(doc, 0) for doc in range(20)], "node long, component long")
    found = {(r.value, r.doc_id, r.component, r.apart) for r in unsettled(lists, components).collect()}
    assert found == {(value, doc, 0 if doc < 20 else doc, doc >= 20) for value in (1, 2) for doc in range(30)}


def test_a_turn_compares_each_document_with_two_others_of_its_block(spark):
    lists = spark.range(4_000).selectExpr(
        "1L as value", "id as doc_id", "10L as n_shingles", "4000L as members",
        "if(id < 1000, 0L, id) as component", "id >= 1000 as apart")
    pairs = [tuple(r) for r in pairs_in_blocks(lists, 0).collect()]
    assert 3_000 <= len(pairs) <= 2 * 3_000
    assert all(a < b and b >= 1_000 for a, b in pairs)
    assert {b for _, b in pairs} | {a for a, _ in pairs} >= set(range(1_000, 4_000))
