"""Source mixing against step-by-step apportionment in plain Python."""

from __future__ import annotations

import random
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixture import apportioned, mixed_documents, shard_texts, source_targets


def refilled(sizes: list[int], weights: list[float], share: float, repeats: float) -> list[float]:
    """Targets found by capping and sharing the excess again until none is above its cap."""
    capped: dict[int, float] = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = share * sum(sizes) - sum(capped.values())
        level = rest / sum(weights[i] for i in free) if free else 0
        over = {i: repeats * sizes[i] for i in free if level * weights[i] > repeats * sizes[i]}
        if not over:
            return [capped.get(i, level * weights[i]) for i in range(len(sizes))]
        capped |= over


@pytest.mark.parametrize("sizes", [[900, 10, 0, 40, 7, 300, 300], [5], [0, 0], [1, 1, 1, 10_000]])
def test_targets(spark, sizes):
    sources = spark.createDataFrame([(f"s{i}", size) for i, size in enumerate(sizes)], "source string, source_size long")
    found = [r.target for r in source_targets(sources).orderBy("place").collect()]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    assert found == pytest.approx(refilled(sizes, weights, 1.5, 2))


def test_seats_go_to_the_highest_quotients(spark):
    draw = random.Random(3)
    votes = [draw.choice([0.2, 0.6, 3.0, 17.4, 250.5]) * draw.random() for _ in range(25)]
    heap, order = [], []
    for place, v in enumerate(votes):
        heappush(heap, (-v, place, 1))
    for _ in range(sum(int(v + 0.5) for v in votes)):
        _, place, seat = heappop(heap)
        order.append(place)
        heappush(heap, (-votes[place] / (2 * seat + 1), place, seat + 1))
    table = spark.createDataFrame(list(enumerate(votes)), "place int, votes double")
    found = {(r.shard, r.place): r.seats for r in apportioned(table, shards=6).collect()}
    for shard in range(1, 7):
        first = order[: len(order) * shard // 6]
        assert [found[shard, p] for p in range(len(votes))] == [first.count(p) for p in range(len(votes))]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(draw.choice([0, 1, 30, 400]))), draw.choice(["a", "a", "a", "b", "c", None]))
            for i in range(400)]
    rows += [(500, None, "a"), (501, " \n", "only blanks"), (502, "three short words", "tiny"), (503, "w " * 20_000, "b")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, size int, spans string")


def test_taken_words_meet_the_targets(spark, documents):
    mixed = mixed_documents(documents).cache()
    spans = mixed.select("*", F.expr("aggregate(spans, 0L, (total, s) -> total + s.last - s.first)").alias("taken"))
    assert mixed.count() == documents.count()
    assert spans.where("taken > 2 * size or taken < 0").isEmpty()
    for row in spans.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                           F.sum("size").alias("size"), F.first("source_size").alias("whole")).collect():
        assert row.size == row.whole
        assert abs(row.taken - row.target) <= 64
    again = mixed_documents(documents.repartition(7))
    assert again.exceptAll(mixed).isEmpty()


def test_shards_hold_the_words_of_their_spans(spark, documents):
    mixed = mixed_documents(documents, shards=4)
    texts = shard_texts(documents, mixed).withColumn("n", F.size(F.split("text", " ")))
    assert texts.agg(F.sum("n")).first()[0] == mixed.select(F.inline("spans")).agg(F.sum(F.col("last") - F.col("first"))).first()[0]
    per_shard = [r.words for r in texts.groupBy("shard").agg(F.sum("n").alias("words")).collect()]
    assert len(per_shard) == 4 and max(per_shard) < 1.1 * min(per_shard)


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
