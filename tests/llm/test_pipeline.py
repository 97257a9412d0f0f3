"""Stages of the corpus pipeline on small tables with odd rows and columns named like those of the operators."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, score string, component_id string, kept string"


def _texts(count: int, words: int, seed: int = 5) -> list[str]:
    """Made-up texts of random words."""
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(4000)}" for _ in range(words)) for _ in range(count)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i}", "c", None) for i, t in enumerate(texts)], SCHEMA)


def test_one_document_of_each_group_stays(spark, tmp_path):
    own = _texts(6, 80)
    near = own[0].rsplit(" ", 2)[0] + " other end"
    docs = _documents(spark, [*own, own[1], near, None, None, "", ""])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert sorted(kept.collect()) == sorted(docs.where("doc_id not in (6, 7)").collect())


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    own, items = _texts(30, 80), _texts(4, 40, seed=6)
    docs = _documents(spark, [*own, f"{own[0]} {items[0]} {own[1]}", items[1], None, ""])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {*range(30), 32, 33}
