"""Held-out accuracy of the trained models, and their answers for odd texts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.llm import languages, toxicity

#: Texts made up for the tests.
ODD = [(-1, None), (-2, ""), (-3, "12 34 ?!"), (-4, "x" * 200_000), (-5, "\x00 �")]


def with_odd(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return documents.union(spark.createDataFrame(ODD, "doc_id long, text string"))


def test_held_out_languages(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.9


def test_languages_of_odd_texts(spark, sf_small):
    model = languages.train(spark.read.parquet(f"{sf_small}/documents.parquet"))
    found = {r.doc_id: r for r in languages.identify(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()}
    assert all(found[doc].lang_pred == "und" and found[doc].score == 0 for doc in (-1, -2, -3))
    assert all(0 <= row.score <= 1 for row in found.values())


def test_held_out_toxicity(spark, data_root):
    folder = str(data_root / "sf0.1")  # smaller tables hold too few toxic documents to measure a rate
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    for label in (0, 1):
        own = [r.predicted == label for r in rows if int(r.toxic) == label]
        assert own and sum(own) > 0.9 * len(own)


def test_toxicity_of_odd_texts(spark, sf_small):
    model = toxicity.train(spark.read.parquet(f"{sf_small}/documents.parquet"), spark.read.parquet(f"{sf_small}/labels.parquet"))
    rows = toxicity.score(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_chain_learns_from_every_document_of_a_rare_label(spark):
    sample = spark.range(8_200).selectExpr("id as doc_id", "int(id < 200) as toxic")
    drawn = toxicity.chain_sample(sample, {1: 200, 0: 8_000}).groupBy("toxic").count().collect()
    sizes = {r.toxic: r["count"] for r in drawn}
    assert sizes[1] == 200 and abs(sizes[0] - toxicity.CHAIN_SAMPLE_PER_LABEL) < 200
