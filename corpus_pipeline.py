"""Prepare the `documents` table for language-model training, stage by stage.

Each stage takes all documents that its predecessor kept and returns those it keeps itself, with the
same columns; the last returns their token ids. Every stage is written as Parquet before the next one
reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe_codec, decontamination, languages, near_duplicates, toxicity
from tidemark.llm.bpe import tokenizer_path
from tidemark.llm.storage import stored


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Rows of `docs` whose judged text meets `condition`; other columns travel under names that `judge` can't use."""
    names = {c: c if c in ("doc_id", "text") else f"carried {i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return judged.where(condition).select(*[F.col(f"`{name}`").alias(c) for c, name in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null, empty or letterless texts."""
    model = languages.train(docs)
    return keep_where(docs, lambda texts: languages.identify(texts, model), "lang_pred <> 'und'")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the labelled ones among them, predicts as toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_where(docs, lambda texts: toxicity.score(texts, model), "predicted = 0")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every kept document: (doc_id, ids)."""
    return bpe_codec.encode(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_civil),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
