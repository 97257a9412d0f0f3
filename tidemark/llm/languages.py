"""Language of whole texts: the family first, then the language within it.

Texts are histograms of hashed three-byte pieces of their lower-cased letters. A linear support
vector machine per family picks the family, and one machine for each pair of languages in it votes.
All machines only sum weights over a text's pieces, so scoring reads each byte once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, NOT_LETTERS, text_bytes, text_slices

PIECES = 1 << 14
SAMPLE_PER_LANGUAGE = 400
#: Languages by family, as ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}
LETTERS = np.where(NOT_LETTERS, 32, LOWER).astype(np.uint32)


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed pieces of all texts, and where each text's pieces start and end."""
    data, starts = text_bytes(texts)
    letters = LETTERS[data]
    count = max(0, len(letters) - 2)
    codes = letters[:count] | letters[1 : 1 + count] << np.uint32(8) | letters[2 : 2 + count] << np.uint32(16)
    hashed = (codes * np.uint32(2654435761)) >> np.uint32(32 - PIECES.bit_length() + 1)
    return hashed, np.minimum(starts[:-1], count), np.clip(starts[1:] - 2, np.minimum(starts[:-1], count), None)


def train_machine(rows: np.ndarray, chosen: np.ndarray, positive: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine on the `chosen` rows, by averaged subgradient steps on the hinge loss."""
    signs = np.where(positive, 1.0, -1.0)
    cost = np.where(positive, len(signs) / (2 * max(1, positive.sum())), len(signs) / (2 * max(1, (~positive).sum())))
    weights, total, penalty, step = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1]), 1e-4, 0
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(signs)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            row = rows[chosen[i]]
            margin = signs[i] * (row @ weights)
            weights *= 1 - rate * penalty
            if margin < 1:
                weights += np.float32(rate * cost[i] * signs[i]) * row
        total += weights
    return total / rounds


class LanguageModel:
    """Trained machines: `weights` has one row per machine, on the relative frequency of each piece."""

    def __init__(self, shares: np.ndarray, labels: list[str]):
        """`shares` holds each text's relative piece frequencies and a last column of ones; it is scaled in place."""
        self.languages = sorted(set(labels))
        kinds = [FAMILY_OF.get(x, x) for x in labels]
        self.families = sorted(set(kinds))
        self.machines: list[tuple] = [("family", f, None) for f in self.families] if len(self.families) > 1 else []
        self.machines += [("pair", a, b) for a, b in combinations(self.languages, 2) if FAMILY_OF.get(a, a) == FAMILY_OF.get(b, b)]
        scale = np.ones(PIECES + 1, np.float32)
        if len(shares):
            scale[:-1] = 1 / np.sqrt(shares[:, :-1].mean(axis=0) + 1e-5)
        shares *= scale
        names, kinds = np.array(labels), np.array(kinds)
        self.weights, self.biases = np.zeros((len(self.machines), PIECES)), np.zeros(len(self.machines))
        for place, (kind, a, b) in enumerate(self.machines):
            chosen = np.arange(len(names)) if kind == "family" else np.flatnonzero((names == a) | (names == b))
            found = train_machine(shares, chosen, (kinds if kind == "family" else names)[chosen] == a)
            self.weights[place], self.biases[place] = (found * scale)[:-1], found[-1]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        hashed, first, last = pieces(texts)
        margins = {}
        for machine, weights, bias in zip(self.machines, self.weights, self.biases):
            total = np.append(0, np.cumsum(weights[hashed]))
            margins[machine] = (total[last] - total[first]) / np.maximum(last - first, 1) + bias
        ranked = np.array([margins[m] for m in self.machines if m[0] == "family"]).reshape(-1, len(texts))
        best = np.array(self.families)[ranked.argmax(axis=0)] if len(ranked) else np.repeat(self.families, len(texts))
        languages, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
        for family in self.families:
            members = [x for x in self.languages if FAMILY_OF.get(x, x) == family]
            votes = np.zeros((len(members), len(texts)))
            for (kind, a, b), margin in margins.items():
                if kind == "pair" and a in members:
                    sure = 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))
                    votes[members.index(a)] += (margin >= 0) + sure / len(members)
                    votes[members.index(b)] += (margin < 0) + (1 - sure) / len(members)
            mine = best == family
            languages[mine] = np.array(members, object)[votes.argmax(axis=0)][mine]
            most = (len(members) - 1) * (1 + 1 / len(members))
            scores[mine] = (votes.max(axis=0) / most if most else np.ones(len(texts)))[mine]
        for place, text in enumerate(texts.to_pylist()):
            if not text[:1].isalpha() and not any(map(str.isalpha, text)):
                languages[place], scores[place] = "und", 0
        return languages.tolist(), scores


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about `per_language` rows of each value of `lang`, drawn evenly by their doc_id; null texts and languages are left out."""
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count()
    drawn = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) < F.lit(per_language) / F.col("count") * (1 << 30))

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashed, first, last = pieces(texts)
            found = [np.unique(hashed[i:j], return_counts=True) for i, j in zip(first, last)]
            columns = [pa.array([column[k].astype(kind).tobytes() for column in found], pa.binary()) for k, kind in enumerate(("<u2", "<u4"))]
            yield pa.RecordBatch.from_arrays([part.column("lang"), *columns], ["lang", "places", "counts"])

    rows = list(drawn.mapInArrow(histogram, "lang string, places binary, counts binary").toLocalIterator())
    shares = np.zeros((len(rows), PIECES + 1), np.float32)
    shares[:, -1] = 1
    for share, row in zip(shares, rows):
        counts = np.frombuffer(row.counts, "<u4")
        share[np.frombuffer(row.places, "<u2")] = counts / max(1, counts.sum())
    return LanguageModel(shares, [row.lang for row in rows])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """`documents` with `lang_pred` and `score`; `und` and 0 where a text is null or has no letter."""
    names = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            languages, scores = model.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    source = documents.select(*names)
    schema = source.select("*", F.lit("").cast("string").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return source.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of the `documents` table; held-out rows take no part in training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = train(documents.where(~held_out))
    return identify(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
