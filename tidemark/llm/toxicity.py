"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, not words, so word labels are derived first: a term (a word or its first
letters) that toxic training documents hold far more often than clean ones is evidence, and a word
of a toxic document with strong evidence is labelled toxic. The field then learns how evidence at a
word and beside it, and the state of the word before, make a word toxic. Chains run over segments of
`SEGMENT` words. Forward-backward marginals give toxic words with their offsets, and together the
score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import BASE, BYTE_CODES, LOWER, NOT_LETTERS, mix, text_bytes, text_slices, word_spans

SEGMENT = 64
SAMPLE_PER_LABEL = 8_000
CHAIN_SAMPLE_PER_LABEL = 1_500
TERMS = 50_000
LEVELS = 8
LEAST_SHARE = 0.015
LEAST_ODDS = 2.2
PREFIXES = (4, 5, 256)
OFFSETS = (-1, 0, 1)


def word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word's first letters and of the whole word, its first byte and length, and where each text's words start."""
    data, starts = text_bytes(texts)
    first, lengths = word_spans(data, starts, NOT_LETTERS)
    codes = np.append(BYTE_CODES[LOWER[data]], np.uint64(0))
    terms, total, power = np.empty((len(PREFIXES), len(first)), np.uint64), np.zeros(len(first), np.uint64), np.uint64(1)
    live = np.arange(len(first))
    for place in range(min(int(lengths.max(initial=0)), PREFIXES[-1])):
        if place in PREFIXES:
            terms[PREFIXES.index(place)] = mix(total + np.uint64(place))
        live = live[lengths[live] > place]
        total[live] += codes[first[live] + place] * power
        power = np.uint64((int(power) * int(BASE)) % 2**64)
    for row, size in enumerate(PREFIXES):
        whole = lengths <= size if size < PREFIXES[-1] else slice(None)
        terms[row, whole] = mix(total[whole])
    return terms, first, lengths, np.searchsorted(first, starts)


class Evidence:
    """Log-odds of the terms that speak for toxicity, looked up by hash."""

    def __init__(self, terms: np.ndarray, odds: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.odds = terms[order], odds[order]

    def levels(self, terms: np.ndarray) -> np.ndarray:
        """Strongest evidence of each word, from 0 (none) to LEVELS - 1."""
        if not len(self.terms):
            return np.zeros(terms.shape[1], np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        odds = np.where(self.terms[at] == terms, self.odds[at], 0).max(axis=0, initial=0)
        return np.clip(np.ceil(odds), 0, LEVELS - 1).astype(np.int64)


def segments(levels: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as rows of SEGMENT evidence levels (-1 after the end), the row and the column of each word."""
    sizes = np.diff(starts)
    rows = -(-sizes // SEGMENT)
    within = np.arange(len(levels)) - np.repeat(starts[:-1], sizes)
    row = np.repeat(np.cumsum(rows) - rows, sizes) + within // SEGMENT
    table = np.full((int(rows.sum()), SEGMENT), -1)
    table[row, within % SEGMENT] = levels
    return table, row, within % SEGMENT


class ToxicSpans:
    """Chain of two states; `emission[k, level]` scores toxic for evidence at OFFSETS[k], `move[a, b]` the step from a to b."""

    def __init__(self):
        self.emission, self.bias, self.move = np.zeros((len(OFFSETS), LEVELS)), -4.0, np.zeros((2, 2))

    def features(self, table: np.ndarray) -> np.ndarray:
        padded = np.pad(np.maximum(table, 0), ((0, 0), (1, 1)))
        return np.stack([padded[:, 1 + o : 1 + o + SEGMENT] for o in OFFSETS])

    def marginals(self, table: np.ndarray, weights: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and the expected number of each step between states; a row counts `weights` times."""
        near, inside = self.features(table), table >= 0
        toxic = self.bias + sum(e[n] for e, n in zip(self.emission, near))
        local = np.exp(np.stack([np.zeros_like(toxic), np.where(inside, np.clip(toxic, -30, 30), 0)], axis=-1))
        step, free = np.exp(self.move), np.ones((2, 2))
        forward, backward = np.empty_like(local), np.ones_like(local)
        counted = inside * np.reshape(weights, (-1, 1))
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for i in range(1, SEGMENT):
            moved = np.where(inside[:, i, None], forward[:, i - 1] @ step, forward[:, i - 1] @ free)
            forward[:, i] = moved * local[:, i]
            forward[:, i] /= forward[:, i].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for i in range(SEGMENT - 1, 0, -1):
            ahead = local[:, i] * backward[:, i]
            both = forward[:, i - 1, :, None] * step * ahead[:, None, :]
            pairs += np.tensordot(counted[:, i] / both.sum(axis=(1, 2)), both, 1)
            back = np.where(inside[:, i, None], ahead @ step.T, ahead @ free)
            backward[:, i - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return np.where(inside, both[..., 1] / both.sum(axis=-1), 0), pairs

    def fit(self, table: np.ndarray, labels: np.ndarray, rounds: int = 120) -> None:
        """Maximise the penalised likelihood of labelled words with adaptive gradient steps."""
        if not len(table):
            return
        rows, weights = np.unique(np.hstack([table, labels]).astype(np.int8), axis=0, return_counts=True)
        table, labels = rows[:, :SEGMENT].astype(np.int64), rows[:, SEGMENT:]
        near, inside = self.features(table), table >= 0
        linked = inside[:, 1:] * weights[:, None]
        seen = np.array([[(((labels[:, :-1] == a) & (labels[:, 1:] == b)) * linked).sum() for b in (0, 1)] for a in (0, 1)])
        speed = [np.full_like(self.emission, 1e-8), 1e-8, np.full_like(self.move, 1e-8)]
        for _ in range(rounds):
            chance, pairs = self.marginals(table, weights)
            missing = np.where(inside, labels - chance, 0) * weights[:, None]
            slopes = [np.array([np.bincount(n.ravel(), missing.ravel(), LEVELS) for n in near]) - 0.02 * self.emission,
                      missing.sum() - 0.02 * self.bias, seen - pairs - 0.02 * self.move]
            speed = [s + g * g for s, g in zip(speed, slopes)]
            steps = [0.5 * g / np.sqrt(s) for g, s in zip(slopes, speed)]
            self.emission, self.bias, self.move = self.emission + steps[0], self.bias + steps[1], self.move + steps[2]


def share_of_clean(chance: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-odds that a document holds a toxic word, from the chances of its words."""
    total = np.append(0, np.cumsum(np.log1p(-np.minimum(chance, 1 - 1e-9))))
    clean = np.minimum(total[starts[1:]] - total[starts[:-1]], -1e-9)
    return np.clip(np.log(-np.expm1(clean)) - clean, -20, 20)


class ToxicityModel:
    """Evidence, chain and the log-odds from which on a document counts as toxic."""

    def __init__(self, evidence: Evidence, chain: ToxicSpans, middle: float = 0.0):
        self.evidence, self.chain, self.middle = evidence, chain, middle

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Chance of every word to be toxic, its first byte and length, and where each text's words start."""
        terms, first, lengths, starts = word_terms(texts)
        table, row, column = segments(self.evidence.levels(terms), starts)
        touched = np.flatnonzero((table > 0).any(axis=1))
        plain = np.where(np.arange(SEGMENT) < np.arange(1, SEGMENT + 1)[:, None], 0, -1)
        chance = self.chain.marginals(plain)[0][(table >= 0).sum(axis=1) - 1]  # segments without evidence differ only in length
        chance[touched] = self.chain.marginals(table[touched])[0]
        return chance[row, column], first, lengths, starts

    def scores(self, log_odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(self.middle - log_odds))


def calibrate(log_odds: np.ndarray, toxic: np.ndarray) -> float:
    """Log-odds that part toxic from clean documents best, both labels weighted alike; the middle of the best gap."""
    order = np.argsort(log_odds)
    values = log_odds[order]
    errors = np.cumsum(toxic[order]) / toxic.sum() - np.cumsum(~toxic[order]) / (~toxic).sum()
    errors = np.where(np.append(values[1:] > values[:-1], False), errors, np.inf)
    best = int(errors.argmin())
    return float((values[best] + values[min(best + 1, len(values) - 1)]) / 2)


def sampled(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """(doc_id, text, toxic) of about `per_label` documents with each label, drawn evenly by their doc_id.

    Only the bounded list of drawn ids travels to the documents, so their texts aren't shuffled.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / max(1, sizes.get(1, 0))).otherwise(per_label / max(1, sizes.get(0, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < share * (1 << 30))
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def chain_sample(sample: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """About CHAIN_SAMPLE_PER_LABEL documents with each label, all of them where `sizes` has fewer."""
    toxic, clean = (CHAIN_SAMPLE_PER_LABEL / max(1, sizes.get(label, 0)) for label in (1, 0))
    share = F.when(F.col("toxic") == 1, toxic).otherwise(clean)
    return sample.where(F.pmod(F.xxhash64("doc_id", F.lit("chain")), F.lit(1 << 30)) < share * (1 << 30))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents (SAMPLE_PER_LABEL with each label)."""
    sample = stored(sampled(documents, labels, SAMPLE_PER_LABEL), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            terms, _, _, starts = word_terms(texts)
            toxic = part.column("toxic").to_numpy()
            for wanted in (0, 1):
                found = [np.unique(terms[:, i:j]) for i, j, t in zip(starts[:-1], starts[1:], toxic) if t == wanted]
                values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(np.full(len(values), wanted, np.int32)), pa.array(counts, pa.int64())], ["term", "toxic", "n"])

    odds = (  # lower end of the 90 % interval, so that chance meetings in few documents don't count
        F.log((F.col("bad") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (sizes.get(0, 0) + 1))
        - 1.64 * F.sqrt(1 / F.col("bad") + 1 / (F.col("good") + 1)))
    terms = (
        sample.mapInArrow(held, "term long, toxic int, n long").groupBy("term")
        .agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("good"))
        .where(F.col("bad") >= max(3, LEAST_SHARE * sizes.get(1, 0))).select("term", odds.alias("odds"), "bad").where(F.col("odds") >= LEAST_ODDS)
        .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term").limit(TERMS).toPandas()
    )
    evidence = Evidence(terms["term"].to_numpy(np.int64).view(np.uint64), terms["odds"].to_numpy(float))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            words, _, _, starts = word_terms(texts)
            levels = evidence.levels(words).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array([levels[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:])], pa.binary())], ["toxic", "levels"])

    rows = [(r.toxic, np.frombuffer(r.levels, np.uint8).astype(np.int64))
            for r in chain_sample(sample, sizes).mapInArrow(measured, "toxic int, levels binary").toLocalIterator()]
    toxic = np.array([t == 1 for t, _ in rows], bool)
    levels = np.concatenate([np.zeros(0, np.int64), *(x for _, x in rows)])
    starts = np.append(0, np.cumsum([len(x) for _, x in rows])).astype(np.int64)
    table, row, column = segments(levels, starts)
    marked = np.zeros(table.shape, np.int64)
    marked[row, column] = np.repeat(toxic, np.diff(starts)) & (levels >= 3)
    model = ToxicityModel(evidence, ToxicSpans())
    model.chain.fit(table, marked)
    if toxic.any() and not toxic.all():
        model.middle = calibrate(share_of_clean(model.chain.marginals(table)[0][row, column], starts), toxic)
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` with `score` (0 to 1), `predicted` (1 from 0.5 on) and `spans`, the byte offsets and lengths of words that are more likely toxic than not.

    Null and empty texts hold no word; their score is that of a text without evidence.
    """
    added = ("score", "predicted", "spans")
    source = documents.select(*[c for c in documents.columns if c not in added])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            chance, first, lengths, starts = model.words(texts)
            scores = model.scores(share_of_clean(chance, starts))
            begins = text_bytes(texts)[1]
            hits = np.flatnonzero(chance > 0.5)
            cuts = np.searchsorted(hits, starts)
            owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
            spans = pa.StructArray.from_arrays(
                [pa.array((first[hits] - begins[owner]).astype(np.int32)), pa.array(lengths[hits].astype(np.int32))], ["start", "length"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans)], [*part.schema.names, *added])

    schema = source.select(
        "*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"),
        F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")).schema
    return source.mapInArrow(tag, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted, spans) of the `documents` table; labels of held-out rows are never read."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
