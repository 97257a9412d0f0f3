"""Benchmark passages inside documents, found in a latent space and confirmed word by word.

1. Documents are read as overlapping passages of `WINDOW` words. The terms of a benchmark block are
   weighted by how few passages of the whole corpus hold them; common terms drop out.
2. A randomised singular value decomposition of the weighted passages, its products summed over all
   tasks, gives a latent space of `RANK` dimensions in which passages and benchmark items meet.
3. Passages whose cosine to an item reaches `COSINE` are candidates. The longest common subsequence
   of words confirms a candidate, alone if it covers `COPIED` of the item, or from `PARAPHRASED` on
   if the item's closing words, which hold the answer, stand there too. Either way the document
   must hold most of the item's rare terms, since common words follow each other by chance.

The benchmark goes through in blocks of `BLOCK` items, so what travels to the tasks is bounded.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import NOT_LETTERS, Words, hash_words, text_slices

WINDOW, STRIDE = 64, 32
BLOCK = 5_000
RANK = 128
COMMON = 0.002
LEAST_TERMS = 8
COSINE = 0.4
COPIED, PARAPHRASED = 0.8, 0.6
CLOSING = 6


def common_subsequence(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of `left`."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full, row = (1 << len(left)) - 1, (1 << len(left)) - 1
    for word in right:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(left) - row.bit_count()


def passage_terms(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage and term of every word among the sorted `terms`, and the first passage of each text."""
    hashes, starts = words
    passages = np.append(0, np.cumsum(np.maximum(1, -(-(np.diff(starts) - STRIDE) // STRIDE))))
    at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
    hits = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
    owner = np.searchsorted(starts, hits, "right") - 1
    place = (hits - starts[owner]) // STRIDE
    later = place < np.diff(passages)[owner]
    earlier = place > 0
    return (np.append((passages[owner] + place)[later], (passages[owner] + place - 1)[earlier]),
            np.append(at[hits][later], at[hits][earlier]), passages)


def distinct(passage: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's distinct terms in order, with how often it holds them."""
    keys, counts = np.unique(passage * max(1, terms) + term, return_counts=True)
    return *np.divmod(keys, max(1, terms)), counts


class Passages:
    """Benchmark passages of at most WINDOW words, and the terms that find them."""

    def __init__(self, rows: list[tuple[int, str]]):
        hashes, starts = hash_words(pa.array([t for _, t in rows], pa.large_string()), NOT_LETTERS)
        self.items, self.words = [], []
        for (item, _), first, last in zip(rows, starts[:-1], starts[1:]):
            for begin in range(first, last, WINDOW):
                if last - begin >= CLOSING or begin == first:
                    self.items.append(item)
                    self.words.append(hashes[begin : min(begin + WINDOW, last)])
        self.terms = np.unique(hashes)

    def weigh(self, held: np.ndarray, passages: int) -> None:
        """Keep each passage's rare terms, at least its LEAST_TERMS rarest, and weigh them."""
        rare = held <= COMMON * passages
        for words in self.words:
            own = np.unique(np.searchsorted(self.terms, words))
            rare[own[np.argsort(held[own], kind="stable")[:LEAST_TERMS]]] = True
        self.terms, self.weights = self.terms[rare], np.log((1 + passages) / (1 + held[rare])).astype(np.float32) + 1e-3

    def vectors(self, found: tuple[np.ndarray, np.ndarray, np.ndarray], basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Latent vector of unit length for every passage that holds a term, and the passages' numbers."""
        passage, term, counts = found
        heads = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(heads):
            return np.zeros((0, basis.shape[1]), np.float32), passage
        values = ((1 + np.log(counts)) * self.weights[term]).astype(np.float32)
        latent = np.add.reduceat(basis[term] * values[:, None], heads)
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9), passage[heads]


def term_passages(texts: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How many passages hold each term, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(len(terms) + 1, np.int64), 0
        for _, part in text_slices(batches):
            passage, term, passages = passage_terms(hash_words(part, NOT_LETTERS), terms)
            held[:-1] += np.bincount(distinct(passage, term, len(terms))[1], minlength=len(terms))
            total += int(passages[-1])
        held[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["term", "n"])

    held = np.zeros(len(terms) + 1, np.int64)
    for row in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        held[row.term] = row.n
    return held[:-1], int(held[-1])


def latent_space(texts: DataFrame, block: Passages) -> np.ndarray:
    """Orthonormal basis (term by dimension) near the leading right singular vectors of the weighted passages."""
    terms, start = block.terms, np.random.default_rng(3).standard_normal((len(block.terms), RANK)).astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(terms), RANK), np.float32)
        for _, part in text_slices(batches):
            passage, term, counts = distinct(*passage_terms(hash_words(part, NOT_LETTERS), terms)[:2], len(terms))
            if len(term):
                values = ((1 + np.log(counts)) * block.weights[term]).astype(np.float32)[:, None]
                heads = np.flatnonzero(np.diff(passage, prepend=-1))
                along = np.add.reduceat(start[term] * values, heads)
                along = np.repeat(along, np.diff(np.append(heads, len(passage))), axis=0) * values
                order = np.argsort(term, kind="stable")
                firsts = np.flatnonzero(np.diff(term[order], prepend=-1))
                product[term[order][firsts]] += np.add.reduceat(along[order], firsts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(terms))), pa.array(list(product), pa.list_(pa.float32()))], ["term", "row"])

    sums = [F.sum(F.col("row")[i]).alias(f"c{i}") for i in range(RANK)]
    product = start.astype(float)
    for row in texts.mapInArrow(multiply, "term long, row array<float>").groupBy("term").agg(*sums).toLocalIterator():
        product[row.term] += row[1:]
    return np.linalg.qr(product)[0].astype(np.float32)


def _block_leaks(texts: DataFrame, block: Passages) -> DataFrame:
    block.weigh(*term_passages(texts, block.terms))
    basis = latent_space(texts, block)
    terms, sizes = len(block.terms), [len(w) for w in block.words]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.minimum(np.searchsorted(block.terms, np.concatenate(block.words)), max(0, terms - 1))
    known = block.terms[at] == np.concatenate(block.words)
    targets, numbers = block.vectors(distinct(owner[known], at[known], terms), basis)
    targets = np.ascontiguousarray(targets.T)
    rare = [set(np.intersect1d(words, block.terms).tolist()) for words in block.words]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            words = hash_words(part, NOT_LETTERS)
            passage, term, firsts = passage_terms(words, block.terms)
            latent, passage = block.vectors(distinct(passage, term, terms), basis)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for begin in range(0, len(latent), 2_000):
                cosines = latent[begin : begin + 2_000] @ targets
                for near, target in zip(*np.nonzero(cosines >= COSINE)):
                    text = int(np.searchsorted(firsts, passage[begin + near], "right")) - 1
                    begins, ends = words.starts[text : text + 2]
                    place = begins + (passage[begin + near] - firsts[text]) * STRIDE
                    region = words.hashes[max(begins, place - STRIDE) : min(ends, place + WINDOW + STRIDE)].tolist()
                    telling = rare[numbers[target]]
                    if len(telling.intersection(region)) < PARAPHRASED * len(telling):
                        continue
                    wanted = block.words[numbers[target]].tolist()
                    share = common_subsequence(wanted, region) / len(wanted)
                    closing = wanted[-CLOSING:]
                    answered = sum((Counter(closing) & Counter(region)).values()) >= 0.8 * len(closing)
                    if share >= COPIED or share >= PARAPHRASED and answered:
                        key = (text, block.items[numbers[target]])
                        best[key] = max(best.get(key, (0.0, 0.0)), (share, float(cosines[near, target])))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array([t for t, _ in best], pa.int64())), pa.array([i for _, i in best], pa.int64()),
                 pa.array([s for s, _ in best.values()], pa.float64()), pa.array([c for _, c in best.values()], pa.float64())],
                ["doc_id", "item_id", "covered", "cosine"])

    return texts.mapInArrow(search, "doc_id long, item_id long, covered double, cosine double")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, cosine) of every benchmark item that a document holds.

    `covered` is the share of the item's words found in order. Null and wordless texts and items
    match nothing; an empty benchmark gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // BLOCK)
    found = []
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        block = Passages([(r.item_id, r.text) for r in rows])
        if len(block.terms):
            found.append(_block_leaks(texts, block))
    if not found:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double, cosine double")
    return reduce(DataFrame.union, found)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the `benchmark` table that the `documents` table in `folder` holds."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
