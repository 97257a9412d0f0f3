"""BPE encoding and decoding of whole documents with a compiled lexicon of frequent words."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import lexicon
from tidemark.llm.bpe import ByteBpe, Ragged, WordTable, byte_bpe, gather, id_lists, sums, tokenizer_path
from tidemark.llm.words import text_slices

LEXICON_WORDS = 50_000
PARTIAL_WORDS = 300_000


def word_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(word, n) of every pre-token of all texts; tasks add up their own counts before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, seen = byte_bpe(tokenizer), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for _, texts in text_slices(batches):
            for text in texts.to_pylist():
                seen.update(bpe.split(text))
            if len(seen) > PARTIAL_WORDS:
                yield rows()
                seen.clear()
        yield rows()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(documents: DataFrame, tokenizer: str, words: int = LEXICON_WORDS) -> str:
    """Build the automaton of the most frequent words and hand its file to all machines; returns its name.

    The automaton only saves time: words outside it are merged exactly.
    """
    bpe = byte_bpe(tokenizer)
    top = word_counts(documents, tokenizer).where(F.length("word") <= 64).orderBy(F.desc("n"), "word").limit(words)
    frequent = sorted((r.word.encode() for r in top.select("word").toLocalIterator()))
    ids, counts = bpe.merge([w.decode() for w in frequent])
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    lexicon.save(lexicon.build(frequent, ids, counts), path)
    documents.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def word_ids(bpe: ByteBpe, automaton: dict[str, np.ndarray], words: list[str]) -> Ragged:
    """Ids of distinct words: from the automaton, or merged where it lacks them."""
    numbers = lexicon.find(automaton, [w.encode() for w in words])
    hit = numbers >= 0
    known, known_counts = lexicon.ids_of(automaton, numbers[hit])
    merged, merged_counts = bpe.merge([w for w, h in zip(words, hit) if not h])
    counts, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    counts[hit], counts[~hit] = known_counts, merged_counts
    starts[hit] = np.cumsum(known_counts) - known_counts
    starts[~hit] = len(known) + np.cumsum(merged_counts) - merged_counts
    return gather(np.append(known, merged).astype(np.int32), starts, counts), counts


@lru_cache(maxsize=1)
def known_words(tokenizer: str, path: str) -> WordTable:
    """The worker's table of words found in the automaton at `path` or merged."""
    bpe, automaton = byte_bpe(tokenizer), lexicon.load(path)
    return WordTable(lambda words: word_ids(bpe, automaton, words))


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, file: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) of (doc_id, text)."""
    bpe, table = byte_bpe(tokenizer), known_words(tokenizer, SparkFiles.get(file))
    for part, texts in text_slices(batches):
        ids, counts = table.encode(map(bpe.split, texts.to_pylist()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), id_lists(ids, counts)], ["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Append the decoded `text` to rows with `ids`; bytes that are no UTF-8 become U+FFFD."""
    bpe = byte_bpe(tokenizer)
    lengths = np.diff(bpe.piece_starts)
    for batch in batches:
        lists = batch.column("ids")
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()[offsets[0] : offsets[-1]]
        data = gather(bpe.piece_bytes, bpe.piece_starts[ids], lengths[ids]).tobytes()
        ends = np.cumsum(sums(lengths[ids], np.diff(offsets))).tolist()
        texts = [data[i:j].decode(errors="replace") for i, j in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) of every whole text, without begin or end tokens; null and empty texts have no ids."""
    file = compile_lexicon(documents, tokenizer)
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: encode_batches(batches, tokenizer, file), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text) of encoded documents."""
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: decode_batches(batches, tokenizer), "doc_id long, ids array<int>, text string")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): every text encoded and decoded again in one pass over the documents."""
    file = compile_lexicon(documents, tokenizer)
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: decode_batches(encode_batches(batches, tokenizer, file), tokenizer),
        "doc_id long, ids array<int>, text string")


def digests(coded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) to compare encodings without storing them."""
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the encoded and decoded `documents` table in `folder`."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return digests(round_trip(documents, tokenizer_path("byte_bpe_50k.json")))
