"""Token ids in patched frame-of-reference blocks, and the documents read back from them.

A table of encoded shards holds rows in document order. Each shard covers whole documents and keeps
their ids in blocks of 128. A block stores its minimum and the differences from it in as many bits
as nine tenths of them need; larger differences stand in an exception list. An index of block starts
lets a reader unpack one block alone. Spark's own committer writes the table, so a lost task leaves
no half-written shard, and any store that Spark can write to will do.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import Ragged, WordTable, byte_letters, gather, id_lists, tokenizer_path
from tidemark.llm.words import text_slices
from tidemark.plans.workspace import run_folder

BLOCK = 128
PERCENTILE = 90
END = 2
MAGIC = b"PFOR0001"
#: Words that the tokenizer only lower-cases and parts into PIECEs: Latin letters, digits and marks, without
#: apostrophes, which may start a contraction, and `<`, which may start a special token.
PLAIN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile("[a-zß-öø-ÿ]+|[0-9]|\\n|[^a-zß-öø-ÿ0-9\\n]+")
#: Letters beyond ASCII as the two letters that stand for their bytes in byte-level vocabularies.
LETTER_OF = {byte: letter for letter, byte in byte_letters().items()}
BYTE_LETTERS = {letter: "".join(LETTER_OF[byte] for byte in chr(letter).encode()) for letter in range(0xC0, 0x100)}
#: Words that a worker keeps with their ids, at some 200 bytes each.
KNOWN_WORDS = 1_000_000
SHARDS = "part int, first long, doc_ids array<long>, doc_tokens array<long>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids."""
    count = len(ids)
    blocks = np.concatenate([ids, np.full(-count % BLOCK, ids[-1] if count else 0)]).astype(np.uint64).reshape(-1, BLOCK)
    lowest = blocks.min(axis=1, initial=2**32 - 1)
    rest = blocks - lowest[:, None]
    usual = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.frexp(usual.astype(float))[1]
    outlier = rest >> widths[:, None].astype(np.uint64) > 0
    owners, places = np.nonzero(outlier)
    exceptions = rest[owners, places].astype(np.uint32)
    rest[outlier] = 0
    starts = np.append(0, np.cumsum(2 * widths))
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        values, packed = rest[chosen].T.copy(), np.zeros((2 * width, len(chosen)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 64)
            packed[word] |= values[i] << np.uint64(shift)
            if shift + width > 64:
                packed[word + 1] |= values[i] >> np.uint64(64 - shift)
        words[starts[chosen][:, None] + np.arange(2 * width)] = packed.T
    return b"".join([
        MAGIC, np.array([count, len(exceptions)], "<u8").tobytes(), words.astype("<u8").tobytes(),
        starts.astype("<u4").tobytes(), np.searchsorted(owners, np.arange(len(widths) + 1)).astype("<u4").tobytes(),
        lowest.astype("<u4").tobytes(), exceptions.astype("<u4").tobytes(), widths.astype("u1").tobytes(),
        places.astype("u1").tobytes()])


def unpack(payload: bytes) -> np.ndarray:
    """Ids of a packed payload."""
    if payload[:8] != MAGIC:
        raise ValueError("not a block of packed token ids")
    count, patched = np.frombuffer(payload, "<u8", 2, 8).astype(int)
    blocks = -(-count // BLOCK)
    tail = 4 * (2 * (blocks + 1) + blocks + patched) + blocks + patched
    words = np.frombuffer(payload[24 : len(payload) - tail], "<u8")
    numbers = np.frombuffer(payload, "<u4", 3 * blocks + 2 + patched, len(payload) - tail)
    small = np.frombuffer(payload, "u1", blocks + patched, len(payload) - blocks - patched)
    starts, firsts, lowest, exceptions = np.split(numbers, [blocks + 1, 2 * blocks + 2, 3 * blocks + 2])
    widths, places = small[:blocks], small[blocks:]
    rest = np.zeros((blocks, BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        chosen = np.flatnonzero(widths == width)
        packed = words[starts[chosen].astype(np.int64)[:, None] + np.arange(2 * width)].T.copy()
        values, mask = np.empty((BLOCK, len(chosen)), np.uint64), np.uint64(2**width - 1)
        for i in range(BLOCK):
            word, shift = divmod(i * width, 64)
            values[i] = packed[word] >> np.uint64(shift)
            if shift + width > 64:
                values[i] |= packed[word + 1] << np.uint64(64 - shift)
            values[i] &= mask
        rest[chosen] = values.T
    rest[np.repeat(np.arange(blocks), np.diff(firsts.astype(np.int64))), places] = exceptions
    return (rest + lowest[:, None]).reshape(-1)[:count].astype(np.uint32)


@lru_cache(maxsize=2)
def library_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def plain_ids(model, words: list[str]) -> Ragged:
    """Ids of words that match PLAIN: each distinct piece, lower-cased, goes through the BPE `model` once."""
    pieces = PIECE.findall("\n".join([*words, ""]).lower())
    number = {piece: place for place, piece in enumerate({*pieces} - {"\n"})}
    coded = [[token.id for token in model.tokenize(piece if piece.isascii() else piece.translate(BYTE_LETTERS))] for piece in number]
    number["\n"] = len(number)
    sizes = np.array([*map(len, coded), 0])
    flat = np.fromiter(chain.from_iterable(coded), np.int32, int(sizes.sum()))
    places = np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces))
    total = np.cumsum(sizes[places])[places == number["\n"]]
    return gather(flat, (np.cumsum(sizes) - sizes)[places], sizes[places]), np.diff(total, prepend=0)


@lru_cache(maxsize=1)
def library_words(path: str) -> WordTable:
    """The worker's table of words encoded by the tokenizer at `path`."""
    library = library_tokenizer(path)

    def resolve(words: list[str]) -> Ragged:
        plain = np.fromiter((PLAIN.fullmatch(word) is not None for word in words), bool, len(words))
        ids, sizes = plain_ids(library.model, [*compress(words, plain)])
        coded = [x.ids for x in library.encode_batch_fast([*compress(words, ~plain)], add_special_tokens=False)]
        counts, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        counts[plain], counts[~plain] = sizes, [*map(len, coded)]
        starts[plain] = np.cumsum(sizes) - sizes
        starts[~plain] = len(ids) + np.cumsum(counts[~plain]) - counts[~plain]
        return gather(np.append(ids, np.fromiter(chain.from_iterable(coded), np.int32)), starts, counts), counts

    return WordTable(resolve, KNOWN_WORDS)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Encode every whole text, append the id `end`, and write all ids in ascending doc_id order.

    `tokenizer` is a tokenizer file that drops white space, so a text's ids are those of its words
    between ASCII white space; a worker asks the tokenizer once for a frequent word. Null texts
    count as empty and hold the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, first = library_words(tokenizer), TaskContext.get().partitionId(), 0
        for rows, texts in text_slices(batches):
            ids, counts = table.encode_column(pc.ascii_split_whitespace(texts))
            ids, counts = np.insert(ids, np.cumsum(counts), end), counts + 1
            whole = pa.array([0, len(counts)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                 pa.ListArray.from_arrays(whole, rows.column("doc_id")),
                 pa.ListArray.from_arrays(whole, pa.array(counts, pa.int64())), pa.array([pack(ids)], pa.binary())],
                ["part", "first", "doc_ids", "doc_tokens", "payload"])
            first += len(ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARDS).write.parquet(path)


def located_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with `start`, the number of ids in all earlier ones."""
    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return shards.join(before, "part").withColumn("start", F.col("before") + F.col("first"))


def shard_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, ids) of the documents in shards."""
    for batch in batches:
        for row in range(len(batch)):
            start, doc_ids, counts, payload = (batch.column(c)[row] for c in ("start", "doc_ids", "doc_tokens", "payload"))
            counts = counts.values.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(start.as_py() + np.cumsum(counts) - counts),
                 id_lists(unpack(payload.as_py()).view(np.int32), counts)], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document written to `path`; `start` counts the ids before it."""
    return located_shards(spark, path).select("start", "doc_ids", "doc_tokens", "payload").mapInArrow(
        shard_documents, "doc_id long, start long, ids array<int>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the documents in token files, read back from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shard_documents(batches):
            ids, offsets = batch.column("ids").values.to_numpy().astype("<u4"), batch.column("ids").offsets.to_numpy()
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return located_shards(spark, path).select("start", "doc_ids", "doc_tokens", "payload").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the `documents` table in `folder` as token files and describe what is read back."""
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("word_bpe_49k.json"), path)
    return token_file_digests(spark, path)
