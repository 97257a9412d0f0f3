"""Token counts of whole documents under a byte-level BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_bpe, merged_words, sums, tokenizer_path
from tidemark.llm.words import text_slices


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    `tokenizer` is the path of a byte-level BPE file on every machine. Special strings inside a text
    count as one token, as the tokenizer's own library has it; no begin or end token is added. Null
    and empty texts have no tokens. Rows keep their doc_id, repeated or null ones too. Counting
    needs no shuffle: each worker merges a frequent pre-token only once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, table = byte_bpe(tokenizer), merged_words(tokenizer)
        for part, texts in text_slices(batches):
            places, sizes = table.places(map(bpe.split, texts.to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(sums(table.counts[places], sizes))],
                ["doc_id", "n_bytes", "n_tokens"])

    return (
        documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the `documents` table in `folder`, marking texts beyond a 512-token window."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
