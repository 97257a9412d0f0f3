"""Token counts, encodings and token files against the tokenizers' own library."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import tokenizer_path
from tidemark.llm.bpe_codec import encode, round_trip
from tidemark.llm.token_counts import token_counts
from tidemark.llm.token_files import library_words, pack, plain_ids, token_file_digests, unpack, write_token_files

#: Texts made up for the tests, some with damaged or odd characters.
TEXTS = [
    None, "", " ", "\n\n  \t", "Hello, world! It's 2024.", "naïve café — 東京 🙂🙂", "a" * 3_000, "<|endoftext|> after",
    "tabs\tand\r\nlines   end  ", "Ωmega 12345678 ___ don't DON'T", "word " * 5_000, "é � ‍ x",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i - 5, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)


@pytest.fixture(scope="module")
def expected() -> dict[int, list[int]]:
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    return {3 * i - 5: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_token_counts(documents, expected):
    rows = token_counts(documents, tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {doc: len(ids) for doc, ids in expected.items()}
    assert {r.doc_id: r.n_bytes for r in rows} == {3 * i - 5: len((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert all(r.over_limit == (r.n_tokens > 512) for r in rows)


def test_encoding_and_decoding(documents, expected):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    assert {r.doc_id: r.ids for r in encode(documents, path).collect()} == expected
    for row in round_trip(documents, path).collect():
        assert row.ids == expected[row.doc_id]
        assert row.text == library.decode(row.ids, skip_special_tokens=False)


def test_empty_tables(spark):
    none, path = spark.createDataFrame([], "doc_id long, text string"), tokenizer_path("byte_bpe_50k.json")
    assert token_counts(none, path).count() == encode(none, path).count() == 0


@pytest.mark.parametrize("ids", [
    [], [7], [0, 2**32 - 1], list(range(129)), [5] * 1_000, [3] * 250 + [2**31] + [4] * 250,
])
def test_packed_ids_come_back(ids):
    assert unpack(pack(np.array(ids, np.uint32))).tolist() == ids


def test_token_files_hold_every_document_in_order(spark, documents, tmp_path):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    path = str(tmp_path / "ids")
    write_token_files(documents, tokenizer_path("word_bpe_49k.json"), path)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    starts = [0, *accumulate(len(i) for i in ids)]
    rows = sorted(token_file_digests(spark, path).collect())
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows] == [
        (3 * i - 5, starts[i], len(one), zlib.crc32(np.array(one, "<u4").tobytes())) for i, one in enumerate(ids)]


def test_words_with_a_common_stem_are_encoded_once():
    library, asked = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), []

    class Counting:
        def tokenize(self, piece):
            asked.append(piece)
            return library.model.tokenize(piece)

    words = ["été", "Été.", "ÉTÉ,", "line", "Line.", "x2(line)"]
    ids, counts = plain_ids(Counting(), words)
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(one) for one in expected]
    assert len(asked) == len(set(asked)) == 8


def test_a_column_of_words_is_encoded_as_by_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    lists = [["don't", "Straße", "<|endoftext|>", "東京", "e\u0301", ""], [], ["line", "Line", "line"]]
    ids, counts = library_words(path).encode_column(pa.array(lists, pa.list_(pa.large_string())))
    expected = [[i for word in one for i in library.encode(word, add_special_tokens=False).ids] for one in lists]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(one) for one in expected]
