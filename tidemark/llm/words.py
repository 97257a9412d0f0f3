"""Words of whole Arrow batches as numpy arrays, shared by the operators that count or compare words.

Words are runs of bytes other than space and the ASCII controls tab to carriage return, with A-Z
lower-cased. A batch is cut into slices of a few megabytes of text, never inside a document, so a
task's memory follows its longest document and not its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = np.random.default_rng(20_240_611).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Hashes of all words in order; document i holds hashes[starts[i]:starts[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of the batches with their texts, null texts as empty ones."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a large_string array laid end to end, and where each text starts and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of every word; `between` marks the bytes that part words.

    A word never crosses from one text into the next.
    """
    inside = ~between[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    opens[heads] = inside[heads]
    first = np.flatnonzero(opens)
    total = np.append(0, np.cumsum(inside))
    return first, np.diff(np.append(total[first], total[-1]))


def hash_words(texts: pa.Array, between: np.ndarray = SPACES) -> Words:
    """64-bit hash of every word of the texts; `between` marks the bytes that part words."""
    data, starts = text_bytes(texts)
    first, lengths = word_spans(data, starts, between)
    if not len(first):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    codes = BYTE_CODES[LOWER[data[~between[data]]]]
    heads = np.append(0, np.cumsum(lengths)[:-1])
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    codes *= powers[np.arange(len(codes)) - np.repeat(heads, lengths)]
    return Words(mix(np.add.reduceat(codes, heads)), np.searchsorted(first, starts))
