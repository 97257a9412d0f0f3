"""Periodic runs of words in texts, and texts with their repetitions removed.

A run is a stretch of words in which words a period apart are identical, at least four periods and
six words long, that can't be made longer. Every word of a run occurs at least four times in it, so:

1. Words that occur fewer than `COPIES` times within their segment (at first, their text) can't be in
   a run. They split the segment, and its parts are counted anew until every word left is frequent.
2. The surviving segments are scanned for lags. A stretch of 1, 2, 4, ... words starting inside a run
   comes next exactly one period later, if it is as long as the period. So a run shows as consecutive
   places with the same distance to the next equal stretch, whatever its length.

Whole slices of texts go through each step at once; memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import text_slices

COPIES = 4
SHORTEST = 6
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def frequent_segments(names: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and segment numbers of the words that stay once rare words have split all segments.

    `names` numbers the words, `segment` the texts they belong to, in order.
    """
    place, width, done = np.arange(len(names)), int(names.max(initial=0)) + 1, []
    while len(place):
        _, which, counts = np.unique(segment * width + names[place], return_inverse=True, return_counts=True)
        frequent = counts[which] >= COPIES
        split = np.zeros(int(segment[-1]) + 1, bool)
        split[segment[~frequent]] = True
        stable = ~split[segment]
        done.append(place[stable])
        open_places = frequent & ~stable
        place, segment = place[open_places], segment[open_places]
        if len(place):
            heads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(segment) != 0)))
            lengths = np.diff(np.append(heads, len(place)))
            long_enough = np.repeat(lengths >= SHORTEST, lengths)
            place, segment = place[long_enough], np.repeat(np.arange(len(heads)), lengths)[long_enough]
    return np.sort(np.concatenate(done)) if done else place


def find_runs(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Runs as rows (start, length, period), by start and then period.

    `names` numbers the words of several texts laid end to end, `text` the text of each word, in order.
    """
    place = frequent_segments(names, text)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    segment = np.cumsum(np.append(False, (np.diff(place) != 1) | (text[place[1:]] != text[place[:-1]])))
    name = np.unique(segment * (int(names.max()) + 1) + names[place], return_inverse=True)[1]
    lookup, found, size = np.full(len(names) + 1, -1), [], 1
    while len(place):
        # Distance from each stretch of `size` words to the next equal one; 0 for the last of its kind.
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        lag = np.zeros(len(place), np.int64)
        lag[order[:-1][again]] = (place[order[1:]] - place[order[:-1]])[again]
        heads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(lag) != 0)))
        period = lag[heads]
        length = place[np.append(heads[1:], len(place)) - 1] - place[heads] + size + period
        is_run = (2 * period > size) & (period <= size) & (length >= np.maximum(SHORTEST, COPIES * period))
        found.append(np.column_stack([place[heads], length, period])[is_run])
        # Stretches twice as long: both halves must occur again.
        repeated = lag > 0
        repeated[order[1:][again]] = True
        place, name = place[repeated], name[repeated]
        lookup[:] = -1
        lookup[place] = np.arange(len(place))
        second = lookup[np.minimum(place + size, len(names))]
        whole = second >= 0
        place, name = place[whole], name[whole] * (int(name.max(initial=0)) + 1) + name[second[whole]]
        name = np.unique(name, return_inverse=True)[1]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        split = [t.encode().split() for t in texts.to_pylist()]
        sizes = np.array([len(words) for words in split], np.int64)
        starts = np.append(0, np.cumsum(sizes))
        flat = pa.array([w for words in split for w in words], pa.large_binary())
        runs = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(split)), sizes))
        change = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change) == 0
        owner = np.searchsorted(starts, runs[:, 0], "right") - 1
        ends = np.searchsorted(owner, np.arange(len(split) + 1))
        collapsed = [
            b" ".join(words if i == j else compress(words, kept[start:])).decode()
            for words, start, i, j in zip(split, starts, ends[:-1], ends[1:])]
        fields = [pa.array(c) for c in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes),
             pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
             pa.array(collapsed, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text: (doc_id, n_words, runs, collapsed).

    `documents` has a long `doc_id` and `text`; other columns are ignored, and repeated rows are treated one by
    one. `runs` lists (start, length, period) in words, numbered from 0. `collapsed` holds the words, joined by
    one space, without those that a run repeats: each run keeps its first period. Null texts and texts without
    words have no runs and collapse to the empty text. An empty table gives an empty result.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id bigint, n_words bigint, runs array<{RUN}>, collapsed string")
