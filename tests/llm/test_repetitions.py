"""Periodic runs against a comparison of all periods and starts."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm.repetitions import collapse_runs, find_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1_500):
        texts = []
        for _ in range(draw.randrange(1, 4)):
            words = draw.choices(range(draw.choice([1, 2, 3, 8])), k=draw.randrange(0, 60))
            if draw.random() < 0.6:
                words[draw.randrange(len(words) + 1) : 0] = draw.choices(range(9), k=draw.randrange(1, 12)) * draw.randrange(2, 9)
            texts.append(words)
        names = np.array([w for words in texts for w in words], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        starts = np.cumsum([0, *[len(words) for words in texts]])
        want = [(s + start, length, p) for start, words in zip(starts, texts) for s, length, p in all_runs(words)]
        assert [tuple(r) for r in find_runs(names, owner).tolist()] == want


def test_collapsed_texts(spark):
    long_run = " ".join(f"w{i % 7_001}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b c"), (5, "x no no\nno no no  no y"), (6, "a b a b a b a b"), (7, long_run),
            (8, "a b a b a b a b"), (9, "a a a a a a a a a a a a")]
    documents = spark.createDataFrame([(d, t, "other") for d, t in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.n_words, r.collapsed) for r in collapse_runs(documents).collect()}
    assert found == {
        1: ([], 0, ""), 2: ([], 0, ""), 3: ([], 0, ""), 4: ([], 3, "a b c"), 5: ([(1, 6, 1)], 8, "x no y"),
        6: ([(0, 8, 2)], 8, "a b"), 7: ([(0, 60_000, 7_001)], 60_000, " ".join(f"w{i}" for i in range(7_001))),
        8: ([(0, 8, 2)], 8, "a b"), 9: ([(0, 6, 1)], 6, "a a"),
    }
    assert collapse_runs(documents.limit(0)).count() == 0
