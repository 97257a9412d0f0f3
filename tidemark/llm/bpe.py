"""Byte-level BPE over numpy arrays, and a table that keeps the ids of words a worker has met."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How byte-level BPE splits a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, which the standard library's engine splits faster.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
Ragged = tuple[np.ndarray, np.ndarray]


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable bytes
    stand for themselves, the rest follow from U+0100 in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.specials.values()])
        pieces = [b""] * self.size
        for token, i in vocab.items():
            pieces[i] = token.encode() if token in self.specials else bytes(letters[c] for c in token)
        for token, i in self.specials.items():
            pieces[i] = token.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_starts = np.append(0, np.cumsum([len(p) for p in pieces]))
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.marks = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))))

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text; a special string is one of its own."""
        split = (ASCII_SPLIT if text.isascii() else SPLIT).findall
        if not any(map(text.__contains__, self.specials)):
            return split(text)
        found, end = [], 0
        for mark in self.marks.finditer(text):
            found += [*split(text[end : mark.start()]), mark[0]]
            end = mark.end()
        return found + split(text[end:])

    def merge(self, words: list[str]) -> Ragged:
        """Token ids of pre-tokens, laid end to end, and how many each has.

        All words advance together: in each round every word applies its own lowest-ranked pair, at
        all places where it stands, and words without a known pair leave.
        """
        raw = [w.encode() for w in words]
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), [len(w) for w in raw])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[at] == keys) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], len(self.pairs)), len(self.pairs))
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(heads, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), lengths)
            active = lowest < len(self.pairs)
            done.append((owner[~active], symbols[~active]))
            hit = active & (rank == lowest)
            places = np.flatnonzero(hit)  # in a run of one repeated symbol, every other place merges
            fresh = np.append(True, np.diff(places) != 1)[: len(places)]
            run = np.flatnonzero(fresh)
            places = places[(np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            active[places + 1] = False
            symbols, owner = symbols[active], owner[active]
        owner, symbols = (np.concatenate(x) for x in zip(*done)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        ids, counts = symbols[order].astype(np.int32), np.bincount(owner, minlength=len(words))
        marked = [i for i, w in enumerate(words) if w in self.specials]
        if marked:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in marked:
                parts[i] = np.array([self.specials[words[i]]], np.int32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """flat[starts[i]:starts[i] + counts[i]] for every i, laid end to end."""
    ends = np.cumsum(counts)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


class WordTable:
    """Ids of the words met so far, found through `resolve`.

    Beyond `limit` words the less used half goes, so memory stays bounded and a worker that keeps its
    table from task to task resolves frequent words once.
    """

    def __init__(self, resolve: Callable[[list], Ragged], limit: int = 500_000):
        self.resolve, self.limit = resolve, limit
        self.index: dict = {}
        self.ids, self.counts, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def shrink(self) -> None:
        words = list(self.index)
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.limit // 2])
        starts = np.cumsum(self.counts) - self.counts
        self.ids = gather(self.ids, starts[kept], self.counts[kept])
        self.counts, self.uses = self.counts[kept], self.uses[kept] // 2
        self.index = {words[i]: place for place, i in enumerate(kept.tolist())}

    def learn(self, new: list) -> None:
        """Resolve distinct words that the table lacks."""
        if new:
            ids, counts = self.resolve(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))

    def places(self, texts: Iterable[list]) -> Ragged:
        """Where the words of each text stand in `counts`, laid end to end, and how many words each text has."""
        texts = list(texts)
        if len(self.index) > self.limit:
            self.shrink()
        self.learn(list(set(chain.from_iterable(texts)).difference(self.index)))
        sizes = np.array([len(t) for t in texts])
        places = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        self.uses += np.bincount(places, minlength=len(self.index))
        return places, sizes

    def encode_column(self, words: pa.ListArray) -> Ragged:
        """Like `encode` for an Arrow column of lists of words without line ends; each distinct word becomes a Python string once."""
        if len(self.index) > self.limit:
            self.shrink()
        coded = words.flatten().dictionary_encode()
        whole = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        distinct = pc.binary_join(whole, pa.scalar("\n", coded.dictionary.type))[0].as_py().split("\n") if len(coded.dictionary) else []
        self.learn([word for word in distinct if word not in self.index])
        places = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        self.uses += np.bincount(places, minlength=len(self.index))
        return self.ids_at(places, np.diff(words.offsets.to_numpy()))

    def encode(self, texts: Iterable[list]) -> Ragged:
        """Ids of the texts, laid end to end, and how many each has."""
        return self.ids_at(*self.places(texts))

    def ids_at(self, places: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Ids of the words at `places`, laid end to end, and how many each group of `sizes` words has."""
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[places]
        return gather(self.ids, starts[places], counts), sums(counts, sizes)


@lru_cache(maxsize=1)
def merged_words(path: str) -> WordTable:
    """The worker's table of pre-tokens merged under the vocabulary at `path`."""
    return WordTable(byte_bpe(path).merge)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each consecutive group of `sizes` values."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids, pa.int32()))
