"""A minimal acyclic automaton that maps frequent words to their token ids.

Words that end alike share states. Every transition carries how many words precede it, so the sum
along a word's path is the word's number, and its ids stand under that number. The arrays lie in one
file each worker maps into memory, shared by all workers of a machine.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.bpe import Ragged, gather

FIELDS = ("keys", "targets", "before", "final", "ids", "starts")


def build(words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Automaton of distinct words, sorted by their bytes; `ids` and `counts` hold their token ids."""
    states: list[tuple[dict[int, int], bool]] = []
    known: dict[tuple, int] = {}
    path: list[tuple[dict[int, int], bool]] = [({}, False)]

    def fold(word: bytes, depth: int) -> None:
        """Replace the states of `word` below `depth` by equal ones that exist already."""
        while len(path) > depth + 1:
            edges, final = path.pop()
            key = (final, *edges.items())
            if key not in known:
                known[key] = len(states)
                states.append((edges, final))
            path[-1][0][word[len(path) - 1]] = known[key]

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        fold(last, shared)
        path += [({}, False) for _ in word[shared:]]
        path[-1] = (path[-1][0], True)
        last = word
    fold(last, 0)
    states.append(path[0])
    size = [0] * len(states)
    keys, targets, before = [], [], []
    for state, (edges, final) in enumerate(states):
        count = int(final)
        for byte, target in edges.items():
            keys.append(state * 256 + byte)
            targets.append(target)
            before.append(count)
            count += size[target]
        size[state] = count
    return {
        "keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64), "before": np.array(before, np.int64),
        "final": np.array([f for _, f in states]), "ids": ids, "starts": np.append(0, np.cumsum(counts)),
    }


def save(automaton: dict[str, np.ndarray], path: str) -> None:
    """Write the arrays one after another, after a header with their types and lengths."""
    with open(path, "wb") as file:
        for name in FIELDS:
            np.save(file, automaton[name])


def load(path: str) -> dict[str, np.ndarray]:
    """Map a saved automaton into memory."""
    found = {}
    with open(path, "rb") as file:
        for name in FIELDS:
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            start = file.tell()
            found[name] = np.memmap(path, dtype, "r", start, shape) if shape[0] else np.zeros(0, dtype)
            file.seek(start + dtype.itemsize * shape[0])
    return found


def find(automaton: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Number of each word, or -1. All words take a step together."""
    lengths = np.array([len(w) for w in words], np.int64)
    data, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
    keys, final = automaton["keys"], automaton["final"]
    state, number = np.full(len(words), len(final) - 1), np.zeros(len(words), np.int64)
    live = np.flatnonzero(lengths > 0)
    for step in range(int(lengths.max(initial=0))):
        live = live[lengths[live] > step]
        if not len(live) or not len(keys):
            break
        wanted = state[live] * 256 + data[starts[live] + step]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        state[live[~hit]] = -1
        live, at = live[hit], at[hit]
        number[live] += automaton["before"][at]
        state[live] = automaton["targets"][at]
    return np.where((state >= 0) & final[state] & (lengths > 0), number, -1)


def ids_of(automaton: dict[str, np.ndarray], numbers: np.ndarray) -> Ragged:
    starts = automaton["starts"]
    counts = starts[numbers + 1] - starts[numbers]
    return gather(automaton["ids"], starts[numbers], counts), counts
