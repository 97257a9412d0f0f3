"""Repair the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant
turns. Turns are kept, given another role, deleted or inserted; blank turns and repeated ones must go.
All ways to edit a conversation form a lattice of (turns read, last role written). Two Dijkstra
searches, one from its start and one from its sound ends, meet in the middle and go on until no
crossing of equal cost is left open; the alphabetically first of all cheapest edit sequences wins.

A conversation passes through a task as one letter per turn; its texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_BLANK = r"[^\x20\x09-\x0D]"
CUT_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Last role written (0: none yet) and the next one, by initial, that keeps the order sound.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
EDIT = "struct<edit: string, place: bigint, role: string>"

Node = tuple[int, int]
Step = tuple[Node, int, str]


def steps_from(turns: str, node: Node) -> Iterator[Step]:
    """Edits possible at a node: (next node, cost, letter)."""
    read, last = node
    turn = turns[read] if read < len(turns) else None
    if turn:
        yield (read + 1, last), DELETE, "D"
    for role in "sua":
        state = NEXT.get((last, role))
        if state is None:
            continue
        if role != "s":
            yield (read, state), INSERT, "I"
        if turn and turn != "-":
            extra = TRUNCATED if turn.isupper() else 0
            if turn.lower() == role:
                yield (read + 1, state), extra, "K"
            elif role != "s":
                yield (read + 1, state), REROLE + extra, "R"


def steps_to(turns: str, node: Node) -> Iterator[Step]:
    """Edits that lead to a node: (node before, cost, letter)."""
    read, last = node
    for before in [(read, state) for state in range(4)] + [(read - 1, state) for state in range(4) if read]:
        for after, cost, letter in steps_from(turns, before):
            if after == node:
                yield before, cost, letter


@lru_cache(1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest edits, alphabetically first among equals.

    `turns` has one letter per turn: its role's initial, `x` for any other role, upper case if its text
    is cut off, or `-` if it must be deleted.
    """
    start = (0, 0)
    costs: list[dict[Node, int]] = [{start: 0}, {(len(turns), state): 0 for state in SOUND_ENDS}]
    heaps = [[(0, node) for node in side] for side in costs]
    moves: list[Callable[[str, Node], Iterator[Step]]] = [steps_from, steps_to]
    settled: list[set[Node]] = [set(), set()]
    best = 0 if start in costs[1] else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0] < heaps[0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        for other, price, _ in moves[side](turns, node):
            total = cost + price
            if total < costs[side].get(other, total + 1):
                costs[side][other] = total
                heappush(heaps[side], (total, other))
            if other in costs[1 - side]:
                crossing = total + costs[1 - side][other]
                best = crossing if best is None else min(best, crossing)

    # Nodes settled from the start that lie on a cheapest path, found from the crossings backwards.
    (behind, ahead), forward = costs, settled[0]
    open_nodes = [n for n in forward if n in ahead and behind[n] + ahead[n] == best or any(
        after in ahead and behind[n] + price + ahead[after] == best for after, price, _ in steps_from(turns, n))]
    useful = set(open_nodes)
    while open_nodes:
        node = open_nodes.pop()
        for before, price, _ in steps_to(turns, node):
            if before in forward and before not in useful and behind[before] + price == behind[node]:
                useful.add(before)
                open_nodes.append(before)

    node, spent, letters = start, 0, []
    while node[0] < len(turns) or node[1] not in SOUND_ENDS:
        letter, price, node = min(
            (letter, price, after) for after, price, letter in steps_from(turns, node)
            if after in ahead and spent + price + ahead[after] == best
            or after in useful and spent + price == behind[after])
        spent += price
        letters.append(letter)
    return best or 0, "".join(letters)


def edit_list(turns: str, letters: str) -> list[dict]:
    """The edits one by one: their letter, the place of the turn they treat (from 1) and the role they set."""
    edits, place, last = [], 0, 0
    for letter in letters:
        place += letter != "I"
        if letter == "D":
            edits.append({"edit": letter, "place": place, "role": None})
            continue
        role = turns[place - 1].lower() if letter == "K" else "a" if last == 2 else "u"
        last = NEXT[last, role]
        edits.append({"edit": letter, "place": None if letter == "I" else place, "role": None if letter == "K" else ROLES[role]})
    return edits


def examined_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault: (conv_id, turn, role, text, place, fault).

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns go by `turn`, nulls first,
    then by role and text; `place` counts them from 1. `fault` is `blank` for a text without a visible character,
    `duplicate` for a role and text seen earlier in the conversation, `truncated` if the last visible character
    is none of `.!?`, else null. A null role or text reads as one space.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = clean.withColumn("place", F.row_number().over(order).cast("long"))
    return placed.withColumn(
        "fault",
        F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(F.col("text").rlike(CUT_OFF), "truncated"))


def _grouped(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Rows of sorted batches, one by one."""
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in columns])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plan(conv_id: int, turns: bytearray) -> pa.RecordBatch:
        cost, letters = cheapest_edits(turns.decode())
        row = {"conv_id": conv_id, "cost": cost, "audit": letters, "edits": edit_list(turns.decode(), letters)}
        return pa.RecordBatch.from_pylist([row], schema)

    edit = pa.struct([("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit))])
    current, turns, ready = None, bytearray(), []
    for conv_id, letter in _grouped(batches, ["conv_id", "letter"]):
        if turns and conv_id != current:
            ready.append(plan(current, turns))
            turns = bytearray()
            if len(ready) == 1000:
                yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
                ready = []
        current = conv_id
        turns += letter.encode()
    if turns:
        ready.append(plan(current, turns))
        yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]


def repair_plans(examined: DataFrame) -> DataFrame:
    """Cheapest edits of every conversation: (conv_id, cost, audit, edits).

    `audit` has one letter per edit, in order: Keep, Rerole, Delete or Insert.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(
        F.when(F.col("fault") == "truncated", F.upper(F.when(initial.isin("s", "u", "a"), initial).otherwise("x")))
        .otherwise(F.when(initial.isin("s", "u", "a"), initial).otherwise("x")))
    return (
        examined.select("conv_id", "place", letter.alias("letter")).repartition("conv_id")
        .sortWithinPartitions("conv_id", "place").select("conv_id", "letter")
        .mapInArrow(_plans, f"conv_id bigint, cost bigint, audit string, edits array<{EDIT}>")
    )


def repaired_turns(examined: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, role, text), inserted turns with empty text."""
    edits = plans.select("conv_id", F.posexplode("edits").alias("position", "e")).where("e.edit <> 'D'").select(
        "conv_id", F.col("position").cast("long"), F.col("e.place").alias("place"), F.col("e.role").alias("new_role"))
    old = examined.select("conv_id", "place", "role", "text")
    return edits.join(old, ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows])],
                                          ["conv_id", "sha256"])

    current, digest, ready = None, None, []
    for conv_id, role, text in _grouped(batches, ["conv_id", "role", "text"]):
        if digest is None or conv_id != current:
            if digest is not None:
                ready.append((current, digest.hexdigest()))
            current, digest = conv_id, hashlib.sha256()
        else:
            digest.update(b"\n")
        digest.update(f"{role}:{text}".encode())
        if len(ready) == 10_000:
            yield batch(ready)
            ready = []
    if digest is not None:
        yield batch([*ready, (current, digest.hexdigest())])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines: (conv_id, sha256), read in order of `position` as a stream."""
    return (
        turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
        .mapInArrow(_digests, "conv_id bigint, sha256 string")
    )


def fault_report(examined: DataFrame) -> DataFrame:
    """Faults per conversation: (conv_id, gaps, blank, duplicate, truncated, illegal).

    `gaps` counts the turn numbers missing between the first and last; `illegal` the neighbouring turns whose
    roles don't follow system-user, user-assistant or assistant-user.
    """
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    return examined.withColumn("pair", F.concat(before, initial)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
