"""Merge operators against a brute-force, one-batch-at-a-time replay on small built rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.merge import apply_ordered_upserts, insert_only, upsert
from tidemark.operators import bars as bar_ops

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
BAR_SCHEMA = ("request_id long, fetched_at timestamp, symbol string, timeframe string, ts timestamp, "
              "open double, low double, high double, close double, volume double")


def test_upsert_overwrites_inserts_and_keeps(spark):
    target = spark.createDataFrame([("A", 1.0, "x"), ("B", 2.0, "y")], "k string, v double, n string")
    source = spark.createDataFrame([("A", None, "x2"), ("C", 3.0, None)], "k string, v double, n string")
    got = {r.k: (r.v, r.n) for r in upsert(target, source, ["k"]).collect()}
    # A source null overwrites the stored value; the target-only key stays.
    assert got == {"A": (None, "x2"), "B": (2.0, "y"), "C": (3.0, None)}


def test_insert_only_never_updates(spark):
    target = spark.createDataFrame([("A", 1.0)], "k string, v double")
    source = spark.createDataFrame([("A", 9.0), ("B", 2.0)], "k string, v double")
    assert [tuple(r) for r in insert_only(target, source, ["k"]).collect()] == [("B", 2.0)]


def _brute_upserts(target: dict, batches: list[list[tuple]]) -> dict:
    table = dict(target)
    for batch in batches:
        reduced = {}
        for k, v in batch:
            reduced[k] = max(reduced.get(k, v), v)
        table.update(reduced)
    return table


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.dictionaries(st.sampled_from("abcde"), st.integers(0, 9), max_size=4),
    batches=st.lists(st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 9)), max_size=6), max_size=4),
)
def test_ordered_upserts_equal_sequential_application(spark, target, batches):
    rows = [(i, k, v) for i, b in enumerate(batches) for k, v in b]
    src = spark.createDataFrame(rows, "b int, k string, v int")
    tgt = spark.createDataFrame(list(target.items()), "k string, v int")
    got = {r.k: r.v for r in apply_ordered_upserts(tgt, src, ["k"], ["b"], ["k", "v"], prefer=["v"]).collect()}
    assert got == _brute_upserts(target, batches)


def _brute_newer_only(stored_marks: dict, batches: list[list[tuple]]) -> set:
    """Apply batches in order: keep rows strictly after the series mark, then move the mark."""
    marks = dict(stored_marks)
    accepted = {}
    for batch in batches:
        mark = marks.get("S")
        for t, close in batch:
            if t is None or (mark is not None and t <= mark):
                continue
            accepted[t] = max(accepted.get(t, close), close)
        times = [t for t, _ in batch if t is not None]
        if times:
            marks["S"] = max([m for m in (mark, max(times)) if m is not None])
    return set(accepted.items())


def _timed(spark, batches):
    rows = []
    for i, batch in enumerate(batches):
        for t, close in batch:
            ts = None if t is None else T0 + dt.timedelta(hours=t)
            rows.append((i, T0 + dt.timedelta(days=1, minutes=i), "S", "1hour", ts, 1.0, 1.0, 1.0, float(close), 1.0))
    return spark.createDataFrame(rows, BAR_SCHEMA)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored_mark=st.one_of(st.none(), st.integers(0, 10)),
    batches=st.lists(
        st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 20)), st.integers(0, 3)), max_size=6),
        min_size=1, max_size=5,
    ),
)
def test_newer_only_replay_equals_sequential_loads(spark, stored_mark, batches):
    timed = _timed(spark, batches)
    target = None
    if stored_mark is not None:
        target = spark.createDataFrame([("S", "1hour", T0 + dt.timedelta(hours=stored_mark))],
                                       "symbol string, timeframe string, date timestamp")
    got = bar_ops.newer_only_load(timed, target)
    got = {(int((r.ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 3600), int(r.close)) for r in got.collect()}
    assert got == _brute_newer_only({} if stored_mark is None else {"S": stored_mark}, batches)


def test_replay_is_idempotent(spark):
    """Loading the same batches again over what they produced adds nothing."""
    timed = _timed(spark, [[(1, 0), (2, 0)], [(2, 1), (3, 0)]])
    first = bar_ops.stored(bar_ops.newer_only_load(timed))
    again = bar_ops.newer_only_load(timed, first)
    assert first.count() == 3 and again.count() == 0


def test_untimed_rows_never_load(spark):
    timed = _timed(spark, [[(None, 0), (4, 0)]])
    got = bar_ops.newer_only_load(timed).where(F.col("ts").isNull())
    assert got.count() == 0


def test_newer_only_load_sorts_out_each_bar_in_one_shuffle(spark):
    """Only marks are shuffled beside the bars: two shuffles for them, and one for each side of their join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = bar_ops.newer_only_load(_timed(spark, [[(1, 1)], [(2, 1)]]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") <= 4
