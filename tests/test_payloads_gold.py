"""Payload checks, merge edge cases, daily bars and streamed loads on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import gold
from tidemark.operators.bars import revision_sizes
from tidemark.operators.merge import insert_only, upsert
from tidemark.operators.sorting import sort_optional
from tidemark.plans import bars, listing
from tidemark.sources.cursor_log import compacted

BODIES = {
    '[{"date": "a", "date": "b"}]': None, "[[1]]": None, '[{"date": null}, 3]': None, ' [{"open": 1}] ': None,
    '[{"date": "a"}] <html>': "not_json", "[{}]]": "not_json", "[{}]}": "not_json", "[{}], [{}]": "not_json",
    '[{"date": "a"': "not_json", "": "not_json", "  ": "not_json", "<html>": "not_json", None: "not_json",
    '{"Error": "x"}': "not_array", "[]": "empty",
}


def _responses(spark):
    rows = [(i, body) for i, body in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id long, body string").selectExpr(
        "response_id", "response_id as request_id", "'historical-chart/1min/X' as endpoint", "'X' as symbol",
        "'1min' as timeframe", "200 as status", "body", "timestamp'2026-01-05' as received_at")


def test_merges_with_null_repeated_and_absent(spark):
    target = spark.createDataFrame([("A", 1, "x"), ("B", 2, "y")], "k string, v int, extra string")
    source = spark.createDataFrame([("B", None), ("C", 3), (None, 4)], "k string, v int")
    assert {tuple(r) for r in upsert(target, source, ["k"]).collect()} == {("A", 1, "x"), ("B", None, "y"), ("C", 3, None)}
    repeated = spark.createDataFrame([("A", 9), ("C", 3), ("C", 5), (None, 4)], "k string, v int")
    assert [tuple(r) for r in insert_only(target, repeated, ["k"], ["v"]).collect()] == [("C", 5)]


def test_optional_sort(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int").coalesce(1)
    assert [r.v for r in sort_optional(df, "v").collect()] == [2, 1, None]
    assert [r.v for r in sort_optional(df, "v", ascending=True).collect()] == [1, 2, None]
    assert [r.v for r in sort_optional(df, "other").collect()] == [2, None, 1]


def test_daily_bars_and_performance(spark):
    nan = float("nan")
    rows = [("X", "1hour", f"2026-01-{day} {hour}:00:00", *values) for day, hour, *values in [
        ("05", "01", None, 5.0, 1.0, 10.0, 1.0), ("05", "02", 2.0, nan, 0.5, 20.0, nan), ("05", "23", 3.0, 4.0, 2.0, nan, 2.0),
        ("06", "00", 1.0, 1.0, 1.0, 10.0, None), ("07", "00", 1.0, 1.0, 1.0, 30.0, -1.0), ("08", "00", nan, nan, nan, nan, nan)]]
    silver = spark.createDataFrame(rows, "symbol string, timeframe string, date string, open double, high double, "
                                         "low double, close double, volume double").withColumn("date", F.col("date").cast("timestamp"))
    daily = gold.daily_bars(silver)
    found = {r.day.day: tuple(r)[3:] for r in daily.collect()}
    assert found == {5: (2.0, 5.0, 0.5, 20.0, 3.0), 6: (1.0, 1.0, 1.0, 10.0, None), 7: (1.0, 1.0, 1.0, 30.0, -1.0), 8: (None,) * 5}
    (row,) = gold.performance(daily).collect()
    assert (row.days, row.first_day, row.last_day) == (3, dt.date(2026, 1, 5), dt.date(2026, 1, 7))
    assert [row.total_return, row.max_drawdown, row.volatility] == pytest.approx([0.5, 0.5, 2.5 / 2**0.5])


def test_revision_sizes(spark):
    rows = [(1, 1, 10.0, 5.0), (1, 1, 12.0, None), (2, 2, 99.0, 7.0), (3, 3, 9.0, 5.0)]
    fetched = spark.createDataFrame(rows, "request_id long, fetched_at int, close double, volume double").selectExpr(
        "*", "'X' as symbol", "'1min' as timeframe", "timestamp'2026-01-05' as ts")
    (row,) = revision_sizes(fetched, fetched.selectExpr("symbol", "timeframe", "ts as date").distinct()).collect()
    assert tuple(row) == ("X", "1min", 1, 3.0, 3.0, 0.0, 0.0)


def test_compaction_is_repeatable(spark, sf_small):
    once = bars.cursor_log_compaction(spark, sf_small)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, compacted(once).collect()))
    assert once.count() == once.select("proceso", "symbol", "timeframe").distinct().count()


def test_moves_are_listed_as_changes(spark, sf_small):
    moved = listing.listing_price_moves(spark, sf_small).where("change <> 0").select("fetched_at", "symbol")
    changed = listing.listing_snapshot_changes(spark, sf_small).where("change = 'changed'").select("fetched_at", "symbol")
    assert not moved.isEmpty() and moved.exceptAll(changed).isEmpty()


def test_sorted_tables_have_gapless_places(spark, sf_small):
    tables = bars.response_tables_sorted(spark, sf_small).groupBy("response_id").agg(
        F.count("*").alias("n"), F.max("place").alias("last"), F.countDistinct("place").alias("places"))
    assert not tables.isEmpty() and tables.where("n <> last or n <> places").isEmpty()
