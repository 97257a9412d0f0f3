"""Listing loads on small built snapshots: null keys, repeated symbols, fills, numbering, idempotency."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.operators import listing as ops

SCHEMA = ("fetched_at timestamp, request_id bigint, symbol string, name string, price double, exchange string, "
          "exchangeShortName string, type string")
T1 = dt.datetime(2026, 1, 5, 12)
T2 = dt.datetime(2026, 1, 6, 12)


def _snapshots(spark):
    nan = float("nan")
    rows = [
        (T1, 1, "AAA.L", "Alpha", 10.0, "London", "LSE", "etf"),
        (T1, 1, "AAA.L", "Alpha", 12.0, "London", "LSE", "etf"),   # repeated symbol, higher price wins
        (T1, 1, None, "No key", 5.0, "London", "LSE", "etf"),      # rejected
        (T1, 1, "BBB", None, None, None, None, "etf"),             # null price filled, exchange missing
        (T1, 1, "aaa.L", "lower case is another key", nan, "London", "LSE", "etf"),
        (T2, 2, "AAA.L", None, -0.0, "London", "LSE", "etf"),      # a source null overwrites
        (T2, 2, "CCC.DE", "Gamma", 3.0, "Xetra", "XETRA", "etf"),
        (T2, 2, " ", "blank key is valid", 1.0, "Xetra", "XETRA", "etf"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_bronze_load_rules(spark):
    got = {r.symbol: r for r in ops.bronze_from_snapshots(_snapshots(spark)).collect()}
    assert set(got) == {"AAA.L", "aaa.L", "BBB", "CCC.DE", " "}
    assert got["AAA.L"].name is None and got["AAA.L"].price == 0.0
    assert got["BBB"].price == 0.0 and got["aaa.L"].price == 0.0
    assert got["CCC.DE"].price == 3.0


def test_rejects_and_loaded_rows_cover_the_input(spark):
    snaps = _snapshots(spark)
    assert ops.key_rejects(snaps).count() + ops.keyed_rows(snaps).count() == snaps.count()
    assert [r.reason for r in ops.key_rejects(snaps).collect()] == ["null_symbol"]


def test_applying_a_snapshot_again_changes_nothing(spark):
    snaps = _snapshots(spark)
    once = ops.bronze_from_snapshots(snaps)
    again = ops.bronze_from_snapshots(snaps.where(F.col("fetched_at") == T2), once)
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_repeated_symbol_keeps_greatest_price(spark):
    reduced = ops.bronze_from_snapshots(_snapshots(spark).where(F.col("fetched_at") == T1))
    assert reduced.where(F.col("symbol") == "AAA.L").first().price == 12.0


def test_silver_fills_and_numbers(spark, tmp_path):
    silver = ops.silver_from_bronze(ops.bronze_from_snapshots(_snapshots(spark)), str(tmp_path / "ranges")).collect()
    assert sorted(r.ID for r in silver) == list(range(len(silver)))
    by_symbol = sorted(silver, key=lambda r: r.symbol.encode())
    assert [r.ID for r in by_symbol] == list(range(len(silver)))
    bbb = next(r for r in silver if r.symbol == "BBB")
    assert bbb.exchangeShortName == "Nan" and bbb.name == "Nan" and bbb.rank == 1
    groups = {}
    for r in by_symbol:
        groups.setdefault(r.exchangeShortName, []).append(r.rank)
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in groups.values())
    assert not any(isinstance(r.price, float) and math.isnan(r.price) for r in silver)
