"""Bar-time parsing, zone handling and gapless numbering on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.times import (
    bar_time,
    on_grid,
    parse_wall_lenient,
    parse_wall_strict,
    utc_day,
    wall_to_instant,
)
from tidemark.operators.numbering import CHUNK, number_rows, placed_in_ranges

UTC = dt.timezone.utc


def _instants(spark, texts_zones):
    df = spark.createDataFrame(texts_zones, "d string, z string")
    return [r.t for r in df.select(bar_time("d", "z").alias("t")).collect()]


def test_lenient_and_strict_parsing(spark):
    texts = ["2026-01-05 10:00:00", "2026-01-05 10:00:00.000", "2026-02-30 10:00:00", "2026-01-05",
             "2026-01-05T10:00:00Z", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select(parse_wall_lenient("d").alias("l"), parse_wall_strict("d").alias("s")).collect()
    lenient = [r.l is not None for r in rows]
    strict = [r.s is not None for r in rows]
    assert lenient == [True, True, False, False, False, False, False, False]
    assert strict == [True, False, False, False, False, False, False, False]


def test_wall_times_become_utc_instants_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-01-05 10:00:00", "America/New_York")], "d string, z string")
        micros = df.select(F.unix_micros(bar_time("d", "z"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2026, 1, 5, 15, tzinfo=UTC).timestamp() * 1_000_000)


def test_daylight_saving_changes(spark):
    # New York moved to summer time at 2026-03-08 02:00 local; London at 2026-03-29 01:00.
    got = _instants(spark, [
        ("2026-03-08 01:30:00", "America/New_York"),
        ("2026-03-08 03:30:00", "America/New_York"),
        ("2026-03-29 00:30:00", "Europe/London"),
        ("2026-03-29 02:30:00", "Europe/London"),
    ])
    want = [dt.datetime(2026, 3, 8, 6, 30), dt.datetime(2026, 3, 8, 7, 30),
            dt.datetime(2026, 3, 29, 0, 30), dt.datetime(2026, 3, 29, 1, 30)]
    assert got == want


def test_gap_wall_time_moves_forward(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00",)], "d string")
    t = df.select(wall_to_instant(parse_wall_lenient("d"), F.lit("America/New_York")).alias("t")).first().t
    assert t == dt.datetime(2026, 3, 8, 7, 30)


def test_grid_and_day(spark):
    df = spark.createDataFrame(
        [("2026-01-05 10:00:00", "1hour"), ("2026-01-05 10:00:07", "1hour"), ("2026-01-05 10:15:00", "15min"),
         ("2026-01-05 23:59:00", "1min"), ("2026-01-05 04:00:00", "4hour"), ("2026-01-05 06:00:00", "4hour")],
        "d string, tf string",
    ).withColumn("t", bar_time("d", F.lit("UTC")))
    rows = df.select(on_grid("t", "tf").alias("g"), utc_day("t").alias("day")).collect()
    assert [r.g for r in rows] == [True, False, True, True, True, False]
    assert {r.day for r in rows} == {dt.date(2026, 1, 5)}


def test_numbering_is_gapless_and_independent_of_chunking(spark, tmp_path):
    rows = [(g, i) for g in ("a", "b", "c") for i in range(0, 300, 3 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    plain = {(r.g, r.v): r.n for r in number_rows(df, "n", ["v"], within=["g"]).collect()}
    placed = placed_in_ranges(df, ["v"], str(tmp_path / "ranges"), ranges=7)
    assert placed.select(CHUNK).distinct().count() > 1
    chunked = number_rows(placed, "n", ["v"], within=["g"], chunk=F.col(CHUNK))
    chunked = {(r.g, r.v): r.n for r in chunked.collect()}
    assert plain == chunked
    for g in ("a", "b", "c"):
        ns = sorted(n for (k, _), n in plain.items() if k == g)
        assert ns == list(range(1, len(ns) + 1))
    assert all(plain[(g, v)] < plain[(g, w)] for (g, v) in plain for (h, w) in plain if g == h and v < w)


def test_global_numbering_from_zero_with_offset(spark, tmp_path):
    df = spark.createDataFrame([(f"S{i:03d}",) for i in range(57)], "k string")
    got = number_rows(placed_in_ranges(df, ["k"], str(tmp_path / "ranges"), ranges=6), "ID", ["k"], chunk=F.col(CHUNK), start=0)
    got = sorted((r.k, r.ID) for r in got.collect())
    assert [n for _, n in got] == list(range(57))
    shifted = number_rows(df.withColumn("base", F.lit(100).cast("long")), "id", ["k"], offset="base")
    assert sorted(r.id for r in shifted.collect()) == list(range(101, 158))
