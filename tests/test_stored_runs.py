"""Runs on stored tables: stops between any two writes, repeats, repairs in place, compaction and restarted streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.times import utc_day
from tidemark.operators import bars as ops
from tidemark.operators.gold import daily_bars
from tidemark.plans import bar_runs as runs
from tidemark.plans import bars, listing
from tidemark.sources.landing import EXTRACTION_LOG, SERIES_KEYS
from tidemark.sources.published import Run, Tables, labels

T0 = dt.datetime(2026, 1, 1)
TIMED = "request_id long, fetched_at timestamp, symbol string, timeframe string, ts timestamp, open double, low double, high double, close double, volume double"


def timed(spark, *batches):
    """Made-up batches of (symbol, hour, close)."""
    rows = [(i, T0 + dt.timedelta(days=40, minutes=i), symbol, "1hour", T0 + dt.timedelta(hours=hour), 1.0, 1.0, 1.0, close, 1.0)
            for i, batch in enumerate(batches) for symbol, hour, close in batch]
    return spark.createDataFrame(rows, TIMED)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def closes(df):
    return {(r.symbol, int((r.date - T0).total_seconds() // 3600)): r.close for r in df.collect()}


def assert_in_step(tables):
    """Silver and gold hold what bronze holds, ids are gapless and marks count the rows."""
    bronze, silver = tables.read(runs.BRONZE, runs.BRONZE_SCHEMA), tables.read(runs.SILVER, runs.SILVER_SCHEMA)
    assert same(bronze, silver.drop("id"))
    assert same(silver.select(*SERIES_KEYS, "date", "id"), ops.silver_rows(bronze).select(*SERIES_KEYS, "date", "id"))
    counted = bronze.groupBy(*SERIES_KEYS).agg(F.max("date").alias("mark"), F.count("*").alias("rows"))
    assert same(tables.read(runs.MARKS, runs.MARKS_SCHEMA), counted)
    if runs.GOLD in tables.parts:
        assert same(tables.read(runs.GOLD, runs.GOLD_SCHEMA), daily_bars(silver).select(*runs.GOLD_SCHEMA.fieldNames()))


def test_part_labels_keep_values_apart(spark):
    values = [None, "", " ", "a", "A", "None", "x/y=1", "x%2Fy", "ü" * 300, "ü" * 301, "007", "7"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert len(labels(rows, {"v": F.col("v")})) == len(values)


def test_text_comes_back_from_parts_as_written(spark, tmp_path):
    rows = spark.createDataFrame([(v,) for v in (None, "", " ", "007", "A", "a", "x/y=1")], "v string")
    run = Tables(spark, str(tmp_path)).begin("first")
    assert same(run.append("t", rows, {"v": F.col("v")}), rows)
    run.publish()
    assert same(Tables(spark, str(tmp_path)).read("t", rows.schema), rows)


@pytest.mark.parametrize("writes", range(6))
def test_stop_between_writes_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, writes):
    first, second = timed(spark, [("A", 1, 1.0), ("A", 30, 2.0)]), timed(spark, [("A", 30, 9.0), ("A", 31, 3.0), ("B", 2, 4.0)])
    tables = Tables(spark, str(tmp_path))
    run = tables.begin("one")
    runs.load_newer(run, first)
    run.publish()

    write, done = Run._write, []

    def failing(self, *args):
        if len(done) == writes:
            raise OSError("made-up stop")
        done.append(args[0])
        return write(self, *args)

    monkeypatch.setattr(Run, "_write", failing)
    with pytest.raises(OSError):
        run = tables.begin("two")
        runs.load_newer(run, second)
        run.append("after", first)
        run.append("last", first)
    monkeypatch.undo()

    tables = Tables(spark, str(tmp_path))
    assert tables.names == {"one"} and tables.read(runs.BRONZE, runs.BRONZE_SCHEMA).count() == 2
    run = tables.begin("two")
    runs.load_newer(run, second)
    run.publish()
    with pytest.raises(ValueError):
        Tables(spark, str(tmp_path)).begin("two")
    tables = Tables(spark, str(tmp_path))
    assert closes(tables.read(runs.BRONZE, runs.BRONZE_SCHEMA)) == {("A", 1): 1.0, ("A", 30): 2.0, ("A", 31): 3.0, ("B", 2): 4.0}
    assert tables.read(runs.LOG, EXTRACTION_LOG).count() == 3
    assert_in_step(tables)


def test_later_loads_do_not_read_stored_bars(spark, tmp_path):
    run = Tables(spark, str(tmp_path)).begin("one")
    runs.load_newer(run, timed(spark, [("A", 1, 1.0)]))
    run.publish()
    marks = run.read(runs.MARKS, runs.MARKS_SCHEMA)
    later = ops.newer_only_load(timed(spark, [("A", 2, 1.0)]), stored_marks=marks)
    assert later.count() == 1 and all("/marks/" in f for f in later.inputFiles())


def test_load_numbers_bars_where_it_accepts_them(spark, tmp_path, monkeypatch):
    written, write = {}, Run._write
    monkeypatch.setattr(Run, "_write", lambda run, table, rows, *rest: written.update({table: rows}) or write(run, table, rows, *rest))
    run = Tables(spark, str(tmp_path)).begin("one")
    runs.load_newer(run, timed(spark, [("A", 1, 1.0), ("A", 2, 1.0)], [("A", 2, 5.0), ("A", 3, 1.0)]))
    assert "Exchange" not in written[runs.SILVER]._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in run.read(runs.SILVER, runs.SILVER_SCHEMA).collect()) == [1, 2, 3]


def test_repair_rewrites_only_touched_days(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    run = tables.begin("load")
    runs.load_newer(run, timed(spark, [("A", h, float(h)) for h in (1, 5, 25, 49, 73)] + [("B", h, 0.0) for h in (1, 50)]))
    runs.refresh_gold(run, run.read(runs.BRONZE, runs.BRONZE_SCHEMA))
    run.publish()
    assert_in_step(tables)
    before = {p: f for p, f in tables.parts[runs.BRONZE].items()}

    fixes = timed(spark, [("A", 25, -1.0), ("A", 26, 7.0), ("A", 1, 1.0)], [("A", 25, float("nan")), ("C", 26, 8.0), ("A", 80, 9.0)])
    run = tables.begin("repair")
    changes = runs.repair_bars(run, fixes)
    refreshed = runs.refresh_gold(run, changes)
    run.publish()
    found = {(r.symbol, int((r.date - T0).total_seconds() // 3600)): (r.change, r.old_close) for r in changes.collect()}
    assert found == {("A", 25): ("updated", 25.0), ("A", 26): ("inserted", None), ("C", 26): ("inserted", None), ("A", 80): ("inserted", None)}
    assert {(r.symbol, r.day.day): r.is_new for r in refreshed.collect()} == {("A", 2): False, ("C", 2): True, ("A", 4): False}
    after = tables.parts[runs.BRONZE]
    assert {p for p in after if after[p] != before.get(p)} == {"day-2026-01-02", "day-2026-01-04"}
    assert_in_step(tables)

    stored = dict(tables.parts[runs.BRONZE])
    run = tables.begin("again")
    assert runs.repair_bars(run, fixes).isEmpty() and run.parts[runs.BRONZE] == stored


def test_repair_merges_only_bars_near_changes(spark, tmp_path, monkeypatch):
    run = Tables(spark, str(tmp_path)).begin("load")
    runs.load_newer(run, timed(spark, [("A", h, 1.0) for h in (1, 5, 9)] + [("B", h, 0.0) for h in range(12)]))
    merged, upsert = [], runs.upsert
    monkeypatch.setattr(runs, "upsert", lambda target, *rest: merged.append(closes(target)) or upsert(target, *rest))
    runs.repair_bars(run, timed(spark, [("A", 5, 2.0)]))
    assert merged == [{("A", 5): 1.0}]


def test_gap_fill_updates_nothing(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    run = tables.begin("load")
    runs.load_newer(run, timed(spark, [("A", 1, 1.0), ("A", 9, 2.0)]))
    fill = timed(spark, [("A", 1, 5.0), ("A", 4, 6.0)], [("A", 4, 7.0), ("A", 50, 8.0)])
    assert closes(runs.repair_bars(run, fill, update=False)) == {("A", 4): 6.0, ("A", 50): 8.0}
    run.publish()
    assert closes(tables.read(runs.BRONZE, runs.BRONZE_SCHEMA)) == {("A", 1): 1.0, ("A", 4): 6.0, ("A", 9): 2.0, ("A", 50): 8.0}
    assert_in_step(tables)
    assert runs.repair_bars(tables.begin("again"), fill, update=False).isEmpty()


def test_monthly_loads_resume_and_compact(spark, sf_small, tmp_path):
    rows = bars.timed_bars(spark, sf_small)
    tables = Tables(spark, str(tmp_path))
    runs.load_months(tables, rows.where("fetched_at < '2026-03-01'"))
    runs.load_months(Tables(spark, str(tmp_path)), rows)
    tables = Tables(spark, str(tmp_path))
    assert_in_step(tables)
    bronze = tables.read(runs.BRONZE, runs.BRONZE_SCHEMA)
    assert same(bronze, bars.bars_bronze_load(spark, sf_small))
    assert tables.read(runs.RUNS, runs.RUNS_SCHEMA).count() == 4

    run = tables.begin("split")
    day = {"day": utc_day("date")}
    run.append(runs.BRONZE, bronze.limit(0), day)
    one = "day-2026-04-01"
    some = run.read(runs.BRONZE, runs.BRONZE_SCHEMA, {one})
    run.replace(runs.BRONZE, some.withColumn("slot", F.pmod(F.xxhash64("date"), F.lit(5))), day, {one}, "slot")
    run.append(runs.BRONZE, some, day)
    files = {r.part: r.n for r in runs.part_files(run.read(runs.BRONZE, runs.BRONZE_SCHEMA), day).groupBy("part").agg(F.count("*").alias("n")).collect()}
    crowded, rows_before = {p for p, n in files.items() if n > 1}, run.read(runs.BRONZE, runs.BRONZE_SCHEMA)
    assert one in crowded and runs.compact_bars(run) == crowded
    assert same(rows_before, run.read(runs.BRONZE, runs.BRONZE_SCHEMA)) and runs.compact_bars(run) == set()


def test_monthly_loads_take_the_batches_once(spark, tmp_path):
    """However many runs follow, the received records are computed once."""
    taken = spark.sparkContext.accumulator(0)

    def take(value):
        taken.add(1)
        return value

    rows = timed(spark, [("A", 1, 1.0), ("A", 9, 2.0)], [("A", 10, 3.0)]).coalesce(1)
    runs.load_months(Tables(spark, str(tmp_path)), rows.withColumn("close", F.udf(take, "double")("close")))
    assert taken.value == 3


def test_files_per_day_stay_few(spark, sf_small):
    tables, _ = bars.fetched_tables(spark, sf_small, "files_per_day")
    files = runs.part_files(tables.read(runs.BRONZE, runs.BRONZE_SCHEMA), {"day": utc_day("date")})
    assert files.groupBy("part").count().where("count > 1").isEmpty()


def test_moved_instrument_leaves_its_old_part(spark, tmp_path):
    def snapshot(day, *rows):
        return spark.createDataFrame([(T0 + dt.timedelta(days=day), s, s, 1.0, x, x, "etf") for s, x in rows],
                                     "fetched_at timestamp, symbol string, name string, price double, exchange string, exchangeShortName string, type string")

    tables = Tables(spark, str(tmp_path))
    for name, rows in (("a", [("A", "X"), ("B", "X"), ("C", "Y"), ("D", " 07")]), ("b", [("A", "Y")]), ("c", [("A", "Y")])):
        run = tables.begin(name)
        before = run.parts.get(listing.SILVER)
        listing.refresh_listing(run, snapshot(len(tables.names), *rows))
        run.publish()
    assert tables.parts[listing.SILVER] == before
    found = tables.read(listing.SILVER, listing.SILVER_SCHEMA)
    assert {tuple(r) for r in found.select("symbol", "exchangeShortName", "ID", "rank").collect()} == {
        ("A", "Y", 0, 1), ("B", "X", 1, 1), ("C", "Y", 2, 2), ("D", " 07", 3, 1)}


class MadeUpStop(Exception):
    pass


def interrupted(handler, at, after):
    """The handler, stopped in micro-batch `at`, before or after its own work."""
    def handle(batch, batch_id):
        if batch_id == at and not after:
            raise MadeUpStop
        handler(batch, batch_id)
        if batch_id == at:
            raise MadeUpStop
    return handle
