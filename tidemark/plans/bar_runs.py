"""Runs that bring the stored bar tables up to date: newer bars, repairs, monthly loads and compaction.

Every run changes the bronze, silver and gold tables, the marks and the cursor log in one publication
(see `sources.published`), so a stop at any point leaves them in step, and a repeated run adds nothing.
`marks` holds each series' newest stored time and number of rows. Runs read it in place of the bars,
so that their work follows what arrived and not what is stored. A load that promotes its bars numbers them
once: bronze files then hold the `id` too, which only silver takes over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions.times import utc_day
from tidemark.operators import bars as ops
from tidemark.operators.gold import daily_bars
from tidemark.operators.merge import upsert
from tidemark.plans.workspace import run_folder
from tidemark.sources.landing import BAR_COLUMNS, BAR_VALUES, EXTRACTION_LOG, PRICE_BARS, SERIES_KEYS
from tidemark.sources.published import Run, Tables, labels, part_label

BRONZE, SILVER, GOLD, MARKS, LOG = "bronze/bars", "silver/bars", "gold/bars", "marks", "cursor_log"
REPAIRS, REFRESHED, RUNS = "repairs", "gold/refreshed", "runs"
BRONZE_SCHEMA = StructType(
    [PRICE_BARS["symbol"], PRICE_BARS["timeframe"], StructField("date", TimestampType(), True)]
    + [PRICE_BARS[c] for c in BAR_VALUES]
)
SILVER_SCHEMA = StructType([*BRONZE_SCHEMA.fields, StructField("id", LongType(), True)])
SERIES_FIELDS = [StructField(c, StringType(), True) for c in SERIES_KEYS]
GOLD_SCHEMA = StructType([*SERIES_FIELDS, StructField("day", DateType(), True),
                          *[StructField(c, DoubleType(), True) for c in ("open", "high", "low", "close", "volume")]])
MARKS_SCHEMA = StructType([*SERIES_FIELDS, StructField("mark", TimestampType(), True), StructField("rows", LongType(), True)])
RUNS_SCHEMA = StructType([StructField("month", DateType(), True), *[
    StructField(c, LongType(), True) for c in ("batches", "received", "added", "series", "gold_days", "stored")]])
BY_DAY = ("day",)


class Added(NamedTuple):
    """What a load stored."""

    bronze: DataFrame
    silver: DataFrame | None
    cursors: DataFrame


def split_by(columns: Sequence[str]) -> dict[str, Column]:
    """Partition columns of a bar table; `day` is the UTC day of the bar."""
    return {c: utc_day("date") if c == "day" else F.col(c) for c in columns}


def set_down(rows: DataFrame, job: str) -> DataFrame:
    """Rows written to a new table and read back, so that joins with them are planned by their true size."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def move_marks(run: Run, new_bars: DataFrame) -> None:
    """Count newly stored bars in the marks."""
    added = new_bars.groupBy(*SERIES_KEYS).agg(F.max("date").alias("mark"), F.count(F.lit(1)).alias("rows"))
    both = run.read(MARKS, MARKS_SCHEMA).union(added).groupBy(*SERIES_KEYS)
    run.replace(MARKS, both.agg(F.max("mark").alias("mark"), F.sum("rows").alias("rows")))


def refresh_gold(run: Run, changes: DataFrame, partition_by: Sequence[str] = BY_DAY) -> DataFrame:
    """Rebuild the gold rows of every series and day among `changes`; all others stay as stored.

    Returns the rebuilt rows with `is_new`: whether gold had no row for the series and day. Bars split by other
    columns than the series and day can't be read by day.
    """
    keys, by_day = [*SERIES_KEYS, "day"], {"day": F.col("day")}
    touched = changes.select(*SERIES_KEYS, utc_day("date").alias("day")).distinct()
    a_day = F.expr("interval 24 hours")
    around = ops.series_spans(changes).withColumns({"first": F.col("first") - a_day, "last": F.col("last") + a_day})
    bars, _ = ops.split_by_spans(run.read(SILVER, SILVER_SCHEMA, labels(changes, split_by(partition_by))), set_down(around, "spans"))
    rebuilt = daily_bars(bars.withColumn("day", utc_day("date")).join(touched, keys, "left_semi"))
    days = labels(touched, by_day)
    before = run.read(GOLD, GOLD_SCHEMA, days)
    marked = rebuilt.join(before.select(*keys, F.lit(False).alias("is_new")), keys, "left").withColumn(
        "is_new", F.coalesce("is_new", F.lit(True)))
    refreshed = run.append(REFRESHED, marked)
    kept = before.join(touched, keys, "left_anti")
    run.replace(GOLD, kept.unionByName(refreshed.drop("is_new")), by_day, days)
    return refreshed


def load_newer(run: Run, timed: DataFrame, batch: str = ops.BATCH, order: list[str] | None = None,
               partition_by: Sequence[str] = BY_DAY, promote: bool = True) -> Added:
    """Append the bars newer than their series' mark to bronze and, numbered on, to silver; log the cursors.

    `timed` holds the received records with their bar time; those without one are rejected. Every series that
    received a timed record logs its newest time, whether or not the load accepts it.
    """
    first_load, marks, by = MARKS not in run.parts, run.read(MARKS, MARKS_SCHEMA), split_by(partition_by)
    known = None if first_load else marks
    if promote:
        numbered = run.append(BRONZE, ops.numbered_load(timed, batch, order, known), by)
        bronze, silver = numbered.select(*BAR_COLUMNS), run.append(SILVER, numbered, by, laid_out=True)
    else:
        bronze, silver = run.append(BRONZE, ops.stored(ops.newer_only_load(timed, batch=batch, order=order, stored_marks=known)), by), None
    # On the first load, a series' newest received time is always accepted: its cursor can be read from bronze.
    cursors = ops.cursor_rows(bronze, "date") if first_load else ops.cursor_rows(timed.where(F.col(ops.TIME).isNotNull()))
    logged = run.append(LOG, cursors.select(*EXTRACTION_LOG.fieldNames()))
    move_marks(run, bronze)
    return Added(bronze, silver, logged)


def repair_bars(run: Run, timed: DataFrame, batch: str = ops.BATCH, order: list[str] | None = None,
                partition_by: Sequence[str] = BY_DAY, update: bool = True) -> DataFrame:
    """Bring corrected and missing bars into bronze and silver; returns the changes (see `operators.bars.changed_bars`).

    With `update`, a series and time takes the values of its last batch, else only missing bars are filled in, from
    their first batch, and nothing stored is rewritten in bronze. Else only parts that hold a changed bar are, and in silver also those with later
    bars of a series that got new ones, whose ids move on. Of these parts, only bars between a series' first and last
    change are shuffled to meet the changes; all others are copied from where they lie.
    """
    by, load = split_by(partition_by), ops.upsert_load if update else ops.insert_only_load
    incoming = ops.stored(load(timed, batch, order))
    stored = run.read(BRONZE, BRONZE_SCHEMA)
    if BRONZE in run.parts:
        incoming = set_down(incoming, "incoming")
        stored = run.read(BRONZE, BRONZE_SCHEMA, labels(incoming, by))
        stored, _ = ops.split_by_spans(stored, set_down(ops.series_spans(incoming), "spans"))
    changes = ops.changed_bars(stored, incoming)
    changes = run.append(REPAIRS, changes if update else changes.where("change = 'inserted'"))
    if changes.isEmpty():
        return changes
    touched, new_rows = labels(changes, by), changes.select(*BAR_COLUMNS)
    inserted, marks = changes.where("change = 'inserted'"), run.read(MARKS, MARKS_SCHEMA)
    if update and BRONZE in run.parts:
        near, far = ops.split_by_spans(run.read(BRONZE, BRONZE_SCHEMA, touched), set_down(ops.series_spans(changes), "spans"))
        run.replace(BRONZE, far, by, touched, laid_out=True)
        run.append(BRONZE, upsert(near, new_rows, [*SERIES_KEYS, "date"]), by)
    else:
        run.append(BRONZE, new_rows, by)

    if SILVER in run.parts:
        # The ids of a series move on from its first new bar, so its span has no end then.
        no_end = F.when(F.count_if(F.col("change") == "inserted") == 0, F.max("date"))
        spans = set_down(changes.groupBy(*SERIES_KEYS).agg(F.min("date").alias("first"), no_end.alias("last")), "spans")
        if not inserted.isEmpty():
            later, _ = ops.split_by_spans(run.read(BRONZE, BRONZE_SCHEMA), spans)
            touched |= labels(later, by)
        bars, _ = ops.split_by_spans(run.read(BRONZE, BRONZE_SCHEMA, touched), spans)
        near, far = ops.split_by_spans(run.read(SILVER, SILVER_SCHEMA, touched), spans)
        run.replace(SILVER, far, by, touched, laid_out=True)
        run.append(SILVER, ops.renumbered(bars, near, inserted, marks), by)
    move_marks(run, inserted)
    return changes


def load_months(tables: Tables, timed: DataFrame) -> None:
    """Load fetched batches month by month (UTC) from bronze to gold, one run per month, oldest first.

    Months that are done already are skipped, so a stopped load goes on where it ended. Each run stores one row
    about itself in the table `runs`. The batches are first stored by month, so that a run reads its own month only.
    """
    month = F.date_format(F.trunc(utc_day("fetched_at"), "month"), "yyyy-MM-dd")
    path, left = run_folder(tables.spark, "months"), timed.withColumn("month", month).where(F.col("month").isNotNull())
    if tables.names:
        left = left.where(~F.col("month").isin(*tables.names))
    left.write.partitionBy("month").parquet(path)
    staged = tables.spark.read.schema(left.schema).parquet(path)
    for (name,) in staged.select("month").distinct().orderBy("month").collect():
        run, received = tables.begin(name), staged.where(F.col("month") == name)
        added = load_newer(run, received).bronze
        days = refresh_gold(run, added)
        batches, rows = received.agg(F.count_distinct(ops.BATCH), F.count(F.lit(1))).first()
        new, series = added.agg(F.count(F.lit(1)), F.count_distinct(*SERIES_KEYS)).first()
        stored = run.read(MARKS, MARKS_SCHEMA).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        summary = (date.fromisoformat(name), batches, rows, new, series, days.count(), stored)
        run.append(RUNS, tables.spark.createDataFrame([summary], RUNS_SCHEMA))
        run.publish()


def part_files(bars: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Data files of a bar table with the part they belong to: (part, path, bytes)."""
    return bars.select(part_label(by).alias("part"), F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_size").alias("bytes")).distinct()


def compact_bars(run: Run, partition_by: Sequence[str] = BY_DAY, target_bytes: int = 128 << 20) -> set[str]:
    """Merge the files of every part of bronze that has more than one for each started `target_bytes`.

    Returns the parts that were rewritten; the files of all others stay.
    """
    by = split_by(partition_by)
    crowded = part_files(run.read(BRONZE, BRONZE_SCHEMA), by).groupBy("part").agg(
        F.count(F.lit(1)).alias("files"), F.ceil(F.sum("bytes") / target_bytes).alias("allowed")).where("files > allowed")
    parts = {row.part for row in crowded.select("part").collect()}
    if parts:
        rows = run.read(BRONZE, BRONZE_SCHEMA, parts).withColumn("part", part_label(by)).join(crowded, "part")
        slot = F.pmod(F.xxhash64(*SERIES_KEYS, "date"), "allowed").alias("slot")
        run.replace(BRONZE, rows.select(*BAR_COLUMNS, slot), by, parts, "slot")
    return parts
