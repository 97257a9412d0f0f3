"""Price-bar jobs over a landing folder: incremental loads into bronze and silver, and their reports.

The bronze load replays every fetched batch in (fetched_at, request_id)
order, appending per series only bars strictly newer than the stored mark.
Bars, marks and one cursor row per series are published together, so a
rerun after a stop appends nothing (see `bar_runs`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import instant_to_utc_wall, minutes_between, parse_wall_lenient, parse_wall_strict
from tidemark.functions.times import utc_day, utc_wall_to_instant, wall_to_instant
from tidemark.operators import bars as ops
from tidemark.operators.gold import daily_bars
from tidemark.operators.sorting import sorted_places
from tidemark.plans.bar_runs import (
    BRONZE,
    BRONZE_SCHEMA,
    BY_DAY,
    GOLD,
    RUNS,
    RUNS_SCHEMA,
    Added,
    compact_bars,
    load_months,
    load_newer,
    part_files,
    repair_bars,
)
from tidemark.plans.workspace import run_folder, utc_session
from tidemark.sources import cursor_log
from tidemark.sources.landing import BAR_COLUMNS, BAR_VALUES, SERIES_KEYS, read_landing
from tidemark.sources.published import Tables, part_label
from tidemark.sources.responses import (
    CHART_PREFIX,
    RESPONSE_REASON_SQL,
    RESPONSES_TO_RECORDS_SQL,
    bar_records,
    classify,
    rejects,
)
from tidemark.sources.tables import write_table

FRESHNESS_AS_OF = "2026-04-05 00:00:00"
RUN_DAY = "2026-04-05"
RUN_TIME = datetime(2026, 4, 5, 6, 17, 0)


def timed_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fetched bars with their series zone and bar time `ts`."""
    utc_session(spark)
    bars = ops.batch_arrivals(read_landing(spark, landing_dir, "price_bars"), staging=run_folder(spark, "arrivals"))
    tracked = read_landing(spark, landing_dir, "tracked_series")
    return ops.with_bar_time(bars, tracked)


def fetched_tables(spark: SparkSession, landing_dir: str, job: str, partition_by: Sequence[str] = BY_DAY,
                   promote: bool = True, gold: bool = False) -> tuple[Tables, Added]:
    """New tables with every fetched batch loaded, as one run."""
    tables = Tables(spark, run_folder(spark, job))
    run = tables.begin("fetched")
    added = load_newer(run, timed_bars(spark, landing_dir), partition_by=partition_by, promote=promote)
    if gold:
        run.replace(GOLD, daily_bars(added.silver), {"day": F.col("day")})
    run.publish()
    return tables, added


def untimed_counts(bars: DataFrame) -> DataFrame:
    """Rows per series that no load takes for want of a bar time."""
    return bars.where(parse_wall_lenient("date").isNull()).groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("rejected"))


def bars_bronze_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze after every fetched batch; the rows rejected for want of a bar time are counted per series beside it."""
    tables, added = fetched_tables(spark, landing_dir, "bars_bronze", partition_by=(), promote=False)
    write_table(untimed_counts(read_landing(spark, landing_dir, "price_bars")), f"{tables.folder}/quarantine/untimed_bars")
    return added.bronze


def bars_silver_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver after every fetched batch."""
    return fetched_tables(spark, landing_dir, "bars_silver", partition_by=())[1].silver


def landed_timed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records of usable landed historical-chart responses, timed with their series zones."""
    responses = read_landing(spark, landing_dir, "api_responses")
    tracked = read_landing(spark, landing_dir, "tracked_series")
    return ops.with_bar_time(bar_records(responses), tracked)


LANDED_ORDER = ["received_at", "response_id"]


def landed_run(spark: SparkSession, landing_dir: str, job: str, promote: bool = False) -> Added:
    """The landed responses as the next run after all fetched batches; returns what it stored."""
    tables, _ = fetched_tables(spark, landing_dir, job, promote=promote)
    return ingest_landed(spark, landing_dir, tables, "landed", promote=promote)


def ingest_landed(spark: SparkSession, landing_dir: str, tables: Tables, name: str, partition_by: Sequence[str] = BY_DAY,
                  promote: bool = True) -> Added:
    """Load the landed responses into the stored tables as the run `name`: quarantine, bars, then cursors."""
    run = tables.begin(name)
    run.append("quarantine/responses", rejects(read_landing(spark, landing_dir, "api_responses")))
    added = load_newer(run, landed_timed(spark, landing_dir), "response_id", LANDED_ORDER, partition_by, promote)
    run.publish()
    return added


def bars_landed_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    return landed_run(spark, landing_dir, "bars_landed").bronze


def bars_cursor_advance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cursor rows that the landed run logs: newest bar time per series over usable, dated records."""
    return landed_run(spark, landing_dir, "bars_cursors").cursors


def bars_silver_increment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver rows that the landed run adds."""
    return landed_run(spark, landing_dir, "bars_silver_increment", promote=True).silver


def bars_insert_only_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gap-filling load: every key from the first batch holding it, never updated."""
    tables = Tables(spark, run_folder(spark, "bars_insert_only"))
    run = tables.begin("fetched")
    repair_bars(run, timed_bars(spark, landing_dir), partition_by=(), update=False)
    run.publish()
    return tables.read(BRONZE, BRONZE_SCHEMA)


def bars_landed_repair(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Corrections and gap fills that the landed responses bring to the stored bars."""
    tables, _ = fetched_tables(spark, landing_dir, "bars_repair")
    run = tables.begin("repair")
    changes = repair_bars(run, landed_timed(spark, landing_dir), "response_id", LANDED_ORDER)
    run.publish()
    return changes


def run_summary(spark: SparkSession, landing_dir: str, tables: Tables, name: str, partition_by: Sequence[str] = BY_DAY,
                as_of: datetime | None = None) -> DataFrame:
    """Load the landed responses as the run `name` and report per series what it did.

    `as_of` is the run time, by default now. The cursor log of the landing folder is read as the one before the run.
    """
    added = ingest_landed(spark, landing_dir, tables, name, partition_by)
    responses = classify(read_landing(spark, landing_dir, "api_responses")).where(
        F.col("endpoint").startswith(CHART_PREFIX)).dropna(subset=SERIES_KEYS)
    answers = responses.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("responses"), F.count("reason").alias("rejected"))
    records = landed_timed(spark, landing_dir).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col(ops.TIME).isNull()).alias("untimed"))
    stored = added.bronze.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("added"))
    log = read_landing(spark, landing_dir, "extraction_log").unionByName(added.cursors)
    windows = cursor_log.request_windows(
        cursor_log.latest_cursors(log, read_landing(spark, landing_dir, "tracked_series"), as_of), as_of)
    report = answers
    for part in (records, stored, added.cursors.select(*SERIES_KEYS, F.col("fecha_extraccion").alias("cursor")),
                 windows.select(*SERIES_KEYS, F.col("from_day").alias("next_from_day"))):
        report = report.join(part, SERIES_KEYS, "left")
    return report.select(*SERIES_KEYS, "responses", "rejected", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "untimed", "added")], "cursor", "next_from_day")


def bars_run_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    tables, _ = fetched_tables(spark, landing_dir, "bars_run")
    return run_summary(spark, landing_dir, tables, "landed", as_of=RUN_TIME)


def bars_load_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the fetched history in monthly runs and return one row about each."""
    tables = Tables(spark, run_folder(spark, "bars_by_month"))
    load_months(tables, timed_bars(spark, landing_dir))
    return tables.read(RUNS, RUNS_SCHEMA)


def bars_table_compact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge the files that monthly appends left in the stored bars; one row per day with its files before and after."""
    tables = Tables(spark, run_folder(spark, "bars_compact"))
    load_months(tables, timed_bars(spark, landing_dir))
    day, run = {"day": utc_day("date")}, tables.begin("compaction")

    def files(name: str) -> DataFrame:
        return part_files(tables.read(BRONZE, BRONZE_SCHEMA), day).groupBy("part").agg(F.count(F.lit(1)).alias(name))

    before = files("files_before")
    compact_bars(run)
    run.publish()
    rows = tables.read(BRONZE, BRONZE_SCHEMA).groupBy(day["day"].alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return rows.withColumn("part", part_label({"day": F.col("day")})).join(before, "part").join(
        files("files_after"), "part").select("day", "rows", "files_before", "files_after")


def bars_upsert_corrections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Correction load: every key from the last batch holding it."""
    folder = run_folder(spark, "bars_upsert")
    rows = ops.stored(ops.upsert_load(timed_bars(spark, landing_dir)))
    write_table(rows, f"{folder}/bronze/bars")
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/bronze/bars")


def bars_merge_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.merge_audit(timed_bars(spark, landing_dir))


def bars_late_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.late_batches(timed_bars(spark, landing_dir))


def bars_gap_fill_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    timed = timed_bars(spark, landing_dir)
    inserted = ops.insert_only_load(timed)
    newer = ops.newer_only_load(timed).select(*SERIES_KEYS, F.col(ops.TIME).alias("date"))
    rows = ops.fill_gap_rows(inserted, newer)
    return rows.select(*SERIES_KEYS, F.col(ops.TIME).alias("date"), *BAR_VALUES, "request_id")


def series_high_water_mark(spark: SparkSession, landing_dir: str) -> DataFrame:
    bronze = bars_bronze_load(spark, landing_dir)
    return bronze.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("oldest"), F.max("date").alias("newest")
    )


def bars_revision_sizes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each series' revised bars moved between their first and last fetch."""
    revised = ops.revisions(timed_bars(spark, landing_dir))
    fetched = ops.with_bar_time(read_landing(spark, landing_dir, "price_bars"), read_landing(spark, landing_dir, "tracked_series"))
    return ops.revision_sizes(fetched, revised)


def cursor_log_compaction(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the cursor log, reduced to one row per process and series, as a new table; the log itself stays."""
    path = f"{run_folder(spark, 'cursor_log_compaction')}/cursor_log"
    rows = cursor_log.compacted(read_landing(spark, landing_dir, "extraction_log"))
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def response_tables_sorted(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each landed bar payload as a table sorted by bar time, oldest first."""
    records = bar_records(read_landing(spark, landing_dir, "api_responses")).withColumn("date", parse_wall_lenient("date"))
    return sorted_places(records, ["response_id"], "position", "date", ascending=True).select("response_id", "place", "position", "date")


def bars_write_partitioned(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bronze bars written in one part per UTC day and read back with their day."""
    return fetched_tables(spark, landing_dir, "bars_partitioned", promote=False)[1].bronze.withColumn("day", utc_day("date"))


def bars_gap_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.gap_report(bars_bronze_load(spark, landing_dir))


def bars_gap_refetch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Requests that would fetch the bars missing inside the stored series again."""
    return ops.refetch_requests(bars_gap_report(spark, landing_dir), read_landing(spark, landing_dir, "tracked_series"))


def bars_off_grid_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.off_grid_rows(bars_bronze_load(spark, landing_dir))


def bars_daily_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.daily_completeness(bars_bronze_load(spark, landing_dir))


def bars_quality_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Failing fetched rows with their reasons, written to a quarantine table and read back."""
    folder = run_folder(spark, "bars_quarantine")
    failing = ops.quality_quarantine(timed_bars(spark, landing_dir))
    write_table(failing, f"{folder}/quarantine/bars")
    return spark.read.parquet(f"{folder}/quarantine/bars")


def bars_revisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.revisions(timed_bars(spark, landing_dir))


def bars_duplicate_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    utc_session(spark)
    return ops.duplicate_records(read_landing(spark, landing_dir, "price_bars"))


def profile_bad_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.bad_date_profile(timed_bars(spark, landing_dir))


def batch_cursor(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.batch_cursors(timed_bars(spark, landing_dir))


def parse_bar_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    bars = read_landing(spark, landing_dir, "price_bars")
    texts = bars.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("date", "rows", parse_wall_lenient("date").alias("lenient"), parse_wall_strict("date").alias("strict"))


def localize_bar_times(spark: SparkSession, landing_dir: str) -> DataFrame:
    utc_session(spark)
    bars = read_landing(spark, landing_dir, "price_bars")
    tracked = read_landing(spark, landing_dir, "tracked_series")
    keys = bars.select(*SERIES_KEYS, "date").distinct().withColumn("local", parse_wall_lenient("date"))
    keys = keys.where(F.col("local").isNotNull())
    zoned = keys.join(ops.series_zones(tracked), SERIES_KEYS, "left").withColumn(
        "source_tz", F.coalesce("source_tz", F.lit("UTC"))
    )
    utc = wall_to_instant("local", "source_tz")
    offset = minutes_between(utc_wall_to_instant("local"), utc).cast("int")
    return zoned.select(*SERIES_KEYS, "date", "source_tz", "local", utc.alias("utc"), offset.alias("offset_minutes"))


def series_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    bronze = bars_bronze_load(spark, landing_dir)
    tracked = read_landing(spark, landing_dir, "tracked_series")
    as_of = utc_wall_to_instant(F.lit(FRESHNESS_AS_OF).cast("timestamp_ntz"))
    return ops.freshness(bronze, tracked, as_of)


def backfill_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    bronze = bars_bronze_load(spark, landing_dir)
    tracked = read_landing(spark, landing_dir, "tracked_series")
    return ops.backfill_plan(bronze, tracked, RUN_DAY)


def series_fetch_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    utc_session(spark)
    return ops.fetch_history(read_landing(spark, landing_dir, "price_bars"))


def untracked_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.untracked(read_landing(spark, landing_dir, "price_bars"), read_landing(spark, landing_dir, "tracked_series"))


def tracked_series_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return ops.series_conflicts(read_landing(spark, landing_dir, "tracked_series"))


def cursor_latest_per_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    log = read_landing(spark, landing_dir, "extraction_log")
    tracked = read_landing(spark, landing_dir, "tracked_series")
    return cursor_log.latest_cursors(log, tracked, RUN_TIME)


def request_window_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cursor_log.request_windows(cursor_latest_per_series(spark, landing_dir), RUN_TIME)


def cursor_mark_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    log = read_landing(spark, landing_dir, "extraction_log")
    logged = cursor_log.logged_cursors(log)
    bronze = bars_bronze_load(spark, landing_dir)
    marks = bronze.groupBy(*SERIES_KEYS).agg(F.max("date").alias("_mark"))
    joined = logged.join(marks, SERIES_KEYS)
    mark = instant_to_utc_wall("_mark")
    drift = minutes_between(utc_wall_to_instant(mark), utc_wall_to_instant("logged"))
    return joined.select(*SERIES_KEYS, "logged", mark.alias("mark"), drift.alias("drift_minutes"))


def response_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unusable landed responses with their reason, written to a quarantine table and read back."""
    utc_session(spark)
    folder = run_folder(spark, "response_rejects")
    write_table(rejects(read_landing(spark, landing_dir, "api_responses")), f"{folder}/quarantine/responses")
    return spark.read.parquet(f"{folder}/quarantine/responses")


def responses_to_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    utc_session(spark)
    records = bar_records(read_landing(spark, landing_dir, "api_responses"))
    return records.select("response_id", "position", *SERIES_KEYS, "date", *BAR_VALUES)


def response_retries(spark: SparkSession, landing_dir: str) -> DataFrame:
    from tidemark.sources.responses import retries

    return retries(read_landing(spark, landing_dir, "api_responses"))


__all__ = [name for name in dir() if not name.startswith("_")] + ["BAR_COLUMNS"]


# Reference SQL (DuckDB dialect, UTC session) stating what the incremental bar load returns.

# Bar time: date text in the series' zone (its entry with the smallest series_id, else UTC);
# a batch is placed at its earliest fetch time.
TIMED_BARS_SQL = r"""
WITH zones AS (
    SELECT symbol, timeframe, arg_min(source_tz, series_id) AS tz FROM tracked_series GROUP BY symbol, timeframe
), arrivals AS (
    SELECT request_id, min(fetched_at) AS arrived FROM price_bars GROUP BY request_id
)
SELECT b.* REPLACE (a.arrived AS fetched_at), CASE WHEN regexp_full_match(b.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                 THEN timezone(coalesce(z.tz, 'UTC'), try_cast(b.date AS TIMESTAMP)) END AS ts
FROM price_bars b JOIN arrivals a USING (request_id) LEFT JOIN zones z USING (symbol, timeframe)
"""

# Per batch with timed rows: its arrival, timed row count, oldest and newest time, and the series
# mark when it arrives (the newest time of all earlier batches).
BATCH_MARKS_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), batches AS (
    SELECT symbol, timeframe, request_id, fetched_at, count(*) AS timed_rows, min(ts) AS oldest, max(ts) AS newest
    FROM timed WHERE ts IS NOT NULL GROUP BY symbol, timeframe, request_id, fetched_at
)
SELECT *, max(newest) OVER (PARTITION BY symbol, timeframe ORDER BY fetched_at, request_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
FROM batches
"""

# Rows each batch adds: timed rows strictly newer than its mark, one per time (greatest values
# among differing copies), with the batch's request_id.
BARS_ACCEPTED_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), marks AS ({BATCH_MARKS_SQL}), accepted AS (
    SELECT t.*, row_number() OVER (
        PARTITION BY t.symbol, t.timeframe, t.ts
        ORDER BY t.open DESC NULLS LAST, t.low DESC NULLS LAST, t.high DESC NULLS LAST,
                 t.close DESC NULLS LAST, t.volume DESC NULLS LAST) AS pick
    FROM timed t JOIN marks m USING (symbol, timeframe, request_id)
    WHERE t.ts IS NOT NULL AND (m.mark IS NULL OR t.ts > m.mark)
)
SELECT request_id, symbol, timeframe, ts, open, low, high, close, volume FROM accepted WHERE pick = 1
"""

BARS_BRONZE_SQL = f"""
SELECT symbol, timeframe, ts AS date, open, low, high, close, volume FROM ({BARS_ACCEPTED_SQL})
"""

SERIES_HIGH_WATER_MARK_SQL = f"""
SELECT symbol, timeframe, count(*) AS rows, min(date) AS oldest, max(date) AS newest
FROM ({BARS_BRONZE_SQL}) GROUP BY symbol, timeframe
"""

# Insert-only replay: per series and time, the row of the first batch holding it.
BARS_INSERT_ONLY_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timeframe, ts
        ORDER BY fetched_at, request_id, open DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) AS pick
    FROM timed WHERE ts IS NOT NULL
)
SELECT symbol, timeframe, ts AS date, open, low, high, close, volume FROM ranked WHERE pick = 1
"""

# Upsert replay: per series and time, the row of the last batch holding it.
BARS_UPSERT_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timeframe, ts
        ORDER BY fetched_at DESC, request_id DESC, open DESC NULLS LAST, low DESC NULLS LAST,
                 high DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS pick
    FROM timed WHERE ts IS NOT NULL
)
SELECT symbol, timeframe, ts AS date, open, low, high, close, volume FROM ranked WHERE pick = 1
"""

# Silver: every bronze row numbered by date within its series from 1.
BARS_SILVER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY date) AS id FROM ({BARS_BRONZE_SQL})
"""

# Per batch with a timed row: its newest bar time and number of timed rows.
BATCH_CURSOR_SQL = f"""
SELECT request_id, symbol, timeframe, max(ts) AS cursor, count(*) AS timed_rows
FROM ({TIMED_BARS_SQL}) WHERE ts IS NOT NULL GROUP BY request_id, symbol, timeframe
"""

BARS_MERGE_AUDIT_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), marks AS ({BATCH_MARKS_SQL}), acc AS (
    SELECT request_id, symbol, timeframe, count(*) AS accepted FROM ({BARS_ACCEPTED_SQL})
    GROUP BY request_id, symbol, timeframe
), per_batch AS (
    SELECT t.request_id, t.symbol, t.timeframe, count(*) AS rows,
           count(*) FILTER (WHERE t.ts IS NULL) AS untimed,
           count(*) FILTER (WHERE t.ts IS NOT NULL AND m.mark IS NOT NULL AND t.ts <= m.mark) AS not_newer,
           count(*) FILTER (WHERE t.ts IS NOT NULL AND (m.mark IS NULL OR t.ts > m.mark)) AS newer
    FROM timed t LEFT JOIN marks m USING (symbol, timeframe, request_id)
    GROUP BY t.request_id, t.symbol, t.timeframe
)
SELECT p.request_id, p.symbol, p.timeframe, p.rows, p.untimed, p.not_newer,
       p.newer - coalesce(a.accepted, 0) AS repeated, coalesce(a.accepted, 0) AS accepted
FROM per_batch p LEFT JOIN acc a USING (request_id, symbol, timeframe)
"""

BARS_LATE_BATCHES_SQL = f"""
SELECT request_id, symbol, timeframe, fetched_at, timed_rows, oldest, newest, mark
FROM ({BATCH_MARKS_SQL}) WHERE mark IS NOT NULL AND newest <= mark
"""

# Keys in several batches with differing values; first/last close by batch order (then close).
BARS_REVISIONS_SQL = f"""
SELECT symbol, timeframe, ts AS date,
       count(DISTINCT (coalesce(CAST(open AS VARCHAR), '~'), coalesce(CAST(low AS VARCHAR), '~'),
                       coalesce(CAST(high AS VARCHAR), '~'), coalesce(CAST(close AS VARCHAR), '~'),
                       coalesce(CAST(volume AS VARCHAR), '~'))) AS versions,
       count(DISTINCT request_id) AS batches,
       first(close ORDER BY fetched_at, request_id, close NULLS FIRST) AS first_close,
       last(close ORDER BY fetched_at, request_id, close NULLS FIRST) AS last_close
FROM ({TIMED_BARS_SQL}) WHERE ts IS NOT NULL
GROUP BY symbol, timeframe, ts HAVING batches > 1 AND versions > 1
"""

BARS_PROFILE_BAD_DATES_SQL = f"""
SELECT request_id, symbol, timeframe, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) FILTER (WHERE date IS NOT NULL AND ts IS NULL) AS unparsed
FROM ({TIMED_BARS_SQL}) GROUP BY request_id, symbol, timeframe
HAVING null_dates + unparsed > 0
"""

SERIES_FETCH_HISTORY_SQL = """
WITH per_batch AS (
    SELECT symbol, timeframe, request_id, count(*) AS n, min(fetched_at) AS f0, max(fetched_at) AS f1
    FROM price_bars GROUP BY symbol, timeframe, request_id
)
SELECT symbol, timeframe, count(*) AS batches, sum(n) AS rows, min(f0) AS first_fetch, max(f1) AS last_fetch,
       max(n) AS max_batch_rows
FROM per_batch GROUP BY symbol, timeframe
"""

UNTRACKED_BARS_SQL = """
WITH entries AS (SELECT symbol, timeframe, bool_or(enabled) AS any_enabled FROM tracked_series GROUP BY symbol, timeframe)
SELECT b.symbol, b.timeframe, count(*) AS rows, any_value(e.any_enabled) IS NOT NULL AS has_disabled_entry
FROM price_bars b LEFT JOIN entries e USING (symbol, timeframe)
GROUP BY b.symbol, b.timeframe HAVING NOT coalesce(any_value(e.any_enabled), false)
"""

TRACKED_SERIES_CONFLICTS_SQL = """
SELECT symbol, timeframe, count(*) AS entries, count(*) FILTER (WHERE enabled) AS enabled_entries,
       list(series_id ORDER BY series_id) AS series_ids, list(DISTINCT source_tz ORDER BY source_tz) AS tz_values
FROM tracked_series GROUP BY symbol, timeframe HAVING count(*) > 1
"""

# Bar grid: step per timeframe in minutes; a grid time is a whole number of steps after a UTC midnight.
_GRID_SQL = f"""
WITH steps(timeframe, step) AS (
    VALUES ('1min', 1), ('15min', 15), ('30min', 30), ('1hour', 60), ('4hour', 240), ('1day', 1440)
)
SELECT b.*, s.step, CAST(s.step AS BIGINT) * 60000000 AS step_us,
       epoch_us(b.date) % 86400000000 % (CAST(s.step AS BIGINT) * 60000000) AS offset_us
FROM ({BARS_BRONZE_SQL}) b JOIN steps s USING (timeframe)
"""

BARS_OFF_GRID_ROWS_SQL = f"""
SELECT symbol, timeframe, date, offset_us // 1000000 AS offset_seconds FROM ({_GRID_SQL}) WHERE offset_us <> 0
"""

BARS_GAP_REPORT_SQL = f"""
WITH grid AS (SELECT * FROM ({_GRID_SQL}) WHERE offset_us = 0), bounds AS (
    SELECT symbol, timeframe, any_value(step) AS step, min(date) AS lo, max(date) AS hi
    FROM grid GROUP BY symbol, timeframe HAVING count(*) >= 2
), slots AS (
    SELECT symbol, timeframe, unnest(generate_series(lo, hi, to_minutes(step))) AS missing FROM bounds
)
SELECT s.symbol, s.timeframe, s.missing FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.symbol = s.symbol AND g.timeframe = s.timeframe AND g.date = s.missing)
"""

BARS_DAILY_COMPLETENESS_SQL = f"""
WITH grid AS ({_GRID_SQL}), bounds AS (
    SELECT symbol, timeframe, any_value(step_us) AS step_us, min(date) AS oldest, max(date) AS newest,
           epoch_us(min(date) FILTER (WHERE offset_us = 0)) AS glo, epoch_us(max(date) FILTER (WHERE offset_us = 0)) AS ghi
    FROM grid GROUP BY symbol, timeframe
), days AS (
    SELECT symbol, timeframe, step_us, glo, ghi,
           unnest(generate_series(CAST(oldest AS DATE), CAST(newest AS DATE), INTERVAL 1 DAY)) AS day_ts
    FROM bounds
), spans AS (
    SELECT *, CAST(day_ts AS DATE) AS day, greatest(epoch_us(day_ts), glo) AS lo,
           least(epoch_us(day_ts) + 86400000000 - step_us, ghi) AS hi
    FROM days
), per_day AS (
    SELECT symbol, timeframe, CAST(date AS DATE) AS day, count(*) FILTER (WHERE offset_us = 0) AS present,
           count(*) FILTER (WHERE offset_us <> 0) AS off_grid
    FROM grid GROUP BY symbol, timeframe, CAST(date AS DATE)
)
SELECT s.symbol, s.timeframe, s.day,
       CASE WHEN s.glo IS NULL OR s.hi < s.lo THEN 0 ELSE (s.hi - s.lo) // s.step_us + 1 END AS expected,
       coalesce(p.present, 0) AS present, coalesce(p.off_grid, 0) AS off_grid
FROM spans s LEFT JOIN per_day p USING (symbol, timeframe, day)
"""

BARS_QUALITY_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT request_id, symbol, timeframe, date,
           open IS NULL OR isnan(open) OR low IS NULL OR isnan(low) OR high IS NULL OR isnan(high)
               OR close IS NULL OR isnan(close) AS no_price,
           low > least(open, close) AS low_above, high < greatest(open, close) AS high_below,
           coalesce(volume < 0, false) AS neg_volume, ts IS NULL AS no_time
    FROM ({TIMED_BARS_SQL})
), listed AS (
    SELECT request_id, symbol, timeframe, date, list_sort(list_filter([
        CASE WHEN NOT no_price AND low_above THEN 'low_above_body' END,
        CASE WHEN NOT no_price AND high_below THEN 'high_below_body' END,
        CASE WHEN no_price THEN 'missing_price' END,
        CASE WHEN neg_volume THEN 'negative_volume' END,
        CASE WHEN no_time THEN 'no_time' END], lambda x: x IS NOT NULL)) AS reasons
    FROM checked
)
SELECT * FROM listed WHERE len(reasons) > 0
"""

# Records of usable landed chart responses with their bar time (series zone as for fetched bars).
LANDED_TIMED_SQL = rf"""
WITH zones AS (
    SELECT symbol, timeframe, arg_min(source_tz, series_id) AS tz FROM tracked_series GROUP BY symbol, timeframe
)
SELECT r.*, a.received_at,
       CASE WHEN regexp_full_match(r.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
            THEN timezone(coalesce(z.tz, 'UTC'), try_cast(r.date AS TIMESTAMP)) END AS ts
FROM ({RESPONSES_TO_RECORDS_SQL}) r JOIN (SELECT response_id, received_at FROM api_responses) a USING (response_id)
LEFT JOIN zones z ON z.symbol = r.symbol AND z.timeframe = r.timeframe
"""

# The landed run over bronze: each response is a batch in (received_at, response_id) order, starting
# from bronze's per-series marks; only the rows it adds.
BARS_LANDED_INGEST_SQL = f"""
WITH timed AS ({LANDED_TIMED_SQL}),
stored AS (SELECT symbol, timeframe, max(date) AS stored_mark FROM ({BARS_BRONZE_SQL}) GROUP BY symbol, timeframe),
batches AS (
    SELECT symbol, timeframe, response_id, received_at, max(ts) AS newest
    FROM timed WHERE ts IS NOT NULL GROUP BY symbol, timeframe, response_id, received_at
), running AS (
    SELECT *, max(newest) OVER (PARTITION BY symbol, timeframe ORDER BY received_at, response_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_mark
    FROM batches
), marks AS (
    SELECT r.symbol, r.timeframe, r.response_id, greatest(r.run_mark, s.stored_mark) AS mark
    FROM running r LEFT JOIN stored s USING (symbol, timeframe)
), accepted AS (
    SELECT t.*, row_number() OVER (
        PARTITION BY t.symbol, t.timeframe, t.ts
        ORDER BY t.open DESC NULLS LAST, t.low DESC NULLS LAST, t.high DESC NULLS LAST,
                 t.close DESC NULLS LAST, t.volume DESC NULLS LAST) AS pick
    FROM timed t JOIN marks m USING (symbol, timeframe, response_id)
    WHERE t.ts IS NOT NULL AND (m.mark IS NULL OR t.ts > m.mark)
)
SELECT symbol, timeframe, ts AS date, open, low, high, close, volume FROM accepted WHERE pick = 1
"""

BARS_CURSOR_ADVANCE_SQL = f"""
SELECT timezone('UTC', max(ts)) AS fecha_extraccion, 'extraccion incremental' AS proceso, symbol, timeframe
FROM ({LANDED_TIMED_SQL}) WHERE ts IS NOT NULL GROUP BY symbol, timeframe
"""

# New silver rows after the landed run: ids continue from each series' silver count.
BARS_SILVER_INCREMENT_SQL = f"""
WITH stored AS (SELECT symbol, timeframe, count(*) AS base FROM ({BARS_BRONZE_SQL}) GROUP BY symbol, timeframe)
SELECT n.*, coalesce(s.base, 0) + row_number() OVER (PARTITION BY n.symbol, n.timeframe ORDER BY n.date) AS id
FROM ({BARS_LANDED_INGEST_SQL}) n LEFT JOIN stored s USING (symbol, timeframe)
"""

_LENIENT_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_STRICT_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

PARSE_BAR_TIMES_SQL = f"""
SELECT date, count(*) AS rows,
       CASE WHEN regexp_full_match(date, '{_LENIENT_RE}') THEN try_cast(date AS TIMESTAMP) END AS lenient,
       CASE WHEN regexp_full_match(date, '{_STRICT_RE}') THEN try_cast(date AS TIMESTAMP) END AS strict
FROM price_bars GROUP BY date
"""

LOCALIZE_BAR_TIMES_SQL = f"""
WITH zones AS (
    SELECT symbol, timeframe, arg_min(source_tz, series_id) AS tz FROM tracked_series GROUP BY symbol, timeframe
), walls AS (
    SELECT DISTINCT b.symbol, b.timeframe, b.date, coalesce(z.tz, 'UTC') AS source_tz,
           try_cast(b.date AS TIMESTAMP) AS local
    FROM price_bars b LEFT JOIN zones z USING (symbol, timeframe)
    WHERE regexp_full_match(b.date, '{_LENIENT_RE}') AND try_cast(b.date AS TIMESTAMP) IS NOT NULL
)
SELECT *, timezone(source_tz, local) AS utc,
       CAST((epoch_us(local) - epoch_us(timezone(source_tz, local))) // 60000000 AS INTEGER) AS offset_minutes
FROM walls
"""

SERIES_FRESHNESS_SQL = f"""
WITH steps(timeframe, step) AS (
    VALUES ('1min', 1), ('15min', 15), ('30min', 30), ('1hour', 60), ('4hour', 240), ('1day', 1440)
), enabled AS (SELECT DISTINCT symbol, timeframe FROM tracked_series WHERE enabled),
newest AS (SELECT symbol, timeframe, max(date) AS newest FROM ({BARS_BRONZE_SQL}) GROUP BY symbol, timeframe),
lagged AS (
    SELECT e.symbol, e.timeframe, n.newest,
           CAST(floor((epoch_us(TIMESTAMPTZ '{FRESHNESS_AS_OF}+00') - epoch_us(n.newest)) / 60000000) AS BIGINT) AS lag_minutes,
           s.step
    FROM enabled e LEFT JOIN newest n USING (symbol, timeframe) LEFT JOIN steps s USING (timeframe)
)
SELECT symbol, timeframe, newest, lag_minutes, newest IS NULL OR lag_minutes > step * 3 AS stale FROM lagged
"""

BACKFILL_PLAN_SQL = f"""
WITH starts AS (
    SELECT symbol, timeframe, min(start_from) AS start FROM tracked_series
    WHERE enabled AND start_from IS NOT NULL GROUP BY symbol, timeframe
), oldest AS (SELECT symbol, timeframe, min(date) AS oldest FROM ({BARS_BRONZE_SQL}) GROUP BY symbol, timeframe)
SELECT s.symbol, s.timeframe, s.start AS from_day, coalesce(CAST(o.oldest AS DATE), DATE '{RUN_DAY}') AS to_day
FROM starts s LEFT JOIN oldest o USING (symbol, timeframe)
WHERE o.oldest IS NULL OR o.oldest > timezone('UTC', CAST(s.start AS TIMESTAMP))
"""

# Log rows of the incremental process (name trimmed, any case), legacy global rows left out.
_PROCESS_ROWS_SQL = """
SELECT * FROM extraction_log
WHERE lower(trim(proceso)) = 'extraccion incremental' AND symbol IS NOT NULL AND timeframe IS NOT NULL
"""

CURSOR_LATEST_SQL = f"""
WITH enabled AS (SELECT symbol, timeframe, min(start_from) AS start FROM tracked_series WHERE enabled GROUP BY symbol, timeframe),
logged AS (SELECT symbol, timeframe, max(fecha_extraccion) AS logged FROM ({_PROCESS_ROWS_SQL}) GROUP BY symbol, timeframe)
SELECT e.symbol, e.timeframe,
       coalesce(l.logged, CAST(e.start AS TIMESTAMP), TIMESTAMP '{RUN_TIME:%Y-%m-%d %H:%M:%S}') AS cursor,
       CASE WHEN l.logged IS NOT NULL THEN 'log' WHEN e.start IS NOT NULL THEN 'start_from' ELSE 'run_time' END AS source
FROM enabled e LEFT JOIN logged l USING (symbol, timeframe)
"""

REQUEST_WINDOW_PLAN_SQL = f"""
SELECT symbol, timeframe, 'historical-chart/' || timeframe || '/' || symbol AS endpoint,
       CAST(cursor AS DATE) AS from_day, DATE '{RUN_TIME:%Y-%m-%d}' AS to_day
FROM ({CURSOR_LATEST_SQL})
"""

CURSOR_MARK_DRIFT_SQL = f"""
WITH logged AS (SELECT symbol, timeframe, max(fecha_extraccion) AS logged FROM ({_PROCESS_ROWS_SQL}) GROUP BY symbol, timeframe),
marks AS (SELECT symbol, timeframe, timezone('UTC', max(date)) AS mark FROM ({BARS_BRONZE_SQL}) GROUP BY symbol, timeframe)
SELECT l.symbol, l.timeframe, l.logged, m.mark,
       CAST(floor((epoch_us(m.mark) - epoch_us(l.logged)) / 60000000) AS BIGINT) AS drift_minutes
FROM logged l JOIN marks m USING (symbol, timeframe)
"""

BARS_GAP_FILL_ROWS_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timeframe, ts
        ORDER BY fetched_at, request_id, open DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) AS pick
    FROM timed WHERE ts IS NOT NULL
), bronze AS ({BARS_BRONZE_SQL})
SELECT r.symbol, r.timeframe, r.ts AS date, r.open, r.low, r.high, r.close, r.volume, r.request_id
FROM ranked r WHERE r.pick = 1 AND NOT EXISTS (
    SELECT 1 FROM bronze b WHERE b.symbol = r.symbol AND b.timeframe = r.timeframe AND b.date = r.ts)
"""

BARS_WRITE_PARTITIONED_SQL = f"""
SELECT *, CAST(date AS DATE) AS day FROM ({BARS_BRONZE_SQL})
"""

BARS_DUPLICATE_RECORDS_SQL = """
SELECT request_id, date, any_value(symbol) AS symbol, any_value(timeframe) AS timeframe, count(*) AS copies,
       count(DISTINCT (coalesce(CAST(fetched_at AS VARCHAR), '~'), symbol, timeframe,
                       coalesce(CAST(open AS VARCHAR), '~'), coalesce(CAST(low AS VARCHAR), '~'),
                       coalesce(CAST(high AS VARCHAR), '~'), coalesce(CAST(close AS VARCHAR), '~'),
                       coalesce(CAST(volume AS VARCHAR), '~'))) = 1 AS identical
FROM price_bars WHERE date IS NOT NULL GROUP BY request_id, date HAVING count(*) > 1
"""

# Repair from the landed responses: each key's row from its last response, where stored bars lack it or differ.
BARS_LANDED_REPAIR_SQL = f"""
WITH stored AS ({BARS_BRONZE_SQL}), incoming AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, timeframe, ts
        ORDER BY received_at DESC, response_id DESC, open DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST,
                 close DESC NULLS LAST, volume DESC NULLS LAST) AS pick
    FROM ({LANDED_TIMED_SQL}) WHERE ts IS NOT NULL AND symbol IS NOT NULL AND timeframe IS NOT NULL
)
SELECT i.symbol, i.timeframe, i.ts AS date, CASE WHEN s.date IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       i.open, i.low, i.high, i.close, i.volume, s.close AS old_close
FROM incoming i LEFT JOIN stored s ON s.symbol = i.symbol AND s.timeframe = i.timeframe AND s.date = i.ts
WHERE i.pick = 1 AND (s.date IS NULL OR i.open IS DISTINCT FROM s.open OR i.low IS DISTINCT FROM s.low
                      OR i.high IS DISTINCT FROM s.high OR i.close IS DISTINCT FROM s.close OR i.volume IS DISTINCT FROM s.volume)
"""

# One landed run: what came per series, what it added, its cursor and the day the next request starts from.
BARS_RUN_SUMMARY_SQL = f"""
WITH cursors AS ({BARS_CURSOR_ADVANCE_SQL}), added AS ({BARS_LANDED_INGEST_SQL}),
answers AS (
    SELECT symbol, timeframe, count(*) AS responses, count(reason) AS rejected FROM ({RESPONSE_REASON_SQL})
    WHERE starts_with(endpoint, 'historical-chart/') AND symbol IS NOT NULL AND timeframe IS NOT NULL GROUP BY symbol, timeframe
), records AS (
    SELECT symbol, timeframe, count(*) AS records, count(*) FILTER (ts IS NULL) AS untimed FROM ({LANDED_TIMED_SQL}) GROUP BY symbol, timeframe
), extraction_log AS (
    SELECT fecha_extraccion, proceso, symbol, timeframe FROM main.extraction_log
    UNION ALL SELECT fecha_extraccion, proceso, symbol, timeframe FROM cursors
), windows AS ({REQUEST_WINDOW_PLAN_SQL})
SELECT a.symbol, a.timeframe, a.responses, a.rejected, coalesce(r.records, 0) AS records, coalesce(r.untimed, 0) AS untimed,
       coalesce(n.added, 0) AS added, c.fecha_extraccion AS cursor, w.from_day AS next_from_day
FROM answers a LEFT JOIN records r USING (symbol, timeframe)
LEFT JOIN (SELECT symbol, timeframe, count(*) AS added FROM added GROUP BY symbol, timeframe) n USING (symbol, timeframe)
LEFT JOIN cursors c USING (symbol, timeframe) LEFT JOIN windows w USING (symbol, timeframe)
"""

# Monthly runs: batches by the month they arrived in, and what each month's batches add.
BARS_LOAD_BY_MONTH_SQL = f"""
WITH timed AS ({TIMED_BARS_SQL}), arrivals AS (
    SELECT request_id, CAST(date_trunc('month', timezone('UTC', min(fetched_at))) AS DATE) AS month, count(*) AS received FROM timed GROUP BY request_id
), added AS (
    SELECT month, count(*) AS added, count(DISTINCT (symbol, timeframe)) AS series,
           count(DISTINCT (symbol, timeframe, CAST(timezone('UTC', ts) AS DATE))) AS gold_days
    FROM ({BARS_ACCEPTED_SQL}) JOIN arrivals USING (request_id) GROUP BY month
), months AS (SELECT month, count(*) AS batches, CAST(sum(received) AS BIGINT) AS received FROM arrivals GROUP BY month)
SELECT month, batches, received, coalesce(added, 0) AS added, coalesce(series, 0) AS series, coalesce(gold_days, 0) AS gold_days,
       CAST(sum(coalesce(added, 0)) OVER (ORDER BY month) AS BIGINT) AS stored
FROM months LEFT JOIN added USING (month)
"""

# Requests for the gaps: unbroken runs of days, in the series' zone, that hold a missing slot.
BARS_GAP_REFETCH_SQL = f"""
WITH zones AS (
    SELECT symbol, timeframe, arg_min(source_tz, series_id) AS tz FROM tracked_series GROUP BY symbol, timeframe HAVING bool_or(enabled)
), days AS (
    SELECT symbol, timeframe, CAST(timezone(tz, missing) AS DATE) AS day, count(*) AS missing
    FROM ({BARS_GAP_REPORT_SQL}) JOIN zones USING (symbol, timeframe) GROUP BY symbol, timeframe, day
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY symbol, timeframe ORDER BY day) AS INTEGER) AS run FROM days
)
SELECT symbol, timeframe, 'historical-chart/' || timeframe || '/' || symbol AS endpoint, min(day) AS from_day, max(day) AS to_day,
       CAST(sum(missing) AS BIGINT) AS missing
FROM runs GROUP BY symbol, timeframe, run
"""
