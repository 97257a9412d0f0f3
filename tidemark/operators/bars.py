"""Price-bar operators: timing, the three replay loads, numbering and bar reports.

A series is (symbol, timeframe), compared exactly. A batch is every row of
one `request_id`; batches apply in (`fetched_at`, `request_id`) order. A row's
bar time is its date text read as a wall time in the series' source zone and
turned into a UTC instant (null when the text gives no time).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import (
    MICROS_PER_DAY,
    bar_time,
    grid_offset_micros,
    instant_to_utc_wall,
    minutes_between,
    on_grid,
    step_micros,
    step_minutes,
    utc_day,
)
from tidemark.functions.values import missing
from tidemark.operators.merge import batch_marks, earliest_per_key, high_water_marks, keyed, latest_per_key
from tidemark.operators.numbering import number_rows
from tidemark.sources.landing import BAR_COLUMNS, BAR_VALUES, SERIES_KEYS

BATCH = "request_id"
BATCH_ORDER = ["fetched_at", "request_id"]
TIME = "ts"


def series_zones(tracked: DataFrame) -> DataFrame:
    """Source zone per series: that of its entry with the smallest series_id."""
    return tracked.groupBy(*SERIES_KEYS).agg(F.min_by("source_tz", "series_id").alias("source_tz"))


def batch_arrivals(bars: DataFrame, batch: str = BATCH, at: str = "fetched_at", staging: str | None = None) -> DataFrame:
    """Bars with `at` set to their batch's earliest `at`, so that every batch applies as one unit.

    A fetch normally carries one arrival time; should its rows carry
    several, the batch is placed where it began to arrive. Only such batches
    are joined back. Written to the new path `staging`, they are known to be
    few before the join is planned, which then needn't shuffle the bars.
    """
    arrivals = bars.groupBy(batch).agg(F.min(at).alias("_arrived"), F.max(at).alias("_last"), F.count_if(F.col(at).isNull()).alias("_without"))
    apart = arrivals.where("_arrived < _last or _arrived is not null and _without > 0").select(batch, "_arrived")
    if staging:
        apart.write.parquet(staging)
        apart = bars.sparkSession.read.schema(apart.schema).parquet(staging)
    known = bars.where(F.col(batch).isNotNull())
    return known.join(apart, batch, "left").withColumn(at, F.coalesce("_arrived", at)).drop("_arrived")


def with_bar_time(bars: DataFrame, tracked: DataFrame) -> DataFrame:
    """Bars with `source_tz` (UTC when the series is not configured) and `ts`, the bar time."""
    zoned = bars.join(series_zones(tracked), SERIES_KEYS, "left").withColumn(
        "source_tz", F.coalesce(F.col("source_tz"), F.lit("UTC"))
    )
    return zoned.withColumn(TIME, bar_time("date", "source_tz"))


def stored(rows: DataFrame) -> DataFrame:
    """Bronze columns, with the bar time as `date`."""
    return rows.select("symbol", "timeframe", F.col(TIME).alias("date"), *BAR_VALUES)


def replay_marks(timed: DataFrame, target: DataFrame | None = None, batch: str = BATCH,
                 order: list[str] | None = None) -> DataFrame:
    """Series mark at each batch's arrival (see `batch_marks`), starting from `target`'s marks."""
    marks = high_water_marks(target, SERIES_KEYS, "date") if target is not None else None
    return batch_marks(timed, SERIES_KEYS, batch, order or BATCH_ORDER, TIME, marks)


def newer_rows(timed: DataFrame, order: list[str], stored_marks: DataFrame | None = None) -> DataFrame:
    """Rows that a strict newer-than-mark replay of every batch appends: series, `order`, `ts` and the bar values.

    The mark before a batch is the newest time of all earlier batches. A time
    past it is in none of them, and later batches' marks are at least that
    time, so every accepted time comes from one batch. The marks need only
    each batch's newest time; the bars themselves are shuffled once, by
    batch, to meet their mark and to drop copies within the batch.
    """
    rows = timed.where(F.col(TIME).isNotNull())
    per_batch = rows.groupBy(*SERIES_KEYS, *order).agg(F.max(TIME).alias("_newest"))
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.withColumn("mark", F.max("_newest").over(earlier)).drop("_newest")
    if stored_marks is not None:
        before = stored_marks.select(*SERIES_KEYS, F.col("mark").alias("_stored"))
        marks = marks.join(before, SERIES_KEYS, "left").withColumn("mark", F.greatest("mark", "_stored"))
    newer = rows.join(marks.select(*SERIES_KEYS, *order, "mark"), [*SERIES_KEYS, *order])
    newer = newer.where(F.col("mark").isNull() | (F.col(TIME) > F.col("mark")))
    return latest_per_key(newer, [*SERIES_KEYS, *order, TIME], [], BAR_VALUES)


def newer_only_load(timed: DataFrame, target: DataFrame | None = None, batch: str = BATCH,
                    order: list[str] | None = None, stored_marks: DataFrame | None = None) -> DataFrame:
    """Rows that every batch appends to `target` (see `newer_rows`): series, `ts`, the batch column and the bar values.

    `stored_marks`, the `mark` of each stored series, saves reading `target` for them.
    """
    if target is not None:
        stored_marks = high_water_marks(target, SERIES_KEYS, "date")
    order = list(dict.fromkeys([*(order or BATCH_ORDER), batch]))
    return newer_rows(timed, order, stored_marks).select(*SERIES_KEYS, TIME, batch, *BAR_VALUES)


def numbered_load(timed: DataFrame, batch: str = BATCH, order: list[str] | None = None,
                  stored_marks: DataFrame | None = None) -> DataFrame:
    """Bronze rows of `newer_only_load` with `id`, their number within the series, going on from its stored `rows`.

    A series' batches append ever later times, so rows are numbered inside their batch, where the load has
    brought them together already, and shifted by the sizes of the batches before.
    """
    order = list(dict.fromkeys([*(order or BATCH_ORDER), batch]))
    new = newer_rows(timed, order, stored_marks)
    sizes = new.groupBy(*SERIES_KEYS, *order).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    if stored_marks is not None:
        sizes = sizes.join(stored_marks.select(*SERIES_KEYS, "rows"), SERIES_KEYS, "left").withColumn(
            "_before", F.col("_before") + F.coalesce("rows", F.lit(0))).drop("rows")
    place = F.row_number().over(Window.partitionBy(*SERIES_KEYS, *order).orderBy(TIME))
    numbered = new.withColumn("_place", place).join(sizes, [*SERIES_KEYS, *order])
    return numbered.select(*SERIES_KEYS, F.col(TIME).alias("date"), *BAR_VALUES, (F.col("_place") + F.col("_before")).cast("long").alias("id"))


def insert_only_load(timed: DataFrame, batch: str = BATCH, order: list[str] | None = None) -> DataFrame:
    """Each timed key with its row from the first batch holding it (plus that batch's id)."""
    rows = keyed(timed, [*SERIES_KEYS, TIME])
    return earliest_per_key(rows, [*SERIES_KEYS, TIME], order or BATCH_ORDER, [batch, *BAR_VALUES])


def upsert_load(timed: DataFrame, batch: str = BATCH, order: list[str] | None = None) -> DataFrame:
    """Each timed key with its row from the last batch holding it (plus that batch's id)."""
    rows = keyed(timed, [*SERIES_KEYS, TIME])
    return latest_per_key(rows, [*SERIES_KEYS, TIME], order or BATCH_ORDER, [batch, *BAR_VALUES])


def series_spans(bars: DataFrame) -> DataFrame:
    """`first` and `last` time of each series among the bars."""
    return bars.groupBy(*SERIES_KEYS).agg(F.min("date").alias("first"), F.max("date").alias("last"))


def split_by_spans(bars: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bars inside their series' span, whose `last` may be null for no end, and all others."""
    inside = (F.col("date") >= F.col("first")) & (F.col("last").isNull() | (F.col("date") <= F.col("last")))
    marked = bars.join(spans.select(*SERIES_KEYS, "first", "last"), SERIES_KEYS, "left").withColumn("_inside", F.coalesce(inside, F.lit(False)))
    return tuple(marked.where(side).select(*bars.columns) for side in (F.col("_inside"), ~F.col("_inside")))


def changed_bars(target: DataFrame, source: DataFrame) -> DataFrame:
    """Rows of `source` (one per series and time) that are new to `target` or differ from its row.

    Adds `change`, 'inserted' or 'updated', and `old_close`. Null equals null, NaN equals NaN, -0.0 equals 0.
    """
    old = target.select(*SERIES_KEYS, "date", F.struct(*BAR_VALUES).alias("_old"))
    both = source.join(old, [*SERIES_KEYS, "date"], "left")
    differs = functools.reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in BAR_VALUES])
    return both.where(F.col("_old").isNull() | differs).select(
        *SERIES_KEYS, "date", F.when(F.col("_old").isNull(), "inserted").otherwise("updated").alias("change"),
        *BAR_VALUES, F.col("_old.close").alias("old_close"))


def renumbered(bronze: DataFrame, silver: DataFrame, inserted: DataFrame, marks: DataFrame) -> DataFrame:
    """Silver rows for `bronze`, the bars of some parts after a repair, from `silver`, the same parts before it.

    `inserted` holds the new bars and `marks` the series' row counts before them. A series' rows from its first
    new bar on are numbered anew, so all of them must be among the parts; earlier rows keep their id.
    """
    first = inserted.groupBy(*SERIES_KEYS).agg(F.min("date").alias("_first"))
    rows = bronze.join(first, SERIES_KEYS, "left").join(silver.select(*SERIES_KEYS, "date", "id"), [*SERIES_KEYS, "date"], "left")
    moved = F.col("_first").isNotNull() & (F.col("date") >= F.col("_first"))
    later = rows.where(moved)
    # A series' ids go on from its last row before the first new bar: one less than the old id of the next, or all of them.
    base = later.groupBy(*SERIES_KEYS).agg(F.min("id").alias("_next")).join(marks, SERIES_KEYS, "left").select(
        *SERIES_KEYS, F.coalesce(F.col("_next") - 1, F.col("rows"), F.lit(0)).alias("_base"))
    numbered = number_rows(later.drop("id").join(base, SERIES_KEYS), "id", ["date"], within=SERIES_KEYS,
                           chunk=utc_day("date"), start=1, offset="_base")
    return rows.where(~moved).select(*BAR_COLUMNS, "id").union(numbered.select(*BAR_COLUMNS, "id"))


def merge_audit(timed: DataFrame) -> DataFrame:
    """Per batch and series: rows, untimed, not newer than the mark, repeated and accepted.

    The bars are counted once per batch and time. A time past the newest of all earlier batches is in none of
    them, so a batch adds as many rows as it has such times.
    """
    batch = [*SERIES_KEYS, *BATCH_ORDER]
    times = timed.groupBy(*batch, TIME).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*SERIES_KEYS).orderBy(*BATCH_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    marks = times.groupBy(*batch).agg(F.max(TIME).alias("_newest")).withColumn("_mark", F.max("_newest").over(earlier))
    t, rows = F.col(TIME), F.col("_n")
    newer = t.isNotNull() & (F.col("_mark").isNull() | (t > F.col("_mark")))
    return times.join(marks, batch).groupBy(*batch).agg(
        F.sum(rows).alias("rows"),
        F.coalesce(F.sum(F.when(t.isNull(), rows)), F.lit(0)).alias("untimed"),
        F.coalesce(F.sum(F.when(t.isNotNull() & ~newer, rows)), F.lit(0)).alias("not_newer"),
        F.coalesce(F.sum(F.when(newer, rows - 1)), F.lit(0)).alias("repeated"),
        F.count_if(newer).alias("accepted"),
    ).select(BATCH, *SERIES_KEYS, "rows", "untimed", "not_newer", "repeated", "accepted")


def late_batches(timed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Batches with timed rows of which none was newer than the series mark."""
    marks = replay_marks(timed, target)
    return marks.where(F.col("mark").isNotNull() & (F.col("newest") <= F.col("mark"))).select(
        BATCH, *SERIES_KEYS, "fetched_at", "timed_rows", "oldest", "newest", "mark"
    )


def batch_cursors(timed: DataFrame) -> DataFrame:
    """Cursor each batch would record: its newest bar time, and its timed row count."""
    return (
        timed.where(F.col(TIME).isNotNull())
        .groupBy(BATCH, *SERIES_KEYS)
        .agg(F.max(TIME).alias("cursor"), F.count(F.lit(1)).alias("timed_rows"))
    )


def cursor_rows(rows: DataFrame, time_col: str = TIME, process: str = "extraccion incremental") -> DataFrame:
    """Cursor-log rows for a run: per series, its newest bar time as a UTC wall time."""
    return rows.groupBy(*SERIES_KEYS).agg(F.max(time_col).alias("_newest")).select(
        instant_to_utc_wall("_newest").alias("fecha_extraccion"), F.lit(process).alias("proceso"), *SERIES_KEYS
    )


def silver_rows(bronze: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Bronze rows newer than silver's per-series `mark`, with `id` continuing from its number of `rows`.

    Positions are computed per (series, UTC day) chunk and shifted by the
    sizes of the earlier days, so a hot series is numbered by many tasks.
    """
    if marks is not None:
        state = marks.select(*SERIES_KEYS, F.col("mark").alias("_mark"), F.col("rows").alias("_base"))
        fresh = bronze.join(state, SERIES_KEYS, "left").where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark")))
        fresh = fresh.withColumn("_base", F.coalesce("_base", F.lit(0)))
    else:
        fresh = bronze.withColumn("_base", F.lit(0))
    numbered = number_rows(fresh, "id", ["date"], within=SERIES_KEYS, chunk=utc_day("date"), start=1, offset="_base")
    return numbered.select(*BAR_COLUMNS, "id")


# ---- reports -------------------------------------------------------------


def revisions(timed: DataFrame) -> DataFrame:
    """Keys received in more than one batch with differing value tuples."""
    rows = timed.where(F.col(TIME).isNotNull())
    key = [*SERIES_KEYS, TIME]
    versions = rows.groupBy(*key, *BAR_VALUES).agg(F.lit(1).alias("_v")).groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
    order = F.struct(*[F.col(c) for c in BATCH_ORDER])
    per_key = rows.groupBy(*key).agg(
        F.countDistinct(BATCH).alias("batches"),
        F.min(F.struct(order.alias("o"), F.col("close").alias("c"))).alias("_first"),
        F.max(F.struct(order.alias("o"), F.col("close").alias("c"))).alias("_last"),
    )
    out = per_key.where(F.col("batches") > 1).join(versions.where(F.col("versions") > 1), key)
    return out.select(
        *SERIES_KEYS, F.col(TIME).alias("date"), "versions", "batches",
        F.col("_first.c").alias("first_close"), F.col("_last.c").alias("last_close"),
    )


def revision_sizes(fetched: DataFrame, revised: DataFrame) -> DataFrame:
    """Per series, how far the `revised` keys moved in close and volume between their first and last fetch.

    `fetched` holds the timed rows with their own fetch times. Copies within a fetch keep their greatest close
    and volume; a value missing on either side gives no delta.
    """
    keys = [*SERIES_KEYS, TIME]
    rows = fetched.join(revised.select(*SERIES_KEYS, F.col("date").alias(TIME)), keys, "left_semi")
    per_fetch = rows.groupBy(*keys, *BATCH_ORDER).agg(
        *[F.max(F.when(~F.isnan(c), F.col(c))).alias(c) for c in ("close", "volume")])
    fetch = F.struct(*BATCH_ORDER, "close", "volume")
    ends = per_fetch.groupBy(*keys).agg(F.min(fetch).alias("first"), F.max(fetch).alias("last"))
    moves = {c: F.abs(F.col(f"last.{c}") - F.col(f"first.{c}")) for c in ("close", "volume")}
    return ends.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("revised_bars"),
        *[how(move).alias(f"{name}_{c}_delta") for c, move in moves.items() for name, how in (("mean", F.avg), ("max", F.max))],
    )


def duplicate_records(bars: DataFrame) -> DataFrame:
    """Date texts repeated within one batch, and whether the copies are identical."""
    cols = [c for c in bars.columns if c not in (BATCH, "date")]
    rows = bars.where(F.col("date").isNotNull())
    per_version = rows.groupBy(BATCH, "date", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(BATCH, "date")
        .agg(
            F.min("symbol").alias("symbol"), F.min("timeframe").alias("timeframe"),
            F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("_versions"),
        )
        .where(F.col("copies") > 1)
        .select(BATCH, "date", "symbol", "timeframe", "copies", (F.col("_versions") == 1).alias("identical"))
    )


def grid_bounds(bronze: DataFrame) -> DataFrame:
    """Per series: oldest and newest stored row, and oldest and newest stored grid time."""
    grid = on_grid("date", "timeframe")
    return bronze.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("oldest"), F.max("date").alias("newest"),
        F.min(F.when(grid, F.col("date"))).alias("first_grid"),
        F.max(F.when(grid, F.col("date"))).alias("last_grid"),
        F.count_if(grid).alias("grid_rows"),
    )


def _day_micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c)) - F.pmod(F.unix_micros(F.col(c)), F.lit(MICROS_PER_DAY))


def series_days(bounds: DataFrame, first: str, last: str) -> DataFrame:
    """One row per series and UTC day from the day of `first` to the day of `last` (epoch micros of midnight)."""
    days = F.sequence(_day_micros(first), _day_micros(last), F.lit(MICROS_PER_DAY))
    return bounds.where(F.col(first).isNotNull()).select("*", F.explode(days).alias("day_start"))


def gap_report(bronze: DataFrame) -> DataFrame:
    """Grid times between each series' first and last stored grid time that hold no row.

    Slots are generated per (series, day), so no task expands a whole long
    series, then anti-joined with the stored grid times.
    """
    bounds = grid_bounds(bronze).where(F.col("grid_rows") >= 2)
    step = step_micros("timeframe")
    days = series_days(bounds, "first_grid", "last_grid").repartition(*SERIES_KEYS, "day_start")
    lo = F.greatest(F.col("day_start"), F.unix_micros("first_grid"))
    hi = F.least(F.col("day_start") + F.lit(MICROS_PER_DAY) - step, F.unix_micros("last_grid"))
    slots = days.select(*SERIES_KEYS, F.explode(F.sequence(lo, hi, step)).alias("slot"))
    have = bronze.where(on_grid("date", "timeframe")).select(*SERIES_KEYS, F.unix_micros("date").alias("slot"))
    missing_slots = slots.join(have, [*SERIES_KEYS, "slot"], "left_anti")
    return missing_slots.select(*SERIES_KEYS, F.timestamp_micros("slot").alias("missing"))


def refetch_requests(gaps: DataFrame, tracked: DataFrame) -> DataFrame:
    """Requests that fetch the missing bars of enabled series again: one per unbroken run of days with gaps.

    Days are those of the series' source zone, in which the source dates its bars.
    """
    enabled = tracked.where("enabled").select(*SERIES_KEYS).distinct()
    zoned = gaps.join(enabled, SERIES_KEYS).join(series_zones(tracked), SERIES_KEYS)
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("source_tz"), instant_to_utc_wall("missing")))
    days = zoned.groupBy(*SERIES_KEYS, day.alias("day")).agg(F.count(F.lit(1)).alias("missing"))
    # Consecutive days less their position give the same date.
    position = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("day"))
    runs = days.withColumn("_run", F.date_sub("day", position)).groupBy(*SERIES_KEYS, "_run").agg(
        F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.sum("missing").alias("missing"))
    endpoint = F.concat(F.lit("historical-chart/"), "timeframe", F.lit("/"), "symbol")
    return runs.select(*SERIES_KEYS, endpoint.alias("endpoint"), "from_day", "to_day", "missing")


def off_grid_rows(bronze: DataFrame) -> DataFrame:
    off = grid_offset_micros("date", "timeframe")
    return bronze.where(off != 0).select(
        *SERIES_KEYS, "date", F.floor(off / F.lit(1_000_000)).cast("long").alias("offset_seconds")
    )


def daily_completeness(bronze: DataFrame) -> DataFrame:
    """Per series and UTC day: expected grid slots (within the stored grid span), present and off-grid rows."""
    bounds = grid_bounds(bronze)
    days = series_days(bounds, "oldest", "newest")
    step = step_micros("timeframe")
    lo = F.greatest(F.col("day_start"), F.unix_micros("first_grid"))
    hi = F.least(F.col("day_start") + F.lit(MICROS_PER_DAY) - step, F.unix_micros("last_grid"))
    expected = F.when(F.col("first_grid").isNull() | (hi < lo), F.lit(0)).otherwise(F.floor((hi - lo) / step) + 1)
    plan = days.select(*SERIES_KEYS, "day_start", expected.cast("long").alias("expected"))
    grid = on_grid("date", "timeframe")
    per_day = bronze.select(*SERIES_KEYS, _day_micros("date").alias("day_start"), grid.alias("_g")).groupBy(
        *SERIES_KEYS, "day_start"
    ).agg(F.count_if("_g").alias("present"), F.count_if(~F.col("_g")).alias("off_grid"))
    out = plan.join(per_day, [*SERIES_KEYS, "day_start"], "left")
    return out.select(
        *SERIES_KEYS, utc_day(F.timestamp_micros("day_start")).alias("day"), "expected",
        F.coalesce("present", F.lit(0)).alias("present"), F.coalesce("off_grid", F.lit(0)).alias("off_grid"),
    )


def quality_quarantine(timed: DataFrame) -> DataFrame:
    """Rows failing a check, with the ascending list of failed checks."""
    prices = ["open", "low", "high", "close"]
    no_price = F.lit(False)
    for c in prices:
        no_price = no_price | missing(c, is_double=True)
    body_lo = F.least("open", "close")
    body_hi = F.greatest("open", "close")
    checks = [
        ("low_above_body", ~no_price & (F.col("low") > body_lo)),
        ("high_below_body", ~no_price & (F.col("high") < body_hi)),
        ("missing_price", no_price),
        ("negative_volume", F.coalesce(F.col("volume") < 0, F.lit(False))),
        ("no_time", F.col(TIME).isNull()),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()))
    return timed.select(BATCH, *SERIES_KEYS, "date", reasons.alias("reasons")).where(F.size("reasons") > 0)


def bad_date_profile(timed: DataFrame) -> DataFrame:
    per_batch = timed.groupBy(BATCH, *SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("date").isNotNull() & F.col(TIME).isNull()).alias("unparsed"),
    )
    return per_batch.where((F.col("null_dates") + F.col("unparsed")) > 0)


def freshness(bronze: DataFrame, tracked: DataFrame, as_of) -> DataFrame:
    """Newest stored bar, lag in minutes at `as_of` and a stale flag for each enabled series."""
    enabled = tracked.where(F.col("enabled")).select(*SERIES_KEYS).distinct()
    newest = bronze.groupBy(*SERIES_KEYS).agg(F.max("date").alias("newest"))
    out = enabled.join(newest, SERIES_KEYS, "left")
    lag = minutes_between(F.lit(as_of), F.col("newest"))
    return out.select(
        *SERIES_KEYS, "newest", lag.alias("lag_minutes"),
        (F.col("newest").isNull() | (lag > step_minutes("timeframe") * 3)).alias("stale"),
    )


def backfill_plan(bronze: DataFrame, tracked: DataFrame, run_day) -> DataFrame:
    starts = tracked.where(F.col("enabled") & F.col("start_from").isNotNull()).groupBy(*SERIES_KEYS).agg(
        F.min("start_from").alias("start")
    )
    oldest = bronze.groupBy(*SERIES_KEYS).agg(F.min("date").alias("oldest"))
    out = starts.join(oldest, SERIES_KEYS, "left")
    start_micros = F.unix_date("start").cast("long") * F.lit(MICROS_PER_DAY)
    need = F.col("oldest").isNull() | (F.unix_micros("oldest") > start_micros)
    return out.where(need).select(
        *SERIES_KEYS, F.col("start").alias("from_day"),
        F.coalesce(utc_day("oldest"), F.lit(run_day).cast("date")).alias("to_day"),
    )


def fetch_history(bars: DataFrame) -> DataFrame:
    per_batch = bars.groupBy(*SERIES_KEYS, BATCH).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    return per_batch.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("_rows").cast("long").alias("rows"),
        F.min("_first").alias("first_fetch"), F.max("_last").alias("last_fetch"), F.max("_rows").alias("max_batch_rows"),
    )


def untracked(bars: DataFrame, tracked: DataFrame) -> DataFrame:
    entries = tracked.groupBy(*SERIES_KEYS).agg(F.bool_or("enabled").alias("_any_enabled"))
    counts = bars.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    out = counts.join(entries, SERIES_KEYS, "left").where(~F.coalesce(F.col("_any_enabled"), F.lit(False)))
    return out.select(*SERIES_KEYS, "rows", F.col("_any_enabled").isNotNull().alias("has_disabled_entry"))


def series_conflicts(tracked: DataFrame) -> DataFrame:
    return (
        tracked.groupBy(*SERIES_KEYS)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("enabled")).alias("enabled_entries"),
            F.array_sort(F.collect_list("series_id")).alias("series_ids"),
            F.array_sort(F.collect_set("source_tz")).alias("tz_values"),
        )
        .where(F.col("entries") > 1)
    )


def fill_gap_rows(insert_only: DataFrame, bronze_keys: DataFrame) -> DataFrame:
    """Keys the insert-only load stores that the newer-only load does not."""
    return insert_only.join(bronze_keys.select(*SERIES_KEYS, F.col("date").alias(TIME)), [*SERIES_KEYS, TIME], "left_anti")

