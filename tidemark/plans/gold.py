"""Gold jobs over a landing folder: daily bars, their refresh after repairs, and what they say about each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.gold import daily_bars, indicators, performance
from tidemark.plans.bar_runs import GOLD_SCHEMA, refresh_gold, repair_bars
from tidemark.plans.bars import (
    BARS_BRONZE_SQL,
    BARS_LANDED_REPAIR_SQL,
    LANDED_ORDER,
    bars_silver_load,
    fetched_tables,
    landed_timed,
)
from tidemark.plans.workspace import run_folder
from tidemark.sources.tables import write_table


def bars_silver_gold_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the silver bars, write their daily bars as the gold table and return it."""
    path = f"{run_folder(spark, 'bars_gold')}/gold/bars"
    write_table(daily_bars(bars_silver_load(spark, landing_dir)), path)
    return spark.read.schema(GOLD_SCHEMA).parquet(path)


def bars_gold_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return performance(bars_silver_gold_rollup(spark, landing_dir))


def bars_gold_indicators(spark: SparkSession, landing_dir: str) -> DataFrame:
    return indicators(bars_silver_gold_rollup(spark, landing_dir))


def bars_gold_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Repair the stored bars from the landed responses and rebuild the series' days that this changes in gold."""
    tables, _ = fetched_tables(spark, landing_dir, "bars_gold_refresh", gold=True)
    run = tables.begin("repair")
    refreshed = refresh_gold(run, repair_bars(run, landed_timed(spark, landing_dir), "response_id", LANDED_ORDER))
    run.publish()
    return refreshed


# Reference SQL (DuckDB dialect, UTC session): daily bars of a table `bars`, and those that a repair touches.
DAILY_BARS_SQL = """
SELECT symbol, timeframe, CAST(timezone('UTC', date) AS DATE) AS day,
       arg_min(open, date) FILTER (NOT isnan(open)) AS open, max(high) FILTER (NOT isnan(high)) AS high,
       min(low) FILTER (NOT isnan(low)) AS low, arg_max(close, date) FILTER (NOT isnan(close)) AS close,
       sum(volume) FILTER (NOT isnan(volume)) AS volume
FROM bars GROUP BY symbol, timeframe, day
"""

BARS_GOLD_ROLLUP_SQL = f"WITH bars AS ({BARS_BRONZE_SQL}) {DAILY_BARS_SQL}"

BARS_GOLD_REFRESH_SQL = f"""
WITH changes AS ({BARS_LANDED_REPAIR_SQL}), before AS ({BARS_BRONZE_SQL}), bars AS (
    SELECT symbol, timeframe, date, open, low, high, close, volume FROM changes
    UNION ALL SELECT * FROM before b WHERE NOT EXISTS (
        SELECT 1 FROM changes c WHERE c.symbol = b.symbol AND c.timeframe = b.timeframe AND c.date = b.date)
), touched AS (SELECT DISTINCT symbol, timeframe, CAST(timezone('UTC', date) AS DATE) AS day FROM changes)
SELECT d.*, NOT EXISTS (
    SELECT 1 FROM before b WHERE b.symbol = d.symbol AND b.timeframe = d.timeframe AND CAST(timezone('UTC', b.date) AS DATE) = d.day) AS is_new
FROM ({DAILY_BARS_SQL}) d JOIN touched USING (symbol, timeframe, day)
"""
