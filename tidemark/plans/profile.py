"""Profiling jobs over the landing tables: null counts, column statistics, schemas, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import profile as ops
from tidemark.plans.workspace import utc_session
from tidemark.sources.landing import BAR_VALUES, LANDING_TABLES, read_landing
from tidemark.sources.responses import field_drift

_BAR_TEXT = ["request_id", "symbol", "timeframe", "date"]
_BAR_ALL = ["request_id", "symbol", "timeframe", "date", *BAR_VALUES, "fetched_at"]


def _missing_sql(c: str) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if c in BAR_VALUES else f"{c} IS NULL"
    empty = "sum(CASE WHEN date = '' THEN 1 ELSE 0 END)" if c == "date" else "0"
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS missing, "
            f"{empty} AS empty_text FROM price_bars")


def _stats_sql(c: str) -> str:
    ok = f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN {c} + 0.0 END"
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS nulls, "
            f"sum(CASE WHEN isnan({c}) THEN 1 ELSE 0 END) AS nans, min({ok}) AS min, max({ok}) AS max FROM price_bars")


# DuckDB statements over the landing tables (as views of their names) that state each profile's result.
def payload_field_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fields in the landed payloads compared with those the loads expect."""
    return field_drift(read_landing(spark, landing_dir, "api_responses"))


BARS_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_missing_sql(c) for c in _BAR_ALL)
PROFILE_COLUMN_STATS_SQL = "\nUNION ALL\n".join(_stats_sql(c) for c in BAR_VALUES)
ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in LANDING_TABLES)
# Exact distinct key counts; the estimate must lie within 5% of them.
DISTINCT_KEYS_SQL = """
SELECT timeframe, count(DISTINCT CASE WHEN date IS NOT NULL THEN [symbol, date] END)::DOUBLE AS approx_keys,
       count(*) AS rows
FROM price_bars GROUP BY timeframe
"""


def _stored(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """Every landing table with the schema its files carry, so the profile shows what is stored."""
    return {name: spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet") for name in LANDING_TABLES}


def bars_null_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing values per column of the fetched bars (NaN counts for prices and volume); empty date texts."""
    return ops.null_profile(read_landing(spark, landing_dir, "price_bars"), empty_text=["date"])


def profile_column_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, nulls, NaNs, minimum and maximum of each price and volume column of the fetched bars."""
    return ops.column_stats(read_landing(spark, landing_dir, "price_bars"), BAR_VALUES)


def profile_schema(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type and non-null count of every column of every landing table."""
    utc_session(spark)
    return ops.schema_profile(_stored(spark, landing_dir))


def row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count of every landing table."""
    return ops.row_counts(_stored(spark, landing_dir))


def approx_distinct_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct (symbol, date text) keys per timeframe, for sizing loads."""
    bars = read_landing(spark, landing_dir, "price_bars")
    return ops.distinct_keys_estimate(bars, "timeframe", ["symbol", "date"], "date")

# Per landing table and column: stored position and type (as Spark names it) and non-null count.
_SPARK_TYPE_SQL = """CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
        WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"""

PROFILE_SCHEMA_SQL = "WITH counts AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, non_null FROM "
    f"(UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE non_null)"
    for t in LANDING_TABLES
) + f""")
SELECT c.table_name, c.column_name, CAST(i.ordinal_position AS INTEGER) AS position, {_SPARK_TYPE_SQL} AS data_type,
       c.non_null
FROM counts c JOIN information_schema.columns i ON i.table_name = c.table_name AND i.column_name = c.column_name
"""
