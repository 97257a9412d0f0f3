"""Declared schemas and readers for the landing-zone tables.

Every load reads its input with a declared schema rather than inferring one,
so a stray file cannot change column types between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ETF_LISTING = _schema(
    ("fetched_at", TimestampType()),
    ("request_id", LongType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("price", DoubleType()),
    ("exchange", StringType()),
    ("exchangeShortName", StringType()),
    ("type", StringType()),
)

PRICE_BARS = _schema(
    ("request_id", LongType()),
    ("symbol", StringType()),
    ("timeframe", StringType()),
    ("date", StringType()),
    ("open", DoubleType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("fetched_at", TimestampType()),
)

API_RESPONSES = _schema(
    ("response_id", LongType()),
    ("request_id", LongType()),
    ("endpoint", StringType()),
    ("symbol", StringType()),
    ("timeframe", StringType()),
    ("from_day", StringType()),
    ("to_day", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
    ("received_at", TimestampType()),
)

EXTRACTION_LOG = _schema(
    ("fecha_extraccion", TimestampNTZType()),
    ("proceso", StringType()),
    ("symbol", StringType()),
    ("timeframe", StringType()),
)

TRACKED_SERIES = _schema(
    ("series_id", LongType()),
    ("symbol", StringType()),
    ("timeframe", StringType()),
    ("source_tz", StringType()),
    ("start_from", DateType()),
    ("enabled", BooleanType()),
    ("added_at", TimestampType()),
)

EXCHANGES = _schema(
    ("exchange_code", StringType()),
    ("exchange_name", StringType()),
    ("country", StringType()),
    ("tz", StringType()),
    ("symbol_suffix", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "etf_listing": ETF_LISTING,
    "price_bars": PRICE_BARS,
    "api_responses": API_RESPONSES,
    "extraction_log": EXTRACTION_LOG,
    "tracked_series": TRACKED_SERIES,
    "exchanges": EXCHANGES,
}

LANDING_TABLES = tuple(SCHEMAS)

# Columns of the stored tables.
LISTING_COLUMNS = ["symbol", "name", "price", "exchange", "exchangeShortName", "type"]
BAR_VALUES = ["open", "low", "high", "close", "volume"]
SERIES_KEYS = ["symbol", "timeframe"]
BAR_COLUMNS = ["symbol", "timeframe", "date", *BAR_VALUES]


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landing table (a Parquet dataset `<landing_dir>/<name>.parquet`) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")
