"""The append-only extraction cursor log: read per process and series, append after data writes.

The log is a table with `fecha_extraccion` (naive time as written by a run),
`proceso`, `symbol` and `timeframe`. It is read either from a stored table
or over JDBC, and only ever appended to.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landing import SERIES_KEYS

PROCESS = "extraccion incremental"


def run_time(as_of: datetime | None = None) -> datetime:
    """`as_of`, or the current UTC time."""
    return as_of or datetime.now(timezone.utc)


def read_jdbc(spark: SparkSession, url: str, query: str, **options: str) -> DataFrame:
    """Run a query on the database holding the log; the aggregate runs in the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()


def append_jdbc(rows: DataFrame, url: str, table: str, **options: str) -> None:
    rows.write.format("jdbc").option("url", url).option("dbtable", table).options(**options).mode("append").save()


def process_rows(log: DataFrame, process: str = PROCESS) -> DataFrame:
    """Rows of one process (name compared after trimming blanks, ignoring case), legacy global rows dropped."""
    name = F.lower(F.trim(F.col("proceso")))
    return log.where(
        (name == F.lit(process.strip().lower())) & F.col("symbol").isNotNull() & F.col("timeframe").isNotNull()
    )


def logged_cursors(log: DataFrame, process: str = PROCESS) -> DataFrame:
    """Greatest logged cursor per series of a process. Repeated log rows change nothing."""
    return process_rows(log, process).groupBy(*SERIES_KEYS).agg(F.max("fecha_extraccion").alias("logged"))


def compacted(log: DataFrame) -> DataFrame:
    """The log with one row per process and series: its greatest cursor. Process names are trimmed and in lower case."""
    return log.groupBy(F.lower(F.trim("proceso")).alias("proceso"), *SERIES_KEYS).agg(
        F.max("fecha_extraccion").alias("fecha_extraccion")).select("fecha_extraccion", "proceso", *SERIES_KEYS)


def latest_cursors(log: DataFrame, tracked: DataFrame, as_of: datetime | None = None, process: str = PROCESS) -> DataFrame:
    """Cursor per enabled series: the log's greatest entry, else its earliest start_from at 00:00, else `as_of` (UTC, by default now).

    Values stay naive, as logged. `source` tells which rule gave the cursor.
    """
    enabled = tracked.where(F.col("enabled")).groupBy(*SERIES_KEYS).agg(F.min("start_from").alias("start"))
    joined = enabled.join(logged_cursors(log, process), SERIES_KEYS, "left")
    run = F.lit(run_time(as_of).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return joined.select(
        *SERIES_KEYS,
        F.coalesce(F.col("logged"), F.col("start").cast("timestamp_ntz"), run).alias("cursor"),
        F.when(F.col("logged").isNotNull(), "log").when(F.col("start").isNotNull(), "start_from")
        .otherwise("run_time").alias("source"),
    )


def request_windows(cursors: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Next fetch per series: endpoint and inclusive day window from the cursor's day to the run day."""
    return cursors.select(
        *SERIES_KEYS,
        F.concat(F.lit("historical-chart/"), F.col("timeframe"), F.lit("/"), F.col("symbol")).alias("endpoint"),
        F.to_date(F.col("cursor")).alias("from_day"),
        F.lit(run_time(as_of).date()).alias("to_day"),
    )
