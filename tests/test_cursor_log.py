"""The cursor log: per-process reading rules, and the JDBC path on an in-process Derby database."""

from __future__ import annotations

import datetime as dt
import uuid

from tidemark.sources import cursor_log

LOG_SCHEMA = "fecha_extraccion timestamp_ntz, proceso string, symbol string, timeframe string"
TRACKED_SCHEMA = ("series_id bigint, symbol string, timeframe string, source_tz string, start_from date, "
                  "enabled boolean, added_at timestamp")
RUN = dt.datetime(2026, 4, 5, 6, 17)


def _log(spark):
    rows = [
        (dt.datetime(2026, 4, 1, 10), "extraccion incremental", "AUSD", "1hour"),
        (dt.datetime(2026, 4, 2, 10), "Extraccion Incremental ", "AUSD", "1hour"),   # case and blank ignored
        (dt.datetime(2026, 4, 2, 10), "extraccion incremental", "AUSD", "1hour"),    # written twice
        (dt.datetime(2026, 4, 4, 10), "otro proceso", "AUSD", "1hour"),              # another process
        (dt.datetime(2026, 4, 4, 11), None, "AUSD", "1hour"),                        # no process
        (dt.datetime(2026, 4, 4, 12), "extraccion incremental", None, None),         # legacy global row
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _tracked(spark):
    added = dt.datetime(2026, 1, 1)
    rows = [
        (1, "AUSD", "1hour", "UTC", None, True, added),
        (2, "BUSD", "1day", "UTC", dt.date(2026, 1, 10), True, added),
        (3, "CUSD", "1min", "UTC", None, True, added),
        (4, "DUSD", "1min", "UTC", None, False, added),
    ]
    return spark.createDataFrame(rows, TRACKED_SCHEMA)


def test_latest_cursor_per_series_and_fallbacks(spark):
    got = {r.symbol: (r.cursor, r.source) for r in cursor_log.latest_cursors(_log(spark), _tracked(spark), RUN).collect()}
    assert got == {
        "AUSD": (dt.datetime(2026, 4, 2, 10), "log"),
        "BUSD": (dt.datetime(2026, 1, 10), "start_from"),
        "CUSD": (RUN, "run_time"),
    }


def test_request_windows_refetch_the_cursor_day(spark):
    cursors = cursor_log.latest_cursors(_log(spark), _tracked(spark), RUN)
    got = {r.symbol: (r.endpoint, r.from_day, r.to_day) for r in cursor_log.request_windows(cursors, RUN).collect()}
    assert got["AUSD"] == ("historical-chart/1hour/AUSD", dt.date(2026, 4, 2), dt.date(2026, 4, 5))


def test_jdbc_append_then_aggregate_in_the_database(spark):
    # Text with nulls stays CLOB: Spark binds null strings as CLOB, which Derby refuses for VARCHAR.
    # Spark quotes the column names it creates, so the query quotes them too.
    url = f"jdbc:derby:memory:cursors{uuid.uuid4().hex[:8]};create=true"
    rows = _log(spark).where("symbol IS NOT NULL").selectExpr(
        "CAST(fecha_extraccion AS timestamp) AS fecha_extraccion", "proceso", "symbol", "timeframe")
    cursor_log.append_jdbc(rows, url, "ultima_extraccion", driver="org.apache.derby.jdbc.EmbeddedDriver",
                           createTableColumnTypes="symbol VARCHAR(32), timeframe VARCHAR(16)")
    got = cursor_log.read_jdbc(
        spark, url,
        'SELECT "symbol" AS symbol, MAX("fecha_extraccion") AS newest FROM ultima_extraccion '
        "WHERE LOWER(TRIM(CAST(\"proceso\" AS VARCHAR(64)))) = 'extraccion incremental' GROUP BY \"symbol\"",
        driver="org.apache.derby.jdbc.EmbeddedDriver",
    ).collect()
    assert [(r.SYMBOL, r.NEWEST) for r in got] == [("AUSD", dt.datetime(2026, 4, 2, 10))]
