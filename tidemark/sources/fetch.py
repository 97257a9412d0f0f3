"""Fetching a table of API requests in parallel and landing each response.

A request is one row: `request_id`, `endpoint` and the query parameters of
the historical-chart call (`from_day`, `to_day`; null for `etf/list`). The
table is spread over `partitions` tasks, which bounds how many requests run
at once, and each task sends its requests one after another through a
`transport`, a callable `(endpoint, params) -> (status, body, error)`.

Fetching happens inside a lazy plan, so every action would send the requests
again: `land_responses` writes the responses once and callers read them back
from there. A request answered 429 (rate limited) is retried after a pause,
and every answer is kept as its own response row, as the landing table holds
them. API keys go into the request sent, never into stored text.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.numbering import CHUNK, number_rows, placed_in_ranges
from tidemark.sources.landing import API_RESPONSES

Transport = Callable[[str, dict], tuple]
REQUEST_COLUMNS = ["request_id", "endpoint", "symbol", "timeframe", "from_day", "to_day"]


def http_transport(base_url: str, api_key: str | None = None, timeout: float = 30.0) -> Transport:
    """GET `base_url/endpoint?params`; HTTP errors give their status and text, network errors a null status."""

    def send(endpoint: str, params: dict) -> tuple:
        query = {k: v for k, v in params.items() if v is not None}
        if api_key:
            query["apikey"] = api_key
        url = f"{base_url.rstrip('/')}/{urllib.parse.quote(endpoint)}"
        if query:
            url = f"{url}?{urllib.parse.urlencode(query)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace"), None
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as err:
            text = str(getattr(err, "reason", err))
            return None, None, text.replace(api_key, "***") if api_key else text

    return send


def request_table(windows: DataFrame, staging: str, first_id: int = 1) -> DataFrame:
    """Request rows from planned fetch windows (endpoint, from_day, to_day per series).

    Ids are gapless from `first_id` in endpoint order, so a rerun of the same
    plan gives the same ids. `staging` is a new path for the requests in ranges.
    """
    staged = windows.select(
        "endpoint", "symbol", "timeframe",
        F.date_format("from_day", "yyyy-MM-dd").alias("from_day"),
        F.date_format("to_day", "yyyy-MM-dd").alias("to_day"),
    )
    order = ["endpoint", "from_day", "to_day"]
    numbered = number_rows(placed_in_ranges(staged, order, staging), "request_id", order, chunk=F.col(CHUNK), start=first_id)
    return numbered.select(*REQUEST_COLUMNS)


def _sender(transport: Transport, retries: int, pause: float, clock: Callable[[], pd.Timestamp]):
    def send_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                params = {"from": row.from_day, "to": row.to_day}
                for attempt in range(retries + 1):
                    status, body, error = transport(row.endpoint, params)
                    out.append({
                        "request_id": row.request_id, "attempt": attempt, "endpoint": row.endpoint,
                        "symbol": row.symbol, "timeframe": row.timeframe, "from_day": row.from_day,
                        "to_day": row.to_day, "status": status, "body": body, "error": error,
                        "received_at": clock(),
                    })
                    if status != 429:
                        break
                    time.sleep(pause * (2 ** attempt))
            yield pd.DataFrame(out, columns=RESPONSE_FIELDS)

    return send_all


RESPONSE_FIELDS = ["request_id", "attempt", "endpoint", "symbol", "timeframe", "from_day", "to_day", "status",
                   "body", "error", "received_at"]
RESPONSE_SCHEMA = ("request_id bigint, attempt int, endpoint string, symbol string, timeframe string, "
                   "from_day string, to_day string, status int, body string, error string, received_at timestamp")


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int = 8, retries: int = 2,
                    pause: float = 1.0) -> DataFrame:
    """Send every request (at most `partitions` at a time) and return one row per answer, in the landing layout.

    `response_id` is `request_id * 16 + attempt`, unique across requests;
    `retries` is therefore at most 15.
    """
    if not 0 <= retries <= 15:
        raise ValueError("retries must lie in 0..15")
    def now() -> pd.Timestamp:
        return pd.Timestamp.now(tz="UTC")

    sent = requests.repartition(partitions, "request_id").mapInPandas(
        _sender(transport, retries, pause, now), RESPONSE_SCHEMA
    )
    return sent.select(
        (F.col("request_id") * F.lit(16) + F.col("attempt")).alias("response_id"),
        *[F.col(f.name) for f in API_RESPONSES.fields if f.name != "response_id"],
    )


def land_responses(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once (appending to the landing table) and read them back."""
    responses.write.mode("append").parquet(path)
    return spark.read.schema(API_RESPONSES).parquet(path)
