"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

LANDING = ("etf_listing", "price_bars", "api_responses", "extraction_log", "tracked_series", "exchanges")


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{Path(sf_dir) / (name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, approx: bool = False):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}") if not approx else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(df, sf_dir: str, sql: str, approx: dict[str, float] | None = None) -> None:
    """Rows of `df` equal those of `sql` as multisets; `approx` maps columns to a relative tolerance."""
    approx = approx or {}
    cols, expected = duck(sf_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    fuzzy = [i for i, c in enumerate(df.columns) if c in approx]
    got = [tuple(_norm(x, i in fuzzy) for i, x in enumerate(r)) for r in df.collect()]
    want = [tuple(_norm(x, i in fuzzy) for i, x in enumerate(r)) for r in expected]

    def exact(row):
        return tuple("" if i in fuzzy else repr(x) for i, x in enumerate(row))

    got.sort(key=exact)
    want.sort(key=exact)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for i, (a, b) in enumerate(zip(g, w)):
            if i in fuzzy:
                tol = approx[df.columns[i]]
                assert abs(a - b) <= tol * max(abs(b), 1), (df.columns[i], g, w)
            else:
                assert a == b, (df.columns[i], g, w)
