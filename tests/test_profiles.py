"""Profiles compared with their reference SQL; approximate counts within their stated error."""

from __future__ import annotations

import pytest

from compare import assert_same
from tidemark.plans import profile

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (profile.bars_null_profile, profile.BARS_NULL_PROFILE_SQL),
    (profile.profile_column_stats, profile.PROFILE_COLUMN_STATS_SQL),
    (profile.row_counts, profile.ROW_COUNTS_SQL),
    (profile.profile_schema, profile.PROFILE_SCHEMA_SQL),
], ids=["bars_null_profile", "profile_column_stats", "row_counts", "profile_schema"])
def test_profile_matches_reference_sql(spark, data_root, folder, job, sql):
    sf = str(data_root / folder)
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_key_estimate_within_five_percent(spark, data_root, folder):
    sf = str(data_root / folder)
    assert_same(profile.approx_distinct_keys(spark, sf), sf, profile.DISTINCT_KEYS_SQL, approx={"approx_keys": 0.05})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_symbol_estimate_within_five_percent(spark, data_root, folder):
    from tidemark.plans import listing

    sf = str(data_root / folder)
    assert_same(listing.approx_distinct_symbols(spark, sf), sf, listing.DISTINCT_SYMBOLS_SQL,
                approx={"approx_symbols": 0.05})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    import math

    from compare import duck
    from tidemark.plans import listing

    sf = str(data_root / folder)
    _, rows = duck(sf, listing.SORTED_PRICES_SQL)
    prices = {ex: p for ex, p in rows}
    got = listing.approx_price_quantiles(spark, sf).collect()
    assert {r.exchangeShortName for r in got} == set(prices)
    for r in got:
        ordered = prices[r.exchangeShortName]
        n = len(ordered)
        assert r.instruments == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - tol), min(n, rank + tol)
            assert ordered[lo - 1] <= value <= ordered[hi - 1], (r.exchangeShortName, q, value)
