"""Full and incremental loads compared with their reference SQL over the landing tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from tidemark.plans import bars, listing

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_bronze_load(spark, data_root, folder):
    sf = str(data_root / folder)
    assert_same(listing.listing_bronze_load(spark, sf), sf, listing.LISTING_BRONZE_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_silver_load(spark, data_root, folder):
    sf = str(data_root / folder)
    assert_same(listing.listing_silver_load(spark, sf), sf, listing.LISTING_SILVER_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bars_bronze_load(spark, data_root, folder):
    sf = str(data_root / folder)
    assert_same(bars.bars_bronze_load(spark, sf), sf, bars.BARS_BRONZE_SQL)


def test_series_high_water_mark(spark, sf_small):
    assert_same(bars.series_high_water_mark(spark, sf_small), sf_small, bars.SERIES_HIGH_WATER_MARK_SQL)
