"""Indicators, the listing's price index and payload fields against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from math import prod

import pytest

from tidemark.operators.gold import indicators
from tidemark.operators.listing import price_index

DAY = dt.date(2026, 1, 1)


def by_hand(closes):
    ema, gains, losses, found = None, [], [], []
    gain = loss = None
    for i, close in enumerate(closes):
        ema = close if ema is None else close * 2 / 21 + ema * 19 / 21
        if i:
            move = close - closes[i - 1]
            gains.append(max(move, 0))
            losses.append(max(-move, 0))
        if i == 14:
            gain, loss = sum(gains) / 14, sum(losses) / 14
        elif i > 14:
            gain, loss = (13 * gain + gains[-1]) / 14, (13 * loss + losses[-1]) / 14
        sma = sum(closes[i - 19 : i + 1]) / 20 if i >= 19 else None
        found.append((sma, ema, 100 * gain / (gain + loss) if gain is not None and gain + loss else None))
    return found


def test_indicators(spark):
    draw = random.Random(6)
    series = {"A": [draw.uniform(1, 9) for _ in range(60)], "B": [5.0] * 30, "C": [1.0, 2.0], "D": [float(i + 1) for i in range(25)]}
    rows = [(s, "1hour", DAY + dt.timedelta(days=2 * i), c) for s, closes in series.items() for i, c in enumerate(closes)]
    rows += [("A", "1hour", DAY + dt.timedelta(days=1), c) for c in (None, 0.0, -1.0)]
    found: dict = {}
    for r in indicators(spark.createDataFrame(rows, "symbol string, timeframe string, day date, close double")).orderBy("symbol", "day").collect():
        found.setdefault(r.symbol, []).append((r.sma_20, r.ema_20, r.rsi_14))
    for name, closes in series.items():
        for got, want in zip(found[name], by_hand(closes), strict=True):
            assert [x is None for x in got] == [x is None for x in want]
            assert [x for x in got if x is not None] == pytest.approx([x for x in want if x is not None])


def test_price_index(spark):
    prices = {"A": [10.0, 20.0, 10.0], "B": [4.0, 4.0, None], "C": [None, 3.0, 6.0], "D": [5.0, 0.0, 5.0]}
    rows = [(dt.datetime(2026, 1, 1 + i), 1, s, s, p, "X", None if s == "C" else "X", "etf") for s, own in prices.items() for i, p in enumerate(own)]
    listing = spark.createDataFrame(rows, "fetched_at timestamp, request_id long, symbol string, name string, price double, "
                                          "exchange string, exchangeShortName string, type string")
    found = {(r.exchangeShortName, r.fetched_at.day): tuple(r)[2:] for r in price_index(listing).collect()}
    assert set(found) == {("X", 2), ("X", 3), (None, 3)}
    assert found["X", 2] == pytest.approx((2, 1, 0, 2**0.5, 100 * 2**0.5))
    assert found["X", 3] == pytest.approx((1, 0, 1, 0.5, 100 * prod([2**0.5, 0.5])))
    assert found[None, 3] == pytest.approx((1, 1, 0, 2.0, 200.0))
