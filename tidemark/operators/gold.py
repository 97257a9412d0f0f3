"""Gold layer of the price bars: daily bars of every series, and how each series performed over them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import utc_day
from tidemark.sources.landing import SERIES_KEYS


def present(column: str) -> Column:
    """The value, with NaN as null."""
    return F.when(~F.isnan(column), F.col(column))


def daily_bars(silver: DataFrame) -> DataFrame:
    """One row per series and UTC day; missing values are skipped, and a column without any is null."""
    return silver.groupBy(*SERIES_KEYS, utc_day("date").alias("day")).agg(
        F.min_by("open", F.when(present("open").isNotNull(), F.col("date"))).alias("open"),
        F.max(present("high")).alias("high"),
        F.min(present("low")).alias("low"),
        F.max_by("close", F.when(present("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum(present("volume")).alias("volume"),
    )


def performance(gold: DataFrame) -> DataFrame:
    """Total return, volatility of daily returns and worst fall of each series over its days with a close above 0."""
    by_day = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    days = gold.where("close > 0").select(
        *SERIES_KEYS, "day", "close",
        (F.col("close") / F.lag("close").over(by_day) - 1).alias("move"),
        (1 - F.col("close") / F.max("close").over(by_day)).alias("fall"),
    )
    return days.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.when(F.count("move") > 1, F.stddev_samp("move")).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )


def indicators(gold: DataFrame) -> DataFrame:
    """Moving averages over 20 days and relative strength over 14 changes, for every series and day with a close above 0.

    Smoothing goes from day to day, so a series' days, one row each, pass through one task.
    """
    days = gold.where("close > 0").select(*SERIES_KEYS, "day", "close")

    def smooth(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        close, moves = rows["close"], rows["close"].diff()
        rows["sma_20"] = close.rolling(20).mean()
        rows["ema_20"] = close.ewm(alpha=2 / 21, adjust=False).mean()
        gain, loss = (smoothed(part.clip(lower=0)) for part in (moves, -moves))
        rows["rsi_14"] = (100 * gain / (gain + loss)).where(gain + loss > 0)
        return rows

    def smoothed(moves: pd.Series) -> pd.Series:
        start = moves.copy()
        start.iloc[:14] = None
        if len(moves) > 14:
            start.iloc[14] = moves.iloc[1:15].mean()
        return start.ewm(alpha=1 / 14, adjust=False).mean()

    found = days.groupBy(*SERIES_KEYS).applyInPandas(
        smooth, "symbol string, timeframe string, day date, close double, sma_20 double, ema_20 double, rsi_14 double")
    return found.select(*SERIES_KEYS, "day", "close", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("sma_20", "ema_20", "rsi_14")])
