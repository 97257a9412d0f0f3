"""Null- and NaN-aware value handling shared by the loads and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing(c: Column | str, is_double: bool = False) -> Column:
    """True where a value is null, or NaN for a double column."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def zero_signed(c: Column | str) -> Column:
    """Map -0.0 to 0.0 so that signed zeros print and group alike."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == 0, F.lit(0.0)).otherwise(col)


def fill_missing_number(c: str, value: float = 0.0) -> Column:
    """Null or NaN becomes `value`; -0.0 becomes 0.0."""
    col = F.col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(value)).otherwise(zero_signed(col)).alias(c)


def fill_text(df: DataFrame, columns: Sequence[str], value: str = "Nan") -> DataFrame:
    """Every null in the given text columns becomes `value` (ordinary text, not a missing marker)."""
    return df.fillna(value, subset=list(columns))


def price_rank_key(price: str) -> Column:
    """Ordering key where null and NaN prices rank lowest and -0.0 ties with 0."""
    p = F.col(price)
    usable = ~(p.isNull() | F.isnan(p))
    return F.struct(usable.cast("int").alias("usable"), F.when(usable, zero_signed(p)).alias("value"))
