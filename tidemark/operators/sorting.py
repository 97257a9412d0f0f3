"""Sorting of fetched tables by a column that they may lack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def missing_last(column: str, ascending: bool) -> Column:
    return F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()


def sort_optional(df: DataFrame, column: str, ascending: bool = False) -> DataFrame:
    """`df` sorted by `column` with nulls last, or as it is when it has no such column."""
    return df.orderBy(missing_last(column, ascending)) if column in df.columns else df


def sorted_places(df: DataFrame, table: Sequence[str], position: str, column: str, ascending: bool = False) -> DataFrame:
    """Add `place`: each row's 1-based place once its `table` is sorted by the optional `column`, ties by `position`."""
    order = [missing_last(column, ascending)] if column in df.columns else []
    return df.withColumn("place", F.row_number().over(Window.partitionBy(*table).orderBy(*order, position)).cast("long"))
