"""Merge operators: upsert by key, insert-only and the newer-than-mark incremental load.

Each operator is a DataFrame expression over the whole input, so a replay of
many ordered batches (snapshots or fetches) runs as one distributed plan
instead of one write per batch. A replay gives the same table as applying the
batches one after another:

* upsert: every key holds its row from the last batch that contained it;
* insert-only: every key holds its row from the first batch that contained it;
* newer-only: a batch keeps its rows strictly after the series mark, where the
  mark before a batch is the newest time of all earlier batches (a batch whose
  newest time is past the mark is accepted up to that time, so the mark after
  it is that time; otherwise the mark does not move).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType


def _order_struct(order: Sequence[str], values: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its greatest `order` (ties broken by the values themselves).

    One aggregate with map-side partial aggregation, so a hot key is
    combined before the shuffle.
    """
    picked = df.groupBy(*keys).agg(F.max(_order_struct(order, values)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in values])


def _descending(df: DataFrame, c: str) -> Column:
    """A column whose ascending order is the descending order of `c` (timestamps and numbers)."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(F.col(c).cast("timestamp"))
    if isinstance(dtype, NumericType):
        return -F.col(c)
    raise TypeError(f"cannot order {c} ({dtype.simpleString()}) descending")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its smallest `order` (timestamp or numeric columns).

    Ties on `order` keep the greatest value tuple, the same choice that
    `latest_per_key` makes among copies within one batch.
    """
    staged = df.select(*keys, *values, *[_descending(df, c).alias(f"_d{i}") for i, c in enumerate(order)])
    return latest_per_key(staged, keys, [f"_d{i}" for i in range(len(order))], values)


def keyed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose merge key holds no null."""
    return rows.dropna(subset=list(keys))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `source` into `target` by key: matched keys take every source value (nulls included),
    new keys are inserted, target-only keys are kept. Source keys must be unique; rows with a null key are
    rejected. A target column that the source lacks keeps its value on matched rows and is null on inserted ones."""
    columns, given = target.columns, set(source.columns)
    rows = keyed(source, keys).select(*[c for c in columns if c in given], F.lit(1).alias("_layer"))
    staged = target.select(*columns, F.lit(0).alias("_layer")).unionByName(rows, allowMissingColumns=True)
    values = [c for c in columns if c not in keys]
    picked = staged.groupBy(*keys).agg(
        F.max(_order_struct(["_layer"], [c for c in values if c in given])).alias("_pick"),
        *[F.max(F.when(F.col("_layer") == 0, F.struct(c))).alias(f"_kept_{c}") for c in values if c not in given],
    )
    return picked.select(*[
        c if c in keys else F.col(f"_pick.{c}").alias(c) if c in given else F.col(f"_kept_{c}.{c}").alias(c) for c in columns])


def apply_ordered_upserts(
    target: DataFrame | None,
    batches: DataFrame,
    keys: Sequence[str],
    batch_order: Sequence[str],
    columns: Sequence[str],
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Replay of ordered upsert batches onto `target`: each key ends with its row from the last batch
    holding it, else its target row. Within a batch, copies of a key keep the greatest `prefer`
    values (for example the greatest price), then the greatest value tuple."""
    values = [c for c in columns if c not in keys]
    staged = batches.select(*columns, F.lit(1).alias("_layer"), *[F.col(c).alias(f"_b{i}") for i, c in enumerate(batch_order)])
    order = ["_layer", *[f"_b{i}" for i in range(len(batch_order))], *prefer]
    if target is not None:
        base = target.select(*columns, F.lit(0).alias("_layer"),
                             *[F.lit(None).cast(batches.schema[c].dataType).alias(f"_b{i}") for i, c in enumerate(batch_order)])
        staged = base.unionByName(staged)
    return latest_per_key(staged, keys, order, values).select(*columns)


def insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Rows of `source` whose key is not in `target`: those that an insert-only merge appends.

    Rows with a null key are rejected. Of rows that repeat a key, the one with the greatest `order` stays,
    then the one with the greatest values.
    """
    new = keyed(source, keys).join(target.select(*keys), list(keys), "left_anti")
    return latest_per_key(new, keys, order, [c for c in source.columns if c not in keys]).select(*source.columns)


def high_water_marks(table: DataFrame, series: Sequence[str], time_col: str, name: str = "mark") -> DataFrame:
    """Newest non-null time per series."""
    return table.groupBy(*series).agg(F.max(time_col).alias(name))


def batch_marks(
    timed: DataFrame,
    series: Sequence[str],
    batch: str,
    batch_order: Sequence[str],
    time_col: str,
    target_marks: DataFrame | None = None,
) -> DataFrame:
    """Per batch: the series mark when the batch arrives, plus its timed-row figures.

    `timed` holds one row per record with `time_col` null when it has no time.
    The result has one row per (series, batch) holding at least one timed row:
    series columns, `batch`, the `batch_order` columns, `timed_rows`,
    `oldest`, `newest` and `mark` (null when the series has no mark yet).
    The window runs over batch summaries only, never over data rows.
    """
    order = list(dict.fromkeys([*batch_order, batch]))
    stats = (
        timed.where(F.col(time_col).isNotNull())
        .groupBy(*series, *order)
        .agg(F.count(F.lit(1)).alias("timed_rows"), F.min(time_col).alias("oldest"), F.max(time_col).alias("newest"))
    )
    earlier = Window.partitionBy(*series).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("mark", F.max("newest").over(earlier))
    if target_marks is not None:
        stats = (
            stats.join(target_marks.withColumnRenamed("mark", "_stored"), list(series), "left")
            .withColumn("mark", F.greatest("mark", "_stored"))
            .drop("_stored")
        )
    return stats
