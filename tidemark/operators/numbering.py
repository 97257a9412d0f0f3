"""Gapless, repeatable row numbering without a single-task window.

`row_number()` over a window with no (or a hot) partition key runs in one
task. Here rows are first cut into chunks that follow the sort order (stored
range partitions, or a coarser time unit such as the UTC day),
numbered inside each chunk, and shifted by the running total of the sizes
of the chunks before them. Only the per-chunk counts pass through a
window, and there are few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_range"


def placed_in_ranges(df: DataFrame, order: Sequence[str], path: str, ranges: int | None = None) -> DataFrame:
    """`df` dealt into ranges of `order`, written to the new table `path` with each range's number as `CHUNK`.

    Storing the numbers with the rows keeps them the same for every later read.
    """
    parts = [ranges] if ranges else []
    placed = df.repartitionByRange(*parts, *order).withColumn(CHUNK, F.spark_partition_id())
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def number_rows(
    df: DataFrame,
    name: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    chunk: Column | None = None,
    start: int = 1,
    offset: Column | str | None = None,
) -> DataFrame:
    """Add `name`: the position (from `start`) of each row within its `within` group, by `order`.

    `order` must be unique within a group for the numbering to be repeatable.
    `chunk` must be monotone in `order` within a group. `offset`, a column of
    `df`, is added to every position (used to continue a stored numbering).
    """
    within = list(within)
    staged = df.withColumn("_chunk", chunk if chunk is not None else F.lit(0))
    sizes = staged.groupBy(*within, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*within).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1) if within else \
        Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_chunk_base", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inner = Window.partitionBy(*within, "_chunk").orderBy(*order)
    numbered = staged.join(sizes, [*within, "_chunk"]).withColumn(
        name, (F.row_number().over(inner) + F.col("_chunk_base") + F.lit(start - 1)).cast("long")
    )
    if offset is not None:
        numbered = numbered.withColumn(name, F.col(name) + (F.col(offset) if isinstance(offset, str) else offset))
    return numbered.drop("_chunk", "_chunk_base")
