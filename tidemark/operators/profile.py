"""Table profiles: missing values, per-column statistics, schemas and row counts.

Each profile scans its input once: all figures of a table come from one
aggregation whose per-column results are then stacked into rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidemark.functions.values import zero_signed


def _stack(wide: DataFrame, keep: Sequence[str], rows: Sequence[Column]) -> DataFrame:
    """One output row per struct in `rows`, next to the `keep` columns of the single-row `wide`."""
    return wide.select(*keep, F.explode(F.array(*rows)).alias("_r")).select(*keep, "_r.*")


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def null_profile(df: DataFrame, empty_text: Sequence[str] = ()) -> DataFrame:
    """Per column: table rows, missing values (NaN counts on float columns) and empty texts.

    `empty_text` names the columns whose '' values are counted; others report 0.
    """
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        cond = (F.col(c).isNull() | F.isnan(F.col(c))) if _is_double(df, c) else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(f"_m{i}"))
        aggs.append((F.count_if(F.col(c) == F.lit("")) if c in empty_text else F.lit(0).cast("long")).alias(f"_e{i}"))
    wide = df.agg(*aggs)
    return _stack(wide, ["rows"], [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"), F.col(f"_e{i}").alias("empty_text"))
        for i, c in enumerate(columns)
    ]).select("column_name", "rows", "missing", "empty_text")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: rows, nulls, NaNs, and min and max over the other values (-0.0 equals 0)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        v = F.col(c)
        clean = F.when(v.isNotNull() & ~F.isnan(v), zero_signed(v))
        aggs += [
            F.count_if(v.isNull()).alias(f"_n{i}"),
            F.count_if(F.isnan(v)).alias(f"_nan{i}"),
            F.min(clean).alias(f"_lo{i}"),
            F.max(clean).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    return _stack(wide, ["rows"], [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_nan{i}").alias("nans"),
            F.col(f"_lo{i}").cast("double").alias("min"), F.col(f"_hi{i}").cast("double").alias("max"),
        )
        for i, c in enumerate(columns)
    ]).select("column_name", "rows", "nulls", "nans", "min", "max")


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, Spark type name and non-null count (NaN is a value)."""
    parts = []
    for name, df in tables.items():
        wide = df.agg(*[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
        parts.append(_stack(wide, [], [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]))
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def distinct_keys_estimate(df: DataFrame, group: str, key: Sequence[str], present: str, rsd: float = 0.01) -> DataFrame:
    """Per `group`: HyperLogLog++ estimate of distinct `key` tuples where `present` is not null, and exact rows."""
    k = F.when(F.col(present).isNotNull(), F.struct(*key))
    return df.groupBy(group).agg(
        F.approx_count_distinct(k, rsd).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"),
    )
