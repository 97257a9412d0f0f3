"""Stored tables: existence checks, create-on-first-load, append, and snapshot writes.

Tables are Parquet datasets addressed by path (or any file format Spark
writes). Plain Parquet has no MERGE, so an upsert writes its merged result as
a new table and never overwrites the path it reads from: Spark would delete
the input before reading it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _normal(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    return os.path.normpath(p) if "://" not in p else p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a dataset whose write was committed; a half-written folder does not count."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The stored table, or an empty frame of `schema` when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.format(fmt).schema(schema).load(path)
    return spark.createDataFrame([], schema)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Write a table. `partition_by` names columns to partition the files by."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_snapshot(df: DataFrame, output_path: str, read_paths: Sequence[str], fmt: str = "parquet",
                   partition_by: Sequence[str] | None = None) -> None:
    """Write a merged table to `output_path`, refusing any path that the plan reads from."""
    out = _normal(output_path)
    for p in read_paths:
        if _normal(p) == out or out.startswith(_normal(p) + "/") or _normal(p).startswith(out + "/"):
            raise ValueError(f"refusing to overwrite {output_path}: the merge reads from {p}")
    write_table(df, output_path, mode="errorifexists", partition_by=partition_by, fmt=fmt)
