"""Intermediate tables of a job, kept in the shared folder so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans.workspace import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new table in the shared run folder and read it back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
