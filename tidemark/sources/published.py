"""Stored tables of a load that change together: one record per finished run says which folders are current.

A run writes every table it changes into new folders and publishes all of them at once by a record, a
small Parquet table of (table, part, folder). Before the record is written, readers see none of the
run; afterwards, all of it. So a run that stops midway leaves the tables as they were, and starting it
again under its name repeats nothing: a name that has a record is done.

A table may be split into parts by columns. Replacing a part leaves the files of all other parts where
they are. Part names stand for the values only; the columns themselves stay in the files, so their
values come back as written. One run publishes at a time. Folders that no record names any more are
kept, as older states.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"
RECORDS = "_runs"
LONGEST_LABEL = 80


def part_label(by: Mapping[str, Column]) -> Column:
    """Name of a row's part: safe in paths, and different for null, empty text, blanks and case."""
    pieces = []
    for name, value in by.items():
        text = F.translate(F.url_encode(value.cast("string")), "%*", "!$")
        short = F.when(F.length(text) > LONGEST_LABEL, F.sha2(text, 256)).otherwise(text)
        pieces.append(F.when(value.isNull(), name).otherwise(F.concat(F.lit(f"{name}-"), short)))
    return F.concat_ws(",", *pieces)


def labels(rows: DataFrame, by: Mapping[str, Column]) -> set[str]:
    """Parts that the rows belong to; a table that is not split has one, without a name."""
    return {r[0] for r in rows.select(part_label(by)).distinct().collect()} if by else {""}


class Tables:
    """The published tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.names: set[str] = set()
        self.number = 0
        self.parts: dict[str, dict[str, list[str]]] = {}
        newest = None
        for name in self.children(RECORDS):
            number, run = name.split("-", 1)
            if "_SUCCESS" in self.children(f"{RECORDS}/{name}"):
                self.names.add(run.rsplit("-", 1)[0])
                if int(number) > self.number:
                    self.number, newest = int(number), name
        if newest:
            for row in spark.read.parquet(f"{self.folder}/{RECORDS}/{newest}").collect():
                self.parts.setdefault(row.table, {}).setdefault(row.part, []).append(row.folder)

    def children(self, folder: str) -> list[str]:
        """Names in a folder of the tables, none if it doesn't exist."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{folder}")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []

    def read(self, table: str, schema: StructType, parts: set[str] | None = None) -> DataFrame:
        """The table's current rows, or those of some parts; empty before its first load."""
        stored = self.parts.get(table, {})
        folders = [f"{self.folder}/{f}" for part in sorted(stored) if parts is None or part in parts for f in stored[part]]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def begin(self, name: str) -> Run:
        """A run on the current tables. Ask `name in tables.names` first whether it is done already."""
        if not re.fullmatch(r"[\w-]+", name) or name in self.names:
            raise ValueError(f"{name} is no name for a new run")
        return Run(self, name)


class Run(Tables):
    """Changes to the tables, visible to this run's own reads at once and to others after `publish`."""

    def __init__(self, tables: Tables, name: str) -> None:
        self.spark, self.folder, self.name, self.published = tables.spark, tables.folder, name, tables
        self.names, self.number = tables.names, tables.number + 1
        self.parts = {t: {p: list(f) for p, f in parts.items()} for t, parts in tables.parts.items()}

    def _write(self, table: str, rows: DataFrame, by: Mapping[str, Column], slot: str | None = None) -> dict[str, str]:
        folder = f"{table}/{self.number:08d}-{uuid.uuid4().hex[:8]}"
        if not by:
            rows.write.parquet(f"{self.folder}/{folder}")
            return {"": folder}
        # Rebalancing brings a part's rows into few files and still splits a part too large for one task.
        # Rows that name their part already are written from where they lie.
        laid_out, named = PART in rows.columns, rows.withColumn(PART, part_label(by))
        if slot:
            named = named.repartition(PART, slot).drop(slot)
        elif not laid_out:
            named = self.spark.sql(f"SELECT /*+ REBALANCE({PART}) */ * FROM {{rows}}", rows=named)
        named.write.partitionBy(PART).parquet(f"{self.folder}/{folder}")
        names = [n for n in self.children(folder) if n.startswith(f"{PART}=")]
        return {n.removeprefix(f"{PART}="): f"{folder}/{n}" for n in names}

    def _written(self, folders: dict[str, str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.folder}/{f}" for f in folders.values()]) if folders else self.spark.createDataFrame([], schema)

    def append(self, table: str, rows: DataFrame, by: Mapping[str, Column] | None = None, laid_out: bool = False) -> DataFrame:
        """Add rows, split by the columns `by`, and return them as stored.

        Rows read from a table with the same parts are `laid_out`: they are written from where they are read.
        """
        folders = self._write(table, rows.withColumn(PART, part_label(by)) if laid_out and by else rows, by or {})
        for part, folder in folders.items():
            self.parts.setdefault(table, {}).setdefault(part, []).append(folder)
        return self._written(folders, rows.schema)

    def replace(self, table: str, rows: DataFrame, by: Mapping[str, Column] | None = None, parts: set[str] | None = None,
                slot: str | None = None, laid_out: bool = False) -> DataFrame:
        """Put rows, all of them in `parts`, in place of these parts, or of the whole table; return them as stored.

        A column `slot`, not stored itself, brings the rows of a part that share its value into one file.
        For `laid_out` see `append`.
        """
        folders = self._write(table, rows.withColumn(PART, part_label(by)) if laid_out and by else rows, by or {}, slot)
        kept = {} if parts is None else {p: f for p, f in self.parts.get(table, {}).items() if p not in parts}
        self.parts[table] = kept | {part: [folder] for part, folder in folders.items()}
        return self._written(folders, rows.drop(slot).schema if slot else rows.schema)

    def publish(self) -> None:
        """Make all changes current. Nothing of the run counts before this."""
        rows = [(t, part, f) for t, parts in self.parts.items() for part, folders in parts.items() for f in folders]
        record = self.spark.createDataFrame(rows, "table string, part string, folder string").coalesce(1)
        record.write.parquet(f"{self.folder}/{RECORDS}/{self.number:08d}-{self.name}-{uuid.uuid4().hex[:8]}")
        self.published.names.add(self.name)
        self.published.number, self.published.parts = self.number, self.parts
