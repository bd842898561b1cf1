"""Stored tables that change in whole steps and take each batch once.

A table is a folder with data folders and a small commit table.  A change first
writes its rows to a new data folder and then adds one commit file that names
them.  Readers follow the commits only, so they see a change whole or not at all,
and a load that breaks off leaves nothing but unused files.  A batch that has been
committed is not taken again.

Rows lie in *parts*, each in one data folder at a time.  Appending gives every
batch a part of its own.  An upsert rewrites the parts that its rows fall in and
leaves the others as they are.  Older data folders stay, so that earlier versions
can still be read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "version long, batch string, part string, path string"
PART = "__part"


class StoredTable:
    """A table below ``path``.  Appends may run side by side; upserts need a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: T.StructType | str) -> StoredTable:
        """Start an empty table, or open the one that is there."""
        table = cls(spark, path)
        spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{table.path}/data/empty")
        spark.createDataFrame([], COMMITS).coalesce(1).write.mode("ignore").parquet(f"{table.path}/commits")
        return table

    def commits(self, version: int | None = None) -> DataFrame:
        """One row per change and part, up to ``version``."""
        rows = self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")
        return rows if version is None else rows.where(F.col("version") <= version)

    def version(self) -> int:
        """Number of the latest change; 0 before the first."""
        return self.commits().agg(F.max("version")).first()[0] or 0

    def has(self, batch: str) -> bool:
        return bool(self.commits().where(F.col("batch") == batch).head(1))

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The data folder of each part."""
        latest = F.max_by("path", F.struct("version", "path")).alias("path")
        return dict(map(tuple, self.commits(version).groupBy("part").agg(latest).collect()))

    def read(self, version: int | None = None, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of the table as they are now or were after change ``version``, of all or some parts."""
        found = self.parts(version)
        empty = f"{self.path}/data/empty"
        schema = self.spark.read.parquet(empty).schema
        return self.spark.read.schema(schema).parquet(empty, *(p for k, p in found.items() if parts is None or k in parts))

    def append(self, batch: str, rows: DataFrame) -> bool:
        """Add the rows of a batch, unless that batch is in the table already."""
        if self.has(batch):
            return False
        self._commit(batch, {f"batch {batch}": self._write(rows)})
        return True

    def upsert(self, batch: str, rows: DataFrame, part: Column, merge: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge the rows of a batch into the parts they belong to, unless it is in the table already.

        ``part`` names the part of a row by letters, digits, dashes and underscores.  ``merge`` gets all old and new
        rows of these parts, and returns the rows that they hold from now on; it must keep rows in their part.
        """
        if self.has(batch):
            return False
        touched = sorted(r[0] for r in rows.select(part).distinct().collect())
        if bad := [p for p in touched if not re.fullmatch("[A-Za-z0-9_-]+", p or "")]:
            raise ValueError(f"not the name of a part: {bad[0]!r}")
        merged = merge(self.read(parts=touched).unionByName(rows))
        folder = self._write(merged.withColumn(PART, part), PART)
        self._commit(batch, {p: f"{folder}/{PART}={p}" for p in touched})
        return True

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        (rows.repartition(*partition_by) if partition_by else rows).write.partitionBy(*partition_by).parquet(folder)
        return folder

    def _commit(self, batch: str, paths: dict[str, str]) -> None:
        version = self.version() + 1
        rows = self.spark.createDataFrame([(version, batch, part, path) for part, path in paths.items()], COMMITS)
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
