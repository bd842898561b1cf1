"""Reading the named Parquet tables of a data folder, and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.session import new_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned) and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, name: str, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's output root and read it back.

    This both produces the table a job is meant to deliver and cuts the lineage,
    so later stages and recovered tasks start from stored files.
    """
    spark = df.sparkSession
    path = write_table(df, new_table_path(spark, name), partition_by)
    out = spark.read.parquet(path)
    return out.select(*df.columns)
