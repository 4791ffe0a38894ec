"""Named Parquet tables kept side by side in one folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microlake.workspace import join


def table_path(tables_dir: str, name: str) -> str:
    return join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; filters and projections are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
