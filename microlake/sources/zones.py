"""Lake zones: Parquet folders, optionally one sub-folder per partition value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_zone(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
    keep_others: bool = False,
) -> None:
    """Write ``df`` as the zone at ``path``.

    Overwrite replaces the whole zone, so partitions absent from the new rows disappear
    (static overwrite, set on this write only so the session setting is untouched). With
    ``keep_others`` only the partitions that the new rows have are replaced.
    """
    replaced = "dynamic" if keep_others else "static"
    writer = df.write.mode(mode).option("partitionOverwriteMode", replaced)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_zone(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    partitions: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Read a zone back as one table.

    ``schema`` restores column order and partition column types (partition columns otherwise
    come back last with inferred types). ``partitions`` keeps only the listed values of
    partition columns; Catalyst turns it into partition pruning, so other folders are never
    listed or opened. A requested value without a folder adds nothing.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if partitions:
        for column, values in partitions.items():
            df = df.where(F.col(column).isin(list(values)))
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df
