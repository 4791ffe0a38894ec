"""Passenger manifest jobs: mean ages overall, per sex cohort and per ticket class, and the
manifest exported as JSON lines. Ages are nullable and may hold NaN, which counts as missing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from microlake.functions.expressions import nan_to_null
from microlake.operators import aggregates as A
from microlake.sources.delimited import read_delimited
from microlake.sources.sinks import write_json
from microlake.sources.tables import read_table
from microlake.workspace import join, run_dir

PASSENGERS = "passengers"
MANIFEST_SCHEMA = StructType([
    StructField("passenger_id", LongType()), StructField("survived", IntegerType()),
    StructField("pclass", IntegerType()), StructField("name", StringType()),
    StructField("sex", StringType()), StructField("age", DoubleType()),
    StructField("sibsp", IntegerType()), StructField("parch", IntegerType()),
    StructField("ticket", StringType()), StructField("fare", DoubleType()),
    StructField("cabin", StringType()), StructField("embarked", StringType()),
])


def read_manifest(spark: SparkSession, path: str, schema: StructType | None = MANIFEST_SCHEMA
                  ) -> DataFrame:
    """A comma-separated UTF-8 manifest with a header; NaN ages read as NULL. Without a
    schema, types are inferred in an extra pass."""
    return read_delimited(spark, path, sep=",", encoding="UTF-8", schema=schema)


def export_manifest(spark: SparkSession, manifest: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per passenger into ``path`` (replacing it) and return the written
    lines keyed by passenger_id."""
    write_json(manifest, path)
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.passenger_id").cast("bigint").alias("passenger_id"),
        F.col("value").alias("json"),
    )


@dataclass
class MeanAgeRun:
    mean_age: DataFrame
    export_path: str


def mean_age_with_export(spark: SparkSession, manifest: DataFrame, export_path: str) -> MeanAgeRun:
    """Export the manifest as JSON lines and compute the mean of the known ages."""
    write_json(manifest, export_path)
    return MeanAgeRun(A.mean(manifest, "age", "mean_age"), export_path)


def sex_mean_age(manifest: DataFrame, cohorts: Sequence[str] = ("male", "female")) -> DataFrame:
    """Passengers and mean known age per requested sex, matched exactly."""
    return A.cohort_mean(manifest, "age", "sex", cohorts, "mean_age").select("sex", "n", "mean_age")


def passenger_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest written as JSON lines, one object per passenger with explicit nulls."""
    path = join(run_dir(spark, "passenger_json_export"), "json")
    return export_manifest(spark, read_table(spark, tables_dir, PASSENGERS), path)


def passenger_mean_age_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, known ages and mean age per ticket class."""
    age = nan_to_null(F.col("age"))
    return read_table(spark, tables_dir, PASSENGERS).groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n"), F.count(age).alias("n_age"), F.avg(age).alias("mean_age")
    )


# Reference SQL (DuckDB)

MEAN_AGE_BY_CLASS_SQL = """
SELECT pclass, count(*) AS n, count(CASE WHEN NOT isnan(age) THEN age END) AS n_age,
       avg(CASE WHEN NOT isnan(age) THEN age END) AS mean_age
FROM passengers GROUP BY pclass
"""

MEAN_AGE_SQL = "SELECT avg(CASE WHEN NOT isnan(age) THEN age END) AS mean_age FROM passengers"

SEX_MEAN_AGE_SQL = """
SELECT sex, count(*) AS n, avg(CASE WHEN NOT isnan(age) THEN age END) AS mean_age
FROM passengers WHERE sex IN ('male', 'female') GROUP BY sex
"""

MANIFEST_SQL = """
SELECT passenger_id, survived, pclass, name, sex, CASE WHEN NOT isnan(age) THEN age END AS age,
       sibsp, parch, ticket, fare, cabin, embarked
FROM passengers
"""
