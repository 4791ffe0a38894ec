"""Named relations: register DataFrames under session names and query them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register(df: DataFrame, name: str) -> DataFrame:
    """Bind ``name`` in the session to ``df`` (replacing an earlier binding)."""
    df.createOrReplaceTempView(name)
    return df


def sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL ``text`` after binding each keyword argument as a session name."""
    for name, df in tables.items():
        register(df, name)
    return spark.sql(text)


def rebind(spark: SparkSession, name: str, text: str) -> DataFrame:
    """Bind ``name`` to the result of SQL ``text``, which may itself read ``name``."""
    return register(spark.sql(text), name)
