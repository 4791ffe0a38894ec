"""Means and approximate statistics. All use partial (map-side) aggregation, so a hot group
is combined inside each task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.functions.expressions import nan_to_null


def mean(df: DataFrame, column: str, out: str = "mean") -> DataFrame:
    """One row with the mean of the non-missing values of ``column`` (NaN counts as missing);
    NULL when there are none."""
    return df.agg(F.avg(nan_to_null(F.col(column))).alias(out))


def cohort_mean(
    df: DataFrame, column: str, by: str, cohorts: Sequence | None = None, out: str = "mean"
) -> DataFrame:
    """Row count and mean of ``column`` per exact value of ``by``, for the requested cohorts
    only (all values when None). A cohort without rows gives no row."""
    rows = df if cohorts is None else df.where(F.col(by).isin(list(cohorts)))
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(nan_to_null(F.col(column))).alias(out)
    )


def grouped_means(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str], count: str = "n"
) -> DataFrame:
    """Row count and mean of each ``{column: output}`` per group of ``by``; NULL is a group."""
    aggs = [F.count(F.lit(1)).alias(count)]
    aggs += [F.avg(nan_to_null(F.col(c))).alias(o) for c, o in columns.items()]
    return df.groupBy(*by).agg(*aggs)


def approx_distinct_by(
    df: DataFrame, by: Sequence[str], column: str, out: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group, in one pass.

    ``rsd`` 0.01 keeps estimates well inside 5% of the exact count; each group's sketch is a
    few KB whatever its size.
    """
    return df.groupBy(*by).agg(
        F.approx_count_distinct(column, rsd=rsd).cast("double").alias(out)
    )


def approx_median_by(
    df: DataFrame, by: Sequence[str], column: str, out: str, accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate lower median of the non-NULL ``column`` values per group.

    The quantile sketch merges across tasks, so no group is ever gathered into one task; with
    ``accuracy`` 10000 the returned value's rank is within 0.01% of the middle rank.
    """
    value = nan_to_null(F.col(column))
    return (
        df.where(value.isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value, 0.5, accuracy).cast("double").alias(out),
        )
    )
