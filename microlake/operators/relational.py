"""Projections, filters, deduplication, repartitioning and key-aligned column attachment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def keep(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; Catalyst prunes the rest at the scan."""
    return df.select(*[F.col(c) for c in columns])


def drop(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the named columns; names the table does not have are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def where_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive, untrimmed; NULL never
    matches). The predicate is pushed down to Parquet scans."""
    return df.where(F.col(column) == F.lit(value))


def where_known(df: DataFrame, column: str, sentinel=-3) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor the missing-value ``sentinel``."""
    return df.where(F.col(column) != F.lit(sentinel))


def where_between(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Rows strictly inside every open interval ``{column: (low, high)}``. A bound of None is
    unbounded. NULL fails every comparison and NaN is excluded, so the filter behaves like
    pandas masks. Bounds on plain columns are pushed down to Parquet scans."""
    types = dict(df.dtypes)
    condition = None
    for column, (low, high) in bounds.items():
        value = F.col(column)
        parts = []
        if low is not None:
            parts.append(value > F.lit(low))
        if high is not None:
            parts.append(value < F.lit(high))
        if types[column] in ("double", "float"):
            parts.append(~F.isnan(value))
        for part in parts:
            condition = part if condition is None else condition & part
    return df if condition is None else df.where(condition)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULLs compare equal. Spark aggregates map-side first,
    so a row delivered many times is collapsed before the shuffle."""
    return df.distinct()


def rebalance(df: DataFrame, n: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Spread rows over partitions without changing them.

    With ``n`` the rows are dealt round-robin into exactly ``n`` partitions. Without it the
    ``rebalance`` hint lets adaptive execution pick partition sizes, splitting skewed keys of
    ``by`` so that a partitioned write gets evenly sized files.
    """
    if n is not None:
        return df.repartition(n, *by) if by else df.repartition(n)
    return df.hint("rebalance", *by)


def attach_columns(base: DataFrame, parts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Put separately derived columns beside ``base`` rows, aligned by a unique ``key``.

    Rows are matched by key, never by position. Each part must have at most one row per key;
    base rows without a part row get NULLs.
    """
    out = base
    for part in parts:
        extra = [c for c in part.columns if c not in key]
        out = out.join(part.select(*key, *extra), on=list(key), how="left")
    return out


def count_rows(df: DataFrame) -> DataFrame:
    """One row, one column ``n``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))
