"""Data-quality and profiling reports. Each is a single aggregation pass whose per-column
results are unpivoted afterwards, so the table is scanned once however many columns are
profiled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.functions import expressions as X


def _unpivot(row: DataFrame, names: Sequence[str], metrics: Sequence[str], label: str) -> DataFrame:
    """Turn one wide row of ``{name}__{metric}`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{m}").alias(m) for m in metrics])
        for n in names
    ]
    return row.select(F.inline(F.array(*structs)))


def code_quality(df: DataFrame, codebooks: Mapping[str, Mapping]) -> DataFrame:
    """Per code column: rows, NULL codes, codes with a label and other (unknown) codes."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for column, codebook in codebooks.items():
        c = F.col(column)
        known = c.isin(list(codebook.keys()))
        aggs += [
            F.count_if(c.isNull()).alias(f"{column}__n_null"),
            F.count_if(known).alias(f"{column}__n_valid"),
            F.count_if(c.isNotNull() & ~known).alias(f"{column}__n_unknown"),
        ]
    wide = df.agg(*aggs)
    names = list(codebooks)
    wide = wide.withColumns({f"{n}__n_rows": F.col("__rows") for n in names})
    return _unpivot(wide, names, ["n_rows", "n_null", "n_valid", "n_unknown"], "code_column")


def missing_profile(df: DataFrame, columns: Sequence[str], parsed: Sequence[str] = ()) -> DataFrame:
    """Per column: rows, NULLs, blank text (empty or spaces only) and, for the ``parsed``
    decimal-comma columns, non-blank text that does not read as a number."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for column in columns:
        c = F.col(column)
        text = types[column] == "string"
        blank = X.is_blank(c) if text else F.lit(False)
        aggs += [
            F.count_if(c.isNull()).alias(f"{column}__n_null"),
            F.count_if(blank).alias(f"{column}__n_blank"),
        ]
        if column in parsed:
            aggs.append(
                F.count_if(c.isNotNull() & ~blank & X.parse_decimal(c).isNull())
                .alias(f"{column}__n_unparsable")
            )
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{column}__n_unparsable"))
    wide = df.agg(*aggs).withColumns({f"{c}__n_rows": F.col("__rows") for c in columns})
    return _unpivot(wide, columns, ["n_rows", "n_null", "n_blank", "n_unparsable"], "column_name")


def value_counts(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                 name_col: str = "label_column", value_col: str = "label") -> DataFrame:
    """Rows per group of ``by``, column name and value, for each of ``columns`` (NULL is a
    value). Columns are unpivoted before one grouped count, which combines map-side."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
        for c in columns
    ])
    return (
        df.select(*by, F.inline(pairs))
        .groupBy(*by, name_col, value_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys carried by at least two rows that differ somewhere, with their row and version
    counts. Distinct rows are counted first (one map-side combined shuffle on the whole row),
    then versions per key; keys whose rows are all identical copies are left out."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("__copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
    )
