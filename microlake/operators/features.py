"""Feature derivation: decoding, recoding, centring, powers and type-catalog conformance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.functions import expressions as X


def decode_labels(df: DataFrame, specs: Iterable[tuple]) -> DataFrame:
    """Add one label column per ``(source, out, codebook, default)`` and keep every input
    column. Unknown or NULL codes give ``default``; so does a code column the table lacks
    (for instance one a type catalog left out), so the labels are always all present."""
    present = set(df.columns)
    return df.withColumns({
        out: X.decode(source, codebook, default) if source in present
        else F.lit(default).cast("string")
        for source, out, codebook, default in specs
    })


def recode_values(df: DataFrame, specs: Iterable[tuple]) -> DataFrame:
    """Add one column per ``(source, out, codebook)`` replacing whole known values; unknown
    values pass through and NULL stays NULL."""
    return df.withColumns({out: X.recode(source, codebook) for source, out, codebook in specs})


def center(df: DataFrame, column: str, out: str, by: Sequence[str] = (),
           few_groups: bool = False) -> DataFrame:
    """``out = column - mean(column)``, the mean taken over all rows of ``df`` or, with
    ``by``, over the rows of the same group (NULL is a group).

    The overall mean is a one-row aggregate joined back by broadcast: a global window would
    pull every row into a single task. Group means are one row per group, joined back on the
    group with null-safe equality; adaptive execution broadcasts them when their measured
    size allows. Set ``few_groups`` where the values of ``by`` are few by nature, such as years:
    the means are then always broadcast and no row is shuffled on its group. The input is read twice, so stage costly inputs first.
    """
    value = X.nan_to_null(F.col(column))
    if not by:
        mean_row = df.agg(F.avg(value).alias("__mean"))
        return (
            df.crossJoin(F.broadcast(mean_row))
            .withColumn(out, value.cast("double") - F.col("__mean"))
            .drop("__mean")
        )
    means = df.groupBy(*by).agg(F.avg(value).alias("__mean"))
    means = means.select(*[F.col(c).alias(f"__by_{c}") for c in by], "__mean")
    condition = None
    for c in by:
        part = F.col(c).eqNullSafe(F.col(f"__by_{c}"))
        condition = part if condition is None else condition & part
    joined = df.join(F.broadcast(means) if few_groups else means, condition, "inner")
    return (
        joined.withColumn(out, value.cast("double") - F.col("__mean"))
        .drop("__mean", *[f"__by_{c}" for c in by])
    )


def power(df: DataFrame, column: str, exponent: float, out: str) -> DataFrame:
    """``out = column ** exponent``; squares use a product to stay exact."""
    value = F.col(column)
    expr = value * value if exponent == 2 else F.pow(value, F.lit(exponent))
    return df.withColumn(out, expr.cast("double"))


def parse_decimals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace decimal-comma text columns by doubles; unreadable text becomes NULL."""
    return df.withColumns({c: X.parse_decimal(c) for c in columns})


def catalog_entries(catalog: DataFrame, name_col: str = "coluna", type_col: str = "tipo") -> list:
    """The catalog's ``(column, type)`` pairs in order of first appearance, each column once.

    A type catalog has one row per column of a table, so it is small by construction; it is
    gathered to build one projection.
    """
    ordered = catalog.select(
        F.col(name_col).alias("name"),
        F.col(type_col).alias("type"),
        F.monotonically_increasing_id().alias("pos"),
    )
    first = ordered.groupBy("name").agg(
        F.min_by("type", "pos").alias("type"), F.min("pos").alias("pos")
    )
    return [(r["name"], r["type"]) for r in first.orderBy("pos").collect()]


def conform(
    df: DataFrame,
    entries: Sequence[tuple],
    exclude: Sequence[str] = (),
    long_sentinel: int = -3,
    text_sentinel: str = "N/A",
) -> DataFrame:
    """Project ``df`` onto a type catalog of ``(column, type)`` pairs.

    ``Long`` columns: NULL becomes ``long_sentinel`` and other values the same whole number
    as bigint (what is not a whole number also becomes the sentinel). Any other type:
    NULL becomes ``text_sentinel`` and other values their upper-cased text. Catalog names the
    table lacks, excluded names and table columns the catalog does not list are left out.
    """
    types = dict(df.dtypes)
    skip = set(exclude)
    projection = []
    for name, kind in entries:
        if name in skip or name not in types:
            continue
        source = F.col(name)
        if kind == "Long":
            if types[name] in ("double", "float") or types[name].startswith("decimal"):
                whole = F.when(source % 1 == 0, source).try_cast("bigint")
            elif types[name] in ("bigint", "int", "smallint", "tinyint"):
                whole = source
            else:
                whole = source.cast("string").try_cast("bigint")
            sentinel = F.lit(long_sentinel).cast("bigint")
            projection.append(F.coalesce(whole.cast("bigint"), sentinel).alias(name))
        else:
            projection.append(
                F.coalesce(F.upper(source.cast("string")), F.lit(text_sentinel)).alias(name)
            )
    return df.select(*projection)
