"""Column expressions shared by the operators. All are built-in Spark SQL expressions, so they
run inside whole-stage code generation with no Python on the executors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A number with ',' or '.' as decimal separator, optionally signed, with surrounding spaces.
DECIMAL_TEXT_PATTERN = r"^ *[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+) *$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(code: ColumnOrName, codebook: Mapping, default: str | None = None) -> Column:
    """Label for a code; unknown and NULL codes give ``default`` (NULL unless given)."""
    code = _col(code)
    expr = None
    for key, label in codebook.items():
        expr = F.when(code == F.lit(key), F.lit(label)) if expr is None else expr.when(
            code == F.lit(key), F.lit(label)
        )
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def recode(value: ColumnOrName, codebook: Mapping) -> Column:
    """Replace whole values found in ``codebook``; other values pass through, NULL stays NULL."""
    value = _col(value)
    expr = None
    for key, label in codebook.items():
        expr = F.when(value == F.lit(key), F.lit(label)) if expr is None else expr.when(
            value == F.lit(key), F.lit(label)
        )
    return value if expr is None else expr.otherwise(value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Number written with ',' or '.' as decimal separator; anything else (NA, NaN, '') is NULL."""
    text = _col(text)
    return F.when(
        text.rlike(DECIMAL_TEXT_PATTERN),
        F.regexp_replace(F.trim(text), ",", ".").try_cast("double"),
    )


def nan_to_null(value: ColumnOrName) -> Column:
    """NaN becomes NULL, so that means and counts skip it as pandas does."""
    value = _col(value)
    return F.when(~F.isnan(value), value)


def is_blank(text: ColumnOrName) -> Column:
    """True for an empty or all-space text, false for other text, NULL for NULL."""
    return F.trim(_col(text)) == F.lit("")
