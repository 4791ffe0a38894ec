"""Whole numbers stay the same numbers under a type catalog, whatever type they arrive in."""

from microlake.operators.features import conform


def test_floating_and_decimal_columns_keep_their_whole_numbers(spark):
    rows = spark.sql(
        "select * from values (560.0D, 7.00BD), (null, null), (double('NaN'), 2.50BD), (0.5D, 0BD) "
        "as t(score, price)")
    got = conform(rows, [("score", "Long"), ("price", "Long")]).collect()
    assert [tuple(r) for r in got] == [(560, 7), (-3, -3), (-3, -3), (-3, 0)]
