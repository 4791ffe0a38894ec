from microlake.plans import exam as E
from tests.conftest import tables
from tests.oracle import assert_same


def test_published_rows_equal_the_table(spark):
    found = E.exam_warehouse_overwrite(spark, tables("odd"), table="published_odd")
    assert_same(found, tables("odd"), E.ALL_EXAM_ROWS_SQL)
