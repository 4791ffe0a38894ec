"""How rows are dealt to partitions and files."""

import re

from microlake.plans import exam, student
from microlake.sources.tables import read_table
from tests.conftest import tables


def test_exam_rows_are_spread_unchanged(spark):
    spread = exam.exam_rebalance(spark, tables())
    assert spread.rdd.getNumPartitions() == 3000
    before = read_table(spark, tables(), "exam_candidates")
    assert spread.exceptAll(before).isEmpty() and before.exceptAll(spread).isEmpty()


def test_attached_columns_share_one_shuffle_by_key(spark):
    attached = student.student_attach_columns(spark, tables())
    attached.collect()
    plan = attached._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    shuffles = re.findall(r"[+:]- Exchange hashpartitioning\(arquivo", final)
    assert len(shuffles) == 1, final
