"""Published student rows against a plain recursion over lists."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from microlake.functions.expressions import parse_decimal
from microlake.operators.release import publishable_rows
from microlake.plans.releases import student_publishable_rows
from microlake.plans.student import feature_filter
from tests.conftest import tables


def cells(rows, least):
    """Final groups of ``rows``, whose first three values can be cut."""
    best = None
    for i in range(3):
        values = sorted(row[i] for row in rows)
        median = values[(len(rows) - 1) // 2]
        low = [row for row in rows if row[i] <= median]
        high = [row for row in rows if row[i] > median]
        if min(len(low), len(high)) >= least and (best is None or len(set(values)) > best[0]):
            best = len(set(values)), low, high
    return [rows] if best is None else cells(best[1], least) + cells(best[2], least)


@pytest.mark.parametrize("scale, task_rows", [("sf0.01", 200_000), ("sf0.01", 150), ("odd", 200_000), ("odd", 20)])
def test_equals_a_recursion(spark, scale, task_rows):
    survey = spark.read.parquet(f"{tables(scale)}/student_survey.parquet").distinct()
    students = feature_filter(survey).select(
        "co_grupo", "tp_sexo", "nu_idade", parse_decimal("nt_fg").alias("fg"),
        parse_decimal("nt_ce").alias("ce"), "qe_i04", "qe_i05", "qe_i08").dropna(subset=["fg", "ce"])
    groups = defaultdict(list)
    for row in students.collect():
        groups[row[:2]].append(tuple(row[2:]))
    want = Counter()
    for group, rows in groups.items():
        for cell in cells(rows, 10) if len(rows) >= 10 else []:
            ends = [end(row[i] for row in cell) for i in range(3) for end in (min, max)]
            want.update((*group, *ends, *row[3:]) for row in cell)

    found = [tuple(r) for r in student_publishable_rows(spark, tables(scale), task_rows=task_rows).collect()]
    assert Counter(found) == want
    assert min(Counter(row[:8] for row in found).values(), default=10) >= 10


def test_large_cells_without_a_cut_and_empty_tables(spark, scratch):
    same = spark.range(50).select(F.lit(None).cast("string").alias("g"), F.lit(3).alias("a"), "id")
    found = publishable_rows(same, ["g"], ["a"], f"{scratch}/same", 10, 20).collect()
    assert len(found) == 50 and {(r.g, r.a_from, r.a_to) for r in found} == {(None, 3, 3)}
    assert {r.id for r in found} == set(range(50))
    assert publishable_rows(same.limit(0), ["g"], ["a"], f"{scratch}/none").count() == 0
