import pytest

from microlake.plans import exam_reports as R
from tests.conftest import tables
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (R.exam_attendance_by_day, R.ATTENDANCE_BY_DAY_SQL),
    (R.exam_candidate_ranking, R.CANDIDATE_RANKING_SQL),
    (R.exam_item_analysis, R.ITEM_ANALYSIS_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, tables(scale)), tables(scale), sql)
