"""Physical-plan checks: grouped reports combine map-side before any shuffle, filters and
projections reach the Parquet scan, and nothing is gathered into a single task."""

import pytest

from microlake.plans import exam as E
from microlake.plans import exam_reports as R
from microlake.plans import passenger as PA
from microlake.plans import student as S
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    E.exam_mean_score_by_state, E.exam_mean_score_by_school_type, E.exam_label_counts,
    E.exam_state_year_counts, E.exam_distinct_registrations_by_state_approx,
    E.exam_median_math_by_state_approx, E.exam_conflicting_registrations,
    E.exam_code_quality_report, S.student_mean_score_by_group, S.student_missing_profile,
    S.student_score_quartiles_by_group,
    PA.passenger_mean_age_by_class,
], ids=lambda f: f.__name__)
def test_grouped_reports_aggregate_map_side(spark, job):
    text = plan(job(spark, tables("sf0.01")))
    assert "partial_" in text or "Partial" in text
    assert "Window" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(E.exam_state_filter(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(sg_uf_residencia), EqualTo(sg_uf_residencia,MG)]" in text
    text = plan(S.student_select_columns(spark, tables("sf0.01")))
    assert "ReadSchema: struct<co_grupo:int,tp_sexo:string,nu_idade:int" in text
    assert "arquivo" not in text.split("ReadSchema:")[1]


def test_centring_broadcasts_a_single_row(spark):
    text = plan(S.student_age_center(spark, tables("sf0.01")))
    assert "BroadcastNestedLoopJoin" in text and "Window" not in text
    assert "BroadcastExchange IdentityBroadcastMode" in text


def test_score_band_shares_use_a_window_partitioned_by_state(spark):
    text = plan(E.exam_score_bands_by_state(spark, tables("sf0.01")))
    assert "partial_count" in text
    window = [line for line in text.splitlines() if "Window [" in line]
    assert window and all("sg_uf_residencia" in line.split("],")[-1] for line in window)


def test_centring_by_year_never_shuffles_rows_on_the_year(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(S.student_features_by_year(spark, tables("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_ranking_sorts_totals_not_candidates(spark):
    text = plan(R.exam_candidate_ranking(spark, tables("sf0.01")))
    below = text[text.index("Window ["):]
    assert "partial_count" in below and "partial_max" in below
