import pytest

from microlake.plans import student as S
from tests.conftest import tables
from tests.oracle import assert_same

CASES = [
    (S.student_features_narrow, S.NARROW_FEATURES_SQL),
    (S.student_open_range_filter, S.KEPT_STUDENT_ROWS_SQL),
    (S.student_age_center, S.AGE_CENTRE_SQL),
    (S.student_age_square, S.AGE_SQUARE_SQL),
    (S.student_recode_values, S.RECODE_SQL),
    (S.student_select_columns, S.ANALYSIS_COLUMNS_SQL),
    (S.student_attach_columns, S.ATTACHED_FEATURES_SQL),
    (S.student_csv_sink, S.NARROW_FEATURES_TEXT_SQL),
    (S.student_warehouse_append, S.NARROW_FEATURES_TWICE_SQL),
    (S.student_mean_score, S.MEAN_SCORE_SQL),
    (S.student_mean_score_by_group, S.MEAN_SCORE_BY_GROUP_SQL),
    (S.student_mean_score_by_colour, S.MEAN_SCORE_BY_COLOUR_SQL),
    (S.student_missing_profile, S.MISSING_PROFILE_SQL),
    (S.student_filter_profile, S.FILTER_PROFILE_SQL),
    (S.student_features_by_year, S.FEATURES_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, tables(scale)), tables(scale), sql)


def test_centred_age_sums_to_zero(spark):
    from pyspark.sql import functions as F

    total = S.student_age_center(spark, tables("sf0.01")).agg(F.sum("idadecent")).first()[0]
    assert abs(total) < 1e-6


def test_preview_is_first_five_rows(spark):
    import json

    import duckdb

    got = S.student_preview_json(spark, tables("odd")).collect()
    path = f"{tables('odd')}/student_survey.parquet"
    want = duckdb.sql(
        f"SELECT * FROM '{path}' ORDER BY arquivo, nu_linha LIMIT 5"
    ).df().to_dict("records")
    assert [(r["arquivo"], r["nu_linha"]) for r in got] == [(w["arquivo"], w["nu_linha"]) for w in want]
    for row, expected in zip(got, want):
        parsed = json.loads(row["json"])
        assert set(parsed) == set(expected)
        for key, value in expected.items():
            if value is None or value != value:
                assert parsed[key] is None
            else:
                assert parsed[key] == value


def test_filter_profile_adds_up(spark):
    rows = S.student_filter_profile(spark, tables("odd")).collect()
    for r in rows:
        assert r["n_age_out"] + r["n_score_missing"] + r["n_score_not_positive"] + r["n_kept"] == r["n_rows"]
    kept = S.student_open_range_filter(spark, tables("odd")).count()
    assert sum(r["n_kept"] for r in rows) == kept


def test_centring_by_year_sums_to_zero_in_each_year(spark):
    from pyspark.sql import functions as F

    sums = S.student_features_by_year(spark, tables("odd")).groupBy("nu_ano").agg(
        F.sum("idadecent").alias("s")).collect()
    assert sums and all(abs(r["s"]) < 1e-6 for r in sums)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_quartiles_within_one_percent(spark, scale):
    from tests.oracle import duck, spark_rows

    got = spark_rows(S.student_score_quartiles_by_group(spark, tables(scale)))
    want = duck(tables(scale), S.SCORE_QUARTILES_BY_GROUP_SQL)
    merged = got.merge(want, on="co_grupo", how="outer", suffixes=("", "_exact"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["n"] == merged["n_exact"]).all()
    assert ((merged["mean_nt_ger"] - merged["mean_nt_ger_exact"]).abs() < 1e-9).all()
    for q in ("q1_nt_ger", "median_nt_ger", "q3_nt_ger"):
        rel = (merged[q] - merged[f"{q}_exact"]).abs() / merged[f"{q}_exact"].abs().clip(lower=1e-9)
        assert (rel <= 0.01).all(), merged[[q, f"{q}_exact"]][rel > 0.01]
