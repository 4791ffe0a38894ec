import pytest

from microlake.plans import exam as E
from tests.conftest import tables
from tests.oracle import assert_same

CASES = [
    (E.exam_decode_labels, E.DECODED_EXAM_SQL),
    (E.exam_conform_schema, E.CONFORMED_EXAM_SQL),
    (E.exam_drop_columns, E.DROPPED_COLUMNS_SQL),
    (E.exam_known_year_filter, E.KNOWN_YEAR_ROWS_SQL),
    (E.exam_state_filter, E.STATE_ROWS_SQL),
    (E.exam_state_count, E.STATE_ROW_COUNT_SQL),
    (E.exam_sql_view, E.KNOWN_YEAR_ROWS_SQL),
    (E.exam_distinct_rows, E.DISTINCT_EXAM_ROWS_SQL),
    (E.exam_conflicting_registrations, E.CONFLICTING_REGISTRATIONS_SQL),
    (E.exam_mean_score_by_school_type, E.MEAN_SCORES_BY_SCHOOL_TYPE_SQL),
    (E.exam_mean_score_by_state, E.MEAN_SCORES_BY_STATE_SQL),
    (E.exam_label_counts, E.LABEL_COUNTS_SQL),
    (E.exam_code_quality_report, E.CODE_QUALITY_SQL),
    (E.exam_state_year_counts, E.STATE_YEAR_COUNTS_SQL),
    (E.exam_year_partitioned_write, E.KNOWN_YEAR_ROWS_SQL),
    (E.exam_score_bands_by_state, E.SCORE_BANDS_BY_STATE_SQL),
    (E.exam_score_change_by_state, E.SCORE_CHANGE_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    # The odd catalog lists columns in another order, which the projection follows.
    any_order = scale == "odd" and job is E.exam_conform_schema
    assert_same(job(spark, tables(scale)), tables(scale), sql, any_order=any_order)


def test_conform_follows_catalog_order(spark):
    catalog = spark.read.parquet(f"{tables('odd')}/exam_types.parquet").collect()
    exam_columns = set(spark.read.parquet(f"{tables('odd')}/exam_candidates.parquet").columns)
    expected = []
    for row in catalog:
        name = row["coluna"]
        if name in exam_columns and name != "in_tempo_adicional" and name not in expected:
            expected.append(name)
    assert E.exam_conform_schema(spark, tables("odd")).columns == expected


def test_conform_has_no_nulls(spark):
    from pyspark.sql import functions as F

    df = E.exam_conform_schema(spark, tables("odd"))
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_reports_read_an_existing_curated_zone(spark, scratch):
    from microlake.sources.zones import write_zone

    zone = f"{scratch}/curated"
    write_zone(E.curated_from_table(spark, tables("sf0.01")), zone)
    from_zone = E.exam_mean_score_by_state(spark, tables("sf0.01"), curated_zone=zone)
    assert_same(from_zone, tables("sf0.01"), E.MEAN_SCORES_BY_STATE_SQL)
    counts = E.exam_label_counts(spark, tables("sf0.01"), curated_zone=zone)
    assert_same(counts, tables("sf0.01"), E.LABEL_COUNTS_SQL)


def test_sql_view_name_stays_queryable(spark):
    result = E.exam_sql_view(spark, tables("sf0.01"), name="exam_raw_check")
    assert spark.table("exam_raw_check").count() == spark.read.parquet(
        f"{tables('sf0.01')}/exam_candidates.parquet").count()
    assert result.count() == spark.sql(
        "SELECT * FROM exam_raw_check WHERE nu_ano IS NOT NULL AND nu_ano <> -3").count()
