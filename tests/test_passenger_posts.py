import json

import duckdb
import pytest

from microlake.plans import passenger as PA
from microlake.plans import posts as PO
from tests.conftest import tables
from tests.oracle import assert_same

CASES = [
    (PA.passenger_mean_age_by_class, PA.MEAN_AGE_BY_CLASS_SQL),
    (PO.post_keyword_filter, PO.KEYWORD_FILTER_SQL),
    (PO.post_bad_messages, PO.BAD_MESSAGES_SQL),
    (PO.post_keyword_capture, PO.CAPTURED_POSTS_SQL),
    (PO.post_capture_dedup, PO.FIRST_DELIVERIES_SQL),
    (PO.post_capture_after_deletions, PO.MESSAGES_NOT_WITHDRAWN_SQL),
    (PO.post_lake, PO.PUBLISHED_MESSAGES_SQL),
    (PO.post_keyword_counts_by_term, PO.COUNTS_BY_TERM_SQL),
    (PO.post_keyword_counts_by_hour, PO.COUNTS_BY_HOUR_SQL),
    (PO.post_top_accounts, PO.TOP_ACCOUNTS_SQL),
    (PO.post_keyword_counts_by_language, PO.COUNTS_BY_LANGUAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, tables(scale)), tables(scale), sql)


def test_json_export_has_every_key(spark):
    rows = PA.passenger_json_export(spark, tables("odd")).collect()
    path = f"{tables('odd')}/passengers.parquet"
    want = {r["passenger_id"]: r for r in duckdb.sql(f"SELECT * FROM '{path}'").df().to_dict("records")}
    assert len(rows) == len(want)
    for row in rows:
        parsed = json.loads(row["json"])
        expected = want[row["passenger_id"]]
        assert set(parsed) == set(expected)
        for key, value in expected.items():
            if value is None or value != value:
                assert parsed[key] is None
            else:
                assert parsed[key] == pytest.approx(value) if isinstance(value, float) else parsed[key] == value
