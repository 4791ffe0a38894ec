"""Raw lines with values that can't be read are kept apart. The lines are made up for the test."""

import os

from microlake.plans import exam as E
from microlake.sources.zones import read_zone
from tests.test_exam_lake import HEADER, LINES_A, SCHEMA, _write

BAD_YEAR = "190000000007;20x9;MG;São João;1;1;1;1;1;2;1;0;A"
BAD_CODES = "190000000008;2019;MG;São João;x;1;1;1;1;;y;0;A"


def test_unreadable_lines_reach_only_the_quarantine(spark, scratch):
    raw = os.path.join(scratch, "landing")
    _write(raw, "a.csv", [HEADER, *LINES_A, BAD_YEAR, BAD_CODES, BAD_YEAR])
    for partitions in (None, 3):
        run = E.exam_lake(spark, os.path.join(raw, "a.csv"), os.path.join(scratch, "lake"), None,
                          schema=SCHEMA, partitions=partitions)
        assert (run.lines, run.unreadable_lines, run.state_rows) == (6, 3, 5)
        found = sorted(map(tuple, read_zone(spark, run.quarantine_path).collect()))
        year = (190000000007, ["nu_ano"], BAD_YEAR)
        assert found == [year, year, (190000000008, ["tp_cor_raca", "tp_localizacao_esc"], BAD_CODES)]
        assert run.curated.filter("nu_inscricao > 190000000001").count() == 0
        assert read_zone(spark, run.staged_path).count() == 3


def test_clean_files_leave_an_empty_quarantine(spark, scratch):
    _write(scratch, "a.csv", [HEADER, *LINES_A])
    run = E.exam_lake(spark, os.path.join(scratch, "a.csv"), os.path.join(scratch, "lake"), None,
                      schema=SCHEMA)
    assert (run.lines, run.unreadable_lines) == (3, 0)
    assert read_zone(spark, run.quarantine_path).columns == ["nu_inscricao", "bad_columns", "line"]
    assert read_zone(spark, run.quarantine_path).count() == 0


SHORT = "190000000009;2019;SP"
LONG = "190000000010;2019;MG;São João;1;1;1;1;1;2;1;0;A;B"
NAN_YEAR = "190000000011;NaN;MG;São João;1;1;1;1;1;2;1;0;A"
NAN_CODE = "190000000012;2019;MG;São João;nan;1;1;1;1;2;1;0;A"


def test_every_line_is_published_left_out_for_its_year_or_kept_apart(spark, scratch):
    no_year = "190000000013;;MG;São João;1;1;1;1;1;2;1;0;A"
    lines = [*LINES_A, SHORT, LONG, NAN_YEAR, NAN_CODE, no_year]
    _write(scratch, "a.csv", [HEADER, *lines])
    run = E.exam_lake(spark, os.path.join(scratch, "a.csv"), os.path.join(scratch, "lake"), None,
                      schema=SCHEMA)
    found = {r.line: r.bad_columns for r in read_zone(spark, run.quarantine_path).collect()}
    every = HEADER.split(";")
    assert found == {SHORT: every, LONG: every, NAN_YEAR: ["nu_ano"], NAN_CODE: ["tp_cor_raca"]}
    assert read_zone(spark, run.staged_path).count() + len(found) + 1 == run.lines == len(lines)


def test_a_yearly_reload_keeps_the_unreadable_lines_of_other_deliveries(spark, scratch):
    _write(scratch, "first.csv", [HEADER, *LINES_A, BAD_CODES])
    _write(scratch, "second.csv", [HEADER, LINES_A[0], SHORT])
    lake = os.path.join(scratch, "lake")

    def load(name, **options):
        run = E.exam_lake(spark, os.path.join(scratch, name), lake, None, schema=SCHEMA, **options)
        assert read_zone(spark, run.quarantine_path).count() == run.unreadable_lines
        return sorted(r.line for r in read_zone(spark, os.path.join(lake, "quarantine")).collect())

    assert load("first.csv") == [BAD_CODES]
    for _ in range(2):
        assert load("second.csv", keep_other_years=True) == [BAD_CODES, SHORT]
    _write(scratch, "second.csv", [HEADER, LINES_A[0]])
    assert load("second.csv", keep_other_years=True) == [BAD_CODES]
    assert load("second.csv") == []
