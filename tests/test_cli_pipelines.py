"""The pipelines run from the command line; exam lines and archive rows are made up for the test."""

import os
import zipfile

from microlake import cli
from microlake.sources.zones import read_zone
from microlake.streaming.capture import Capture, read_captured
from tests.conftest import tables
from tests.test_exam_lake import HEADER, LINES_A, _write


def test_loads_exam_files(spark, scratch, capsys):
    _write(scratch, "a.csv", [HEADER, *LINES_A])
    lake = os.path.join(scratch, "lake")
    assert cli.main(["load-exam-files", os.path.join(scratch, "*.csv"), lake]) == 0
    assert "3 lines read, 0 unreadable" in capsys.readouterr().out
    assert read_zone(spark, os.path.join(lake, "curated")).count() == 2


def test_a_yearly_delivery_leaves_other_years_alone(spark, scratch):
    first, later = os.path.join(scratch, "first"), os.path.join(scratch, "later")
    for folder in (first, later):
        os.mkdir(folder)
    _write(first, "a.csv", [HEADER, *LINES_A])
    lake = os.path.join(scratch, "lake")
    assert cli.main(["load-exam-files", f"{first}/*.csv", lake]) == 0
    before = {tuple(r) for r in read_zone(spark, f"{lake}/curated").select("nu_inscricao", "nu_ano").collect()}
    years = {year for _, year in before}
    year = max(years)
    changed = [line.replace(";" + str(year) + ";", ";2031;") for line in LINES_A if f";{year};" in line]
    _write(later, "b.csv", [HEADER, *changed])
    assert changed and cli.main(["load-exam-years", f"{later}/*.csv", lake]) == 0
    after = {tuple(r) for r in read_zone(spark, f"{lake}/curated").select("nu_inscricao", "nu_ano").collect()}
    assert before < after and {y for _, y in after} == years | {2031}


def test_loads_student_archives(spark, scratch):
    names = "co_grupo;tp_sexo;nu_idade;nt_ger;nt_fg;nt_ce;qe_i01;qe_i02;qe_i04;qe_i05;qe_i08"
    with zipfile.ZipFile(os.path.join(scratch, "a.zip"), "w") as archive:
        archive.writestr("a.txt", f"{names}\n1;F;25;45,5;40;50;A;B;C;D;E\n1;M;19;45,5;40;50;A;B;C;D;E\n")
    assert cli.main(["load-student-archives", scratch, os.path.join(scratch, "out")]) == 0
    assert read_zone(spark, os.path.join(scratch, "out", "features")).count() == 1


def test_loads_only_new_archives(spark, scratch):
    names = "co_grupo;tp_sexo;nu_idade;nt_ger;qe_i01;qe_i02"
    source, out = os.path.join(scratch, "archives"), os.path.join(scratch, "out")
    os.mkdir(source)
    for number in (1, 2):
        with zipfile.ZipFile(os.path.join(source, f"{number}.zip"), "w") as archive:
            archive.writestr(f"{number}.txt", f"{names}\n1;F;2{number};45,5;A;B\n")
        assert cli.main(["load-new-archives", source, out]) == 0
        assert read_zone(spark, os.path.join(out, "features")).count() == number


def test_publishes_a_capture(spark, scratch):
    source = os.path.join(scratch, "posts")
    root, path = os.path.join(scratch, "capture"), os.path.join(scratch, "published")
    spark.read.parquet(f"{tables('sf0.001')}/post_stream.parquet").write.parquet(source)
    assert cli.main(["capture-posts", source, root]) == 0
    for _ in range(2):
        assert cli.main(["publish-posts", root, path]) == 0
        ids = [r.id for r in spark.read.parquet(path).select("id").collect()]
        assert len(ids) == len(set(ids)) > 0


def test_a_second_capture_goes_on_where_the_first_ended(spark, scratch):
    posts = spark.read.parquet(f"{tables('sf0.001')}/post_stream.parquet")
    source, root = os.path.join(scratch, "posts"), os.path.join(scratch, "capture")
    posts.filter("stream_offset % 2 = 0").write.parquet(source)
    assert cli.main(["capture-posts", source, root]) == 0
    first = read_captured(spark, Capture(root)).count()
    posts.filter("stream_offset % 2 = 1").write.mode("append").parquet(source)
    assert cli.main(["capture-posts", source, root]) == 0
    found = read_captured(spark, Capture(root))
    assert found.count() > first > 0
    assert found.count() == found.select("stream_offset").distinct().count()
