import os

from microlake import cli
from tests.conftest import tables


def test_runs_a_job(spark, scratch):
    out = os.path.join(scratch, "out")
    assert cli.main(["exam_state_count", tables("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["n"]
