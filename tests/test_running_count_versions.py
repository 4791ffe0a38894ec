"""Running counts can be read at any time, also after a stop while a version was written."""

import os
from datetime import datetime

from microlake.streaming import capture as C

SCHEMA = "id bigint, text string, created_at timestamp"


def test_readers_take_the_last_complete_version(spark, scratch):
    path = os.path.join(scratch, "hour_messages")
    write = C._write_version(path)
    rows = "window_start timestamp, n_messages bigint"
    for batch in range(C.KEPT_VERSIONS + 2):
        write(spark.createDataFrame([(None, batch)], rows), batch)
    assert [r["n_messages"] for r in C.read_hour_counts(spark, scratch).collect()] == [batch]
    assert len([f for f in os.listdir(path) if f.startswith("slot=")]) == C.KEPT_VERSIONS
    # A stop amid the next write leaves that version's folder without its file.
    for name in os.listdir(os.path.join(path, f"slot={(batch + 1) % C.KEPT_VERSIONS}")):
        os.remove(os.path.join(path, f"slot={(batch + 1) % C.KEPT_VERSIONS}", name))
    assert [r["n_messages"] for r in C.read_hour_counts(spark, scratch).collect()] == [batch]


def test_a_missing_table_counts_as_nothing(spark, scratch):
    assert C.read_hour_counts(spark, scratch).count() == 0


def test_state_is_kept_on_disk_and_the_session_stays_as_it_was(spark, tmp_path):
    before = {name: spark.conf.get(name, None) for name in C.STATE_STORE}
    spark.createDataFrame([(1, "Pixar", datetime(2020, 1, 1))], SCHEMA).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in")
    C.run_running_counts(stream, f"{tmp_path}/out", ["Pixar"])
    for name in ("term_deliveries", "term_messages", "hour_messages"):
        state = tmp_path / "out" / "_checkpoints" / name / "state"
        assert list(state.rglob("*.changelog")) + list(state.rglob("*.zip"))
        assert not list(state.rglob("*.delta"))
    assert {name: spark.conf.get(name, None) for name in C.STATE_STORE} == before
