"""Published messages and deletion notices, on payloads made up for the test."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from microlake.plans import posts as PO
from microlake.sources.zones import read_zone
from microlake.streaming import capture as C

TERMS = ["Pixar"]


def _land(spark, folder, first, messages):
    rows = [(first + i, json.dumps(m)) for i, m in enumerate(messages)]
    stream = spark.createDataFrame(rows, "stream_offset bigint, payload string")
    stream.select("stream_offset", F.lit("2020-01-01").cast("timestamp").alias("received_at"),
                  "payload").coalesce(1).write.mode("append").parquet(folder)


def _notice(message):
    return {"delete": {"status": {"id": message}}}


def test_withdrawn_messages_leave_the_published_table(spark, scratch):
    source, capture = os.path.join(scratch, "source"), C.Capture(os.path.join(scratch, "capture"))
    path = os.path.join(scratch, "published")

    def published():
        C.run_capture(PO.post_stream_source(spark, source), capture, TERMS)
        C.publish_messages(spark, capture, path, TERMS)
        return {r.id: r for r in read_zone(
            spark, path, StructType.fromDDL(PO.LAKE_SCHEMA)).collect()}

    _land(spark, source, 0, [
        _notice(3), _notice("1"),
        {"id": 1, "text": "Pixar", "lang": 5, "user": {"id": "7", "followers_count": 2},
         "entities": {"hashtags": []}, "created_at": "2020-02-01T23:30:00Z"},
        {"id": 2, "text": "pixar!", "user": None, "entities": {"hashtags": ["b", "a", "b"]}},
        {"id": 3, "text": "Pixar"},
    ])
    rows = published()
    assert sorted(rows) == [1, 2]  # the notice came before message 3; "1" is no whole number
    assert (rows[1].lang, rows[1].user_id, rows[1].followers_count) == (None, None, 2)
    assert rows[1].hashtags == [] and rows[2].hashtags == ["b", "a", "b"]
    assert str(rows[1].created_day) == "2020-02-01" and rows[2].created_day is None
    assert rows[2].terms == ["Pixar"]

    _land(spark, source, 10, [_notice(1), {"id": 1, "text": "Pixar"}, _notice(99)])
    assert sorted(published()) == [2]
