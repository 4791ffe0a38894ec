"""Message decoding, keyword matching and the exactly-once capture, on messages made up for
the tests (none of them is a real post)."""

import os

import pytest
from pyspark.sql import functions as F

from microlake.functions.codebooks import TRACKED_TERMS
from microlake.functions.keywords import matched_terms
from microlake.plans import posts as PO
from microlake.streaming import capture as C
from microlake.streaming.messages import decode_messages, quarantine, track

MATCHING = ["#StarWars!", "Love DISNEY+ now", "Disney+.", "(Avengers)", "@Pixar", "avengers:",
            "x DisneyPlus y", "ótimo 🍿 Pixar ✨"]
NOT_MATCHING = ["disneyy", "pixarian", "StarWarsFan", "Disney+plus", "_pixar", "Pixár",
                "Star Wars", "2Avengers", "Avengers2", "ÉPixar", "", "Disney"]


@pytest.mark.parametrize("text", MATCHING)
def test_terms_match_as_whole_terms(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(matched_terms(F.col("text"), TRACKED_TERMS).alias("t")).first()["t"]


@pytest.mark.parametrize("text", NOT_MATCHING)
def test_terms_do_not_match_inside_words(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(matched_terms(F.col("text"), TRACKED_TERMS).alias("t")).first()["t"] == []


def test_terms_are_canonical_and_sorted(spark):
    df = spark.createDataFrame([("pixar and DISNEY+ and disneyplus and Pixar",)], "text string")
    got = df.select(matched_terms(F.col("text"), TRACKED_TERMS).alias("t")).first()["t"]
    assert got == ["Disney+", "DisneyPlus", "Pixar"]


PAYLOADS = [
    (0, '{"id":1,"text":"Love DISNEY+ now","created_at":"2020-11-23T10:15:00.000Z"}'),
    (1, '{"id":2,"text":"disneyy pixarian"}'),
    (2, "{bad"),
    (3, '{"id":4}'),
    (4, '{"id":5,"text":"#StarWars!","created_at":"2020-11-23T11:59:59.999Z"}'),
    (5, ""),
    (6, '{"id":1,"text":"Love DISNEY+ now","created_at":"2020-11-23T10:15:00.000Z"}'),
    (7, '{"id":6,"text":"esca\\u00e7ado \\ud83c\\udf7f Pixar"}'),
    (8, "[1, 2]"),
]


@pytest.fixture
def messages(spark):
    rows = [(o, p) for o, p in PAYLOADS]
    return spark.createDataFrame(rows, "stream_offset bigint, payload string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(1606126500) + F.col("stream_offset")))


def test_decode_track_and_quarantine(messages):
    decoded = decode_messages(messages)
    matched = {r["stream_offset"]: r for r in track(decoded, TRACKED_TERMS, True).collect()}
    assert sorted(matched) == [0, 4, 6, 7]
    assert matched[7]["text"] == "escaçado 🍿 Pixar" and matched[7]["terms"] == ["Pixar"]
    bad = sorted(r["stream_offset"] for r in quarantine(decoded).collect())
    assert bad == [2, 5, 8]


def test_reports_over_captured_rows(spark, messages):
    captured = track(decode_messages(messages), TRACKED_TERMS)
    first = {r["id"]: r["stream_offset"] for r in C.first_deliveries(captured).collect()}
    assert first == {1: 0, 5: 4, 6: 7}
    terms = {r["term"]: (r["n_messages"], r["n_deliveries"]) for r in
             C.counts_by_term(captured, TRACKED_TERMS).collect()}
    assert terms == {"DisneyPlus": (0, 0), "Disney+": (1, 2), "Pixar": (1, 1),
                     "Avengers": (0, 0), "StarWars": (1, 1)}
    hours = sorted((str(r["window_start"]), r["n_messages"]) for r in C.counts_by_hour(captured).collect())
    assert [n for _, n in hours] == [1, 1]


def _land(spark, messages, folder, offsets):
    messages.where(F.col("stream_offset").isin(offsets)).coalesce(1).write.mode("append").parquet(folder)


def test_capture_equals_batch_and_restart_adds_nothing(spark, messages, scratch):
    source = os.path.join(scratch, "source")
    capture = C.Capture(os.path.join(scratch, "capture"))
    _land(spark, messages, source, [0, 1, 2, 3])
    stream = PO.post_stream_source(spark, source)
    C.run_capture(stream, capture, TRACKED_TERMS, stamp="run-1")
    _land(spark, messages, source, [4, 5, 6, 7, 8])
    C.run_capture(PO.post_stream_source(spark, source), capture, TRACKED_TERMS,
                  stamp="run-2")
    C.run_capture(PO.post_stream_source(spark, source), capture, TRACKED_TERMS,
                  stamp="run-3")
    got = sorted(r["stream_offset"] for r in C.read_captured(spark, capture).collect())
    batch = sorted(r["stream_offset"] for r in track(decode_messages(messages), TRACKED_TERMS).collect())
    assert got == batch == [0, 4, 6, 7]
    stamps = {r["run_stamp"] for r in C.read_captured(spark, capture).collect()}
    assert stamps == {"run-1", "run-2"}
    rejected = sorted(r["stream_offset"] for r in C.read_quarantine(spark, capture).collect())
    assert rejected == [2, 5, 8]


def test_batch_written_before_a_stop_is_not_written_again(spark, messages, scratch):
    source = os.path.join(scratch, "source")
    capture = C.Capture(os.path.join(scratch, "capture"))
    _land(spark, messages, source, [0, 1, 2, 3, 4])
    C.run_capture(PO.post_stream_source(spark, source), capture, TRACKED_TERMS,
                  stamp="run-1")
    # Forget that the last batch finished, as if the process had stopped right after writing.
    commits = os.path.join(capture.checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    C.run_capture(PO.post_stream_source(spark, source), capture, TRACKED_TERMS,
                  stamp="run-2")
    got = sorted(r["stream_offset"] for r in C.read_captured(spark, capture).collect())
    assert got == [0, 4]
    assert sorted(r["stream_offset"] for r in C.read_quarantine(spark, capture).collect()) == [2]


def test_running_counts_update_across_runs(spark, messages, scratch):
    source = os.path.join(scratch, "source")
    capture = C.Capture(os.path.join(scratch, "capture"))
    root = os.path.join(scratch, "counts")
    _land(spark, messages, source, [0, 1, 2, 3])
    C.run_capture(PO.post_stream_source(spark, source), capture, TRACKED_TERMS)
    C.run_running_counts(C.captured_stream(spark, capture), root, TRACKED_TERMS)
    first = {r["term"]: (r["n_messages"], r["n_deliveries"])
             for r in C.read_term_counts(spark, root, TRACKED_TERMS).collect()}
    assert first["Disney+"] == (1, 1) and first["Pixar"] == (0, 0)
    _land(spark, messages, source, [4, 5, 6, 7, 8])
    C.run_capture(PO.post_stream_source(spark, source), capture, TRACKED_TERMS)
    C.run_running_counts(C.captured_stream(spark, capture), root, TRACKED_TERMS)
    running = {r["term"]: (r["n_messages"], r["n_deliveries"])
               for r in C.read_term_counts(spark, root, TRACKED_TERMS).collect()}
    batch = {r["term"]: (r["n_messages"], r["n_deliveries"]) for r in
             C.counts_by_term(track(decode_messages(messages), TRACKED_TERMS), TRACKED_TERMS).collect()}
    assert running == batch
    hours = sorted((str(r["window_start"]), r["n_messages"]) for r in C.read_hour_counts(spark, root).collect())
    assert [n for _, n in hours] == [1, 1]


def test_running_counts_before_any_batch(spark, scratch):
    root = os.path.join(scratch, "never-run")
    counts = {r["term"]: (r["n_messages"], r["n_deliveries"])
              for r in C.read_term_counts(spark, root, TRACKED_TERMS).collect()}
    assert counts == {t: (0, 0) for t in TRACKED_TERMS}
    assert C.read_hour_counts(spark, root).count() == 0


def test_continuous_capture_picks_up_new_files(spark, messages, scratch):
    source = os.path.join(scratch, "source")
    capture = C.Capture(os.path.join(scratch, "capture"))
    _land(spark, messages, source, [0, 1, 2])
    stream = PO.post_stream_source(spark, source, files_per_batch=1)
    query = C.start_capture(stream, capture, TRACKED_TERMS, stamp="live",
                            trigger={"processingTime": "500 milliseconds"})
    try:
        query.processAllAvailable()
        assert sorted(r["stream_offset"] for r in C.read_captured(spark, capture).collect()) == [0]
        _land(spark, messages, source, [3, 4, 5, 6, 7, 8])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["stream_offset"] for r in C.read_captured(spark, capture).collect()) == [0, 4, 6, 7]
    assert sorted(r["stream_offset"] for r in C.read_quarantine(spark, capture).collect()) == [2, 5, 8]


def test_letters_outside_the_basic_plane_bound_terms(spark):
    # A mathematical bold A and a mathematical double-struck zero are a letter and a digit.
    df = spark.createDataFrame([("\U0001d400Pixar",), ("Pixar\U0001d7d8",), ("🍿Pixar",)], "text string")
    got = [r["t"] for r in df.select(matched_terms(F.col("text"), TRACKED_TERMS).alias("t")).collect()]
    assert got == [[], [], ["Pixar"]]


@pytest.mark.parametrize("payload,parsed", [
    ('{"id":1,"text":"Pixar"}', True),
    ('  {"id":1,"text":"Pixar"}\n', True),
    ('{"id":1,"text":"a }{ b"}', True),
    ('{"id":1,"text":"Pixar"} x', False),
    ('{"id":1,"text":"Pixar"}{"id":2}', False),
    ('{"id":1,"text":"Pixar"}]}', False),
    ('{"id":1,"text":"Pixar"}}', False),
    ('{"id":1,"text":"Pixar"},{"id":2}', False),
    ('{"id":1,"text":"Pixar"} // note', False),
    ('[{"id":1}]', False),
    ('"Pixar"', False),
])
def test_only_one_whole_object_parses(spark, payload, parsed):
    # Payloads made up for the test, including deliberately malformed ones.
    df = spark.createDataFrame([(payload,)], "payload string")
    assert decode_messages(df).first()["parsed"] is parsed


def test_table_stream_reads_a_table_written_as_a_folder(spark, messages, scratch):
    tables_dir = os.path.join(scratch, "tables")
    messages.repartition(3).write.parquet(os.path.join(tables_dir, "post_stream.parquet"))
    capture = C.Capture(os.path.join(scratch, "capture"))
    C.run_capture(PO.post_table_stream(spark, tables_dir), capture, TRACKED_TERMS)
    assert sorted(r["stream_offset"] for r in C.read_captured(spark, capture).collect()) == [0, 4, 6, 7]


def test_capture_can_start_before_the_first_file(spark, messages, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    capture = C.Capture(os.path.join(scratch, "capture"))
    stream = PO.post_stream_source(spark, source, schema=PO.POST_SCHEMA)
    query = C.start_capture(stream, capture, TRACKED_TERMS, stamp="early",
                            trigger={"processingTime": "500 milliseconds"})
    try:
        query.processAllAvailable()
        _land(spark, messages.select("stream_offset", "received_at", "payload"), source,
              [0, 1, 2, 3, 4])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r["stream_offset"] for r in C.read_captured(spark, capture).collect()) == [0, 4]
