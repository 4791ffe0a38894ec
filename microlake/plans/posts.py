"""Post stream jobs: keyword filtering, quarantine of undecodable messages, the continuous
capture and the reports over captured messages. Each ``post_*`` function takes a session and
the tables folder; the capture jobs read the ``post_stream`` table as a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from microlake.functions.codebooks import TRACKED_TERMS
from microlake.sources.tables import read_table, table_path
from microlake.sources.zones import read_zone
from microlake.streaming import capture as C
from microlake.streaming.messages import decode_messages, quarantine, track
from microlake.workspace import join, run_dir

POSTS = "post_stream"
CAPTURE_COLUMNS = ["stream_offset", "received_at", "id", "text"]
LAKE_SCHEMA = (
    "created_day date, id bigint, created_at timestamp, text string, lang string, user_id bigint, "
    "screen_name string, followers_count bigint, hashtags array<string>, repost_count bigint, "
    "terms array<string>"
)

POST_SCHEMA = StructType([
    StructField("stream_offset", LongType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])


def post_stream_source(spark: SparkSession, path: str, files_per_batch: int | None = None,
                       schema: StructType | None = None) -> DataFrame:
    """The Parquet files at ``path`` (a folder, a file or a glob) as a streaming source; new
    files are picked up as they land, oldest first. Without ``schema`` it is read from the
    files already there; pass ``POST_SCHEMA`` to start before the first file lands."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def post_table_stream(spark: SparkSession, folder: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The ``post_stream`` table of a tables ``folder`` as a stream, whether the table is one
    Parquet file or a folder of them. A stream cannot start from a single file path, so the
    table is named by a glob that matches exactly its own name."""
    path = table_path(folder, POSTS)
    return post_stream_source(spark, f"{path[:-1]}[{path[-1]}]", files_per_batch)


def capture_posts(spark: SparkSession, source: DataFrame, job: str,
                  terms: Sequence[str] = TRACKED_TERMS) -> C.Capture:
    """Run the capture over everything ``source`` has now, into a fresh folder."""
    capture = C.Capture(run_dir(spark, job))
    C.run_capture(source, capture, terms)
    return capture


def post_keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages mentioning a tracked term, with the terms found."""
    decoded = decode_messages(read_table(spark, tables_dir, POSTS))
    return track(decoded, TRACKED_TERMS, with_terms=True).select(
        "stream_offset", "id", "text", "terms"
    )


def post_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is not one JSON object, exactly as received."""
    decoded = decode_messages(read_table(spark, tables_dir, POSTS))
    return quarantine(decoded).select("stream_offset", "received_at", "payload")


def post_keyword_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the post stream into JSON lines and read back the captured matches."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_keyword_capture")
    return C.read_captured(spark, capture).select(*CAPTURE_COLUMNS)


def post_capture_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured messages, one row per message id from its first delivery."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_capture_dedup")
    return C.first_deliveries(C.read_captured(spark, capture))


def _published_posts(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Capture the post stream and publish its messages; returns the published table's folder."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), job)
    path = join(capture.root, "published")
    C.publish_messages(spark, capture, path, TRACKED_TERMS)
    return path


def post_capture_after_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries of the captured messages that no deletion notice withdraws."""
    path = _published_posts(spark, tables_dir, "post_capture_after_deletions")
    schema = "id bigint, stream_offset bigint, received_at timestamp, text string"
    return spark.read.schema(schema).parquet(path).select("id", "stream_offset", "received_at",
                                                          "text")


def post_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured messages that were not withdrawn, with author, language and hashtags, as a table
    with one partition per day of creation."""
    path = _published_posts(spark, tables_dir, "post_lake")
    return read_zone(spark, path, schema=StructType.fromDDL(LAKE_SCHEMA))


def post_top_accounts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The accounts behind the most captured messages (top ``n``), from the capture."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_top_accounts")
    return C.top_accounts(C.read_captured(spark, capture), n)


def post_keyword_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured deliveries and distinct messages per declared language and tracked term."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_counts_by_lang")
    return C.counts_by_language(C.read_captured(spark, capture), TRACKED_TERMS)


def post_keyword_counts_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running deliveries and distinct messages per tracked term, kept as stream state."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_counts_by_term")
    root = join(capture.root, "counts")
    C.run_running_counts(C.captured_stream(spark, capture), root, TRACKED_TERMS,
                         reports=["terms"])
    return C.read_term_counts(spark, root, TRACKED_TERMS)


def post_keyword_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct messages per hour of creation, kept as stream state."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_counts_by_hour")
    root = join(capture.root, "counts")
    C.run_running_counts(C.captured_stream(spark, capture), root, TRACKED_TERMS,
                         reports=["hours"])
    return C.read_hour_counts(spark, root)


# Reference SQL (DuckDB). RE2 has no lookbehind, so a term is bounded by a text end or a
# character that is not a letter, digit or '_'.

DECODED_POSTS_SQL = """
SELECT stream_offset, received_at, payload,
       coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
         AS parsed,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END
         AS id,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.text') END AS text,
       CASE WHEN json_valid(payload)
            THEN TRY_CAST(json_extract_string(payload, '$.created_at') AS TIMESTAMPTZ) END
         AS created_at,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.delete.status.id')
                                                   AS BIGINT) END AS withdrawn_id,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.user.screen_name') END
         AS screen_name,
       CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.lang') END AS lang
FROM post_stream
"""

MATCHED_POSTS_SQL = f"""
WITH decoded AS ({DECODED_POSTS_SQL}),
hits AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])DisneyPlus($|[^\\p{{L}}\\p{{N}}_])')
        THEN 'DisneyPlus' END,
      CASE WHEN regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])Disney\\+($|[^\\p{{L}}\\p{{N}}_])')
        THEN 'Disney+' END,
      CASE WHEN regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])Pixar($|[^\\p{{L}}\\p{{N}}_])')
        THEN 'Pixar' END,
      CASE WHEN regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])Avengers($|[^\\p{{L}}\\p{{N}}_])')
        THEN 'Avengers' END,
      CASE WHEN regexp_matches(text, '(?i)(^|[^\\p{{L}}\\p{{N}}_])StarWars($|[^\\p{{L}}\\p{{N}}_])')
        THEN 'StarWars' END
    ], lambda t: t IS NOT NULL)) AS terms
  FROM decoded WHERE parsed AND text IS NOT NULL
)
SELECT * FROM hits WHERE len(terms) > 0
"""

KEYWORD_FILTER_SQL = f"SELECT stream_offset, id, text, terms FROM ({MATCHED_POSTS_SQL})"

CAPTURED_POSTS_SQL = f"""
SELECT stream_offset, received_at, id, text FROM ({MATCHED_POSTS_SQL})
"""

BAD_MESSAGES_SQL = f"""
SELECT stream_offset, received_at, payload FROM ({DECODED_POSTS_SQL}) WHERE NOT parsed
"""

FIRST_DELIVERIES_SQL = f"""
SELECT id, min(stream_offset) AS stream_offset,
       arg_min(received_at, stream_offset) AS received_at, arg_min(text, stream_offset) AS text
FROM ({MATCHED_POSTS_SQL}) WHERE id IS NOT NULL GROUP BY id
"""

MESSAGES_NOT_WITHDRAWN_SQL = f"""
SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE id NOT IN (
  SELECT withdrawn_id FROM ({DECODED_POSTS_SQL}) WHERE parsed AND withdrawn_id IS NOT NULL)
"""

PUBLISHED_MESSAGES_SQL = f"""
SELECT CAST(m.created_at AT TIME ZONE 'UTC' AS DATE) AS created_day, m.id, m.created_at, m.text,
       m.lang, CAST(json_extract(m.payload, '$.user.id') AS BIGINT) AS user_id, m.screen_name,
       CAST(json_extract(m.payload, '$.user.followers_count') AS BIGINT) AS followers_count,
       CAST(json_extract(m.payload, '$.entities.hashtags') AS VARCHAR[]) AS hashtags,
       CAST(json_extract(m.payload, '$.repost_count') AS BIGINT) AS repost_count, m.terms
FROM ({MATCHED_POSTS_SQL}) m
JOIN ({MESSAGES_NOT_WITHDRAWN_SQL}) k ON m.id = k.id AND m.stream_offset = k.stream_offset
"""

COUNTS_BY_TERM_SQL = f"""
WITH hits AS (SELECT id, unnest(terms) AS term FROM ({MATCHED_POSTS_SQL}))
SELECT t.term, count(DISTINCT h.id) AS n_messages, count(h.term) AS n_deliveries
FROM (SELECT unnest(['DisneyPlus', 'Disney+', 'Pixar', 'Avengers', 'StarWars']) AS term) t
LEFT JOIN hits h USING (term)
GROUP BY t.term
"""

COUNTS_BY_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, count(DISTINCT id) AS n_messages
FROM ({MATCHED_POSTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1
"""

TOP_ACCOUNTS_SQL = f"""
SELECT screen_name, count(DISTINCT id) AS n_messages, count(*) AS n_deliveries
FROM ({MATCHED_POSTS_SQL}) WHERE screen_name IS NOT NULL
GROUP BY screen_name
ORDER BY n_messages DESC, screen_name ASC
LIMIT 10
"""

COUNTS_BY_LANGUAGE_SQL = f"""
SELECT lang, term, count(DISTINCT id) AS n_messages, count(*) AS n_deliveries
FROM (SELECT lang, id, unnest(terms) AS term FROM ({MATCHED_POSTS_SQL}))
GROUP BY lang, term
"""
