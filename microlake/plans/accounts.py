"""Who posts how, and what about: bursts of messages, followers at the time of posting and hashtags
of the hour. Each job reads the ``post_stream`` table of a tables folder as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microlake.functions.codebooks import TRACKED_TERMS
from microlake.plans.posts import (
    DECODED_POSTS_SQL, FIRST_DELIVERIES_SQL, capture_posts, post_table_stream,
)
from microlake.streaming import activity as A
from microlake.streaming.capture import first_rows, read_captured
from microlake.workspace import run_dir


def _logged(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    root = run_dir(spark, job)
    A.run_message_log(post_table_stream(spark, tables_dir), root, TRACKED_TERMS)
    return A.read_message_log(spark, root)


def post_account_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of captured messages per account, with at most an hour between messages: campaigns and
    automated posting stand out from ordinary use."""
    capture = capture_posts(spark, post_table_stream(spark, tables_dir), "post_account_bursts")
    messages = first_rows(read_captured(spark, capture), ["stream_offset", "user_id", "created_at"])
    return A.account_bursts(messages)


def post_reach_at_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured messages with their account's followers when it was last seen before, in any message
    of the stream: earlier reach is told from later growth."""
    log = _logged(spark, tables_dir, "post_reach_at_posting")
    messages = A.first_logged(log.where("tracked"), ["user_id", "created_at", "followers_count"])
    return A.reach_before(messages, log)


def post_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags of each hour over all messages, captured or not."""
    log = _logged(spark, tables_dir, "post_trending_hashtags")
    return A.trending_hashtags(A.first_logged(log, ["created_at", "hashtags"]))


# Reference SQL (DuckDB)

AUTHORED_POSTS_SQL = f"""
SELECT stream_offset, id, created_at,
       CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.user.id') AS BIGINT) END
         AS user_id,
       CASE WHEN json_valid(payload)
            THEN TRY_CAST(json_extract(payload, '$.user.followers_count') AS BIGINT) END
         AS followers_count,
       CASE WHEN json_valid(payload)
            THEN TRY_CAST(json_extract(payload, '$.entities.hashtags') AS VARCHAR[]) END AS hashtags
FROM ({DECODED_POSTS_SQL}) WHERE parsed
"""

CAPTURED_MESSAGES_SQL = f"""
SELECT a.* FROM ({AUTHORED_POSTS_SQL}) a
JOIN ({FIRST_DELIVERIES_SQL}) f ON a.id = f.id AND a.stream_offset = f.stream_offset
"""

ACCOUNT_BURSTS_SQL = f"""
WITH timed AS (
  SELECT user_id, created_at,
         lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS before
  FROM ({CAPTURED_MESSAGES_SQL}) WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN created_at <= before + INTERVAL 1 HOUR THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY created_at) AS burst FROM timed)
SELECT user_id, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS n_messages
FROM numbered GROUP BY user_id, burst HAVING count(*) > 1
"""

REACH_AT_POSTING_SQL = f"""
WITH seen AS (
  SELECT user_id, created_at, arg_max(followers_count, stream_offset) AS followers_count
  FROM ({AUTHORED_POSTS_SQL})
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND followers_count IS NOT NULL
  GROUP BY user_id, created_at)
SELECT m.id, m.user_id, m.created_at, m.followers_count, s.created_at AS seen_before,
       s.followers_count AS followers_before
FROM ({CAPTURED_MESSAGES_SQL}) m
ASOF LEFT JOIN seen s ON m.user_id = s.user_id AND m.created_at > s.created_at
"""

TRENDING_HASHTAGS_SQL = f"""
WITH first AS (
  SELECT id, arg_min(struct_pack(at := created_at, tags := hashtags), stream_offset) AS m
  FROM ({AUTHORED_POSTS_SQL}) WHERE id IS NOT NULL GROUP BY id),
used AS (SELECT DISTINCT id, m.at AS created_at, lower(unnest(m.tags)) AS hashtag FROM first)
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS window_start, hashtag, count(*) AS n_messages
FROM used WHERE created_at IS NOT NULL AND hashtag <> ''
GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY n_messages DESC, hashtag) <= 10
"""
