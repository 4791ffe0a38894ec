"""A slim log of all messages of a stream, and reports on accounts and hashtags over time.

The log is one streaming query that decodes every payload once and keeps only small columns, for
captured and other messages alike. The reports are aggregations over stored messages, so the order
in which messages arrived does not matter and late ones count like all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microlake.functions.keywords import mentions_any
from microlake.streaming.capture import first_rows
from microlake.streaming.messages import decode_messages
from microlake.workspace import join

LOG_SCHEMA = ("stream_offset bigint, id bigint, created_at timestamp, user_id bigint, "
              "followers_count bigint, hashtags array<string>, tracked boolean")
HOUR = 3600


def run_message_log(stream: DataFrame, root: str, terms: Sequence[str]) -> None:
    """Add everything ``stream`` has now to the log below ``root``; a further run goes on where the
    last one ended. ``tracked`` tells messages that mention one of ``terms``."""
    decoded = decode_messages(stream).where("parsed")
    tracked = F.coalesce(mentions_any(F.col("text"), terms), F.lit(False))
    (decoded.select("stream_offset", "id", "created_at", "user_id", "followers_count", "hashtags",
                    tracked.alias("tracked"))
     .writeStream.format("parquet")
     .option("checkpointLocation", join(root, "_checkpoints", "log"))
     .option("path", join(root, "log"))
     .trigger(availableNow=True).start().awaitTermination())


def read_message_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(join(root, "log"))


def _slice(micros: Column, seconds: int) -> Column:
    """Start of the time slice that holds an instant, in microseconds."""
    return micros - F.pmod(micros, F.lit(seconds * 1_000_000))


def account_bursts(messages: DataFrame, gap: int = HOUR, least: int = 2) -> DataFrame:
    """Runs of at least ``least`` messages of one account, each created at most ``gap`` seconds
    after the one before. Needs ``user_id`` and ``created_at``; messages without either are left out.

    Messages of one account in the same slice of ``gap`` seconds always belong together. They are
    merged before the shuffle, so the busiest account has one row for each slice, however much it posts.
    """
    known = messages.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    slices = known.groupBy("user_id", _slice(F.unix_micros("created_at"), gap).alias("slice")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"),
        F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    marked = slices.withColumn("opens", (pause > gap * 1_000_000).cast("int"))
    numbered = marked.withColumn("burst", F.sum(F.coalesce("opens", F.lit(1))).over(in_order))
    bursts = numbered.groupBy("user_id", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
        F.sum("n").alias("n_messages"))
    return bursts.where(F.col("n_messages") >= least).drop("burst")


def reach_before(messages: DataFrame, sightings: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Add to each message when its account was last seen before it was created (``seen_before``) and
    its followers then (``followers_before``); both are NULL if it was not.

    ``sightings`` have ``stream_offset``, ``user_id``, ``created_at`` and ``followers_count``; those
    lacking one are left out. Of several at one instant the highest offset counts. Accounts are cut into
    time slices: a message looks in its own slice first, then takes the last sighting of the slices
    before, of which each account has one row. So no task gets all messages of a busy account.
    """
    usable = sightings.dropna(subset=["user_id", "created_at", "followers_count"])
    seen = usable.groupBy("user_id", "created_at").agg(
        F.max(F.struct("stream_offset", "followers_count")).alias("newest"))
    seen = seen.select("user_id", "created_at", F.struct(
        F.col("created_at").alias("seen_before"),
        F.col("newest.followers_count").alias("followers_before")).alias("sighting"))

    placed = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    asked = messages.where(placed).select(
        "user_id", "created_at", F.struct(*messages.columns).alias("message"))
    at = F.unix_micros("created_at")
    rows = seen.unionByName(asked, allowMissingColumns=True).select(
        "user_id", "sighting", "message", at.alias("at"), _slice(at, seconds).alias("slice"))

    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("user_id", "slice").agg(F.max("sighting").alias("newest")).select(
        "user_id", "slice", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    same_slice = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(
        Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.last("sighting", ignorenulls=True).over(same_slice))
    found = near.where(F.col("message").isNotNull()).join(carried, ["user_id", "slice"]).select(
        "message.*", F.coalesce("near", "carried").alias("found"))
    found = found.select(*messages.columns, "found.seen_before", "found.followers_before")
    return found.unionByName(messages.where(~placed), allowMissingColumns=True)


def trending_hashtags(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hashtags in the most messages of each UTC hour of creation, in lower case. Needs one row
    per message with ``created_at`` and ``hashtags``. A message counts once for a hashtag; of equal
    counts the hashtag first by code point goes before. Messages without a time are left out."""
    tags = F.array_distinct(F.transform("hashtags", F.lower))
    used = messages.where(F.col("created_at").isNotNull()).select(
        F.window("created_at", "1 hour").start.alias("window_start"), F.explode(tags).alias("hashtag"))
    counts = used.where(F.col("hashtag") != "").groupBy("window_start", "hashtag").agg(
        F.count(F.lit(1)).alias("n_messages"))
    best = Window.partitionBy("window_start").orderBy(F.desc("n_messages"), "hashtag")
    return counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).drop("place")


def first_logged(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id`` and ``columns`` of each logged message, from its first delivery."""
    return first_rows(log, ["stream_offset", *columns]).select("id", *columns)
