"""Continuous keyword capture into JSON-lines files, and reports over the captured messages.

The capture is one Structured Streaming query that decodes each payload once and writes the
matching messages, the deletion notices, and the undecodable payloads kept apart in a quarantine,
through one file sink. Its commit log makes each micro-batch land exactly once: a query restarted on its
checkpoint resumes at the stored offsets, and a batch that had already been written before a
stop is skipped instead of written again. Output folders are partitioned by kind (match, notice
or quarantine) and by the run's start time.

Running counts per term and per creation hour are stateful streaming aggregations over the
capture's committed matches, read as a stream, with their current totals rewritten after
every micro-batch. The same reports, and the first
delivery per message, are also plain aggregations over the captured files, which can be
rerun at any time and partially aggregate on every executor.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType, TimestampType,
)

from microlake.functions.keywords import matched_terms, mentions_any
from microlake.operators.relational import rebalance
from microlake.sources.zones import write_zone
from microlake.streaming.messages import decode_messages
from microlake.workspace import join

# Timestamps keep microseconds in the JSON files (the JSON default stops at milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

KEPT_VERSIONS = 8
# State on disk with a bounded cache, so that a task's memory doesn't grow with the messages seen.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each kind of message has an open file of its own, so that a task needn't sort its messages by kind first.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
MATCH, NOTICE, QUARANTINE = "match", "notice", "quarantine"

# Everything one capture writes: matched messages carry the decoded fields, notices the id of the
# withdrawn message, quarantined ones the raw payload; ``kind`` and ``run_stamp`` are the partition folders.
MESSAGE_SCHEMA = StructType([
    StructField("stream_offset", LongType()),
    StructField("received_at", TimestampType()),
    StructField("id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("text", StringType()),
    StructField("screen_name", StringType()),
    StructField("lang", StringType()),
    StructField("user_id", LongType()),
    StructField("followers_count", LongType()),
    StructField("hashtags", ArrayType(StringType())),
    StructField("repost_count", LongType()),
    StructField("withdrawn_id", LongType()),
    StructField("payload", StringType()),
    StructField("kind", StringType()),
    StructField("run_stamp", StringType()),
])

CAPTURED_COLUMNS = ["stream_offset", "received_at", "id", "created_at", "text", "screen_name",
                    "lang", "user_id", "followers_count", "hashtags", "repost_count", "run_stamp"]
QUARANTINE_COLUMNS = ["stream_offset", "received_at", "payload", "run_stamp"]


@dataclass
class Capture:
    """Where a capture writes: one message folder (``kind=match`` and ``kind=quarantine``,
    each by run) and the query's checkpoint."""

    root: str

    @property
    def messages(self) -> str:
        return join(self.root, "messages")

    @property
    def checkpoint(self) -> str:
        return join(self.root, "_checkpoints", "capture")


def run_stamp() -> str:
    """The run's start time, used as the name of the folder its files land in."""
    return time.strftime("%Y-%m-%dT%H-%M-%SZ", time.gmtime())


def start_capture(
    stream: DataFrame,
    capture: Capture,
    terms: Sequence[str],
    stamp: str | None = None,
    trigger: dict | None = None,
    payload: str = "payload",
) -> StreamingQuery:
    """Start the capture on ``stream`` (stream_offset, received_at, payload).

    One query decodes each payload once and writes matches, deletion notices and undecodable
    payloads through the same file sink, apart in a folder for each kind, each under a folder
    named by the run's start time. Other messages are dropped. A notice that is itself a match
    is stored as a match and keeps the id it withdraws.
    """
    stamp = stamp or run_stamp()
    trigger = trigger or {"availableNow": True}
    decoded = decode_messages(stream, payload)
    kind = (F.when(~F.col("parsed"), QUARANTINE).when(mentions_any(F.col("text"), terms), MATCH)
            .when(F.col("withdrawn_id").isNotNull(), NOTICE))
    out = decoded.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "stream_offset", "received_at", "id", "created_at",
        F.when(F.col("kind") != NOTICE, F.col("text")).alias("text"), "screen_name", "lang",
        "user_id", "followers_count", "hashtags", "repost_count", "withdrawn_id",
        F.when(~F.col("parsed"), F.col(payload)).alias("payload"),
        "kind",
        F.lit(stamp).alias("run_stamp"),
    )
    return (
        out.writeStream.format("json")
        .option("checkpointLocation", capture.checkpoint)
        .option("path", capture.messages)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .partitionBy("kind", "run_stamp")
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def run_capture(stream: DataFrame, capture: Capture, terms: Sequence[str],
                stamp: str | None = None, **kwargs) -> None:
    """Capture everything available now and wait until the query finishes."""
    with _settings(stream.sparkSession, OPEN_FILES):
        start_capture(stream, capture, terms, stamp, {"availableNow": True}, **kwargs).awaitTermination()


def _read_messages(spark: SparkSession, capture: Capture) -> DataFrame:
    return (spark.read.schema(MESSAGE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
            .json(capture.messages))


def read_captured(spark: SparkSession, capture: Capture) -> DataFrame:
    """Committed matches of every run, read through the sink's commit log; the ``kind``
    filter prunes the quarantine folders."""
    messages = _read_messages(spark, capture)
    return messages.where(F.col("kind") == MATCH).select(*CAPTURED_COLUMNS)


def read_withdrawn(spark: SparkSession, capture: Capture) -> DataFrame:
    """The distinct ``id`` of every message that a captured deletion notice names."""
    named = _read_messages(spark, capture).where(F.col("withdrawn_id").isNotNull())
    return named.select(F.col("withdrawn_id").alias("id")).distinct()


def read_quarantine(spark: SparkSession, capture: Capture) -> DataFrame:
    """Committed undecodable payloads of every run."""
    messages = _read_messages(spark, capture)
    return messages.where(F.col("kind") == QUARANTINE).select(*QUARANTINE_COLUMNS)


def _write_version(path: str):
    """foreachBatch writer that keeps each batch as a version of its own below ``path``.

    In complete mode a batch is the whole current result, so a replayed batch writes the same
    content. The last KEPT_VERSIONS versions stay: the folder that a batch replaces is the oldest,
    never one that readers take. A version is one file, which appears whole or not at all.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch.coalesce(1).withColumn("version", F.lit(batch_id).cast("bigint"))
        version.write.mode("overwrite").parquet(join(path, f"slot={batch_id % KEPT_VERSIONS}"))

    return write


def captured_stream(spark: SparkSession, capture: Capture,
                    files_per_batch: int | None = None) -> DataFrame:
    """The committed matches of a capture as a stream. The file sink's commit log is the
    source's file list, so only whole committed batches are read, each once."""
    reader = (spark.readStream.schema(MESSAGE_SCHEMA)
              .option("timestampFormat", TIMESTAMP_FORMAT))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    messages = reader.json(capture.messages)
    return messages.where(F.col("kind") == MATCH).select(*CAPTURED_COLUMNS)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Those of the settings ``values`` that the session doesn't have hold for the time being."""
    unset = [name for name in values if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, values[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def start_running_counts(
    matches: DataFrame,
    root: str,
    terms: Sequence[str],
    trigger: dict | None = None,
    reports: Sequence[str] = ("terms", "hours"),
) -> list[StreamingQuery]:
    """Running counts over a stream of matched messages (``id``, ``text``, ``created_at``,
    such as ``captured_stream``), kept as streaming state and rewritten below ``root`` after
    every micro-batch: deliveries per term, distinct message ids per term, and distinct
    message ids per UTC creation hour (late messages update their old hour).

    Reading the capture's output means payloads are decoded once, by the capture. Distinct
    counts deduplicate (term, id) and (hour, id) pairs in the state store before counting,
    so a redelivered message is counted once however late it comes back. That state grows
    with the distinct ids, so it is kept on disk. ``reports`` picks which counts to keep: "terms",
    "hours" or both.
    """
    trigger = trigger or {"availableNow": True}
    hits = matches.select("id", F.explode(matched_terms(F.col("text"), terms)).alias("term"))
    deliveries = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_deliveries"))
    messages = (hits.where(F.col("id").isNotNull()).dropDuplicates(["term", "id"])
                .groupBy("term").agg(F.count(F.lit(1)).alias("n_messages")))
    hourly = (
        matches.where(F.col("created_at").isNotNull())
        .withColumn("window_start", F.window("created_at", "1 hour").start)
        .dropDuplicates(["window_start", "id"])
        .groupBy("window_start")
        .agg(F.count("id").alias("n_messages"))
    )
    chosen = []
    if "terms" in reports:
        chosen += [("term_deliveries", deliveries), ("term_messages", messages)]
    if "hours" in reports:
        chosen.append(("hour_messages", hourly))
    started = []
    with _settings(matches.sparkSession, STATE_STORE):
        for name, frame in chosen:
            started.append(
                frame.writeStream.outputMode("complete")
                .option("checkpointLocation", join(root, "_checkpoints", name))
                .foreachBatch(_write_version(join(root, name)))
                .trigger(**trigger)
                .start()
            )
    return started


def run_running_counts(matches: DataFrame, root: str, terms: Sequence[str], **kwargs) -> None:
    """Update the running counts with everything available now and wait for them."""
    for query in start_running_counts(matches, root, terms, {"availableNow": True}, **kwargs):
        query.awaitTermination()


def _read_counts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last complete version of a running-count table, or an empty table when no micro-batch
    has run yet."""
    try:
        versions = spark.read.schema(f"{schema}, version bigint").option(
            "ignoreMissingFiles", "true").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    last = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(last)).drop("version", "slot")


def read_term_counts(spark: SparkSession, root: str, terms: Sequence[str]) -> DataFrame:
    """Current running counts per term; terms not seen yet get zeros."""
    every = spark.createDataFrame([(t,) for t in terms], "term string")
    deliveries = _read_counts(spark, join(root, "term_deliveries"),
                              "term string, n_deliveries bigint")
    messages = _read_counts(spark, join(root, "term_messages"), "term string, n_messages bigint")
    return (
        every.join(messages, "term", "left").join(deliveries, "term", "left")
        .select(
            "term",
            F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
            F.coalesce("n_deliveries", F.lit(0)).cast("bigint").alias("n_deliveries"),
        )
    )


def read_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current running count of distinct messages per creation hour."""
    return _read_counts(spark, join(root, "hour_messages"),
                        "window_start timestamp, n_messages bigint")


def first_deliveries(captured: DataFrame) -> DataFrame:
    """One row per message id from its lowest stream offset; NULL ids are left out.

    The minimum of (offset, arrival, text) is combined map-side, so redelivery bursts are
    collapsed before the shuffle on id.
    """
    return first_rows(captured, ["stream_offset", "received_at", "text"])


def first_rows(captured: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id`` and ``columns``, which start with the stream offset, of each message's first row."""
    first = F.min(F.struct(*columns)).alias("first")
    found = captured.where(F.col("id").isNotNull()).groupBy("id").agg(first)
    return found.select("id", "first.*")


def publish_messages(spark: SparkSession, capture: Capture, path: str,
                     terms: Sequence[str]) -> None:
    """Write the table of captured messages at ``path``, one folder per UTC day of creation.

    Each message is there once, from its first delivery, with the ``terms`` it mentions; messages
    that a deletion notice names are not, wherever the notice stands in the stream. The table is
    replaced as a whole, so a message withdrawn since the last run disappears from it, and running
    again over the same capture leaves the same rows. Messages without a readable time of creation
    have a folder of their own.
    """
    rows = first_rows(read_captured(spark, capture), [
        "stream_offset", "received_at", "created_at", "text", "lang", "user_id", "screen_name",
        "followers_count", "hashtags", "repost_count"])
    kept = rows.join(read_withdrawn(spark, capture), "id", "left_anti")
    day = F.to_date(F.to_utc_timestamp("created_at", F.current_timezone()))
    kept = kept.withColumns({"terms": matched_terms(F.col("text"), terms), "created_day": day})
    # Few files for each day; a day with very many messages is still written by several tasks.
    write_zone(rebalance(kept, by=["created_day"]), path, partition_by=["created_day"])


def counts_by_term(captured: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Deliveries and distinct message ids per term; terms without matches get zeros."""
    spark = captured.sparkSession
    hits = captured.select("id", F.explode(matched_terms(F.col("text"), terms)).alias("term"))
    counted = hits.groupBy("term").agg(
        F.count_distinct("id").alias("n_messages"), F.count(F.lit(1)).alias("n_deliveries")
    )
    # The term list is the caller's handful of tracked terms, so it is broadcast.
    every = spark.createDataFrame([(t,) for t in terms], "term string")
    return (
        F.broadcast(every)
        .join(counted, "term", "left")
        .select(
            "term",
            F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
            F.coalesce("n_deliveries", F.lit(0)).cast("bigint").alias("n_deliveries"),
        )
    )


def counts_by_language(captured: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Deliveries and distinct message ids per declared language and term (NULL language is
    a group); only pairs that occur are listed. Counts combine map-side before the shuffle."""
    terms_found = F.explode(matched_terms(F.col("text"), terms)).alias("term")
    hits = captured.select("lang", "id", terms_found)
    return hits.groupBy("lang", "term").agg(
        F.count_distinct("id").alias("n_messages"), F.count(F.lit(1)).alias("n_deliveries")
    )


def top_accounts(captured: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most distinct captured messages, with their deliveries.

    One account may post a large share of the stream; counts per account are combined
    map-side before the shuffle, and only each task's best ``n`` rows are merged for the
    top-n. Ties are broken by screen name so the report is stable.
    """
    per_account = (
        captured.where(F.col("screen_name").isNotNull())
        .groupBy("screen_name")
        .agg(F.count_distinct("id").alias("n_messages"), F.count(F.lit(1)).alias("n_deliveries"))
    )
    return per_account.orderBy(F.desc("n_messages"), F.asc("screen_name")).limit(n)


def counts_by_hour(captured: DataFrame) -> DataFrame:
    """Distinct message ids per UTC hour of creation, late arrivals included; messages
    without a readable creation time are left out. Hours are epoch-aligned, so the session
    time zone does not move them."""
    return (
        captured.where(F.col("created_at").isNotNull())
        .groupBy(F.window("created_at", "1 hour").alias("w"))
        .agg(F.count_distinct("id").alias("n_messages"))
        .select(F.col("w.start").alias("window_start"), "n_messages")
    )
