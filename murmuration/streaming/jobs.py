"""Structured Streaming jobs over the ``tweets`` topic.

Every job reads the topic with the declared message schema, keeps its state in a
checkpoint folder (so a restart resumes where it stopped, without loss or double
counting), and writes each micro-batch through a replay-safe :class:`BatchFolderSink`.
After every batch the job materialises its current result table as a new version
(``table/batch_id=<n>``), derived only from batches up to ``n``; replaying a batch rewrites
the same version with the same rows. The functions return the latest version read back,
which is the table a downstream reader sees.

By default the stream processes everything available and stops (``availableNow``), the
way a scheduled job drains a topic; pass ``processing_time`` to keep it running.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.functions import messages as M
from murmuration.sources import sinks, topics


@dataclass
class StreamSource:
    """Where the topic comes from: a folder (with an optional file pattern) or Kafka options."""

    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    file_pattern: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return topics.read_topic_stream(
            spark, self.path, self.fmt, self.options, self.max_files_per_trigger, self.file_pattern
        )


COUNT_SCHEMA = T.StructType([T.StructField("language", T.StringType()), T.StructField("count", T.LongType())])

# State partitions for streams keyed by language (and hour): after map-side partial counts
# their state is a few rows per key, so a handful of state stores serves any input volume.
# Streams keyed by post id keep the session's shuffle partitions.
SMALL_STATE_PARTITIONS = 8


def run_stream(
    stream: DataFrame,
    sink,
    checkpoint: str,
    output_mode: str,
    state_partitions: int | None,
    processing_time: str | None,
):
    """Start a foreachBatch query and, in drain mode, wait for it and surface its failure."""
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if processing_time:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def latest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a table written as ``<path>/batch_id=<n>`` folders."""
    versions = sinks.read_batches(spark, path, schema)
    newest = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


# Running language counts ---------------------------------------------------------------


def language_count_stream(messages: DataFrame) -> DataFrame:
    """Running message count per language (bytes; a missing field or bad message is NULL)."""
    return M.decode_tweet_messages(messages, [], ["language"]).groupBy("language").agg(
        F.count("*").alias("count")
    )


def stream_language_counts(
    spark: SparkSession,
    source: StreamSource,
    work_dir: str,
    mode: str = "replace",
    stored: DataFrame | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
):
    """Keep a per-language count table current from the topic.

    The streaming aggregation emits, per micro-batch, the changed languages with their
    running totals (update mode). Each batch is stored under ``updates/`` and the table
    version after it under ``table/``, built from the previous version and the batch:

    * ``mode="replace"`` -- stored value = latest emitted total; equals the batch count.
    * ``mode="add"``     -- stored value = ``stored`` plus every emitted total; this is the
      additive sink's arithmetic and over-counts whenever a key is emitted more than once.
    """
    if mode not in ("replace", "add"):
        raise ValueError("mode is 'replace' or 'add'")
    updates_path = os.path.join(work_dir, "updates")
    table_path = os.path.join(work_dir, "table")
    base = stored.select("language", "count") if stored is not None else None

    def materialise(session: SparkSession, batch_id: int) -> None:
        # Version n = version n - 1 merged with batch n's updates: O(keys) per batch.
        # Without a previous version (first batch, or an interrupted history) it is rebuilt
        # from every stored batch up to n.
        previous = sinks.read_version(session, table_path, batch_id - 1, COUNT_SCHEMA) if batch_id > 0 else None
        if previous is not None:
            updates = sinks.read_batches(session, updates_path, COUNT_SCHEMA).where(F.col("batch_id") == batch_id)
            rows = previous.withColumn("batch_id", F.lit(batch_id - 1).cast("bigint")).unionByName(updates)
            if mode == "add":
                rows = previous.unionByName(updates.drop("batch_id"))
        else:
            rows = sinks.read_batches(session, updates_path, COUNT_SCHEMA).where(F.col("batch_id") <= batch_id)
            if mode == "add":
                rows = rows.drop("batch_id")
                if base is not None:
                    rows = rows.unionByName(base)
        if mode == "replace":
            table = sinks.latest_by_key(rows, ["language"], ["count"])
        else:
            table = rows.groupBy("language").agg(F.sum("count").alias("count"))
        table.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))

    sink = sinks.BatchFolderSink(updates_path, after=materialise)
    query = run_stream(
        language_count_stream(source.read(spark)),
        sink,
        os.path.join(work_dir, "checkpoint"),
        "update",
        state_partitions or SMALL_STATE_PARTITIONS,
        processing_time,
    )
    if processing_time:
        return query
    return read_language_counts(spark, work_dir, base)


def read_language_counts(spark: SparkSession, work_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """The current language count table a stream keeps under ``work_dir``."""
    table = latest_version(spark, os.path.join(work_dir, "table"), COUNT_SCHEMA)
    if stored is not None:
        exists = sinks.read_batches(spark, os.path.join(work_dir, "table"), COUNT_SCHEMA).limit(1).count()
        if not exists:
            return stored.select("language", "count")
    return table


def read_count_updates(spark: SparkSession, work_dir: str) -> DataFrame:
    """What the running count emitted: ``(batch_id, language, count)`` per changed key and batch."""
    return sinks.read_batches(spark, os.path.join(work_dir, "updates"), COUNT_SCHEMA).select("batch_id", "language", "count")


# Distinct posts per language -----------------------------------------------------------

FIRST_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("language", T.StringType()),
    ]
)
DISTINCT_SCHEMA = T.StructType([T.StructField("language", T.StringType()), T.StructField("posts", T.LongType())])


def first_message_stream(messages: DataFrame) -> DataFrame:
    """Per valid post id, its earliest message by (timestamp, partition, offset), as state."""
    decoded = M.decode_tweet_messages(messages, fields=["tweet_id", "language"]).where(F.col("tweet_id").isNotNull())
    ids = decoded.select("tweet_id", F.struct("timestamp", "partition", "offset", "language").alias("m"))
    return ids.groupBy("tweet_id").agg(F.min("m").alias("first")).select("tweet_id", "first.*")


def stream_distinct_language_counts(
    spark: SparkSession,
    source: StreamSource,
    work_dir: str,
    state_partitions: int | None = None,
    processing_time: str | None = None,
):
    """Distinct posts per language, each post under the language of its earliest message.

    The streaming state holds each post's earliest message, so a redelivery never counts
    twice and a message that turns out to be earlier moves its post to the right language.
    Each batch stores the current earliest message of the posts it touched; the count
    table's next version adds +1 under each touched post's language and -1 under the
    language stored for it before (looked up by a semi-join on the batch's post ids), so no
    batch re-aggregates the whole history.
    """
    changes_path = os.path.join(work_dir, "first_messages")
    table_path = os.path.join(work_dir, "table")

    def rebuild(session: SparkSession, batch_id: int) -> DataFrame:
        upto = sinks.read_batches(session, changes_path, FIRST_SCHEMA).where(F.col("batch_id") <= batch_id)
        first = upto.groupBy("tweet_id").agg(F.min(F.struct("timestamp", "partition", "offset", "language")).alias("f"))
        return first.groupBy(F.col("f.language").alias("language")).agg(F.count("*").alias("posts"))

    def materialise(session: SparkSession, batch_id: int) -> None:
        previous = sinks.read_version(session, table_path, batch_id - 1, DISTINCT_SCHEMA) if batch_id > 0 else None
        if previous is None:
            table = rebuild(session, batch_id)
        else:
            # Version n = version n - 1 + this batch's moves: each updated post counts +1 under
            # its current first message's language and -1 under the one stored before.
            stored = sinks.read_batches(session, changes_path, FIRST_SCHEMA)
            current = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
            ids = current.select("tweet_id")
            before = (
                stored.where(F.col("batch_id") < batch_id)
                .join(ids, "tweet_id", "left_semi")
                .groupBy("tweet_id")
                .agg(F.min(F.struct("timestamp", "partition", "offset", "language")).alias("f"))
                .select(F.col("f.language").alias("language"), F.lit(-1).cast("bigint").alias("posts"))
            )
            moves = current.select("language", F.lit(1).cast("bigint").alias("posts")).unionByName(before)
            table = (
                previous.unionByName(moves)
                .groupBy("language")
                .agg(F.sum("posts").alias("posts"))
                .where(F.col("posts") != 0)
            )
        table.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))

    sink = sinks.BatchFolderSink(changes_path, after=materialise)
    query = run_stream(
        first_message_stream(source.read(spark)),
        sink,
        os.path.join(work_dir, "checkpoint"),
        "update",
        state_partitions,
        processing_time,
    )
    if processing_time:
        return query
    return latest_version(spark, table_path, DISTINCT_SCHEMA)


# Hourly windows ------------------------------------------------------------------------

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("language", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def hourly_count_stream(messages: DataFrame, lateness: str | None = None, window: str = "1 hour") -> DataFrame:
    """Message count per (broker-time window, language); with ``lateness``, a watermark drops late rows."""
    rows = M.decode_tweet_messages(messages, ["timestamp"], ["language"])
    if lateness:
        rows = rows.withWatermark("timestamp", lateness)
    counted = rows.groupBy(F.window("timestamp", window).alias("w"), "language").agg(F.count("*").alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), "language", "count")


def stream_hourly_language_counts(
    spark: SparkSession,
    source: StreamSource,
    work_dir: str,
    lateness: str | None = None,
    state_partitions: int | None = None,
    processing_time: str | None = None,
):
    """Hourly per-language message counts by broker time, kept as one current row per key.

    Without ``lateness`` every message counts however late it arrives (the window state is
    kept); with it, messages behind the watermark are dropped and closed windows are
    evicted from state.
    """
    updates_path = os.path.join(work_dir, "updates")
    table_path = os.path.join(work_dir, "table")

    def materialise(session: SparkSession, batch_id: int) -> None:
        # Version n = version n - 1 with batch n's windows replaced; rebuilt if n - 1 is missing.
        previous = sinks.read_version(session, table_path, batch_id - 1, WINDOW_SCHEMA) if batch_id > 0 else None
        if previous is not None:
            updates = sinks.read_batches(session, updates_path, WINDOW_SCHEMA).where(F.col("batch_id") == batch_id)
            rows = previous.withColumn("batch_id", F.lit(batch_id - 1).cast("bigint")).unionByName(updates)
        else:
            rows = sinks.read_batches(session, updates_path, WINDOW_SCHEMA).where(F.col("batch_id") <= batch_id)
        table = sinks.latest_by_key(rows, ["window_start", "language"], ["count"])
        table.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))

    sink = sinks.BatchFolderSink(updates_path, after=materialise)
    query = run_stream(
        hourly_count_stream(source.read(spark), lateness),
        sink,
        os.path.join(work_dir, "checkpoint"),
        "update",
        state_partitions or SMALL_STATE_PARTITIONS,
        processing_time,
    )
    if processing_time:
        return query
    return latest_version(spark, table_path, WINDOW_SCHEMA)


# Ingestion -----------------------------------------------------------------------------

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
POST_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)


class IngestSink:
    """Per micro-batch: quarantine invalid messages, store each post's newest candidate row."""

    def __init__(self, work_dir: str):
        self.quarantine = os.path.join(work_dir, "quarantine")
        self.candidates = os.path.join(work_dir, "candidates")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        decoded = M.decode_tweet_messages(df, keep=["partition", "offset", "timestamp", "value"]).persist()
        try:
            bad = decoded.where(F.col("tweet_id").isNull()).select("partition", "offset", "timestamp", "value")
            bad.write.mode("overwrite").parquet(os.path.join(self.quarantine, f"batch_id={batch_id}"))
            key = F.struct("timestamp", "partition", "offset")
            row = F.struct(
                "timestamp", "partition", "offset", "tweet",
                F.when(F.col("date_time") != "None", F.col("date_time")).alias("date_time"), "language",
            )
            newest = (
                decoded.where(F.col("tweet_id").isNotNull())
                .groupBy("tweet_id")
                .agg(F.max_by(row, key).alias("r"))
                .select("tweet_id", "r.*")
            )
            newest.write.mode("overwrite").parquet(os.path.join(self.candidates, f"batch_id={batch_id}"))
        finally:
            decoded.unpersist()


def read_ingested_posts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The post table the ingestion keeps: per id, the row of its newest message."""
    cands = sinks.read_batches(spark, os.path.join(work_dir, "candidates"), CANDIDATE_SCHEMA)
    key = F.struct("timestamp", "partition", "offset")
    return cands.groupBy("tweet_id").agg(F.max_by(F.struct("tweet", "date_time", "language"), key).alias("p")).select(
        "tweet_id", "p.*"
    )


def ingest_tweet_messages(
    spark: SparkSession,
    source: StreamSource,
    work_dir: str,
    processing_time: str | None = None,
):
    """Turn the raw topic into a clean post table, quarantining invalid messages.

    Stateless per batch: the merge to one row per post happens in the table read (and in
    the snapshot written under ``posts/``), keyed by the message's (timestamp, partition,
    offset), so the result does not depend on batch boundaries, order or replays.
    """
    query = run_stream(source.read(spark), IngestSink(work_dir), os.path.join(work_dir, "checkpoint"), "append", None, processing_time)
    if processing_time:
        return query
    posts_path = os.path.join(work_dir, "posts")
    read_ingested_posts(spark, work_dir).write.mode("overwrite").parquet(posts_path)
    return spark.read.schema(POST_SCHEMA).parquet(posts_path)


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(work_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch_id")


# Tweet feed as a file stream ------------------------------------------------------------


def stream_tweet_feed(
    spark: SparkSession,
    posts_path: str,
    work_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Publish every new file of posts to the ``tweets`` topic folder, exactly once.

    The time cursor of the batch feed misses posts inserted later with an older time. A
    file stream over the post table's folder publishes whatever files appear, whatever
    times they hold: the file source remembers the files it has read, and each
    micro-batch's messages go to their own overwritten ``batch_id=<n>`` folder, so a
    restart or a replayed batch neither loses nor repeats messages. Repeated rows within a
    micro-batch give one message.
    """
    from murmuration import schemas

    reader = spark.readStream.schema(schemas.TWEETS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    posts = reader.parquet(posts_path)
    out = os.path.join(work_dir, "topics", "tweets")

    def prepare(batch: DataFrame) -> DataFrame:
        unique = batch.dropDuplicates(["tweet_id"])
        return M.encode_tweet_message(unique).select(F.lit("tweets").alias("topic"), "value")

    query = run_stream(posts, sinks.BatchFolderSink(out, prepare=prepare), os.path.join(work_dir, "checkpoint"), "append", None, processing_time)
    if processing_time:
        return query
    return sinks.read_batches(spark, out, T.StructType([T.StructField("topic", T.StringType()), T.StructField("value", T.BinaryType())])).drop("batch_id")
