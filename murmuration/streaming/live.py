"""The topic end to end: a publisher that gives out offsets, and a consumer that keeps tables.

Publishing takes two steps. A run first stores its messages, with partition, offset and
time, in an outbox. A stream then carries the outbox to the topic, a folder or Kafka. Both
steps resume where they stopped: an outbox run counts once it is complete, and the stream
remembers what it has carried. A folder topic lists its finished files, so consumers see
each message exactly once.

One publisher works on a topic at a time; it may run beside any number of consumers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration import schemas
from murmuration.functions import messages as M
from murmuration.operators.ordering import number_rows
from murmuration.sources import sinks
from murmuration.streaming import jobs

TOPIC = "tweets"
PARTITIONS = 4
OUTBOX = T.StructType([T.StructField("tweet_id", T.LongType()), *schemas.TWEET_MESSAGES.fields, T.StructField("run", T.LongType())])
POSITION = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType()), T.StructField("run", T.LongType())])


def _completed_runs(spark: SparkSession, folder: str) -> int:
    """How many runs are completely stored under ``folder``; they are numbered from 0."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = 0
    while fs.exists(fs_path(f"{folder}/run={runs}/_SUCCESS")):
        runs += 1
    return runs


def with_offsets(posts: DataFrame, next_offsets: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """``posts`` dealt over the topic's partitions, with offsets that go on from ``next_offsets``.

    Offsets follow post time and id inside each partition.
    """
    dealt = posts.withColumn("partition", F.pmod(F.xxhash64("tweet_id"), F.lit(partitions)).cast("int"))
    numbered = number_rows(dealt, ["date_time", "tweet_id"], "offset", ["partition"]).join(next_offsets, "partition", "left")
    return numbered.withColumn("offset", F.col("offset") + F.coalesce("next_offset", F.lit(0))).drop("next_offset")


def publish_posts(
    posts: DataFrame,
    work_dir: str,
    topic_path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partitions: int = PARTITIONS,
) -> int:
    """Publish the ``posts`` that earlier runs have not published; returns how many are new.

    Repeated rows of a post are one message. ``work_dir`` holds the publisher's state. For
    ``fmt="kafka"``, ``options`` name the broker, which then gives out its own partitions and offsets.
    """
    spark = posts.sparkSession
    outbox, positions = os.path.join(work_dir, "outbox"), os.path.join(work_dir, "positions")
    # A run is complete with its positions, which are written last.
    run = _completed_runs(spark, positions)
    new, ended = posts.dropDuplicates(["tweet_id"]), spark.createDataFrame([], "partition int, next_offset long")
    if run:
        sent = spark.read.schema(OUTBOX).parquet(outbox).where(F.col("run") < run)
        new = new.join(sent.select("tweet_id"), "tweet_id", "left_anti")
        ended = spark.read.schema(POSITION).parquet(positions).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    numbered = with_offsets(new, ended, partitions)
    value = M.encode_json("tweet_id", "tweet", "date_time", "language").alias("value")
    rows = numbered.select("tweet_id", F.lit(TOPIC).alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"), value)
    path = f"{outbox}/run={run}"
    rows.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(OUTBOX).parquet(path)
    count = stored.count()
    if count:
        next_offsets = stored.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        next_offsets.write.mode("overwrite").parquet(f"{positions}/run={run}")
    _deliver(spark, work_dir, topic_path, fmt, options)
    return count


def _deliver(spark: SparkSession, work_dir: str, topic_path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Carry what the outbox holds and the topic lacks to the topic."""
    stored = spark.readStream.schema(OUTBOX).parquet(os.path.join(work_dir, "outbox"))
    columns = ["topic", "value"] if fmt == "kafka" else schemas.TWEET_MESSAGES.fieldNames()
    writer = stored.select(*columns).writeStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        writer = writer.option("path", topic_path)
    query = writer.option("checkpointLocation", os.path.join(work_dir, "delivery")).trigger(availableNow=True).start()
    query.awaitTermination()


class LiveTables:
    """Per micro-batch: the posts it brought, and the language counts after it."""

    def __init__(self, work_dir: str):
        self.posts, self.counts = os.path.join(work_dir, "posts"), os.path.join(work_dir, "language_counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{self.posts}/batch_id={batch_id}"
        M.decode_tweet_messages(batch, []).write.mode("overwrite").parquet(path)
        consumed = spark.read.schema(jobs.POST_SCHEMA).parquet(path)
        counts = consumed.groupBy("language").agg(F.count("*").alias("count"))
        if batch_id > 0:
            earlier = spark.read.schema(jobs.COUNT_SCHEMA).parquet(f"{self.counts}/batch_id={batch_id - 1}")
            counts = earlier.unionByName(counts).groupBy("language").agg(F.sum("count").alias("count"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.counts}/batch_id={batch_id}")


def consume_posts(spark: SparkSession, source: jobs.StreamSource, work_dir: str, processing_time: str | None = None):
    """Keep a post table and a language count table current from the topic.

    A batch that is run again after a failure replaces its own rows, so each message counts
    once. Returns the running query if ``processing_time`` is given, else None once the
    topic is drained; ``live_counts`` and ``live_posts`` read the tables at any time.
    """
    query = jobs.run_stream(source.read(spark), LiveTables(work_dir), os.path.join(work_dir, "checkpoint"), "append", None, processing_time)
    return query if processing_time else None


def live_posts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All posts consumed so far, one row per message."""
    return sinks.read_batches(spark, LiveTables(work_dir).posts, jobs.POST_SCHEMA).drop("batch_id")


def live_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Messages per language as of the last complete batch."""
    return jobs.latest_version(spark, LiveTables(work_dir).counts, jobs.COUNT_SCHEMA)
