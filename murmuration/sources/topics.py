"""Message topics: publishing rows as messages and reading a topic back, in batch or as a stream.

A topic is either a Kafka topic (``format="kafka"`` with the caller's bootstrap options) or,
offline, a folder of Parquet files with the same ``topic, partition, offset, timestamp, value``
columns a Kafka source yields. Publishing appends; it never rewrites earlier messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration import schemas


def topic_folder(root: str, topic: str) -> str:
    return os.path.join(root, topic)


def publish(
    messages: DataFrame,
    root: str,
    topic: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    run_label: str | None = None,
) -> str | None:
    """Append ``messages`` (``topic``, ``value``) to their topic.

    With ``fmt="kafka"`` every row is sent by the executors to the broker named in
    ``options``. Otherwise the rows are appended to ``<root>/<topic>``; ``run_label`` puts
    this run's files in their own ``run=<label>`` folder so one publication can be read back
    on its own. Publishing a run again replaces its folder, so a retry repeats nothing. Returns the folder written, if any.
    """
    if fmt == "kafka":
        writer = messages.select("topic", "value").write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return None
    if topic is None:
        raise ValueError("a folder topic needs its name")
    path = topic_folder(root, topic)
    if run_label is not None:
        path = os.path.join(path, f"run={run_label}")
    messages.select("topic", "value").write.mode("append" if run_label is None else "overwrite").parquet(path)
    return path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a message folder in batch with the topic schema."""
    return spark.read.schema(schemas.TWEET_MESSAGES).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream with the declared message schema.

    For Kafka, pass ``subscribe``, ``kafka.bootstrap.servers`` and ``startingOffsets`` in
    ``options``. For a folder, every existing file is read, oldest first;
    ``max_files_per_trigger`` bounds each micro-batch and ``file_pattern`` picks the files
    of the folder that belong to the topic.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schemas.TWEET_MESSAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if file_pattern:
            reader = reader.option("pathGlobFilter", file_pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load() if fmt == "kafka" else reader.load(path)


def with_topic(df: DataFrame, topic: str) -> DataFrame:
    """Tag encoded messages (a ``value`` column) with their topic name."""
    return df.select(F.lit(topic).alias("topic"), "value")


def read_topic_values(spark: SparkSession, path: str) -> DataFrame:
    """Read back published ``(topic, value)`` messages from a topic folder."""
    return spark.read.schema("topic STRING, value BINARY").parquet(path)
