"""Streaming jobs over a folder of tables (``(spark, base_dir)`` entry points).

The topic is the ``tweet_messages`` table of ``base_dir`` read as a file stream. Each run
keeps its checkpoint and result tables in ``work_dir`` (default: a fresh folder under the
session's checkpoint folder); pass the same ``work_dir`` again to resume a stopped job.
``topic`` names another source instead, such as Kafka with its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.plans.feeds import filter_after_cursor
from murmuration.sources import tables, workspace
from murmuration.streaming import jobs, live, trending


def topic_source(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> jobs.StreamSource:
    """The topic table as a stream, whether it is one file, a folder of part files or partitioned."""
    return jobs.StreamSource(tables.stream_path(spark, base_dir, "tweet_messages"), max_files_per_trigger=max_files_per_trigger)


def stream_language_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None) -> DataFrame:
    """Running count of messages per language, upserted by replacement; returns the table."""
    wd = workspace.job_dir(spark, "stream_language_counts", work_dir)
    return jobs.stream_language_counts(spark, topic or topic_source(spark, base_dir), wd, mode="replace")


def stream_language_counts_add_mode(spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None) -> DataFrame:
    """Additive sink: stored counts plus every emitted running total (over-counts repeated keys)."""
    stored = tables.read_table(spark, base_dir, "language_counts")
    wd = workspace.job_dir(spark, "stream_language_counts_add_mode", work_dir)
    return jobs.stream_language_counts(spark, topic or topic_source(spark, base_dir), wd, mode="add", stored=stored)


def stream_count_updates(spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None) -> DataFrame:
    """Per micro-batch, the languages whose running count changed, with their new totals."""
    wd = workspace.job_dir(spark, "stream_count_updates", work_dir)
    jobs.stream_language_counts(spark, topic or topic_source(spark, base_dir), wd, mode="replace")
    return jobs.read_count_updates(spark, wd)


def stream_distinct_language_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None) -> DataFrame:
    """Streamed distinct posts per language, each post under its earliest message's language."""
    wd = workspace.job_dir(spark, "stream_distinct_language_counts", work_dir)
    return jobs.stream_distinct_language_counts(spark, topic or topic_source(spark, base_dir), wd)


def hourly_language_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None) -> DataFrame:
    """Streamed message counts per broker-time hour and language, late messages included."""
    wd = workspace.job_dir(spark, "hourly_language_counts", work_dir)
    return jobs.stream_hourly_language_counts(spark, topic or topic_source(spark, base_dir), wd)


def stream_windowed_counts_watermark(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, lateness: str = "1 hour", topic: jobs.StreamSource | None = None
) -> DataFrame:
    """Streamed hourly per-language counts that drop messages behind the watermark."""
    wd = workspace.job_dir(spark, "stream_windowed_counts_watermark", work_dir)
    return jobs.stream_hourly_language_counts(spark, topic or topic_source(spark, base_dir), wd, lateness=lateness)


def ingest_tweet_messages(spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None) -> DataFrame:
    """Stream the topic into a clean post table, quarantining invalid messages."""
    wd = workspace.job_dir(spark, "ingest_tweet_messages", work_dir)
    return jobs.ingest_tweet_messages(spark, topic or topic_source(spark, base_dir), wd)


def stream_batch_reconciliation(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming language count over the topic, then compare it with a batch count.

    One row per language whose streamed total differs from the batch count of the same
    messages (``streamed`` or ``counted`` 0 when absent); empty when the stream kept up.
    """
    from pyspark.sql import functions as F

    from murmuration.functions import messages as M

    streamed = stream_language_counts(spark, base_dir, work_dir).select("language", F.col("count").alias("streamed"))
    topic = tables.read_table(spark, base_dir, "tweet_messages")
    counted = M.decode_tweet_messages(topic, [], ["language"]).groupBy("language").agg(F.count("*").alias("counted"))
    joined = streamed.join(counted, streamed["language"].eqNullSafe(counted["language"]), "full_outer")
    return joined.select(
        F.coalesce(streamed["language"], counted["language"]).alias("language"),
        F.coalesce("streamed", F.lit(0)).alias("streamed"),
        F.coalesce("counted", F.lit(0)).alias("counted"),
    ).where(F.col("streamed") != F.col("counted"))


def stream_tweet_feed(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish the post table's files to the ``tweets`` topic as a file stream; returns the messages."""
    wd = workspace.job_dir(spark, "stream_tweet_feed", work_dir)
    return jobs.stream_tweet_feed(spark, tables.stream_path(spark, base_dir, "tweets"), wd)


def live_language_counts(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    topic: jobs.StreamSource | None = None,
    publish_options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish the posts to the topic, consume it, and return the messages per language.

    Only posts that earlier runs in ``work_dir`` did not publish are sent, and only messages
    that they did not consume are read. The topic is a folder in ``work_dir`` unless ``topic``
    names another one; ``publish_options`` are the publisher's options for it.
    """
    wd = workspace.job_dir(spark, "live_language_counts", work_dir)
    topic = topic or jobs.StreamSource(f"{wd}/topics/tweets")
    posts = filter_after_cursor(tables.read_table(spark, base_dir, "tweets"))
    live.publish_posts(posts, f"{wd}/publisher", topic.path, topic.fmt, publish_options)
    live.consume_posts(spark, topic, f"{wd}/consumer")
    return live.live_counts(spark, f"{wd}/consumer")


def stream_trending_hashtags(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, topic: jobs.StreamSource | None = None
) -> DataFrame:
    """Every hour, the ten hashtags used by the most posts of the last 24 hours."""
    wd = workspace.job_dir(spark, "stream_trending_hashtags", work_dir)
    return trending.stream_trending_hashtags(spark, topic or topic_source(spark, base_dir), wd)
