"""Feed and cursor jobs over a folder of tables (``(spark, base_dir)`` entry points).

Publishing jobs append to topic folders under ``topic_root`` (default: a fresh folder under
the session's checkpoint folder) and return the messages they published, read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from murmuration.plans import feeds
from murmuration.sources import tables, workspace


def _read(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return tables.read_tables(spark, base_dir, *names)


def filter_after_cursor(spark: SparkSession, base_dir: str, cursor: feeds.Cursor = feeds.Cursor()) -> DataFrame:
    """Distinct posts strictly after the feed cursor, compared as text then id."""
    (t,) = _read(spark, base_dir, "tweets")
    return feeds.filter_after_cursor(t, cursor)


def next_tweet_page(spark: SparkSession, base_dir: str, cursor: feeds.Cursor = feeds.Cursor(), n: int = feeds.PAGE_SIZE) -> DataFrame:
    """The next n posts after the cursor, in feed order."""
    (t,) = _read(spark, base_dir, "tweets")
    return feeds.next_tweet_page(t, cursor, n)


def next_cursor(spark: SparkSession, base_dir: str, cursor: feeds.Cursor = feeds.Cursor(), n: int = feeds.PAGE_SIZE) -> DataFrame:
    """The feed cursor after the first page: its last (time, id)."""
    (t,) = _read(spark, base_dir, "tweets")
    return feeds.next_cursor(t, cursor, n)


def encode_tweet_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct post as the JSON message of the tweets topic."""
    (t,) = _read(spark, base_dir, "tweets")
    return feeds.encode_tweet_messages(t)


def tweet_feed(
    spark: SparkSession,
    base_dir: str,
    topic_root: str | None = None,
    cursor_dir: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One run of the resumable tweet feed; pass the same ``cursor_dir`` to resume."""
    (t,) = _read(spark, base_dir, "tweets")
    root = workspace.job_dir(spark, "tweet_feed")
    topic_root = topic_root or os.path.join(root, "topics")
    cursor_dir = cursor_dir or os.path.join(root, "cursor")
    return feeds.tweet_feed(spark, t, topic_root, cursor_dir, fmt, options)


def _publish(spark: SparkSession, name: str, messages: dict[str, DataFrame], topic_root: str | None) -> DataFrame:
    topic_root = topic_root or os.path.join(workspace.job_dir(spark, name), "topics")
    return feeds.publish_feeds(spark, messages, topic_root, run_label=uuid.uuid4().hex)


def hashtag_feed(spark: SparkSession, base_dir: str, topic_root: str | None = None) -> DataFrame:
    """Publish the hashtag list to the hashtags topic; returns the messages."""
    h, l = _read(spark, base_dir, "hashtags", "tweet_hashtags")
    return _publish(spark, "hashtag_feed", {"hashtags": feeds.hashtag_feed_messages(h, l)}, topic_root)


def top_tweets_feed(spark: SparkSession, base_dir: str, topic_root: str | None = None, k: int = 10) -> DataFrame:
    """Publish the k most-tagged posts to the top_tweets topic."""
    from murmuration.operators import hashtags as H

    t, l = _read(spark, base_dir, "tweets", "tweet_hashtags")
    return _publish(spark, "top_tweets_feed", {"top_tweets": feeds.top_tweets_feed_messages(H.top_tweets(t, l, k))}, topic_root)


def top_hashtags_feed(spark: SparkSession, base_dir: str, topic_root: str | None = None, k: int = 10) -> DataFrame:
    """Publish the top hashtags within the top posts to the top_hashtags topic."""
    from murmuration.operators import hashtags as H

    t, h, l = _read(spark, base_dir, "tweets", "hashtags", "tweet_hashtags")
    ranked = H.top_hashtags(t, h, l, k, k)
    return _publish(spark, "top_hashtags_feed", {"top_hashtags": feeds.top_hashtags_feed_messages(ranked)}, topic_root)


def snapshot_feeds(spark: SparkSession, base_dir: str, topic_root: str | None = None, k: int = 10) -> DataFrame:
    """One scheduled run of the three snapshot feeds; table locations come from ``base_dir``."""
    t, h, l = _read(spark, base_dir, "tweets", "hashtags", "tweet_hashtags")
    return _publish(spark, "snapshot_feeds", feeds.snapshot_feed_messages(spark, t, h, l, k), topic_root)
