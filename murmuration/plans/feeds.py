"""Feeds: publishing posts and rankings to topics as JSON messages.

* The **tweet feed** publishes every post after a saved ``(date_time, tweet_id)`` cursor
  and then advances the cursor. It first fixes the upper bound ``u`` (the greatest pair
  present), publishes exactly the posts in ``(cursor, u]`` in one distributed job, and
  saves ``u`` only after the append succeeded. Runs resumed from saved cursors therefore
  publish each eligible post once (at-least-once if a run dies between append and save).
* The **snapshot feeds** recompute the hashtag list, the top posts and the top hashtags
  within those posts, and append each to its own topic on every run.

Times compare as text in byte order, as the post table stores them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions import messages as M
from murmuration.operators import hashtags as H
from murmuration.operators.posts import distinct_tweets
from murmuration.sources import topics

DEFAULT_CURSOR_TIME = "2000-01-01 00:00:00"
PAGE_SIZE = 25


@dataclass(frozen=True)
class Cursor:
    """Feed position: posts strictly after ``(date_time, tweet_id)``; no id means time alone."""

    date_time: str = DEFAULT_CURSOR_TIME
    tweet_id: int | None = None


def after_cursor(cursor: Cursor) -> Column:
    dt = F.col("date_time")
    cond = dt > F.lit(cursor.date_time)
    if cursor.tweet_id is not None:
        cond = cond | ((dt == F.lit(cursor.date_time)) & (F.col("tweet_id") > F.lit(cursor.tweet_id)))
    return dt.isNotNull() & cond


def at_or_before(date_time: str, tweet_id: int) -> Column:
    dt = F.col("date_time")
    return (dt < F.lit(date_time)) | ((dt == F.lit(date_time)) & (F.col("tweet_id") <= F.lit(tweet_id)))


def filter_after_cursor(tweets: DataFrame, cursor: Cursor = Cursor()) -> DataFrame:
    """Distinct posts strictly after the cursor; the time filter reaches the Parquet scan."""
    return distinct_tweets(tweets.where(after_cursor(cursor))).select("tweet_id", "tweet", "date_time", "language")


FILTER_AFTER_CURSOR_SQL = "SELECT DISTINCT * FROM tweets WHERE date_time > '2000-01-01 00:00:00'"


def next_tweet_page(tweets: DataFrame, cursor: Cursor = Cursor(), n: int = PAGE_SIZE) -> DataFrame:
    """The n eligible posts that come first by (date_time, tweet_id), in feed order."""
    return filter_after_cursor(tweets, cursor).orderBy("date_time", "tweet_id").limit(n)


NEXT_TWEET_PAGE_SQL = FILTER_AFTER_CURSOR_SQL + " ORDER BY date_time, tweet_id LIMIT 25"


def next_cursor(tweets: DataFrame, cursor: Cursor = Cursor(), n: int = PAGE_SIZE) -> DataFrame:
    """The cursor after the page: its last ``(date_time, tweet_id)``, or the old cursor if empty."""
    page = next_tweet_page(tweets, cursor, n)
    last = page.agg(F.max(F.struct("date_time", "tweet_id")).alias("c"))
    return last.select(
        F.coalesce(F.col("c.date_time"), F.lit(cursor.date_time)).alias("date_time"),
        F.when(F.col("c").isNotNull(), F.col("c.tweet_id")).otherwise(F.lit(cursor.tweet_id).cast("bigint")).alias("tweet_id"),
    )


NEXT_CURSOR_SQL = """
SELECT coalesce(max(date_time), '2000-01-01 00:00:00') AS date_time, arg_max(tweet_id, (date_time, tweet_id)) AS tweet_id
FROM (""" + NEXT_TWEET_PAGE_SQL + ")"


def encode_tweet_messages(tweets: DataFrame) -> DataFrame:
    """Each distinct post as its ``tweets`` message: ``(tweet_id, value)``."""
    return M.encode_tweet_message(distinct_tweets(tweets))


def tweet_messages_for(posts: DataFrame) -> DataFrame:
    return topics.with_topic(M.encode_tweet_message(posts), "tweets")


# Persistent cursor ---------------------------------------------------------------------

CURSOR_SCHEMA = "version BIGINT, date_time STRING, tweet_id BIGINT"


def load_cursor(spark: SparkSession, cursor_dir: str) -> tuple[Cursor, int]:
    """The saved cursor with the highest version, or the default cursor at version 0."""
    try:
        saved = spark.read.schema(CURSOR_SCHEMA).parquet(cursor_dir)
        row = saved.orderBy(F.desc("version")).first()
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        row = None
    if row is None:
        return Cursor(), 0
    return Cursor(row["date_time"], row["tweet_id"]), row["version"]


def save_cursor(spark: SparkSession, cursor_dir: str, cursor: Cursor, version: int) -> None:
    """Append a new cursor version; earlier versions stay as the feed's history."""
    row = spark.createDataFrame([(version, cursor.date_time, cursor.tweet_id)], CURSOR_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(cursor_dir)


def tweet_feed(
    spark: SparkSession,
    tweets: DataFrame,
    topic_root: str,
    cursor_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish every post after the saved cursor to the ``tweets`` topic, then save the new cursor.

    Returns this run's messages (read back from the folder they were appended to).
    """
    cursor, version = load_cursor(spark, cursor_dir)
    eligible = tweets.where(after_cursor(cursor))
    top = eligible.agg(F.max(F.struct("date_time", "tweet_id")).alias("u")).first()["u"]
    label = f"{version + 1:012d}"
    if top is None:
        return spark.createDataFrame([], "topic STRING, value BINARY")
    batch = distinct_tweets(eligible.where(at_or_before(top["date_time"], top["tweet_id"])))
    path = topics.publish(tweet_messages_for(batch), topic_root, "tweets", fmt, options, run_label=label)
    save_cursor(spark, cursor_dir, Cursor(top["date_time"], top["tweet_id"]), version + 1)
    if path is None:
        return tweet_messages_for(batch)
    return topics.read_topic_values(spark, path)


# Snapshot feeds ------------------------------------------------------------------------


def hashtag_feed_messages(hashtags: DataFrame, links: DataFrame, n: int = 10) -> DataFrame:
    listed = H.hashtag_list(hashtags, links, n)
    return listed.select(F.lit("hashtags").alias("topic"), M.encode_json("hashtag_id", "hashtag").alias("value"))


def top_tweets_feed_messages(top: DataFrame) -> DataFrame:
    return top.select(
        F.lit("top_tweets").alias("topic"),
        M.encode_json("tweet_id", "tweet", "date_time", "language", "hashtag_count").alias("value"),
    )


def top_hashtags_feed_messages(ranked: DataFrame) -> DataFrame:
    return ranked.select(F.lit("top_hashtags").alias("topic"), M.encode_json("hashtag_id", "hashtag", "count").alias("value"))


def top_hashtags_within(top_ids: DataFrame, hashtags: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """The k heaviest tags over the distinct links of the given posts (``top_ids`` is small)."""
    top_links = H.distinct_links(links.join(top_ids, "tweet_id", "left_semi"))
    usage = top_links.groupBy("hashtag_id").agg(F.sum("count").alias("count"))
    return (
        hashtags.join(usage, "hashtag_id")
        .select("hashtag_id", "hashtag", "count")
        .orderBy(F.desc_nulls_last("count"), F.asc("hashtag_id"))
        .limit(k)
    )


def snapshot_feed_messages(
    spark: SparkSession, tweets: DataFrame, hashtags: DataFrame, links: DataFrame, k: int = 10
) -> dict[str, DataFrame]:
    """The three snapshot feeds' messages by topic.

    The top posts are computed once and held as a k-row table (brought to the driver and
    re-created, so both feeds use the very same set even if the tables change mid-run).
    """
    top_rows = H.top_tweets(tweets, links, k).collect()
    top = spark.createDataFrame(top_rows, "tweet_id BIGINT, tweet STRING, date_time STRING, language STRING, hashtag_count BIGINT")
    return {
        "hashtags": hashtag_feed_messages(hashtags, links),
        "top_tweets": top_tweets_feed_messages(top),
        "top_hashtags": top_hashtags_feed_messages(top_hashtags_within(top.select("tweet_id"), hashtags, links, k)),
    }


def publish_feeds(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    topic_root: str,
    run_label: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Append each feed to its own topic; any failure stops the run. Returns what was published."""
    published = []
    for topic, messages in feeds.items():
        path = topics.publish(messages, topic_root, topic, fmt, options, run_label=run_label)
        published.append(messages if path is None else topics.read_topic_values(spark, path))
    out = published[0]
    for df in published[1:]:
        out = out.unionByName(df)
    return out
