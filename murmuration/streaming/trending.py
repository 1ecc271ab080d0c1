"""Trending hashtags: for every hour, the tags that most posts of the last 24 hours use.

Each post counts once, by its earliest message. When an earlier one arrives late, the post
moves to its hour, and only the hours that this touches are ranked again. Earliest messages
are looked up in the stored batches, so the stream itself keeps no state in memory.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions import messages as M
from murmuration.functions.text import HASHTAG, hashtags_in
from murmuration.operators.messages import DECODED_MESSAGES_SQL
from murmuration.sources.workspace import checkpoint
from murmuration.streaming import jobs

HOURS = 24
TOP = 10
USES_PER_TASK = 50_000
FIRST = "tweet_id long, timestamp timestamp, partition int, offset long, tags array<string>"
USES = "hour timestamp, hashtag string, posts long"
RANKING = "window_end timestamp, rank int, hashtag string, posts long"


def first_messages(messages: DataFrame) -> DataFrame:
    """Each post's earliest valid message with its position and different tags."""
    decoded = M.decode_tweet_messages(messages, fields=["tweet_id", "tweet"]).where("tweet_id is not null")
    tags = F.coalesce(F.array_distinct(hashtags_in(F.col("tweet"))), F.array().cast("array<string>")).alias("tags")
    return _earliest(decoded.select("tweet_id", "timestamp", "partition", "offset", tags))


def _earliest(messages: DataFrame) -> DataFrame:
    first = F.min(F.struct("timestamp", "partition", "offset", "tags")).alias("first")
    return messages.groupBy("tweet_id").agg(first).select("tweet_id", "first.*")


def hourly_uses(first: DataFrame, sign: int = 1) -> DataFrame:
    """``(hour, hashtag, posts)``: posts per tag and hour, counted with ``sign``."""
    tags = first.select(F.date_trunc("hour", "timestamp").alias("hour"), F.explode("tags").alias("hashtag"))
    return tags.groupBy("hour", "hashtag").agg((sign * F.count("*")).alias("posts"))


def _window_ends(hour: str) -> Column:
    """The ends of all windows that an hour's posts fall into."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.lit(HOURS)), lambda i: F.timestamp_add("HOUR", i, F.col(hour))))


def rank_hours(uses: DataFrame) -> DataFrame:
    """The ten tags with the most posts in the 24 hours before each full hour; ties by the tag's bytes.

    An hour's uses fall into 24 windows. Each task counts the windows of some tags only, and
    passes on its best ones, so its memory doesn't grow with the table.
    """
    tasks = max(1, math.ceil(uses.count() / USES_PER_TASK))
    windows = uses.repartition(tasks, "hashtag").select(_window_ends("hour").alias("window_end"), "hashtag", "posts")
    totals = windows.groupBy("window_end", "hashtag").agg(F.sum("posts").alias("posts")).where("posts > 0")
    best = Window.partitionBy("window_end").orderBy(F.desc("posts"), "hashtag")
    return totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP).select("window_end", "rank", "hashtag", "posts")


class TrendSink:
    """Per micro-batch: the touched posts' first messages, the changes in hourly uses, and new rankings."""

    def __init__(self, work_dir: str):
        self.first, self.uses, self.ranking = (os.path.join(work_dir, n) for n in ("first_messages", "uses", "ranking"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first_messages(batch).write.mode("overwrite").parquet(f"{self.first}/batch_id={batch_id}")
        stored = spark.read.schema(f"{FIRST}, batch_id long").parquet(self.first)
        now = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        # What a touched post counted for so far is taken back.
        before = checkpoint(_earliest(stored.where(F.col("batch_id") < batch_id).join(now.select("tweet_id"), "tweet_id", "left_semi")))
        now = _earliest(now.unionByName(before))
        changes = hourly_uses(now).unionByName(hourly_uses(before, -1)).groupBy("hour", "hashtag").agg(F.sum("posts").alias("posts"))
        changes.where("posts != 0").write.mode("overwrite").parquet(f"{self.uses}/batch_id={batch_id}")

        uses = spark.read.schema(f"{USES}, batch_id long").parquet(self.uses).where(F.col("batch_id") <= batch_id)
        touched = checkpoint(uses.where(F.col("batch_id") == batch_id).select(_window_ends("hour").alias("window_end")).distinct())
        span = touched.agg(F.min("window_end"), F.max("window_end")).first()
        near = uses.where(F.col("hour").between(F.lit(span[0]) - F.expr(f"interval {HOURS} hours"), F.lit(span[1])))
        # A window that has lost all its tags keeps one row without a tag, which replaces its old ranking.
        ranked = touched.join(rank_hours(near), "window_end", "left")
        ranked.write.mode("overwrite").parquet(f"{self.ranking}/batch_id={batch_id}")


def read_trending_hashtags(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current ranking of every hour."""
    rows = spark.read.schema(f"{RANKING}, batch_id long").parquet(TrendSink(work_dir).ranking)
    newest = rows.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["window_end", "batch_id"]).where("rank is not null").select("window_end", "rank", "hashtag", "posts")


def stream_trending_hashtags(spark: SparkSession, source: jobs.StreamSource, work_dir: str, processing_time: str | None = None):
    """Keep the hourly rankings current from the topic; returns them once it is drained."""
    checkpoint_dir = os.path.join(work_dir, "checkpoint")
    query = jobs.run_stream(source.read(spark), TrendSink(work_dir), checkpoint_dir, "append", None, processing_time)
    return query if processing_time else read_trending_hashtags(spark, work_dir)


STREAM_TRENDING_HASHTAGS_SQL = DECODED_MESSAGES_SQL + rf""",
     f AS (SELECT tweet_id, arg_min({{'at': "timestamp", 'tweet': tweet}}, ("timestamp", "partition", "offset")) AS f
           FROM m WHERE tweet_id IS NOT NULL GROUP BY tweet_id),
     u AS (SELECT date_trunc('hour', f.at) AS hour, unnest(list_distinct(regexp_extract_all(f.tweet, '{HASHTAG}', 1))) AS hashtag FROM f),
     w AS (SELECT hour + to_hours(CAST(i AS INTEGER)) AS window_end, hashtag, count(*) AS posts FROM u, range(1, {HOURS + 1}) r(i) GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER best AS INTEGER) AS rank, hashtag, posts
FROM w WINDOW best AS (PARTITION BY window_end ORDER BY posts DESC, hashtag)
QUALIFY row_number() OVER best <= {TOP}
"""
