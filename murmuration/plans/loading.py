"""Jobs that build or repair stored tables.

Each job writes its tables under ``out_dir`` (default: a fresh folder under the session's
checkpoint folder), named as in ``base_dir``, so that other jobs can take ``out_dir`` as theirs.
Running a job again on what it wrote changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration import schemas
from murmuration.operators import messages, tag_tables, warehouse
from murmuration.sources import tables, workspace
from murmuration.sources.tables import read_table, table_path, write_table


def load_hashtag_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill the hashtag and link tables from the posts' own text; returns the links with their tag texts."""
    out = workspace.job_dir(spark, "load_hashtag_tables", out_dir)
    tweets, hashtags = tables.read_tables(spark, base_dir, "tweets", "hashtags")
    tags = workspace.checkpoint(tag_tables.tags_in_posts(tweets))
    extended = hashtags.unionByName(tag_tables.new_hashtags(hashtags, tags))
    write_table(extended, table_path(out, "hashtags"))
    ids = workspace.checkpoint(tag_tables.ids_by_text(read_table(spark, out, "hashtags")))
    links = tags.join(ids, tags["hashtag"] == ids["text"]).select("tweet_id", "hashtag", F.col("kept_id").alias("hashtag_id"), "count")
    links = workspace.checkpoint(links)
    write_table(links.select("tweet_id", "hashtag_id", "count"), table_path(out, "tweet_hashtags"))
    return links


def merge_duplicate_hashtags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge hashtags with equal texts into the one with the smallest id; returns the new link table.

    Also writes the new hashtag table, and ``merged_hashtags`` with the ids that went and those they went into.
    """
    out = workspace.job_dir(spark, "merge_duplicate_hashtags", out_dir)
    hashtags, links = tables.read_tables(spark, base_dir, "hashtags", "tweet_hashtags")
    write_table(tag_tables.merged_ids(hashtags), table_path(out, "merged_hashtags"))
    merged = spark.read.parquet(table_path(out, "merged_hashtags"))
    write_table(hashtags.join(merged, "hashtag_id", "left_anti").select(*hashtags.columns), table_path(out, "hashtags"))
    write_table(tag_tables.merge_links(links, merged), table_path(out, "tweet_hashtags"))
    return read_table(spark, out, "tweet_hashtags")


def load_post_warehouse(spark: SparkSession, base_dir: str, out_dir: str | None = None, days: list[str] | None = None) -> DataFrame:
    """The analysts' post table: one clean row per post with its hashtag texts, stored by day.

    Undated posts have a folder of their own. With ``days`` (``YYYY-MM-DD``), only those days
    are loaded again and replaced.
    """
    out = workspace.job_dir(spark, "load_post_warehouse", out_dir)
    posts = warehouse.clean_posts(*tables.read_tables(spark, base_dir, "tweets", "hashtags", "tweet_hashtags"))
    # Few files for a usual day, several tasks for a busy one.
    posts = posts.withColumn("day", F.to_date("post_time")).hint("rebalance", "day")
    path = table_path(out, "posts")
    if days is None:
        posts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)
    else:
        write_table(posts.where(F.col("day").isin(days)), path, partition_by=["day"])
    return spark.read.schema(warehouse.POSTS).parquet(path).select(*warehouse.POSTS.fieldNames())


def resync_topic(spark: SparkSession, base_dir: str, topic_root: str | None = None) -> DataFrame:
    """Publish again every post that the topic lacks or carries with other fields; returns them.

    The messages are appended to ``<topic_root>/tweets`` with offsets and times after all others.
    """
    root = workspace.job_dir(spark, "resync_topic", topic_root)
    tweets, topic = tables.read_tables(spark, base_dir, "tweets", "tweet_messages")
    stale = workspace.checkpoint(messages.posts_to_resend(tweets, topic))
    messages.newest_messages(stale, topic).select(*schemas.TWEET_MESSAGES.fieldNames()).write.mode("append").parquet(f"{root}/tweets")
    return stale
