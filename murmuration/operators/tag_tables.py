"""Building and repairing the hashtag table and the links that point at it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import HASHTAG, hashtag_key, hashtags_in
from murmuration.operators.ordering import number_rows
from murmuration.operators.posts import distinct_tweets


def tags_in_posts(tweets: DataFrame) -> DataFrame:
    """``(tweet_id, hashtag, count)``: how often each post uses each tag in its text."""
    tags = distinct_tweets(tweets).select("tweet_id", F.explode(hashtags_in(F.col("tweet"))).alias("hashtag"))
    return tags.groupBy("tweet_id", "hashtag").agg(F.count("*").alias("count"))


def ids_by_text(hashtags: DataFrame) -> DataFrame:
    """``(text, kept_id)``: the smallest id of each tag text, without its trailing spaces."""
    named = hashtags.where("hashtag is not null")
    return named.groupBy(hashtag_key(F.col("hashtag")).alias("text")).agg(F.min("hashtag_id").alias("kept_id"))


def new_hashtags(hashtags: DataFrame, tags: DataFrame) -> DataFrame:
    """``(hashtag_id, hashtag)`` for the texts in ``tags`` that no stored hashtag has.

    Ids go on from the highest stored one, in the order of the texts. Once the new rows are
    stored, another run finds no new text, so every tag keeps its id.
    """
    known = ids_by_text(hashtags).select(F.col("text").alias("hashtag"))
    missing = tags.select("hashtag").distinct().join(known, "hashtag", "left_anti")
    highest = hashtags.agg(F.coalesce(F.max("hashtag_id"), F.lit(0))).scalar()
    return number_rows(missing, ["hashtag"], "place").select((F.col("place") + 1 + highest).alias("hashtag_id"), "hashtag")


LOAD_HASHTAG_TABLES_SQL = rf"""
WITH tags AS (SELECT tweet_id, unnest(regexp_extract_all(tweet, '{HASHTAG}', 1)) AS hashtag
              FROM (SELECT DISTINCT tweet_id, tweet FROM tweets)),
     links AS (SELECT tweet_id, hashtag, count(*) AS count FROM tags GROUP BY ALL),
     known AS (SELECT rtrim(hashtag, ' ') AS hashtag, min(hashtag_id) AS hashtag_id FROM hashtags GROUP BY 1),
     fresh AS (SELECT hashtag, (SELECT max(hashtag_id) FROM hashtags) + row_number() OVER (ORDER BY hashtag) AS hashtag_id
               FROM (SELECT DISTINCT hashtag FROM links WHERE hashtag NOT IN (SELECT hashtag FROM known WHERE hashtag IS NOT NULL)))
SELECT tweet_id, hashtag, hashtag_id, count FROM links JOIN (FROM known UNION ALL FROM fresh) USING (hashtag)
"""


def merged_ids(hashtags: DataFrame) -> DataFrame:
    """``(hashtag_id, kept_id)`` for every hashtag whose text has a smaller id, which stays."""
    named = hashtags.select("hashtag_id", hashtag_key(F.col("hashtag")).alias("text"))
    return named.join(ids_by_text(hashtags), "text").where("hashtag_id != kept_id").select("hashtag_id", "kept_id")


def merge_links(links: DataFrame, merged: DataFrame) -> DataFrame:
    """The link table after a merge: one row per post and kept tag, with the summed weight.

    Exact copies of a link count once; a weight is NULL only if all weights that fall on it are.
    """
    moved = links.select("tweet_id", "hashtag_id", "count").distinct().join(merged, "hashtag_id", "left")
    kept = F.coalesce("kept_id", "hashtag_id").alias("hashtag_id")
    return moved.groupBy("tweet_id", kept).agg(F.sum("count").alias("count"))


MERGE_DUPLICATE_HASHTAGS_SQL = """
WITH kept AS (SELECT hashtag_id, coalesce(min(hashtag_id) OVER (PARTITION BY rtrim(hashtag, ' ')), hashtag_id) AS kept_id
              FROM hashtags WHERE hashtag IS NOT NULL)
SELECT tweet_id, coalesce(kept_id, l.hashtag_id) AS hashtag_id, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT DISTINCT * FROM tweet_hashtags) l LEFT JOIN kept USING (hashtag_id)
GROUP BY ALL
"""
