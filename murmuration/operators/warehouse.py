"""The analysts' post table: clean times, language codes and hashtag texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.functions import text, times
from murmuration.operators.posts import distinct_tweets

POSTS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("post_time", T.TimestampType()),
        T.StructField("language", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)


def clean_posts(tweets: DataFrame, hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """One row per post: its time if readable, its language code if usable, and its tag texts.

    Tag texts are distinct and sorted by bytes. Repeated rows in any table change nothing.
    """
    named = hashtags.where("hashtag is not null").select("hashtag_id", text.hashtag_key(F.col("hashtag")).alias("text"))
    tagged = links.select("tweet_id", "hashtag_id").distinct().join(named, "hashtag_id")
    tags = tagged.groupBy("tweet_id").agg(F.sort_array(F.collect_set("text")).alias("hashtags"))
    code = F.col("language")
    language = F.when(text.is_clean_language(code), code).otherwise(text.suggest_language(code))
    return distinct_tweets(tweets).join(tags, "tweet_id", "left").select(
        "tweet_id", times.parse_post_time(F.col("date_time")).alias("post_time"), language.alias("language"), "tweet",
        F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags"),
    )
