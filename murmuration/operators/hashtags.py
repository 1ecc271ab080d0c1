"""Operators over posts, hashtags and the links between them.

Plans aggregate the link table before joining it to posts or tags, so a post's body is
never repeated per link, and apply every top-k limit after the joins that decide whether a
post or tag qualifies. Top-k results are ``ORDER BY ... LIMIT`` plans (a
``TakeOrderedAndProject`` per task, then a merge of k rows per task), never a global
``row_number``. Ties break on the ascending key so results are deterministic.

The tag id 17-style hot keys (one tag on a tenth of all links) are absorbed by partial
aggregation before every shuffle on ``hashtag_id``; joins on it rely on adaptive skew-join
splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.functions import text as T
from murmuration.operators.posts import distinct_tweets


def distinct_pairs(links: DataFrame) -> DataFrame:
    """The distinct (tweet_id, hashtag_id) pairs of the link table."""
    return links.select("tweet_id", "hashtag_id").distinct()


def distinct_links(links: DataFrame) -> DataFrame:
    """The link table with exact repeated rows once (a pair with two weights stays twice)."""
    return links.distinct()


def tweet_ids(tweets: DataFrame) -> DataFrame:
    return tweets.select("tweet_id").distinct()


def link_counts(links: DataFrame) -> DataFrame:
    """``(tweet_id, hashtag_count)``: different tags per linked post id (orphans included)."""
    return distinct_pairs(links).groupBy("tweet_id").agg(F.count("*").alias("hashtag_count"))


def tag_counts(tweets: DataFrame, links: DataFrame) -> DataFrame:
    """``(tweet_id, hashtag_count)`` for posts that exist and carry at least one link."""
    return link_counts(links).join(tweet_ids(tweets), "tweet_id", "left_semi")


def hashtag_count_per_tweet(tweets: DataFrame, links: DataFrame) -> DataFrame:
    """Every tagged post with its fields and its number of different hashtags.

    Both sides are hash-partitioned on ``tweet_id`` by their own de-duplication, so the
    inner join (which also drops orphan links) adds no further shuffle.
    """
    return distinct_tweets(tweets).join(link_counts(links), "tweet_id").select(
        "tweet_id", "tweet", "date_time", "language", "hashtag_count"
    )


HASHTAG_COUNT_PER_TWEET_SQL = """
WITH t AS (SELECT DISTINCT * FROM tweets),
     c AS (SELECT tweet_id, count(DISTINCT hashtag_id) AS hashtag_count FROM tweet_hashtags GROUP BY tweet_id)
SELECT t.tweet_id, t.tweet, t.date_time, t.language, c.hashtag_count FROM t JOIN c USING (tweet_id)
"""


def top_tweet_counts(tweets: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """``(tweet_id, hashtag_count)`` of the k most-tagged posts, ties by smaller id."""
    return tag_counts(tweets, links).orderBy(F.desc("hashtag_count"), F.asc("tweet_id")).limit(k)


def top_tweets(tweets: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """The k most-tagged posts with their fields, most-tagged first.

    The ranking runs on ids and counts only; post bodies join the k winners afterwards.
    """
    top = top_tweet_counts(tweets, links, k)
    fields = distinct_tweets(tweets.join(top.select("tweet_id"), "tweet_id", "left_semi"))
    return (
        fields.join(top, "tweet_id")
        .select("tweet_id", "tweet", "date_time", "language", "hashtag_count")
        .orderBy(F.desc("hashtag_count"), F.asc("tweet_id"))
    )


TOP_TWEETS_SQL = HASHTAG_COUNT_PER_TWEET_SQL + " ORDER BY hashtag_count DESC, tweet_id LIMIT 10"


def top_tweet_ids(tweets: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    return top_tweet_counts(tweets, links, k).select("tweet_id")


TOP_TWEET_IDS_SQL = "SELECT tweet_id FROM (" + TOP_TWEETS_SQL + ")"


def links_of_top_tweets(tweets: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """Distinct link rows of the k most-tagged posts (a semi-join with k rows)."""
    top = top_tweet_ids(tweets, links, k)
    return distinct_links(links.join(top, "tweet_id", "left_semi"))


LINKS_OF_TOP_TWEETS_SQL = "SELECT DISTINCT * FROM tweet_hashtags WHERE tweet_id IN (" + TOP_TWEET_IDS_SQL + ")"


def usage_per_hashtag(hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Summed weight of each tag id's distinct link rows, with the tag text.

    Grouping is by id, never by text: two ids with one text stay apart.
    """
    usage = distinct_links(links).groupBy("hashtag_id").agg(F.sum("count").alias("count"))
    return hashtags.join(usage, "hashtag_id").select("hashtag_id", "hashtag", "count")


USAGE_PER_HASHTAG_SQL = """
SELECT h.hashtag_id, h.hashtag, CAST(sum(l.count) AS BIGINT) AS count
FROM hashtags h JOIN (SELECT DISTINCT * FROM tweet_hashtags) l USING (hashtag_id)
GROUP BY h.hashtag_id, h.hashtag
"""


def top_hashtags(tweets: DataFrame, hashtags: DataFrame, links: DataFrame, k_tweets: int = 10, k: int = 10) -> DataFrame:
    """The k heaviest tags within the ``k_tweets`` most-tagged posts only (not a global ranking).

    The selective step runs first: the top posts (``k_tweets`` rows) cut the
    link table down before it meets the tag table.
    """
    top = top_tweet_ids(tweets, links, k_tweets)
    top_links = distinct_links(links.join(top, "tweet_id", "left_semi"))
    usage = top_links.groupBy("hashtag_id").agg(F.sum("count").alias("count"))
    return (
        hashtags.join(usage, "hashtag_id")
        .select("hashtag_id", "hashtag", "count")
        .orderBy(F.desc_nulls_last("count"), F.asc("hashtag_id"))
        .limit(k)
    )


TOP_HASHTAGS_SQL = """
WITH top AS (""" + TOP_TWEET_IDS_SQL + """),
     l AS (SELECT DISTINCT * FROM tweet_hashtags WHERE tweet_id IN (SELECT tweet_id FROM top))
SELECT h.hashtag_id, h.hashtag, CAST(sum(l.count) AS BIGINT) AS count
FROM hashtags h JOIN l USING (hashtag_id)
GROUP BY h.hashtag_id, h.hashtag
ORDER BY count DESC NULLS LAST, hashtag_id LIMIT 10
"""


def max_linked_hashtag_id(links: DataFrame) -> DataFrame:
    """One row: the greatest tag id any link uses (NULL for an empty link table)."""
    return links.agg(F.max("hashtag_id").alias("max_hashtag_id"))


MAX_LINKED_HASHTAG_ID_SQL = "SELECT max(hashtag_id) AS max_hashtag_id FROM tweet_hashtags"


def filter_below_max_linked(hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Tags whose id is strictly below the greatest linked id (an uncorrelated scalar subquery)."""
    top = links.agg(F.max("hashtag_id")).scalar()
    return hashtags.where(F.col("hashtag_id") < top).select("hashtag_id", "hashtag")


FILTER_BELOW_MAX_LINKED_SQL = (
    "SELECT hashtag_id, hashtag FROM hashtags WHERE hashtag_id < (SELECT max(hashtag_id) FROM tweet_hashtags)"
)


def hashtag_list(hashtags: DataFrame, links: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest tag ids below the greatest linked id, with their text."""
    return filter_below_max_linked(hashtags, links).orderBy("hashtag_id").limit(n)


HASHTAG_LIST_SQL = FILTER_BELOW_MAX_LINKED_SQL + " ORDER BY hashtag_id LIMIT 10"


def untagged_tweets(tweets: DataFrame, links: DataFrame) -> DataFrame:
    """Posts no link row names, with their language."""
    return distinct_tweets(tweets.select("tweet_id", "language")).join(
        links.select("tweet_id"), "tweet_id", "left_anti"
    )


UNTAGGED_TWEETS_SQL = """
SELECT DISTINCT tweet_id, language FROM tweets
WHERE tweet_id NOT IN (SELECT tweet_id FROM tweet_hashtags)
"""


def unused_hashtags(hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Tags no link row uses."""
    used = links.select("hashtag_id").distinct()  # one row per tag and task leaves for the join
    return hashtags.join(used, "hashtag_id", "left_anti").select("hashtag_id", "hashtag")


UNUSED_HASHTAGS_SQL = """
SELECT hashtag_id, hashtag FROM hashtags WHERE hashtag_id NOT IN (SELECT hashtag_id FROM tweet_hashtags)
"""


def hashtag_text_usage(hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Usage per tag text, merging ids whose texts are equal under the binary comparison.

    Links are summed per id first (partial aggregation absorbs hot tags), then the much
    smaller per-id table is joined to the texts and regrouped.
    """
    per_id = distinct_links(links).groupBy("hashtag_id").agg(
        F.sum("count").alias("usage"), F.count("*").alias("link_rows")
    )
    texts = hashtags.where(F.col("hashtag").isNotNull()).select("hashtag_id", T.hashtag_key(F.col("hashtag")).alias("hashtag"))
    return (
        texts.join(per_id, "hashtag_id", "left")
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("ids"),
            F.sum("usage").alias("usage"),
            F.sum(F.coalesce("link_rows", F.lit(0))).alias("link_rows"),
        )
        .select(
            "hashtag",
            "ids",
            F.when(F.col("link_rows") == 0, F.lit(0).cast("bigint")).otherwise(F.col("usage")).alias("usage"),
        )
    )


HASHTAG_TEXT_USAGE_SQL = """
WITH l AS (SELECT hashtag_id, sum(count) AS usage, count(*) AS link_rows
           FROM (SELECT DISTINCT * FROM tweet_hashtags) GROUP BY hashtag_id),
     h AS (SELECT hashtag_id, rtrim(hashtag, ' ') AS hashtag FROM hashtags WHERE hashtag IS NOT NULL)
SELECT h.hashtag, count(*) AS ids,
       CASE WHEN coalesce(sum(l.link_rows), 0) = 0 THEN 0 ELSE CAST(sum(l.usage) AS BIGINT) END AS usage
FROM h LEFT JOIN l USING (hashtag_id) GROUP BY h.hashtag
"""


def duplicate_hashtag_texts(hashtags: DataFrame) -> DataFrame:
    """Tag texts (trailing spaces removed) held by two or more ids."""
    return (
        hashtags.where(F.col("hashtag").isNotNull())
        .groupBy(T.hashtag_key(F.col("hashtag")).alias("hashtag"))
        .agg(F.count("*").alias("ids"), F.min("hashtag_id").alias("min_id"), F.max("hashtag_id").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


DUPLICATE_HASHTAG_TEXTS_SQL = """
SELECT rtrim(hashtag, ' ') AS hashtag, count(*) AS ids, min(hashtag_id) AS min_id, max(hashtag_id) AS max_id
FROM hashtags WHERE hashtag IS NOT NULL GROUP BY rtrim(hashtag, ' ') HAVING count(*) >= 2
"""


def hashtag_usage_by_language(tweets: DataFrame, links: DataFrame) -> DataFrame:
    """Per (post language, tag id): posts using the tag and summed weight of distinct link rows."""
    langs = distinct_tweets(tweets.select("tweet_id", "language"))
    return (
        distinct_links(links)
        .join(langs, "tweet_id")
        .groupBy("language", "hashtag_id")
        .agg(F.count_distinct("tweet_id").alias("posts"), F.sum("count").alias("usage"))
    )


HASHTAG_USAGE_BY_LANGUAGE_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, language FROM tweets), l AS (SELECT DISTINCT * FROM tweet_hashtags)
SELECT t.language, l.hashtag_id, count(DISTINCT l.tweet_id) AS posts, CAST(sum(l.count) AS BIGINT) AS usage
FROM l JOIN t USING (tweet_id) GROUP BY t.language, l.hashtag_id
"""


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first n rows of each group by ``order`` with a 1-based rank column.

    Spark plans ``row_number() <= n`` as a group limit applied before and after the shuffle,
    so a hot group sends at most n rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_hashtags_per_language(tweets: DataFrame, hashtags: DataFrame, links: DataFrame, n: int = 3) -> DataFrame:
    """The n most used tags per post language, ranked by summed weight, NULL last, ties by id."""
    langs = distinct_tweets(tweets.select("tweet_id", "language"))
    usage = (
        distinct_links(links)
        .join(hashtags.select("hashtag_id"), "hashtag_id", "left_semi")
        .join(langs, "tweet_id")
        .groupBy("language", "hashtag_id")
        .agg(F.sum("count").alias("usage"))
    )
    ranked = top_n_per_group(usage, ["language"], [F.desc_nulls_last("usage"), F.asc("hashtag_id")], n)
    return ranked.join(hashtags, "hashtag_id").select("language", "rank", "hashtag_id", "hashtag", "usage")


TOP_HASHTAGS_PER_LANGUAGE_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, language FROM tweets),
     l AS (SELECT DISTINCT * FROM tweet_hashtags WHERE hashtag_id IN (SELECT hashtag_id FROM hashtags)),
     u AS (SELECT t.language, l.hashtag_id, CAST(sum(l.count) AS BIGINT) AS usage
           FROM l JOIN t USING (tweet_id) GROUP BY t.language, l.hashtag_id),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY language ORDER BY usage DESC NULLS LAST, hashtag_id) AS INTEGER) AS rank FROM u)
SELECT r.language, r.rank, r.hashtag_id, h.hashtag, r.usage FROM r JOIN hashtags h USING (hashtag_id) WHERE r.rank <= 3
"""


def top_tweets_per_language(tweets: DataFrame, links: DataFrame, n: int = 3) -> DataFrame:
    """The n most-tagged posts per language, ties by smaller id."""
    langs = distinct_tweets(tweets.select("tweet_id", "language"))
    counts = distinct_pairs(links).groupBy("tweet_id").agg(F.count("*").alias("hashtag_count")).join(langs, "tweet_id")
    ranked = top_n_per_group(counts, ["language"], [F.desc("hashtag_count"), F.asc("tweet_id")], n)
    return ranked.select("language", "rank", "tweet_id", "hashtag_count")


TOP_TWEETS_PER_LANGUAGE_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, language FROM tweets),
     c AS (SELECT tweet_id, count(DISTINCT hashtag_id) AS hashtag_count FROM tweet_hashtags GROUP BY tweet_id),
     r AS (SELECT t.language, c.tweet_id, c.hashtag_count,
                  CAST(row_number() OVER (PARTITION BY t.language ORDER BY c.hashtag_count DESC, c.tweet_id) AS INTEGER) AS rank
           FROM c JOIN t USING (tweet_id))
SELECT language, rank, tweet_id, hashtag_count FROM r WHERE rank <= 3
"""


def hashtag_daily_trend(tweets: DataFrame, links: DataFrame) -> DataFrame:
    """Posts per (day, tag) beside the same tag's count on the previous calendar day (0 if none).

    The previous-day lookup is a window per tag over its days: a tag's window holds one row
    per day it was used, however many links it has.
    """
    from murmuration.functions import times

    days = distinct_tweets(tweets.select("tweet_id", "date_time")).select(
        "tweet_id", times.post_day(F.col("date_time")).alias("day")
    ).where(F.col("day").isNotNull())
    daily = distinct_pairs(links).join(days, "tweet_id").groupBy("day", "hashtag_id").agg(F.count("*").alias("posts"))
    w = Window.partitionBy("hashtag_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_posts = F.lag("posts").over(w)
    return daily.select(
        "day",
        "hashtag_id",
        "posts",
        F.when(prev_day == F.date_sub("day", 1), prev_posts).otherwise(F.lit(0)).cast("bigint").alias("previous_posts"),
    )


def tweet_link_details(tweets: DataFrame, hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Every distinct link row whose post and tag exist, with the post's time and language and the tag text."""
    posts = distinct_tweets(tweets.select("tweet_id", "date_time", "language"))
    return (
        distinct_links(links)
        .join(posts, "tweet_id")
        .join(hashtags, "hashtag_id")
        .select("tweet_id", "hashtag_id", "count", "date_time", "language", "hashtag")
    )


TWEET_LINK_DETAILS_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, date_time, language FROM tweets), l AS (SELECT DISTINCT * FROM tweet_hashtags)
SELECT l.tweet_id, l.hashtag_id, l.count, t.date_time, t.language, h.hashtag
FROM l JOIN t USING (tweet_id) JOIN hashtags h USING (hashtag_id)
"""


def match_hashtag(hashtags: DataFrame, text: str) -> DataFrame:
    """Tags whose text equals ``text`` under the binary comparison (trailing spaces ignored)."""
    return hashtags.where(T.hashtag_equals(F.col("hashtag"), text)).select("hashtag_id", "hashtag")


def tweets_with_hashtag_text(tweets: DataFrame, hashtags: DataFrame, links: DataFrame, text: str) -> DataFrame:
    """Distinct (post, tag) links of existing posts through any tag id holding ``text``."""
    ids = match_hashtag(hashtags, text).select("hashtag_id")
    return (
        distinct_pairs(links.join(ids, "hashtag_id", "left_semi"))
        .join(tweet_ids(tweets), "tweet_id", "left_semi")
        .select("tweet_id", "hashtag_id")
    )


def _post_day_sql() -> str:
    from murmuration.operators.posts import POST_DAY_SQL

    return POST_DAY_SQL


HASHTAG_DAILY_TREND_SQL = (
    """
WITH d AS (SELECT DISTINCT tweet_id, """
    + _post_day_sql()
    + """ AS day FROM tweets),
     c AS (SELECT d.day, p.hashtag_id, count(DISTINCT p.tweet_id) AS posts
           FROM (SELECT DISTINCT tweet_id, hashtag_id FROM tweet_hashtags) p JOIN d USING (tweet_id)
           WHERE d.day IS NOT NULL GROUP BY d.day, p.hashtag_id)
SELECT c.day, c.hashtag_id, c.posts, coalesce(y.posts, 0) AS previous_posts
FROM c LEFT JOIN c y ON y.hashtag_id = c.hashtag_id AND y.day = c.day - INTERVAL 1 DAY
"""
)
