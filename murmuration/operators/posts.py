"""Operators over the post table alone: language reports, time parsing, body statistics.

Repeated post rows (rows sharing ``tweet_id`` are identical copies) count once everywhere.
Counting distinct ids per language is planned by Spark as a two-level aggregation keyed
first on ``(language, tweet_id)``, so one dominant language is spread over all tasks
before its final, already partially summed count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions import text as T
from murmuration.functions import times


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """One row per ``tweet_id`` (copies share every column, so any one of them)."""
    return tweets.dropDuplicates(["tweet_id"])


def count_by_language(tweets: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Distinct posts per language value, compared by bytes (``en``, ``EN`` and ``en `` differ).

    With ``ignore_case`` the key is the Unicode lower-case form (no trimming). NULL is a group.
    """
    key = F.lower("language") if ignore_case else F.col("language")
    return tweets.groupBy(key.alias("language")).agg(F.count_distinct("tweet_id").alias("count"))


def language_ranking(tweets: DataFrame) -> DataFrame:
    """Languages by number of distinct posts, descending, then language with NULL first."""
    return count_by_language(tweets).orderBy(F.desc("count"), F.asc_nulls_first("language"))


LANGUAGE_RANKING_SQL = """
SELECT language, count(DISTINCT tweet_id) AS count
FROM tweets GROUP BY language ORDER BY count DESC, language ASC NULLS FIRST
"""

COUNT_BY_LANGUAGE_IGNORE_CASE_SQL = """
SELECT lower(language) AS language, count(DISTINCT tweet_id) AS count
FROM tweets GROUP BY lower(language)
"""


def daily_language_counts(tweets: DataFrame) -> DataFrame:
    """Distinct posts per (calendar day, language); posts whose time gives no day are left out."""
    dated = tweets.select("tweet_id", "language", times.post_day(F.col("date_time")).alias("day"))
    return (
        dated.where(F.col("day").isNotNull())
        .groupBy("day", "language")
        .agg(F.count_distinct("tweet_id").alias("posts"))
    )


def parse_tweet_times(tweets: DataFrame) -> DataFrame:
    """Each distinct post's ``date_time`` with the form it is written in and the instant it names."""
    dt = F.col("date_time")
    instant = times.parse_post_time(dt)
    return distinct_tweets(tweets.select("tweet_id", "date_time")).select(
        "tweet_id",
        "date_time",
        F.when(instant.isNotNull(), times.time_format(dt)).alias("format"),
        instant.alias("post_time"),
    )


def language_code_audit(tweets: DataFrame) -> DataFrame:
    """Language values that are not clean codes, with their post count and a suggested fix."""
    lang = F.col("language")
    return (
        tweets.where(lang.isNotNull() & ~T.is_clean_language(lang))
        .groupBy("language")
        .agg(F.count_distinct("tweet_id").alias("posts"))
        .select(
            "language",
            "posts",
            (F.char_length(lang) > 10).alias("over_limit"),
            T.suggest_language(lang).alias("suggestion"),
        )
    )


LANGUAGE_CODE_AUDIT_SQL = r"""
SELECT language, count(DISTINCT tweet_id) AS posts, length(language) > 10 AS over_limit,
       CASE WHEN regexp_full_match(
              lower(split_part(trim(language, E' \t\n\r\x0b\x0c'), '-', 1)) ||
              CASE WHEN strpos(trim(language, E' \t\n\r\x0b\x0c'), '-') > 0
                   THEN substr(trim(language, E' \t\n\r\x0b\x0c'), strpos(trim(language, E' \t\n\r\x0b\x0c'), '-'))
                   ELSE '' END,
              '[a-z]{2,3}(-[A-Za-z0-9]{2,8})*')
            THEN lower(split_part(trim(language, E' \t\n\r\x0b\x0c'), '-', 1)) ||
              CASE WHEN strpos(trim(language, E' \t\n\r\x0b\x0c'), '-') > 0
                   THEN substr(trim(language, E' \t\n\r\x0b\x0c'), strpos(trim(language, E' \t\n\r\x0b\x0c'), '-'))
                   ELSE '' END
       END AS suggestion
FROM tweets
WHERE language IS NOT NULL AND NOT regexp_full_match(language, '[a-z]{2,3}(-[A-Za-z0-9]{2,8})*')
GROUP BY language
"""


def tweet_length_stats_by_language(tweets: DataFrame) -> DataFrame:
    """Per language: posts, NULL bodies, and body lengths in code points and UTF-8 bytes."""
    body = F.col("tweet")
    return (
        distinct_tweets(tweets.select("tweet_id", "tweet", "language"))
        .groupBy("language")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(body.isNull()).alias("null_bodies"),
            F.min(F.char_length(body)).cast("bigint").alias("min_chars"),
            F.max(F.char_length(body)).cast("bigint").alias("max_chars"),
            F.avg(F.char_length(body)).alias("avg_chars"),
            F.max(F.octet_length(body)).cast("bigint").alias("max_bytes"),
        )
    )


TWEET_LENGTH_STATS_BY_LANGUAGE_SQL = """
WITH t AS (SELECT DISTINCT tweet_id, tweet, language FROM tweets)
SELECT language, count(*) AS posts, count(*) FILTER (WHERE tweet IS NULL) AS null_bodies,
       min(length(tweet)) AS min_chars, max(length(tweet)) AS max_chars,
       avg(length(tweet)) AS avg_chars, max(octet_length(encode(tweet))) AS max_bytes
FROM t GROUP BY language
"""


def language_counts_drift(language_counts: DataFrame, tweets: DataFrame) -> DataFrame:
    """Languages whose stored count differs from a fresh batch count of distinct posts.

    The stored table is one row per language, so the comparison is a full outer join of two
    per-language tables; NULL-language posts are left out of the batch count.
    """
    counted = count_by_language(tweets.where(F.col("language").isNotNull())).withColumnRenamed("count", "counted")
    stored = language_counts.select("language", F.col("count").alias("stored"))
    joined = stored.join(counted, "language", "full_outer")
    return joined.select(
        "language",
        "stored",
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
        (F.coalesce("stored", F.lit(0)) - F.coalesce("counted", F.lit(0))).cast("bigint").alias("difference"),
    ).where(F.col("stored").isNull() | (F.col("stored") != F.col("counted")))


LANGUAGE_COUNTS_DRIFT_SQL = """
WITH c AS (SELECT language, count(DISTINCT tweet_id) AS counted FROM tweets
           WHERE language IS NOT NULL GROUP BY language)
SELECT coalesce(s.language, c.language) AS language, s.count AS stored,
       coalesce(c.counted, 0) AS counted, coalesce(s.count, 0) - coalesce(c.counted, 0) AS difference
FROM language_counts s FULL OUTER JOIN c ON s.language = c.language
WHERE s.count IS NULL OR s.count <> coalesce(c.counted, 0)
"""


# Calendar day of a post's free-text time, as DuckDB computes it.
POST_DAY_SQL = r"""CASE
  WHEN regexp_matches(date_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)') THEN CAST(try_strptime(substr(date_time, 1, 10), '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(date_time, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
    THEN CAST(try_strptime(substr(date_time, 5, 6) || ' ' || right(date_time, 4), '%b %d %Y') AS DATE)
END"""

DAILY_LANGUAGE_COUNTS_SQL = (
    "SELECT day, language, count(DISTINCT tweet_id) AS posts FROM (SELECT tweet_id, language, "
    + POST_DAY_SQL
    + " AS day FROM tweets) WHERE day IS NOT NULL GROUP BY day, language"
)


PARSE_TWEET_TIMES_SQL = r"""
WITH t AS (SELECT DISTINCT tweet_id, date_time FROM tweets),
     f AS (SELECT tweet_id, date_time, CASE
             WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN 'sql'
             WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') THEN 'iso'
             WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
             WHEN regexp_full_match(date_time, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}') THEN 'classic'
           END AS form FROM t),
     p AS (SELECT tweet_id, date_time, form, CASE
             WHEN form IN ('sql', 'iso', 'date') THEN TRY_CAST(replace(replace(date_time, 'T', ' '), 'Z', '') AS TIMESTAMP)
             WHEN form = 'classic' THEN try_strptime(substr(date_time, 5), '%b %d %H:%M:%S +0000 %Y')
           END AS post_time FROM f)
SELECT tweet_id, date_time, CASE WHEN post_time IS NOT NULL THEN form END AS format, post_time FROM p
"""

# Messages per language once every post after the feed's first time has been published and read.
LIVE_LANGUAGE_COUNTS_SQL = """
SELECT language, count(*) AS count
FROM (SELECT DISTINCT * FROM tweets WHERE date_time > '2000-01-01 00:00:00')
GROUP BY language
"""
