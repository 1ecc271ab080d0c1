"""Table rules of the relational schema, re-expressed as Spark jobs.

Parquet enforces no keys, widths or references, so each declared rule is a query that
returns the offending rows; cascading deletes are anti-joins that write new table versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration import schemas

CHECKS = [
    ("column_limit", "tweets"),
    ("column_limit", "hashtags"),
    ("primary_key", "tweets"),
    ("primary_key", "hashtags"),
    ("primary_key", "tweet_hashtags"),
    ("foreign_key", "tweet_hashtags"),
]


def column_limit_violations(df: DataFrame, table: str) -> DataFrame:
    """Values of ``table`` wider than their declared column: characters, or UTF-8 bytes for the body."""
    parts = []
    for name, id_col, column, limit, unit in schemas.COLUMN_LIMITS:
        if name != table:
            continue
        c = F.col(column)
        length = F.octet_length(c) if unit == "bytes" else F.char_length(c)
        parts.append(
            df.where(length > limit).select(
                F.lit(table).alias("table_name"),
                F.col(id_col).alias("row_id"),
                F.lit(column).alias("column_name"),
                length.cast("bigint").alias("length"),
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def check_column_limits(tweets: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Width violations of the post and hashtag tables, one row per (table, row id, column)."""
    return column_limit_violations(tweets, "tweets").unionByName(column_limit_violations(hashtags, "hashtags"))


CHECK_COLUMN_LIMITS_SQL = """
SELECT DISTINCT 'tweets' AS table_name, tweet_id AS row_id, 'date_time' AS column_name, CAST(length(date_time) AS BIGINT) AS length FROM tweets WHERE length(date_time) > 40
UNION SELECT DISTINCT 'tweets', tweet_id, 'language', length(language) FROM tweets WHERE length(language) > 10
UNION SELECT DISTINCT 'tweets', tweet_id, 'tweet', octet_length(encode(tweet)) FROM tweets WHERE octet_length(encode(tweet)) > 65535
UNION SELECT DISTINCT 'hashtags', hashtag_id, 'hashtag', length(hashtag) FROM hashtags WHERE length(hashtag) > 300
"""


def _repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    counted = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("bigint")
    return counted.where((F.col("rows") > 1) | null_part).select(
        F.lit(table).alias("table_name"), F.col(keys[0]).alias("key_1"), second.alias("key_2"), "rows"
    )


def check_primary_keys(tweets: DataFrame, hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Key values held by more than one row, or with a NULL part, in the three base tables."""
    return (
        _repeated_keys(tweets, "tweets", ["tweet_id"])
        .unionByName(_repeated_keys(hashtags, "hashtags", ["hashtag_id"]))
        .unionByName(_repeated_keys(links, "tweet_hashtags", ["tweet_id", "hashtag_id"]))
    )


CHECK_PRIMARY_KEYS_SQL = """
SELECT 'tweets' AS table_name, tweet_id AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS rows FROM tweets GROUP BY tweet_id HAVING count(*) > 1 OR tweet_id IS NULL
UNION ALL SELECT 'hashtags', hashtag_id, NULL, count(*) FROM hashtags GROUP BY hashtag_id HAVING count(*) > 1 OR hashtag_id IS NULL
UNION ALL SELECT 'tweet_hashtags', tweet_id, hashtag_id, count(*) FROM tweet_hashtags GROUP BY tweet_id, hashtag_id
  HAVING count(*) > 1 OR tweet_id IS NULL OR hashtag_id IS NULL
"""


def check_foreign_keys(tweets: DataFrame, hashtags: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct link pairs whose post or tag is missing, with the number of link rows per pair.

    One anti-join per parent table finds the orphans. Both sides are plain rows, so Spark can
    split a tag that holds most links over several tasks. A pair's rows all lack the same
    parents, so the larger of its two orphan counts is its number of rows.
    """
    no_post = links.join(tweets.select("tweet_id"), "tweet_id", "left_anti")
    no_tag = links.join(hashtags.select("hashtag_id"), "hashtag_id", "left_anti")
    orphans = no_post.select("tweet_id", "hashtag_id", F.lit(1).alias("_post"), F.lit(0).alias("_tag")).unionByName(
        no_tag.select("tweet_id", "hashtag_id", F.lit(0).alias("_post"), F.lit(1).alias("_tag"))
    )
    missing = orphans.groupBy("tweet_id", "hashtag_id").agg(F.sum("_post").alias("_posts"), F.sum("_tag").alias("_tags"))
    return missing.select(
        "tweet_id",
        "hashtag_id",
        (F.col("_posts") > 0).alias("missing_tweet"),
        (F.col("_tags") > 0).alias("missing_hashtag"),
        F.greatest("_posts", "_tags").alias("rows"),
    )


CHECK_FOREIGN_KEYS_SQL = """
SELECT tweet_id, hashtag_id,
       tweet_id NOT IN (SELECT tweet_id FROM tweets) AS missing_tweet,
       hashtag_id NOT IN (SELECT hashtag_id FROM hashtags) AS missing_hashtag, count(*) AS rows
FROM tweet_hashtags
WHERE tweet_id NOT IN (SELECT tweet_id FROM tweets) OR hashtag_id NOT IN (SELECT hashtag_id FROM hashtags)
GROUP BY tweet_id, hashtag_id
"""


def integrity_checks(tweets: DataFrame, hashtags: DataFrame, links: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """Every declared rule's offending rows, keyed by (check_name, table_name).

    Each check reads only its own table, so writing the six results runs six independent
    scans instead of re-deriving a shared union per table.
    """
    return {
        ("column_limit", "tweets"): column_limit_violations(tweets, "tweets"),
        ("column_limit", "hashtags"): column_limit_violations(hashtags, "hashtags"),
        ("primary_key", "tweets"): _repeated_keys(tweets, "tweets", ["tweet_id"]),
        ("primary_key", "hashtags"): _repeated_keys(hashtags, "hashtags", ["hashtag_id"]),
        ("primary_key", "tweet_hashtags"): _repeated_keys(links, "tweet_hashtags", ["tweet_id", "hashtag_id"]),
        ("foreign_key", "tweet_hashtags"): check_foreign_keys(tweets, hashtags, links),
    }


def violation_counts(results: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per check, always present: ``(check_name, table_name, violations)``."""
    counted = [
        df.groupBy().agg(F.count("*").alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "violations"
        )
        for (check, table), df in results.items()
    ]
    return reduce(DataFrame.unionByName, counted)


INTEGRITY_REPORT_SQL = (
    "SELECT 'column_limit' AS check_name, 'tweets' AS table_name, count(*) AS violations FROM ("
    + CHECK_COLUMN_LIMITS_SQL
    + ") WHERE table_name = 'tweets' UNION ALL SELECT 'column_limit', 'hashtags', count(*) FROM ("
    + CHECK_COLUMN_LIMITS_SQL
    + ") WHERE table_name = 'hashtags' UNION ALL SELECT 'primary_key', 'tweets', count(*) FROM ("
    + CHECK_PRIMARY_KEYS_SQL
    + ") WHERE table_name = 'tweets' UNION ALL SELECT 'primary_key', 'hashtags', count(*) FROM ("
    + CHECK_PRIMARY_KEYS_SQL
    + ") WHERE table_name = 'hashtags' UNION ALL SELECT 'primary_key', 'tweet_hashtags', count(*) FROM ("
    + CHECK_PRIMARY_KEYS_SQL
    + ") WHERE table_name = 'tweet_hashtags' UNION ALL SELECT 'foreign_key', 'tweet_hashtags', count(*) FROM ("
    + CHECK_FOREIGN_KEYS_SQL
    + ")"
)


def deleted_ids(requests: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL ids the requests name in ``column``."""
    return requests.where(F.col(column).isNotNull()).select(column).distinct()


def cascade_delete_tweets(tweets: DataFrame, links: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts and links without the requested posts; tags are untouched."""
    ids = deleted_ids(requests, "tweet_id")
    return (
        tweets.join(ids, "tweet_id", "left_anti").select(*tweets.columns),
        links.join(ids, "tweet_id", "left_anti").select(*links.columns),
    )


def cascade_delete_hashtags(hashtags: DataFrame, links: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tags and links without the requested tags; posts are untouched."""
    ids = deleted_ids(requests, "hashtag_id")
    return (
        hashtags.join(ids, "hashtag_id", "left_anti").select(*hashtags.columns),
        links.join(ids, "hashtag_id", "left_anti").select(*links.columns),
    )


CASCADE_DELETE_TWEETS_SQL = """
SELECT * FROM tweet_hashtags WHERE tweet_id NOT IN (SELECT tweet_id FROM delete_requests WHERE tweet_id IS NOT NULL)
"""
CASCADE_DELETE_HASHTAGS_SQL = """
SELECT * FROM tweet_hashtags WHERE hashtag_id NOT IN (SELECT hashtag_id FROM delete_requests WHERE hashtag_id IS NOT NULL)
"""
APPLY_DELETE_REQUESTS_SQL = """
SELECT * FROM tweet_hashtags
WHERE tweet_id NOT IN (SELECT tweet_id FROM delete_requests WHERE tweet_id IS NOT NULL)
  AND hashtag_id NOT IN (SELECT hashtag_id FROM delete_requests WHERE hashtag_id IS NOT NULL)
"""


def apply_delete_requests(
    tweets: DataFrame, hashtags: DataFrame, links: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All three tables with every requested post and tag removed, and their links by cascade."""
    post_ids = deleted_ids(requests, "tweet_id")
    tag_ids = deleted_ids(requests, "hashtag_id")
    return (
        tweets.join(post_ids, "tweet_id", "left_anti").select(*tweets.columns),
        hashtags.join(tag_ids, "hashtag_id", "left_anti").select(*hashtags.columns),
        links.join(post_ids, "tweet_id", "left_anti").join(tag_ids, "hashtag_id", "left_anti").select(
            "tweet_id", "hashtag_id", "count"
        ),
    )


def delete_request_audit(tweets: DataFrame, hashtags: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's kind, whether its targets exist, and whether an earlier request repeats it.

    "Earlier" orders by (requested_at, request_id). The first request of each target is
    found with a grouped ``min`` (partial aggregation), not a window, so a target named by
    many requests is not gathered in one task.
    """
    t, h = F.col("tweet_id"), F.col("hashtag_id")
    kind = (
        F.when(t.isNotNull() & h.isNull(), "tweet")
        .when(t.isNull() & h.isNotNull(), "hashtag")
        .when(t.isNotNull() & h.isNotNull(), "both")
        .otherwise("none")
    )
    req = requests.select("request_id", "tweet_id", "hashtag_id", "requested_at", kind.alias("kind"))
    posts = tweets.select("tweet_id").distinct().withColumn("_post", F.lit(True))
    tags = hashtags.select("hashtag_id").distinct().withColumn("_tag", F.lit(True))
    order = F.struct("requested_at", "request_id")
    first = req.groupBy("kind", "tweet_id", "hashtag_id").agg(F.min(order).alias("_first"))
    req = req.join(first, [req[c].eqNullSafe(first[c]) for c in ("kind", "tweet_id", "hashtag_id")]).select(
        req["*"], first["_first"]
    )
    req = req.join(posts, "tweet_id", "left").join(tags, "hashtag_id", "left")
    post_ok, tag_ok = F.col("_post").isNotNull(), F.col("_tag").isNotNull()
    found = (
        F.when(F.col("kind") == "tweet", post_ok)
        .when(F.col("kind") == "hashtag", tag_ok)
        .when(F.col("kind") == "both", post_ok & tag_ok)
        .otherwise(F.lit(False))
    )
    return req.select("request_id", "kind", found.alias("found"), (order != F.col("_first")).alias("repeat"))


DELETE_REQUEST_AUDIT_SQL = """
WITH r AS (SELECT *, CASE WHEN tweet_id IS NOT NULL AND hashtag_id IS NULL THEN 'tweet'
                          WHEN tweet_id IS NULL AND hashtag_id IS NOT NULL THEN 'hashtag'
                          WHEN tweet_id IS NOT NULL THEN 'both' ELSE 'none' END AS kind FROM delete_requests)
SELECT request_id, kind,
       CASE kind WHEN 'tweet' THEN tweet_id IN (SELECT tweet_id FROM tweets)
                 WHEN 'hashtag' THEN hashtag_id IN (SELECT hashtag_id FROM hashtags)
                 WHEN 'both' THEN tweet_id IN (SELECT tweet_id FROM tweets) AND hashtag_id IN (SELECT hashtag_id FROM hashtags)
                 ELSE false END AS found,
       row_number() OVER (PARTITION BY kind, tweet_id, hashtag_id ORDER BY requested_at, request_id) > 1 AS repeat
FROM r
"""


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """One row per post id."""
    return tweets.dropDuplicates(["tweet_id"])


def dedupe_tweet_links(links: DataFrame) -> DataFrame:
    """One row per (post, tag) pair; the weight is one of the pair's non-NULL weights (the largest)."""
    return links.groupBy("tweet_id", "hashtag_id").agg(F.max("count").alias("count"))


DEDUPE_TWEET_LINKS_SQL = "SELECT tweet_id, hashtag_id, max(count) AS count FROM tweet_hashtags GROUP BY tweet_id, hashtag_id"
DEDUPE_TWEETS_SQL = "SELECT DISTINCT * FROM tweets"


def link_weight_anomalies(links: DataFrame) -> DataFrame:
    """Distinct link rows whose weight is NULL or not positive, with how often each appears."""
    c = F.col("count")
    return links.where(c.isNull() | (c <= 0)).groupBy("tweet_id", "hashtag_id", "count").agg(F.count("*").alias("rows"))


LINK_WEIGHT_ANOMALIES_SQL = """
SELECT tweet_id, hashtag_id, count, count(*) AS rows FROM tweet_hashtags
WHERE count IS NULL OR count <= 0 GROUP BY tweet_id, hashtag_id, count
"""
