"""Small hand-made tables with ties, NULLs, case variants and repeated rows (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration import schemas

TWEETS = [
    (1, "two tags", "2024-01-01 10:00:00", "en"),
    (2, "tied time", "2024-01-01 10:00:01", "en"),
    (3, 'café "x"', "2024-01-01 10:00:01", "fr"),
    (4, "no tags", "2024-01-01 10:00:02", "EN"),
    (5, None, None, None),
    (6, "on cursor", "2000-01-01 00:00:00", "de"),
]
HASHTAGS = [(10, "Spark"), (11, "spark"), (12, "unused"), (13, "données"), (14, "later")]
LINKS = [(1, 10, 2), (1, 11, 1), (2, 10, 1), (3, 13, 5), (5, 11, 1)]


def tweets(spark: SparkSession, rows=TWEETS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TWEETS)


def hashtags(spark: SparkSession, rows=HASHTAGS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.HASHTAGS)


def links(spark: SparkSession, rows=LINKS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TWEET_HASHTAGS)


def requests(spark: SparkSession, rows) -> DataFrame:
    import datetime as dt

    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(rid, t, h, base + dt.timedelta(minutes=rid)) for rid, t, h in rows], schemas.DELETE_REQUESTS
    )


def messages(spark: SparkSession, values, start_offset: int = 0, partition: int = 0) -> DataFrame:
    import datetime as dt

    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("tweets", partition, start_offset + i, base + dt.timedelta(seconds=start_offset + i), v) for i, v in enumerate(values)],
        schemas.TWEET_MESSAGES,
    )
