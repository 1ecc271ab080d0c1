"""Declared schemas of the post service's tables and messages.

Each schema is declared once here and used by every reader, so a table is never read
with an inferred schema. Ids are 64-bit integers and may exceed 2^53: they are never
passed through a floating-point type anywhere in the package.
"""

from pyspark.sql import types as T

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType(), False),
        T.StructField("tweet", T.StringType(), True),
        T.StructField("date_time", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
    ]
)

HASHTAGS = T.StructType(
    [
        T.StructField("hashtag_id", T.LongType(), False),
        T.StructField("hashtag", T.StringType(), True),
    ]
)

TWEET_HASHTAGS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType(), False),
        T.StructField("hashtag_id", T.LongType(), False),
        T.StructField("count", T.LongType(), True),
    ]
)

TWEET_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("value", T.BinaryType(), True),
    ]
)

TIMING_LINES = T.StructType(
    [
        T.StructField("log_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)

LANGUAGE_COUNTS = T.StructType(
    [
        T.StructField("language", T.StringType(), True),
        T.StructField("count", T.LongType(), True),
    ]
)

COUNT_UPDATES = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("language", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
    ]
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("tweet_id", T.LongType(), True),
        T.StructField("hashtag_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

BATCH_PROGRESS = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("report_no", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("reported_at", T.TimestampType(), False),
        T.StructField("end_offset", T.StringType(), True),
        T.StructField("latest_offset", T.StringType(), True),
    ]
)

# Message on the ``tweets`` topic, read with every field as text: a JSON number then
# arrives as its own JSON text, so a 64-bit id is converted exactly afterwards.
TWEET_MESSAGE_FIELDS = ["tweet_id", "tweet", "date_time", "language"]
TWEET_MESSAGE_TEXT = T.StructType([T.StructField(n, T.StringType(), True) for n in TWEET_MESSAGE_FIELDS])

TABLES = {
    "tweets": TWEETS,
    "hashtags": HASHTAGS,
    "tweet_hashtags": TWEET_HASHTAGS,
    "tweet_messages": TWEET_MESSAGES,
    "timing_lines": TIMING_LINES,
    "language_counts": LANGUAGE_COUNTS,
    "count_updates": COUNT_UPDATES,
    "delete_requests": DELETE_REQUESTS,
    "batch_progress": BATCH_PROGRESS,
}

# Declared column limits of the relational post and hashtag tables.
COLUMN_LIMITS = [
    # (table, id column, column, limit, unit)
    ("tweets", "tweet_id", "date_time", 40, "chars"),
    ("tweets", "tweet_id", "language", 10, "chars"),
    ("tweets", "tweet_id", "tweet", 65535, "bytes"),
    ("hashtags", "hashtag_id", "hashtag", 300, "chars"),
]
