"""Feeds: resumable tweet feed, snapshot feeds, and the language model's held-out accuracy."""

import json
import os

from pyspark.sql import functions as F

from murmuration.operators import language_model
from murmuration.plans import feeds
from murmuration.sources import tables
from tests import fixtures as fx


def _ids(messages):
    return sorted(json.loads(bytes(r.value).decode())["tweet_id"] for r in messages.collect())


def test_tweet_feed_resumes_without_loss_or_repeat(spark, scratch):
    topic_root, cursor_dir = os.path.join(scratch, "topics"), os.path.join(scratch, "cursor")
    first = feeds.tweet_feed(spark, fx.tweets(spark), topic_root, cursor_dir)
    assert _ids(first) == [1, 2, 3, 4]
    assert feeds.load_cursor(spark, cursor_dir) == (feeds.Cursor("2024-01-01 10:00:02", 4), 1)
    # New posts arrive, one tied with the saved cursor time and a larger id.
    later = fx.TWEETS + [(7, "tie", "2024-01-01 10:00:02", "en"), (8, "new", "2024-01-02 00:00:00", "fr"), (8, "new", "2024-01-02 00:00:00", "fr")]
    second = feeds.tweet_feed(spark, fx.tweets(spark, later), topic_root, cursor_dir)
    assert _ids(second) == [7, 8]
    assert feeds.tweet_feed(spark, fx.tweets(spark, later), topic_root, cursor_dir).count() == 0
    everything = spark.read.parquet(os.path.join(topic_root, "tweets"))
    assert _ids(everything) == [1, 2, 3, 4, 7, 8]
    one = json.loads(bytes(first.where(F.col("value").isNotNull()).first().value).decode())
    assert set(one) == {"tweet_id", "tweet", "date_time", "language"}


def test_language_model_reaches_accuracy_on_held_out_posts(spark, data_dir):
    t = tables.read_table(spark, os.path.join(data_dir, "sf0.01"), "tweets")
    result = language_model.train_language_model(t)
    assert result.holdout_rows > 0
    assert result.accuracy >= 0.85
    predicted = language_model.predict_languages(result.model, t)
    labels = {r.language for r in language_model.labelled_posts(t).select("language").distinct().collect()}
    assert {r.predicted_language for r in predicted.select("predicted_language").distinct().collect()} <= labels
    bodies = t.where(F.col("tweet").isNotNull() & (F.col("tweet") != "")).select("tweet_id").distinct().count()
    assert predicted.count() == bodies
