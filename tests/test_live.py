"""The live topic: stops and restarts on either side change nothing, and no message is lost or repeated."""

import os

import pytest

from murmuration.operators.posts import LIVE_LANGUAGE_COUNTS_SQL
from murmuration.plans import streams
from murmuration.sources import topics
from murmuration.streaming import jobs, live
from tests import fixtures as fx
from tests.oracle import assert_same, duck

# Posts made up for the test.
POSTS = [(i, f"post {i}", f"2025-01-01 00:00:{i % 60:02d}", ["en", "fr", None, "EN"][i % 4]) for i in range(40)]


def topic_rows(spark, path):
    return spark.read.parquet(path).select("partition", "offset", "value", "timestamp").collect()


def test_runs_continue_offsets_and_restarts_change_nothing(spark, scratch):
    publisher, consumer, path = (os.path.join(scratch, n) for n in ("publisher", "consumer", "topic"))
    source = jobs.StreamSource(path, max_files_per_trigger=1)
    assert live.publish_posts(fx.tweets(spark, POSTS[:15] * 2), publisher, path) == 15
    live.consume_posts(spark, source, consumer)
    assert live.publish_posts(fx.tweets(spark, POSTS[:15]), publisher, path) == 0
    # Two runs before the consumer starts again; the second brings an older post.
    assert live.publish_posts(fx.tweets(spark, POSTS[10:30]), publisher, path) == 15
    assert live.publish_posts(fx.tweets(spark, POSTS + [(99, None, "2024-12-31", "de")]), publisher, path) == 11
    live.consume_posts(spark, source, consumer)
    live.consume_posts(spark, source, consumer)

    offsets = {}
    for r in topic_rows(spark, path):
        assert r.timestamp is not None
        offsets.setdefault(r.partition, []).append(r.offset)
    assert len(offsets) == live.PARTITIONS
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    assert sorted(map(tuple, live.live_posts(spark, consumer).collect())) == sorted(POSTS + [(99, None, "2024-12-31", "de")])
    assert dict(live.live_counts(spark, consumer).collect()) == {"en": 10, "fr": 10, None: 10, "EN": 10, "de": 1}


def test_publisher_resumes_after_a_stop_in_each_step(spark, scratch, monkeypatch):
    publisher, path = os.path.join(scratch, "publisher"), os.path.join(scratch, "topic")
    live.publish_posts(fx.tweets(spark, POSTS[:5]), publisher, path)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    # Stored in the outbox, but not carried to the topic.
    with monkeypatch.context() as patch:
        patch.setattr(live, "_deliver", stopped)
        with pytest.raises(RuntimeError):
            live.publish_posts(fx.tweets(spark, POSTS[:10]), publisher, path)
    # An outbox run that never became complete.
    fx.tweets(spark, POSTS[:3]).write.parquet(os.path.join(publisher, "outbox", "run=2"))
    assert live.publish_posts(fx.tweets(spark, POSTS[:12]), publisher, path) == 2
    values = [bytes(r["value"]) for r in topic_rows(spark, path)]
    assert len(values) == len(set(values)) == 12


def test_job_counts_every_eligible_post_and_later_ones(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    first = streams.live_language_counts(spark, base, scratch)
    assert_same(first, duck(base), LIVE_LANGUAGE_COUNTS_SQL)
    assert_same(streams.live_language_counts(spark, base, scratch), duck(base), LIVE_LANGUAGE_COUNTS_SQL)
    # Any other stream can read the published topic.
    again = streams.stream_language_counts(spark, base, os.path.join(scratch, "again"), topic=jobs.StreamSource(f"{scratch}/topics/tweets"))
    assert_same(again, duck(base), LIVE_LANGUAGE_COUNTS_SQL)
    assert topics.read_topic(spark, f"{scratch}/topics/tweets").where("timestamp is null or offset is null").count() == 0
