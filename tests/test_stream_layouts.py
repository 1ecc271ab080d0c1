"""Streaming jobs read the same messages from a file, a folder of part files and a partitioned folder."""

import os

import pytest

from murmuration.functions import messages
from murmuration.plans import streams
from murmuration.sources import topics


@pytest.fixture(params=["file", "folder", "partitioned"])
def topic_dir(request, spark, data_dir, scratch):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tweet_messages.parquet"))
    path = os.path.join(scratch, "tweet_messages.parquet")
    if request.param == "file":
        return os.path.join(data_dir, "sf0.001")
    if request.param == "folder":
        rows.repartition(3).write.parquet(path)
    else:
        rows.write.partitionBy("partition").parquet(path)
    return scratch


def test_every_layout_is_read_whole(spark, data_dir, topic_dir):
    counted = {tuple(r) for r in streams.stream_language_counts(spark, topic_dir).collect()}
    total = spark.read.parquet(os.path.join(data_dir, "sf0.001", "tweet_messages.parquet")).count()
    assert sum(r[1] for r in counted) == total


def test_only_one_valid_json_object_is_decoded(spark):
    # Made-up message bodies, most of them deliberately invalid.
    bad = ["{'tweet_id': 1}", '{"tweet_id": 1} x', '{"tweet_id": 1}{"tweet_id": 2}', '{"tweet_id": NaN}', '{"tweet_id": "9\\n"}', "[1]", ""]
    rows = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate([*bad, '{"tweet_id": 7}'])], "i int, value binary")
    found = messages.decode_tweet_messages(rows, keep=["i"]).select("i", "tweet_id").collect()
    assert {r.i: r.tweet_id for r in found if r.tweet_id is not None} == {len(bad): 7}


def test_publishing_a_run_again_replaces_it(spark, scratch):
    message = topics.with_topic(spark.createDataFrame([(bytearray(b"{}"),)], "value binary"), "tweets")
    for _ in range(2):
        path = topics.publish(message, scratch, "tweets", run_label="1")
    assert spark.read.parquet(path).count() == 1
