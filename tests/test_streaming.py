"""Streaming jobs: stream equals batch over several micro-batches, restarts and replays."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from murmuration.functions import messages as M
from murmuration.sources import sinks
from murmuration.streaming import jobs

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema(
    [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("value", pa.binary())]
)


def stage(folder, batch_no, rows):
    """Write one micro-batch file; later batches get later modification times."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(
        [{"topic": "tweets", "partition": p, "offset": o, "timestamp": ts, "value": v} for p, o, ts, v in rows], schema=SCHEMA
    )
    path = os.path.join(folder, f"part-{batch_no:05d}.parquet")
    pq.write_table(table, path)
    t = 1_700_000_000 + batch_no * 10
    os.utime(path, (t, t))


def msg(tweet_id, language, **extra):
    body = {"tweet_id": tweet_id, "language": language, **extra}
    return json.dumps(body).encode()


def language_batches():
    """The three micro-batches of languages: en en fr | en de | en en en fr (made up for the test)."""
    langs = [["en", "en", "fr"], ["en", "de"], ["en", "en", "en", "fr"]]
    out, n = [], 0
    for b in langs:
        rows = []
        for lang in b:
            rows.append((n % 2, n, BASE + dt.timedelta(minutes=n), msg(n, lang)))
            n += 1
        out.append(rows)
    return out


def source(folder):
    return jobs.StreamSource(folder, max_files_per_trigger=1)


def test_replace_mode_equals_batch_and_add_mode_overcounts(spark, scratch):
    src = os.path.join(scratch, "topic")
    for i, rows in enumerate(language_batches()):
        stage(src, i, rows)
    replace = dict(jobs.stream_language_counts(spark, source(src), os.path.join(scratch, "r")).collect())
    assert replace == {"en": 6, "fr": 2, "de": 1}
    updates = sorted(tuple(r) for r in jobs.read_count_updates(spark, os.path.join(scratch, "r")).collect())
    assert updates == [(0, "en", 2), (0, "fr", 1), (1, "de", 1), (1, "en", 3), (2, "en", 6), (2, "fr", 2)]
    add = dict(jobs.stream_language_counts(spark, source(src), os.path.join(scratch, "a"), mode="add").collect())
    assert add == {"en": 11, "fr": 3, "de": 1}
    batch = dict(
        spark.read.parquet(src).groupBy(M.message_language("value").alias("l")).count().collect()
    )
    assert batch == replace


def test_restart_resumes_from_checkpoint(spark, scratch):
    src, work = os.path.join(scratch, "topic"), os.path.join(scratch, "w")
    for i, rows in enumerate(language_batches()):
        stage(src, i, rows)
    jobs.stream_language_counts(spark, source(src), work)
    stage(src, 3, [(0, 100, BASE + dt.timedelta(hours=5), msg(100, "en"))])
    after = dict(jobs.stream_language_counts(spark, source(src), work).collect())
    assert after == {"en": 7, "fr": 2, "de": 1}
    last = jobs.read_count_updates(spark, work).where("batch_id = 3").collect()
    assert [(r.language, r["count"]) for r in last] == [("en", 7)]


def test_replayed_batch_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "updates")
    sink = sinks.BatchFolderSink(path)
    b0 = spark.createDataFrame([("en", 2), ("fr", 1)], "language STRING, count BIGINT")
    b1 = spark.createDataFrame([("en", 3)], "language STRING, count BIGINT")
    sink(b0, 0)
    sink(b1, 1)
    before = sorted(sinks.latest_by_key(sinks.read_batches(spark, path, jobs.COUNT_SCHEMA), ["language"], ["count"]).collect())
    sink(b1, 1)
    sink(b0, 0)
    after = sorted(sinks.latest_by_key(sinks.read_batches(spark, path, jobs.COUNT_SCHEMA), ["language"], ["count"]).collect())
    assert before == after == sorted([("en", 3), ("fr", 1)])


def test_null_language_and_bad_messages_are_one_key(spark, scratch):
    src = os.path.join(scratch, "topic")
    stage(src, 0, [(0, 0, BASE, b"junk"), (0, 1, BASE, None), (0, 2, BASE, msg(1, None)), (0, 3, BASE, b'{"tweet_id": 2}')])
    got = jobs.stream_language_counts(spark, source(src), os.path.join(scratch, "w")).collect()
    assert [tuple(r) for r in got] == [(None, 4)]


def test_distinct_counts_use_earliest_message_whatever_the_arrival(spark, scratch):
    src = os.path.join(scratch, "topic")
    late = BASE + dt.timedelta(hours=1)
    # Post 1 first arrives as 'fr' with a late broker time, then an earlier 'en' copy arrives.
    stage(src, 0, [(0, 0, late, msg(1, "fr")), (0, 1, late, msg(2, "fr")), (0, 2, late, msg(2, "fr"))])
    stage(src, 1, [(1, 0, BASE, msg(1, "en")), (1, 1, BASE, msg("3", "de")), (1, 2, BASE, b"junk")])
    got = dict(jobs.stream_distinct_language_counts(spark, source(src), os.path.join(scratch, "w")).collect())
    assert got == {"en": 1, "fr": 1, "de": 1}


def test_hourly_counts_keep_late_messages_and_watermark_drops_them(spark, scratch):
    src = os.path.join(scratch, "topic")
    h = lambda hours: BASE + dt.timedelta(hours=hours)
    # Spark drops a row that is late against the watermark of the batch before the current
    # one, so the late message comes two batches after the one that moved the watermark.
    stage(src, 0, [(0, 0, h(0), msg(1, "en")), (0, 1, h(5), msg(2, "en"))])
    stage(src, 1, [(0, 2, h(5.2), msg(4, "fr"))])
    stage(src, 2, [(0, 3, h(0.5), msg(3, "en"))])
    full = sorted((r.window_start.hour, r.language, r["count"]) for r in jobs.stream_hourly_language_counts(spark, source(src), os.path.join(scratch, "a")).collect())
    assert full == [(0, "en", 2), (5, "en", 1), (5, "fr", 1)]
    dropped = sorted(
        (r.window_start.hour, r.language, r["count"])
        for r in jobs.stream_hourly_language_counts(spark, source(src), os.path.join(scratch, "b"), lateness="1 hour").collect()
    )
    assert dropped == [(0, "en", 1), (5, "en", 1), (5, "fr", 1)]


def test_stream_matches_batch_count_on_the_topic_table(spark, data_dir, scratch):
    from murmuration.plans import streams

    base = os.path.join(data_dir, "odd")
    assert streams.stream_batch_reconciliation(spark, base, os.path.join(scratch, "w")).count() == 0


def test_stream_tweet_feed_publishes_each_file_once_including_back_dated_posts(spark, scratch):
    from murmuration import schemas

    src, work = os.path.join(scratch, "posts"), os.path.join(scratch, "w")
    os.makedirs(src)

    def write_posts(n, rows):
        path = os.path.join(src, f"part-{n:05d}.parquet")
        spark.createDataFrame(rows, schemas.TWEETS).toPandas().to_parquet(path)
        t = 1_700_000_000 + n * 10
        os.utime(path, (t, t))

    write_posts(0, [(1, "a", "2025-01-02 00:00:00", "en"), (1, "a", "2025-01-02 00:00:00", "en"), (2, "b", "2025-01-03 00:00:00", "fr")])
    first = jobs.stream_tweet_feed(spark, src, work)
    assert sorted(json.loads(bytes(r.value))["tweet_id"] for r in first.collect()) == [1, 2]
    # A post arrives later with an older time than anything already sent.
    write_posts(1, [(3, "c", "2024-12-31 00:00:00", "de")])
    again = jobs.stream_tweet_feed(spark, src, work)
    assert sorted(json.loads(bytes(r.value))["tweet_id"] for r in again.collect()) == [1, 2, 3]
