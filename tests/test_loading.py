"""Loading and repair jobs on hand-made rows: right results, and a second run changes nothing."""

import datetime as dt
import os

import pytest

from murmuration import schemas
from murmuration.operators import progress, tag_tables
from murmuration.plans import loading
from murmuration.sources import tables
from murmuration.streaming import trending
from tests import fixtures as fx
from tests.oracle import assert_same, duck


def store(spark, folder, **frames):
    for name, frame in frames.items():
        frame.write.mode("overwrite").parquet(tables.table_path(folder, name))
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (loading.load_hashtag_tables, tag_tables.LOAD_HASHTAG_TABLES_SQL),
        (loading.merge_duplicate_hashtags, tag_tables.MERGE_DUPLICATE_HASHTAGS_SQL),
    ],
)
def test_jobs_equal_their_reference_sql(spark, data_dir, scale, job, sql):
    base = os.path.join(data_dir, scale)
    assert_same(job(spark, base), duck(base), sql)


def test_tags_get_ids_that_stay(spark, scratch):
    # Posts made up for the test: repeated and case-variant tags, marks, digits, no tag at all.
    posts = [(1, "#a ##b_1 #a, x#é#A # #-", None, None)] * 2 + [(2, None, None, None), (3, "none", None, None), (4, "#new #spark", None, None)]
    stored = [(7, "a "), (5, "a"), (9, "spark"), (3, None)]
    base = store(spark, os.path.join(scratch, "in"), tweets=fx.tweets(spark, posts), hashtags=fx.hashtags(spark, stored))
    out = os.path.join(scratch, "out")
    first = rows(loading.load_hashtag_tables(spark, base, out))
    ids = {tag: hashtag_id for _, tag, hashtag_id, _ in first}
    assert [(t, tag, n) for t, tag, _, n in first] == [(1, "A", 1), (1, "a", 2), (1, "b_1", 1), (1, "é", 1), (4, "new", 1), (4, "spark", 1)]
    assert (ids["a"], ids["spark"]) == (5, 9) and sorted(ids[t] for t in ("A", "b_1", "é", "new")) == [10, 11, 12, 13]
    assert tables.read_table(spark, out, "hashtags").count() == 8
    store(spark, out, tweets=fx.tweets(spark, posts))
    assert rows(loading.load_hashtag_tables(spark, out, os.path.join(scratch, "again"))) == first


def test_merged_hashtags(spark, scratch):
    tags = [(1, "x"), (2, "x  "), (3, "X"), (4, None), (5, None), (6, "x")]
    links = [(1, 2, 3), (1, 2, 3), (1, 6, None), (1, 1, 1), (2, 6, None), (2, 99, 4), (3, 5, 0)]
    base = store(spark, os.path.join(scratch, "in"), hashtags=fx.hashtags(spark, tags), tweet_hashtags=fx.links(spark, links))
    out = os.path.join(scratch, "out")
    merged = [(1, 1, 4), (2, 1, None), (2, 99, 4), (3, 5, 0)]
    assert rows(loading.merge_duplicate_hashtags(spark, base, out)) == merged
    assert rows(tables.read_table(spark, out, "hashtags")) == [(1, "x"), (3, "X"), (4, None), (5, None)]
    assert rows(spark.read.parquet(tables.table_path(out, "merged_hashtags"))) == [(2, 1), (6, 1)]
    assert rows(loading.merge_duplicate_hashtags(spark, out, os.path.join(scratch, "again"))) == merged


def test_post_warehouse(spark, scratch):
    posts = [(1, "a", "2025-01-02 03:04:05", " EN-gb "), (1, "a", "2025-01-02 03:04:05", " EN-gb "), (2, None, "soon", "english"), (3, "c", "2025-01-03", "pt")]
    tags = [(1, "b "), (2, "é"), (3, "B"), (4, None), (5, "b")]
    links = [(1, 1, 1), (1, 1, 1), (1, 2, 1), (1, 3, None), (1, 4, 1), (1, 5, 1), (1, 77, 1)]
    base = store(spark, os.path.join(scratch, "in"), tweets=fx.tweets(spark, posts), hashtags=fx.hashtags(spark, tags), tweet_hashtags=fx.links(spark, links))
    out = os.path.join(scratch, "out")
    wanted = [
        (1, dt.datetime(2025, 1, 2, 3, 4, 5), "en-gb", "a", ["B", "b", "é"]), (2, None, None, None, []), (3, dt.datetime(2025, 1, 3), "pt", "c", []),
    ]
    assert rows(loading.load_post_warehouse(spark, base, out)) == wanted
    assert rows(loading.load_post_warehouse(spark, base, out)) == wanted
    # One day is loaded again; the others stay as they were.
    store(spark, base, tweets=fx.tweets(spark, [(4, "new", "2025-01-03 01:00:00", "pt"), (5, "x", "2025-01-02", "pt")]))
    again = rows(loading.load_post_warehouse(spark, base, out, days=["2025-01-03"]))
    assert [r[0] for r in again] == [1, 2, 4]


def test_topic_is_repaired_by_appending(spark, scratch):
    values = [b'{"tweet_id":1,"tweet":"old"}', b'{"tweet_id":"2","tweet":"b","date_time":"None","language":"fr"}', b'{"tweet_id":9}', b"junk"]
    posts = [(1, "a", None, "en"), (2, "b", None, "fr"), (3, "c", "None", None), (3, "c", "None", None)]
    base = store(spark, os.path.join(scratch, "in"), tweets=fx.tweets(spark, posts), tweet_messages=fx.messages(spark, values))
    assert rows(loading.resync_topic(spark, base, scratch)) == [(1, "stale", "a", None, "en"), (3, "missing", "c", "None", None)]
    sent = spark.read.schema(schemas.TWEET_MESSAGES).parquet(os.path.join(scratch, "tweets"))
    assert sorted(r.offset for r in sent.collect()) == [4, 5]
    sent.write.mode("append").parquet(tables.table_path(base, "tweet_messages"))
    assert rows(loading.resync_topic(spark, base, os.path.join(scratch, "again"))) == []


def test_count_lag_of_odd_reports(spark):
    at = dt.datetime(2025, 1, 1)
    reports = [
        ("r", 1, 0, at, '{"tweets":{"0":5,"1":7}}', '{"tweets":{"0":9}}'), ("r", 3, 1, at, '{"tweets":{"0":6}}', None),
        ("r", 2, 1, at, '{"tweets":{"0":1}}', '{"tweets":{"0":1}}'), ("r", 4, 2, at, None, None), ("r", 5, 3, at, "junk", "junk"),
        ("r", 6, 4, at, '{"other":{"0":1}}', None),
    ]
    found = progress.stream_count_lag(spark.createDataFrame(reports, schemas.BATCH_PROGRESS))
    assert rows(found) == [("r", 0, 0, at, 5, 9, 4), ("r", 0, 1, at, 7, None, None), ("r", 1, 0, at, 6, None, None)]


def test_trending_stream_equals_batch_for_any_micro_batches(spark, data_dir, scratch):
    from murmuration.streaming import jobs

    base = os.path.join(data_dir, "odd")
    topic = tables.read_table(spark, base, "tweet_messages")
    # Dealt by a hash, so that posts' later messages often come first.
    for n in range(3):
        topic.where(f"pmod(xxhash64(offset), 3) = {n}").coalesce(1).write.mode("append").parquet(os.path.join(scratch, "topic"))
    source = jobs.StreamSource(os.path.join(scratch, "topic"), max_files_per_trigger=1)
    found = trending.stream_trending_hashtags(spark, source, os.path.join(scratch, "work"))
    assert_same(found, duck(base), trending.STREAM_TRENDING_HASHTAGS_SQL)
    assert not os.path.exists(os.path.join(scratch, "work", "checkpoint", "state"))  # posts are not held in memory


def test_hours_are_ranked_alike_however_many_tasks_count_them(spark, monkeypatch):
    hour = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    uses = spark.createDataFrame([(hour + dt.timedelta(hours=i % 7), f"tag{i}", i % 5 + 1) for i in range(40)], trending.USES)
    whole = sorted(trending.rank_hours(uses).collect())
    monkeypatch.setattr(trending, "USES_PER_TASK", 6)
    assert sorted(trending.rank_hours(uses).collect()) == whole
