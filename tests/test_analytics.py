"""Queries without reference SQL, checked against brute-force computations on the same rows."""

import collections
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from murmuration.operators import graph, posts
from murmuration.plans import feeds, paging
from murmuration.sources import tables
from tests import fixtures as fx


def _links(data_dir, scale):
    return pq.read_table(os.path.join(data_dir, scale, "tweet_hashtags.parquet")).to_pandas()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    l = _links(data_dir, scale)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in l.groupby("tweet_id"):
        tags = grp.hashtag_id.unique().tolist()
        for t in tags:
            find(t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    want = {t: min(ms) for ms in members.values() for t in ms}
    got = dict(graph.hashtag_components(tables.read_table(spark, os.path.join(data_dir, scale), "tweet_hashtags")).collect())
    assert got == want


def test_pagerank_matches_dense_solution(spark, data_dir):
    l = _links(data_dir, "sf0.001").drop_duplicates(["tweet_id", "hashtag_id"])
    w = collections.Counter()
    for _, grp in l.groupby("tweet_id"):
        tags = sorted(grp.hashtag_id)
        for i, a in enumerate(tags):
            for b in tags[i + 1 :]:
                w[(a, b)] += 1
    nodes = sorted({x for pair in w for x in pair})
    ix = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in w.items():
        m[ix[a], ix[b]] += c
        m[ix[b], ix[a]] += c
    p = m / m.sum(axis=1, keepdims=True)
    n = len(nodes)
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = dict(graph.hashtag_pagerank(tables.read_table(spark, os.path.join(data_dir, "sf0.001"), "tweet_hashtags")).collect())
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, r in got.items():
        assert r == pytest.approx(want[ix[node]], rel=1e-7, abs=1e-12)


def _replay(t):
    t = t.drop_duplicates("tweet_id")
    t = t[t.date_time.notna()]
    t = t.assign(k=t.date_time.map(lambda s: s.encode())).sort_values(["k", "tweet_id"])
    t = t[t.k > feeds.DEFAULT_CURSOR_TIME.encode()]
    rows = list(zip(t.k, t.tweet_id, t.date_time))
    import bisect

    keys = [r[0] for r in rows]
    c, out, p = feeds.DEFAULT_CURSOR_TIME.encode(), [], 0
    while True:
        i = bisect.bisect_right(keys, c)
        page = rows[i : i + 25]
        if not page:
            return sorted(out)
        out += [(p, r[1], r[2]) for r in page]
        c, p = page[-1][0], p + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_reference_paging_matches_page_by_page_replay(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    want = _replay(pq.read_table(os.path.join(base, "tweets.parquet")).to_pandas())
    got = sorted(tuple(r) for r in paging.tweet_feed_reference_paging(spark, base).select("page_no", "tweet_id", "date_time").collect())
    assert got == want


@pytest.mark.parametrize("chunk,single_task_groups", [(26, 0), (40, 0), (97, 10**6)])
def test_reference_paging_stitches_chunks(spark, data_dir, chunk, single_task_groups):
    base = os.path.join(data_dir, "odd")
    want = _replay(pq.read_table(os.path.join(base, "tweets.parquet")).to_pandas())
    t = tables.read_table(spark, base, "tweets")
    got = paging.reference_paging(t, min_chunk=chunk, single_task_groups=single_task_groups)
    got = sorted(tuple(r) for r in got.select("page_no", "tweet_id", "date_time").collect())
    assert got == want


def test_reference_paging_loses_rows_tied_at_the_page_end(spark):
    rows = [(i, "x", "2025-01-01 00:00:00", "en") for i in range(1, 31)] + [(99, "y", "2025-01-01 00:00:01", "en")]
    got = sorted(tuple(r) for r in paging.reference_paging(fx.tweets(spark, rows), page_size=25).select("page_no", "tweet_id").collect())
    assert got == [(0, i) for i in range(1, 26)] + [(1, 99)]


def test_pagerank_does_not_depend_on_how_neighbours_are_stored(spark, monkeypatch):
    links = fx.links(spark, [(post, tag, 1) for post in range(12) for tag in (0, post % 5 + 1, post % 7 + 6)])
    whole = dict(graph.hashtag_pagerank(links).collect())
    monkeypatch.setattr(graph, "NEIGHBOURS_PER_ROW", 3)
    assert dict(graph.hashtag_pagerank(links).collect()) == pytest.approx(whole)
    assert sum(whole.values()) == pytest.approx(1)


def test_time_forms(spark):
    rows = [
        (1, None, "2025-03-01 12:00:00", None),
        (2, None, "2025-03-01T12:00:00.123Z", None),
        (3, None, "2025-03-01", None),
        (4, None, "Sat Mar 01 12:00:00 +0000 2025", None),
        (5, None, "2025-02-30 00:00:00", None),
        (6, None, "", None),
        (7, None, None, None),
        (8, None, "2025-03-01 12:00:00.5", None),
        (9, None, "2025-03-01 junk", None),
    ]
    got = {r.tweet_id: (r.format, r.post_time) for r in posts.parse_tweet_times(fx.tweets(spark, rows)).collect()}
    assert [got[i][0] for i in range(1, 10)] == ["sql", "iso", "date", "classic", None, None, None, "sql", None]
    assert got[2][1].microsecond == 123000 and got[4][1].hour == 12
    days = {(r.day.isoformat(), r.posts) for r in posts.daily_language_counts(fx.tweets(spark, rows)).collect()}
    assert days == {("2025-03-01", 6)}


def test_feed_paging_losses_are_eligible_posts_never_sent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    t = pq.read_table(os.path.join(base, "tweets.parquet")).to_pandas().drop_duplicates("tweet_id")
    sent = {r[1] for r in _replay(t)}
    eligible = t[t.date_time.notna() & t.date_time.map(lambda s: s is not None and s.encode() > feeds.DEFAULT_CURSOR_TIME.encode())]
    want = sorted(set(eligible.tweet_id) - sent)
    got = sorted(r.tweet_id for r in paging.feed_paging_losses(spark, base).collect())
    assert got == want
