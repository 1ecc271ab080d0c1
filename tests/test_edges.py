"""Hand-made edge rows: ties at the cut, NULL keys, case, empty inputs, ordering."""

from murmuration.operators import hashtags as H
from murmuration.operators import integrity, posts
from murmuration.plans import feeds
from tests import fixtures as fx


def test_language_ranking_groups_by_bytes_and_orders_nulls_first(spark):
    got = [tuple(r) for r in posts.language_ranking(fx.tweets(spark)).collect()]
    assert got == [("en", 2), (None, 1), ("EN", 1), ("de", 1), ("fr", 1)]


def test_language_ranking_counts_repeated_rows_once(spark):
    doubled = fx.tweets(spark, fx.TWEETS + fx.TWEETS[:2])
    assert dict(posts.language_ranking(doubled).collect())["en"] == 2


def test_ignore_case_merges_case_but_not_spaces(spark):
    rows = fx.TWEETS + [(7, "x", "2024-01-01 10:00:03", "en "), (8, "y", "2024-01-01 10:00:04", "En")]
    got = dict(posts.count_by_language(fx.tweets(spark, rows), ignore_case=True).collect())
    assert got["en"] == 4 and got["en "] == 1 and got[None] == 1


def test_default_cursor_and_pages(spark):
    t = fx.tweets(spark)
    assert sorted(r.tweet_id for r in feeds.filter_after_cursor(t).collect()) == [1, 2, 3, 4]
    first = [r.tweet_id for r in feeds.next_tweet_page(t, n=2).collect()]
    assert first == [1, 2]
    with_id = feeds.Cursor("2024-01-01 10:00:01", 2)
    assert [r.tweet_id for r in feeds.next_tweet_page(t, with_id, n=2).collect()] == [3, 4]
    time_only = feeds.Cursor("2024-01-01 10:00:01")
    assert [r.tweet_id for r in feeds.next_tweet_page(t, time_only, n=2).collect()] == [4]


def test_next_cursor_is_last_pair_or_unchanged(spark):
    t = fx.tweets(spark)
    assert tuple(feeds.next_cursor(t, n=2).first()) == ("2024-01-01 10:00:01", 2)
    empty = feeds.next_cursor(t.where("false")).first()
    assert tuple(empty) == (feeds.DEFAULT_CURSOR_TIME, None)


def test_hashtag_list_excludes_highest_linked_id(spark):
    got = [r.hashtag_id for r in H.hashtag_list(fx.hashtags(spark), fx.links(spark)).collect()]
    assert got == [10, 11, 12]
    assert H.hashtag_list(fx.hashtags(spark), fx.links(spark, [])).count() == 0


def test_top_tweets_and_top_hashtags(spark):
    t, h, l = fx.tweets(spark), fx.hashtags(spark), fx.links(spark)
    assert [(r.tweet_id, r.hashtag_count) for r in H.top_tweets(t, l).collect()] == [(1, 2), (2, 1), (3, 1), (5, 1)]
    assert [(r.hashtag_id, r["count"]) for r in H.top_hashtags(t, h, l).collect()] == [(13, 5), (10, 3), (11, 2)]
    assert [(r.hashtag_id, r["count"]) for r in H.top_hashtags(t, h, l, k_tweets=2).collect()] == [(10, 3), (11, 1)]


def test_top_hashtags_puts_null_weights_last(spark):
    t, h = fx.tweets(spark), fx.hashtags(spark)
    l = fx.links(spark, fx.LINKS + [(2, 12, None)])
    assert [r.hashtag_id for r in H.top_hashtags(t, h, l).collect()][-1] == 12


def test_cascades_and_match(spark):
    r = fx.requests(spark, [(1, 1, None), (2, None, 10), (3, None, None), (4, 1, None), (5, 999, None)])
    _, links_t = integrity.cascade_delete_tweets(fx.tweets(spark), fx.links(spark), r.where("tweet_id = 1"))
    assert sorted((x.tweet_id, x.hashtag_id) for x in links_t.collect()) == [(2, 10), (3, 13), (5, 11)]
    _, links_h = integrity.cascade_delete_hashtags(fx.hashtags(spark), fx.links(spark), r)
    assert sorted((x.tweet_id, x.hashtag_id) for x in links_h.collect()) == [(1, 11), (3, 13), (5, 11)]
    t2, h2, l2 = integrity.apply_delete_requests(fx.tweets(spark), fx.hashtags(spark), fx.links(spark), r)
    again = integrity.apply_delete_requests(t2, h2, l2, r)
    assert sorted(again[2].collect()) == sorted(l2.collect())
    assert [x.hashtag_id for x in H.match_hashtag(fx.hashtags(spark), "Spark").collect()] == [10]
    assert [x.hashtag_id for x in H.match_hashtag(fx.hashtags(spark, fx.HASHTAGS + [(15, "Spark  ")]), "Spark").collect()] == [10, 15]


def test_delete_audit_kinds_and_repeats(spark):
    r = fx.requests(spark, [(1, 1, None), (2, None, 10), (3, None, None), (4, 1, None), (5, 999, None), (6, 2, 11)])
    got = {x.request_id: (x.kind, x.found, x.repeat) for x in integrity.delete_request_audit(fx.tweets(spark), fx.hashtags(spark), r).collect()}
    assert got == {
        1: ("tweet", True, False),
        2: ("hashtag", True, False),
        3: ("none", False, False),
        4: ("tweet", True, True),
        5: ("tweet", False, False),
        6: ("both", True, False),
    }


def test_integrity_checks_find_planted_violations(spark):
    rows = fx.TWEETS + [(1, "two tags", "2024-01-01 10:00:00", "en"), (9, "x", "2024", "a-very-long-code")]
    t = fx.tweets(spark, rows)
    l = fx.links(spark, fx.LINKS + [(99, 10, 1), (1, 99, 1), (1, 10, 2)])
    limits = integrity.check_column_limits(t, fx.hashtags(spark)).collect()
    assert [(x.row_id, x.column_name, x.length) for x in limits] == [(9, "language", 16)]
    keys = {(x.table_name, x.key_1, x.key_2): x.rows for x in integrity.check_primary_keys(t, fx.hashtags(spark), l).collect()}
    assert keys == {("tweets", 1, None): 2, ("tweet_hashtags", 1, 10): 2}
    fks = {(x.tweet_id, x.hashtag_id): (x.missing_tweet, x.missing_hashtag) for x in integrity.check_foreign_keys(t, fx.hashtags(spark), l).collect()}
    assert fks == {(99, 10): (True, False), (1, 99): (False, True)}
    clean = integrity.check_foreign_keys(fx.tweets(spark), fx.hashtags(spark), fx.links(spark))
    assert clean.count() == 0


def test_foreign_key_check_counts_rows_of_pairs_that_lack_both_parents(spark):
    rows = [(99, 98, 1), (99, 98, 2), (None, 10, 1), (None, 98, 1), (1, 98, 3)]
    l = spark.createDataFrame(rows, "tweet_id long, hashtag_id long, count long")
    found = {tuple(r) for r in integrity.check_foreign_keys(fx.tweets(spark), fx.hashtags(spark), l).collect()}
    assert found == {(99, 98, True, True, 2), (None, 10, True, False, 1), (None, 98, True, True, 1), (1, 98, False, True, 1)}


def test_hashtag_text_usage_merges_trailing_spaces_not_case(spark):
    h = fx.hashtags(spark, fx.HASHTAGS + [(15, "Spark "), (16, None)])
    l = fx.links(spark, fx.LINKS + [(2, 15, None)])
    got = {r.hashtag: (r.ids, r.usage) for r in H.hashtag_text_usage(h, l).collect()}
    assert got["Spark"] == (2, 3) and got["spark"] == (1, 2) and got["unused"] == (1, 0)
    assert None not in got


def test_empty_tables(spark):
    t, h, l = fx.tweets(spark, []), fx.hashtags(spark, []), fx.links(spark, [])
    assert posts.language_ranking(t).count() == 0
    assert H.top_hashtags(t, h, l).count() == 0
    assert H.max_linked_hashtag_id(l).first()[0] is None
    assert feeds.next_cursor(t).count() == 1


def test_top_k_is_planned_without_a_global_sort(spark):
    plan = H.top_tweets(fx.tweets(spark), fx.links(spark))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_cursor_filter(spark, data_dir):
    import os

    from murmuration.sources import tables

    t = tables.read_table(spark, os.path.join(data_dir, "sf0.001"), "tweets")
    plan = feeds.filter_after_cursor(t.select("tweet_id", "date_time", "language", "tweet"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_time), GreaterThan(date_time,2000-01-01 00:00:00)]" in plan
    ranking = posts.language_ranking(t)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tweet_id:bigint,language:string>" in ranking
