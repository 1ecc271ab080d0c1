"""Replaying a 25-row paging feed with a time-only cursor, as one set-based job.

Such a feed repeatedly takes the first 25 posts with ``date_time > cursor``
(ordered by time, then id) and sets the cursor to the last post's time. Posts tied with
that time but left off the page are never sent. Running that loop page by page would be
one Spark job per page; instead the replay is computed over the whole table:

1. Posts are grouped by time value. Every page starts at the first post of a time group,
   so the walk is a function on groups: the page starting at group g covers positions
   ``S_g .. S_g + 24`` and the next page starts at the group after the one holding
   position ``S_g + 24``.
2. ``S_g`` (posts before group g in feed order) is a prefix sum computed in bucketed
   levels -- day, minute and second prefixes, then the full value -- so no level orders
   more than one bucket's groups in a task.
3. The group holding a position is found with an equi-join on fixed-size position
   blocks, each group listed under the blocks it spans.
4. The chain of pages from the first group is walked chunk by chunk: the group index is
   cut into at most 4,096 contiguous chunks, each chunk is walked from each of its
   possible entry groups in a pandas task, and the small entry-to-exit table is chained
   in order to number the pages.
5. Each page's posts are its fully covered groups plus the first ``r`` posts (by id) of
   the group where it ends; only the first 25 posts of each group are ever ranked.

Each round is written to the session's checkpoint folder to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.operators.posts import distinct_tweets
from murmuration.plans.feeds import DEFAULT_CURSOR_TIME, PAGE_SIZE
from murmuration.sources import tables, workspace

BLOCK = 1024


_checkpoint = workspace.checkpoint


# Prefix lengths of the bucket levels: day, minute, second ('YYYY-MM-DD HH:MM:SS').
PREFIX_LEVELS = [10, 16, 19]


# Up to this many distinct times, prefix sums run as one ordered window (a single task
# over at most this many small rows); beyond it, in bucketed levels.
SINGLE_TASK_GROUPS = 1_000_000


def time_groups(posts: DataFrame, single_task_groups: int = SINGLE_TASK_GROUPS) -> DataFrame:
    """``(dt, n, start, idx)``: each time value's post count, posts before it, and its rank.

    When a count shows at most ``single_task_groups`` distinct times, one ordered window
    computes the prefix sums. Otherwise they run level by level over text prefixes of the
    time (day, minute, second), each level ordered only within its parent bucket; the top
    level is ordered globally, and its size is bounded by the calendar and the time
    formats rather than the data. Text prefixes preserve byte order, so the levels add up
    to the global order.
    """
    g = posts.groupBy(F.col("date_time").alias("dt")).agg(F.count("*").alias("n"))
    g = workspace.checkpoint(g)
    if g.count() <= single_task_groups:
        w = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
        return g.select(
            "dt",
            "n",
            F.coalesce(F.sum("n").over(w), F.lit(0)).alias("start"),
            (F.row_number().over(Window.orderBy("dt")) - 1).cast("bigint").alias("idx"),
        )
    keys = []
    for level, length in enumerate(PREFIX_LEVELS):
        g = g.withColumn(f"b{level}", F.substring("dt", 1, length))
        keys.append(f"b{level}")
    before = (Window.unboundedPreceding, -1)
    start, idx = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    offsets = []
    for level, key in enumerate(keys):
        parents = keys[:level]
        buckets = g.groupBy(*parents, key).agg(F.sum("n").alias("_n"), F.count("*").alias("_c"))
        w = (Window.partitionBy(*parents) if parents else Window).orderBy(key).rowsBetween(*before)
        buckets = buckets.select(
            *parents,
            key,
            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(f"s{level}"),
            F.coalesce(F.sum("_c").over(w), F.lit(0)).alias(f"i{level}"),
        )
        offsets.append((buckets, parents + [key]))
        start, idx = start + F.col(f"s{level}"), idx + F.col(f"i{level}")
    w = Window.partitionBy(*keys).orderBy("dt").rowsBetween(*before)
    g = g.select("dt", "n", *keys, F.coalesce(F.sum("n").over(w), F.lit(0)).alias("s_last"), F.coalesce(F.count("*").over(w), F.lit(0)).alias("i_last"))
    for buckets, on in offsets:
        g = g.join(buckets, on)
    return g.select("dt", "n", (start + F.col("s_last")).alias("start"), (idx + F.col("i_last")).alias("idx"))


MAX_CHUNKS = 4096
MIN_CHUNK = 4096


def page_chain(pages: DataFrame, m: int, page_size: int = PAGE_SIZE, min_chunk: int = MIN_CHUNK) -> DataFrame:
    """``(g, page_no)``: the groups where pages start, walking ``nxt`` from group 0.

    The group index is cut into at most ``MAX_CHUNKS`` contiguous chunks of at least ``MIN_CHUNK`` groups. A page spans at
    most ``page_size`` groups, so the walk enters a chunk at one of its first
    ``page_size`` groups. Each chunk is walked from every possible entry in one pandas
    task; the entry-to-exit table (chunks x entries rows, bounded by the two constants)
    is chained on the driver; a second pass emits each chunk's page starts with their
    numbers.
    """
    spark = pages.sparkSession
    size = max(min_chunk, page_size + 1, -(-m // MAX_CHUNKS))
    steps = pages.select("g", "nxt", F.floor(F.col("g") / size).alias("chunk"))
    limit = page_size

    def walks(pdf):
        import pandas as pd

        chunk = int(pdf["chunk"].iloc[0])
        lo, hi = chunk * size, min((chunk + 1) * size, m)
        nxt = dict(zip(pdf["g"].tolist(), pdf["nxt"].tolist()))
        rows = []
        for entry in range(lo, min(lo + limit, hi)):
            if entry not in nxt:
                continue
            x, n = entry, 0
            while lo <= x < hi:
                n += 1
                x = nxt[x]
            rows.append((chunk, entry, x, n))
        return pd.DataFrame(rows, columns=["chunk", "entry", "exit", "pages"])

    table = (
        steps.groupBy("chunk")
        .applyInPandas(walks, "chunk BIGINT, entry BIGINT, exit BIGINT, pages BIGINT")
        .collect()
    )
    by_entry = {(r.chunk, r.entry): (r.exit, r.pages) for r in table}
    entries, entry, offset = [], 0, 0
    while entry < m:
        chunk = entry // size
        exit_, n = by_entry[(chunk, entry)]
        entries.append((chunk, entry, offset))
        entry, offset = exit_, offset + n
    starts = spark.createDataFrame(entries, "chunk BIGINT, entry BIGINT, first_page BIGINT")

    def emit(pdf):
        import pandas as pd

        chunk = int(pdf["chunk"].iloc[0])
        lo, hi = chunk * size, min((chunk + 1) * size, m)
        nxt = dict(zip(pdf["g"].tolist(), pdf["nxt"].tolist()))
        x, page = int(pdf["entry"].iloc[0]), int(pdf["first_page"].iloc[0])
        out = []
        while lo <= x < hi:
            out.append((x, page))
            x, page = nxt[x], page + 1
        return pd.DataFrame(out, columns=["g", "page_no"])

    located = steps.join(F.broadcast(starts), "chunk")
    return workspace.checkpoint(located.groupBy("chunk").applyInPandas(emit, "g BIGINT, page_no BIGINT"))


def tweet_feed_reference_paging(spark: SparkSession, base_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """``(page_no, tweet_id, date_time)`` for every post the paged, time-only feed sends."""
    tweets = tables.read_table(spark, base_dir, "tweets")
    return reference_paging(tweets, DEFAULT_CURSOR_TIME, page_size)


def reference_paging(
    tweets: DataFrame,
    cursor: str = DEFAULT_CURSOR_TIME,
    page_size: int = PAGE_SIZE,
    min_chunk: int = MIN_CHUNK,
    single_task_groups: int = SINGLE_TASK_GROUPS,
) -> DataFrame:
    spark = tweets.sparkSession
    posts = distinct_tweets(
        tweets.where(F.col("date_time").isNotNull() & (F.col("date_time") > F.lit(cursor))).select("tweet_id", "date_time")
    )
    groups = _checkpoint(time_groups(posts, single_task_groups))
    totals = groups.agg(F.count("*").alias("m"), F.sum("n").alias("total")).first()
    m, total = totals["m"], totals["total"]
    if not m:
        return spark.createDataFrame([], "page_no BIGINT, tweet_id BIGINT, date_time STRING")

    # Where each possible page ends: the group holding position start + page_size - 1.
    last_pos = F.least(F.col("start") + page_size - 1, F.lit(total - 1))
    targets = groups.select(F.col("idx").alias("g"), last_pos.alias("t")).withColumn("block", F.floor(F.col("t") / BLOCK))
    spans = groups.select(
        F.col("idx").alias("h"),
        "start",
        "n",
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("start") + F.col("n") - 1) / BLOCK))).alias("block"),
    )
    ends = targets.join(spans, "block").where((F.col("start") <= F.col("t")) & (F.col("t") < F.col("start") + F.col("n")))
    pages = _checkpoint(
        ends.select(
            "g",
            "h",
            (F.col("t") - F.col("start") + 1).alias("r"),
            F.when(F.col("h") + 1 < m, F.col("h") + 1).otherwise(F.lit(m)).alias("nxt"),
        )
    )

    path = page_chain(pages, m, page_size, min_chunk)

    # Posts of each page: fully covered groups, then the first r posts of its last group.
    walked = path.join(pages, "g")
    covered = walked.select(
        "page_no", "h", "r", F.explode(F.sequence(F.col("g"), F.col("h"))).alias("idx")
    ).withColumn("limit", F.when(F.col("idx") == F.col("h"), F.col("r")))
    covered = covered.join(groups.select("idx", "dt"), "idx")
    ranked = posts.withColumn("rn", F.row_number().over(Window.partitionBy("date_time").orderBy("tweet_id"))).where(
        F.col("rn") <= page_size
    )
    full = covered.where(F.col("limit").isNull()).join(posts, posts["date_time"] == covered["dt"]).select(
        "page_no", "tweet_id", "date_time"
    )
    partial = (
        covered.where(F.col("limit").isNotNull())
        .join(ranked, ranked["date_time"] == covered["dt"])
        .where(F.col("rn") <= F.col("limit"))
        .select("page_no", "tweet_id", "date_time")
    )
    return full.unionByName(partial)


def feed_paging_losses(spark: SparkSession, base_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """``(tweet_id, date_time)``: eligible posts the paged, time-only feed never sends.

    Eligible means a non-NULL time after the starting cursor; a post is lost when it ties
    with the last time of a page without fitting on that page.
    """
    tweets = tables.read_table(spark, base_dir, "tweets")
    eligible = distinct_tweets(
        tweets.where(F.col("date_time").isNotNull() & (F.col("date_time") > F.lit(DEFAULT_CURSOR_TIME))).select(
            "tweet_id", "date_time"
        )
    )
    sent = reference_paging(tweets, DEFAULT_CURSOR_TIME, page_size).select("tweet_id")
    return eligible.join(sent, "tweet_id", "left_anti")
