"""The hashtag co-occurrence graph: pair counts, clusters, centrality and similar tags.

Two tags co-occur when one post links both. Pair counts come from a self-join of the
distinct (post, tag) pairs on the post id, which emits each post's tag pairs once; a
post's pairs are part of the answer, and adaptive execution splits any post whose pairs
swamp one task. Connected components use the large-star/small-star algorithm on a star
per post (each tag joined to the post's smallest tag), so a post with many tags adds a
number of edges linear in its tags. Iterations cut their lineage by writing each round
to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.operators.hashtags import distinct_pairs, top_n_per_group
from murmuration.sources import workspace


def cooccurrence(links: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, posts)`` for every pair of different tags sharing a post, tag_a < tag_b."""
    pairs = distinct_pairs(links)
    a = pairs.select("tweet_id", F.col("hashtag_id").alias("tag_a"))
    b = pairs.select("tweet_id", F.col("hashtag_id").alias("tag_b"))
    return a.join(b, "tweet_id").where(F.col("tag_a") < F.col("tag_b")).groupBy("tag_a", "tag_b").agg(
        F.count("*").alias("posts")
    )


HASHTAG_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT tweet_id, hashtag_id FROM tweet_hashtags)
SELECT a.hashtag_id AS tag_a, b.hashtag_id AS tag_b, count(*) AS posts
FROM p a JOIN p b ON a.tweet_id = b.tweet_id AND a.hashtag_id < b.hashtag_id
GROUP BY a.hashtag_id, b.hashtag_id
"""


def top_cooccurring_pairs(links: DataFrame, n: int = 20) -> DataFrame:
    """The n pairs sharing the most posts, ties by smaller tag_a then tag_b."""
    return cooccurrence(links).orderBy(F.desc("posts"), "tag_a", "tag_b").limit(n)


TOP_COOCCURRING_PAIRS_SQL = HASHTAG_COOCCURRENCE_SQL + " ORDER BY posts DESC, tag_a, tag_b LIMIT 20"


def similar_hashtags(links: DataFrame, n: int = 5) -> DataFrame:
    """Per tag, the n tags with the largest Jaccard overlap of post sets, ties by smaller id."""
    sizes = distinct_pairs(links).groupBy("hashtag_id").agg(F.count("*").alias("size"))
    pairs = cooccurrence(links)
    sa = sizes.select(F.col("hashtag_id").alias("tag_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("hashtag_id").alias("tag_b"), F.col("size").alias("size_b"))
    scored = pairs.join(sa, "tag_a").join(sb, "tag_b").select(
        "tag_a", "tag_b", (F.col("posts") / (F.col("size_a") + F.col("size_b") - F.col("posts"))).alias("jaccard")
    )
    both = scored.select(F.col("tag_a").alias("hashtag_id"), F.col("tag_b").alias("other_id"), "jaccard").unionByName(
        scored.select(F.col("tag_b").alias("hashtag_id"), F.col("tag_a").alias("other_id"), "jaccard")
    )
    ranked = top_n_per_group(both, ["hashtag_id"], [F.desc("jaccard"), F.asc("other_id")], n)
    return ranked.select("hashtag_id", F.col("rank").cast("int").alias("rank"), "other_id", "jaccard")


SIMILAR_HASHTAGS_SQL = """
WITH p AS (SELECT DISTINCT tweet_id, hashtag_id FROM tweet_hashtags),
     s AS (SELECT hashtag_id, count(*) AS size FROM p GROUP BY hashtag_id),
     c AS (SELECT a.hashtag_id AS x, b.hashtag_id AS y, count(*) AS inter
           FROM p a JOIN p b ON a.tweet_id = b.tweet_id AND a.hashtag_id <> b.hashtag_id GROUP BY 1, 2),
     j AS (SELECT c.x AS hashtag_id, c.y AS other_id, inter / (sx.size + sy.size - inter) AS jaccard
           FROM c JOIN s sx ON sx.hashtag_id = c.x JOIN s sy ON sy.hashtag_id = c.y),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hashtag_id ORDER BY jaccard DESC, other_id) AS INTEGER) AS rank FROM j)
SELECT hashtag_id, rank, other_id, jaccard FROM r WHERE rank <= 5
"""


_checkpoint = workspace.checkpoint
NEIGHBOURS_PER_ROW = 1000


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return sym.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
    mins = oriented.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("m"))
    spokes = oriented.join(mins, "hi").select(F.col("lo").alias("u"), F.col("m").alias("v"))
    centre = mins.select(F.col("hi").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``u`` and ``v``. Alternating large-star
    and small-star rounds converge in O(log^2 n) rounds; the loop stops when a round
    leaves the edge set unchanged, checked on the cluster.
    """
    e = _checkpoint(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    for _ in range(max_rounds):
        nxt = _checkpoint(_small_star(_large_star(e)))
        diff = nxt.withColumn("_new", F.lit(True)).join(e.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
        changed = diff.where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("m")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("m"))
    )
    best = labels.groupBy("node").agg(F.min("m").alias("component"))
    return nodes.join(best, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def hashtag_components(links: DataFrame) -> DataFrame:
    """``(hashtag_id, component_id)``: the smallest tag id of each tag's co-occurrence cluster."""
    pairs = distinct_pairs(links)
    post_min = pairs.groupBy("tweet_id").agg(F.min("hashtag_id").alias("m"))
    edges = pairs.join(post_min, "tweet_id").select(F.col("hashtag_id").alias("u"), F.col("m").alias("v"))
    nodes = pairs.select(F.col("hashtag_id").alias("node")).distinct()
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("hashtag_id"), F.col("component").alias("component_id"))


def hashtag_pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 500,
    check_every: int = 8,
) -> DataFrame:
    """``(hashtag_id, rank)``: PageRank of the weighted co-occurrence graph.

    Solves r(v) = (1 - d) / N + d * sum_u r(u) * w(u, v) / W(u) by power iteration over
    the distributed edge list. Every ``check_every`` iterations the ranks are written to
    the checkpoint folder and the largest change is brought back as one number; iteration
    stops once it is below ``tolerance``.

    Ranks that still change after ``max_iterations`` raise an error.
    """
    spark: SparkSession = links.sparkSession
    co = _checkpoint(cooccurrence(links))
    both = co.select(F.col("tag_a").alias("u"), F.col("tag_b").alias("v"), F.col("posts").alias("w")).unionByName(
        co.select(F.col("tag_b").alias("u"), F.col("tag_a").alias("v"), F.col("posts").alias("w"))
    )
    out_weight = _checkpoint(both.groupBy("u").agg(F.sum("w").alias("w_out"), F.count("*").alias("degree")))
    # A row holds many neighbours, so an iteration sorts and joins few rows. A tag with more
    # neighbours than fit one row has several.
    part = F.pmod(F.hash("v"), F.ceil(F.col("degree") / NEIGHBOURS_PER_ROW).cast("int"))
    neighbour = F.struct("v", (F.col("w") / F.col("w_out")).alias("p"))
    edges = _checkpoint(both.join(out_weight, "u").groupBy("u", part.alias("part")).agg(F.collect_list(neighbour).alias("to")).drop("part"))
    n = out_weight.count()
    if n == 0:
        return spark.createDataFrame([], "hashtag_id BIGINT, rank DOUBLE")
    # Start from the teleport share plus the weighted-degree share: on an undirected graph
    # that is the walk's stationary vector blended like the solution, so fewer rounds remain.
    total_weight = out_weight.agg(F.sum("w_out")).first()[0]
    start = out_weight.select(
        F.col("u").alias("node"), (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("w_out") / F.lit(float(total_weight))).alias("r")
    )
    ranks = _checkpoint(start)
    base = (1.0 - damping) / n
    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(check_every):
            side = ranks.withColumnRenamed("node", "u")
            contrib = edges.join(side, "u").select("r", F.inline("to")).groupBy("v").agg(F.sum(F.col("r") * F.col("p")).alias("s"))
            ranks = contrib.select(F.col("v").alias("node"), (F.lit(base) + F.lit(damping) * F.col("s")).alias("r"))
        ranks = _checkpoint(ranks)
        done += check_every
        delta = (
            ranks.join(previous.withColumnRenamed("r", "r0"), "node")
            .agg(F.max(F.abs(F.col("r") - F.col("r0"))))
            .first()[0]
        )
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations")
    return ranks.select(F.col("node").alias("hashtag_id"), F.col("r").alias("rank"))
