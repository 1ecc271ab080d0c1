"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Each shard links every vector to a few diverse neighbours: a greedy search over the graph
so far proposes them, and pruning drops a candidate that lies closer to a kept neighbour
than, with some slack, to the vector itself. A beam search then answers queries on every
shard, and the best answers of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .tables import read_table

NEAREST = 20
SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
DEGREE = 32
BEAM = 96
SLACK = 1.2  # over 1: keeps some longer edges, which shorten searches
_BATCH = 512


def with_norm_gap(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate that makes all of them equally long.

    The nearest of them to a query, extended with 0, is then the one with the largest
    inner product, so one distance serves to build and to search.
    """
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest points found for each query, nearest first; -1 where there are fewer.

    All points are equally long, so a larger inner product means a smaller distance. The
    search starts from the first ``beam`` points, which are in random order.
    """
    width = min(beam, len(points))
    found = np.tile(np.arange(width), (len(queries), 1))
    near = queries @ points[:width].T
    order = np.argsort(-near, axis=1)
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    done = np.zeros(found.shape, bool)
    active = np.arange(len(queries))
    while len(active):
        f, d, v = found[active], near[active], done[active]
        rows = np.arange(len(active))
        best = v.argmin(axis=1)  # the nearest that isn't expanded yet
        open_ = ~v[rows, best]
        active, f, d, v, best = active[open_], f[open_], d[open_], v[open_], best[open_]
        if not len(active):
            break
        rows = np.arange(len(active))
        v[rows, best] = True
        new = edges[f[rows, best]]
        known = (new < 0) | (new[:, :, None] == f[:, None, :]).any(axis=2)
        score = np.einsum("qd,qrd->qr", queries[active], points[new])
        score[known] = -np.inf
        f, d, v = np.hstack([f, new]), np.hstack([d, score]), np.hstack([v, known])
        keep = np.argsort(-d, axis=1, kind="stable")[:, :width]
        found[active], near[active], done[active] = (np.take_along_axis(x, keep, 1) for x in (f, d, v))
    return found


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node out of its row of candidates (-1: none)."""
    order = np.argsort(candidates, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    free = (candidates >= 0) & (candidates != nodes[:, None])
    free[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    them = points[candidates]
    longest = float((points[0] ** 2).sum()) * 2
    own = np.maximum(longest - 2 * np.einsum("qd,qcd->qc", points[nodes], them), 0)
    between = np.maximum(longest - 2 * (them @ them.transpose(0, 2, 1)), 0)
    kept = np.full((len(nodes), degree), -1)
    rows = np.arange(len(nodes))
    for k in range(degree):
        best = np.where(free, own, np.inf).argmin(axis=1)
        some = free[rows, best]
        if not some.any():
            break
        kept[some, k] = candidates[rows, best][some]
        free &= SLACK**2 * between[rows, best] > own
        free[rows, best] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Neighbours of each point, one row per point, filled up with -1."""
    n = len(points)
    draw = np.random.default_rng(n)
    edges = np.where(np.arange(degree) < degree // 4, draw.integers(0, n, (n, degree)), -1)
    order = draw.permutation(n)
    for i in range(0, n, _BATCH):
        nodes = order[i : i + _BATCH]
        edges[nodes] = prune(points, nodes, np.hstack([beam_search(points, edges, points[nodes], beam), edges[nodes]]), degree)
        to, back = edges[nodes].ravel(), np.repeat(nodes, degree)
        back, to = back[to >= 0], to[to >= 0]
        near = np.einsum("ed,ed->e", points[to], points[back])
        by = np.lexsort((-near, to))
        to, back = to[by], back[by]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        incoming = np.full((len(targets), degree), -1)
        close = place < degree  # pruning takes the nearest first, so farther ones would not stay
        incoming[np.repeat(np.arange(len(targets)), counts)[close], place[close]] = back[close]
        for j in range(0, len(targets), _BATCH):
            part = targets[j : j + _BATCH]
            edges[part] = prune(points, part, np.hstack([edges[part], incoming[j : j + _BATCH]]), degree)
    return edges


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of rows with an id and a finite, non-zero vector without NULLs."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )


def build_index(vectors: DataFrame, nearest: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``(embedding, ids, shard, place, edges)``: every different vector with its graph neighbours.

    ``edges`` holds the neighbours' places in the shard, so ``place`` is stored with them.
    Equal vectors share a node that lists their smallest ids, one more than a search
    returns, so that a query can leave itself out.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    first = vectors.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= nearest + 1)
    nodes = checkpoint(first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = max(1, math.ceil(nodes.count() / shard_vectors))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sample(frac=1, random_state=len(rows)).reset_index(drop=True)
        points = with_norm_gap(np.stack(rows["embedding"].to_numpy()))
        rows["place"] = np.arange(len(rows))
        rows["edges"] = list(build_graph(points))
        return rows

    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return checkpoint(
        placed.groupBy("shard").applyInPandas(link, "embedding array<double>, ids array<long>, shard int, place int, edges array<int>")
    )


def search_index(index: DataFrame, queries: DataFrame, nearest: int = NEAREST, block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's nearest vectors other than itself.

    Queries meet every shard in blocks, so a task holds one shard and one block. Scores are
    inner products in double precision; ties go to the smaller id. A repeated query is
    answered once; if its rows differ, the smallest vector asks.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards = index.agg(F.max("shard")).first()[0]
    schema = "query_id long, vec_id long, score double"
    if shards is None:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = max(1, math.ceil(queries.count() / block))

    def search(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        nodes = nodes.sort_values("place", ignore_index=True)  # rows arrive in any order
        vectors = np.stack(nodes["embedding"].to_numpy())
        points, edges, parts = with_norm_gap(vectors), np.stack(nodes["edges"].to_numpy()), []
        for i in range(0, len(asked), _BATCH):
            ids = asked["query_id"].to_numpy()[i : i + _BATCH]
            wanted = np.stack(asked["query"].to_numpy()[i : i + _BATCH])
            flat = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
            found = beam_search(points, edges, flat, BEAM)
            score = np.einsum("qbd,qd->qb", vectors[found], wanted)
            last = max(found.shape[1] - nearest - 1, 0)
            row, place = np.nonzero(score >= np.partition(score, last, axis=1)[:, last : last + 1])  # with all ties
            parts.append(pd.DataFrame({
                "query_id": ids[row], "vec_id": nodes["ids"].to_numpy()[found[row, place]], "score": score[row, place],
            }).explode("vec_id"))
        rows = pd.concat(parts)
        rows = rows[rows["vec_id"] != rows["query_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return rows.groupby("query_id").head(nearest).astype({"vec_id": "int64"})

    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), number.alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards))).alias("shard"),
    )
    there = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = there.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all vectors."""
    vectors = usable(read_table(spark, base_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"))
