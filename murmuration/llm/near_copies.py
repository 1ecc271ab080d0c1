"""Near copies of documents, found with Order MinHash and confirmed by banded alignment.

A text is the sequence of its five-word windows, each labelled with how often it has
occurred so far. A sketch takes the windows with the three smallest hashes and keeps them
in text order, so two texts share it only if they hold the same windows in the same order.
Texts that share one of several sketches are candidates. Each is first aligned with one text
per shared sketch, and confirmed links are joined into classes. Then all candidates that are
still in different classes are aligned, so no link between two classes is missed.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from murmuration.operators.graph import connected_components
from murmuration.sources.workspace import checkpoint

from .bit_filter import bit_table, mark_members
from .numbering import store_with_keys
from .tables import free_name, read_table
from .words import chunks, hash_words, mix, window_hashes

SIMILARITY = 0.8
SKETCHES = 24
MINIMA = 3
BLOCK = 256  # texts that share a sketch meet in blocks of about this many
LEAST_SHARED = 2  # of the 24 sketches; long texts at the limit share 12 on average, and fewer than 2 once in 600,000 pairs
_MEETING = ["sketch", "low", "high"]  # a group of texts that meet: their sketch and two of its blocks
_PLACES = np.uint64(2**24 - 1)
_NONE = np.uint64(2**64 - 1)


def plain(text: str | None) -> bytes:
    """Lower-case text without punctuation, so that moved sentence ends don't count as edits."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, b".,;:!?|\"'()")


def labelled_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of (window, occurrence number in its text) for all texts, and each text's first."""
    windows, begin = window_hashes(*hash_words(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(begin))
    own = mix(windows + text * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    new = np.concatenate([[True], own[order][1:] != own[order][:-1]])[: len(own)]
    at = np.arange(len(own))
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = at - at[new][np.cumsum(new) - 1]
    return mix(windows + occurrence * np.uint64(0xA0761D6478BD642F)), begin


def order_sketches(labels: np.ndarray, begin: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """One row of sketches per text that has a window, in order."""
    counts = np.diff(begin)
    counts = counts[counts > 0]
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    place = (np.arange(len(labels)) - np.repeat(first, counts)).astype(np.uint64) & _PLACES
    found = np.empty((len(counts), sketches), np.uint64)
    for s in range(sketches):
        value = (mix(labels + np.uint64((s + 1) * 0xE7037ED1A0B428DB % 2**64)) & ~_PLACES) | place
        places = np.empty((len(counts), MINIMA), np.int64)
        for m in range(MINIMA):
            least = np.minimum.reduceat(value, first)
            at = first + (least & _PLACES).astype(np.int64)
            places[:, m] = np.where(least == _NONE, -1, at)
            value[at[least != _NONE]] = _NONE
        places.sort(axis=1)
        key = np.full(len(counts), s, np.uint64)
        for m in range(MINIMA):
            key = mix(key * np.uint64(3) + np.where(places[:, m] < 0, np.uint64(0), labels[places[:, m]]))
        found[:, s] = key
    return found


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Windows aligned in order, as a share of all windows of both texts; 0 if under ``least``.

    Labels are unique in a text, so the best alignment is the longest run of common labels
    that rises in both texts. Texts that are similar enough can't be shifted by more than
    the windows they may lack, which bounds the band of the alignment.
    """
    need = least / (1 + least) * (len(a) + len(b))
    if min(len(a), len(b)) < need - 1e-9:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(in_a - in_b) <= (1 - least) * (len(a) + len(b))
    in_a, in_b = in_a[band], in_b[band]
    if len(in_a) < need - 1e-9:
        return 0.0
    in_b = in_b[np.argsort(in_a)]
    aligned = len(in_b)
    if (np.diff(in_b) < 0).any():
        tails: list[int] = []
        for x in in_b.tolist():
            i = bisect_left(tails, x)
            tails[i : i + 1] = [x]
        aligned = len(tails)
    share = aligned / (len(a) + len(b) - aligned)
    return share if share >= least else 0.0


@F.pandas_udf(StructType().add("windows", IntegerType()).add("sketches", ArrayType(LongType())))
def sketch_texts(texts: pd.Series) -> pd.DataFrame:
    """How many windows each text has, and its sketches."""
    rows: list[np.ndarray | list] = [[]] * len(texts)
    windows = np.zeros(len(texts), np.int32)
    words = [plain(t) for t in texts]
    for i, j in chunks(words, 2_000_000):
        labels, begin = labelled_windows(words[i:j])
        windows[i:j] = np.diff(begin)
        if len(labels):
            for k, row in zip(np.flatnonzero(np.diff(begin)), order_sketches(labels, begin).view(np.int64), strict=True):
                rows[i + k] = row
    return pd.DataFrame({"windows": windows, "sketches": rows})


@F.pandas_udf(DoubleType())
def alignment(left: pd.Series, right: pd.Series) -> pd.Series:
    found = []
    a, b = [plain(t) for t in left], [plain(t) for t in right]
    for i, j in chunks(a, 2_000_000):
        x, x_begin = labelled_windows(a[i:j])
        y, y_begin = labelled_windows(b[i:j])
        found += [aligned_share(x[x_begin[k] : x_begin[k + 1]], y[y_begin[k] : y_begin[k + 1]]) for k in range(j - i)]
    return pd.Series(found, dtype="float64")


def _candidates(sketches: DataFrame) -> DataFrame:
    """Pairs of texts to align: for each shared sketch, every text with the sketch's hub.

    The hub is the text with most exact copies, as edited copies resemble their original
    more than each other. Texts that also share the next sketch have a hub of their own.
    Both are found with pre-aggregated minima, so no group meets in one task.
    """
    pairs = None
    for keys in (["sketch"], ["sketch", "next"]):
        hubs = sketches.groupBy(*keys).agg(F.min("rank").alias("hub"), F.count("*").alias("texts")).where("texts > 1")
        found = sketches.join(hubs, keys).withColumn("hub_windows", F.col("hub.windows")).where(
            (F.col("rank.text") != F.col("hub.text")) & _similar_size("windows", "hub_windows")
        ).select(F.col("rank.text").alias("u"), F.col("hub.text").alias("v"))
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def _similar_size(a: str, b: str) -> Column:
    """Whether texts with ``a`` and ``b`` windows can be similar enough at all."""
    return F.least(a, b) >= SIMILARITY / (1 + SIMILARITY) * (F.col(a) + F.col(b)) - 1e-9


def link_classes(group: pd.DataFrame) -> pd.DataFrame:
    """Links between different classes among texts that share a sketch.

    Texts of one block meet each other, or those of another block. A pair that shares an
    earlier sketch too is left to that one, and classes that are joined count as one.
    """
    texts, labels = [plain(t) for t in group["body"]], []
    for i, j in chunks(texts, 2_000_000):
        found, begin = labelled_windows(texts[i:j])
        labels += [found[begin[k] : begin[k + 1]] for k in range(j - i)]
    sizes = np.array([len(x) for x in labels])
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    codes = np.unique(np.concatenate(labels), return_inverse=True)[1]
    there = np.zeros(len(codes), bool)
    windows = np.split(codes, first[1:])
    classes, block = pd.factorize(group["component"])[0], group["own"].to_numpy()
    earlier = np.stack(group["sketches"].to_numpy())
    apart = group["low"].iloc[0] != group["high"].iloc[0]
    keys, links = group["text"].to_numpy(), []
    for i in range(len(group) - 1):
        need = SIMILARITY / (1 + SIMILARITY) * (sizes + sizes[i]) - 1e-9
        other = (classes != classes[i]) & ((block != block[i]) | (not apart)) & (np.minimum(sizes, sizes[i]) >= need)
        other[: i + 1] = False
        other &= ~(earlier == earlier[i]).any(axis=1)
        there[windows[i]] = True
        for j in np.flatnonzero(other):
            # No alignment is longer than the windows that both texts have.
            if classes[i] != classes[j] and np.count_nonzero(there[windows[j]]) >= need[j] and aligned_share(labels[i], labels[j]):
                links.append((keys[i], keys[j]))
                classes[classes == classes[j]] = classes[i]
        there[windows[i]] = False
    return pd.DataFrame(links, columns=["u", "v"])


def _bodies(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text, as ``body``, of every ``text_key`` in ``wanted``.

    Most other texts are left out before the shuffle, and copies of a text are merged before
    it, so a text that many rows hold doesn't send them all to one task.
    """
    maybe = mark_members(rows, ["text_key"], bit_table(wanted, ["text_key"]), "wanted").where("wanted")
    return maybe.groupBy("text_key").agg(F.first("text").alias("body")).join(wanted, "text_key", "left_semi")


def _with_partner(meet: DataFrame, fits: Column) -> DataFrame:
    """The rows of ``meet`` that meet a text of another class and similar size for which ``fits`` holds.

    ``fits`` finds the columns of the other text under their names with ``e_`` in front.
    """
    other = meet.select(*[F.col(c).alias(f"e_{c}") for c in (*_MEETING, "component", "own", "windows", "sketches")])
    partner = (
        (F.col("sketch") == F.col("e_sketch")) & (F.col("low") == F.col("e_low")) & (F.col("high") == F.col("e_high"))
        & (F.col("component") != F.col("e_component")) & ((F.col("low") == F.col("high")) | (F.col("own") != F.col("e_own")))
        & _similar_size("windows", "e_windows") & fits
    )
    return meet.join(other, partner, "left_semi")


def _links_across(texts: DataFrame, shared: DataFrame, classes: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between texts that share sketches but lie in different classes.

    The texts of a sketch are cut into blocks and every two blocks meet in a group of their
    own, so a common sketch is spread over many tasks. Sketches meet first; a text follows
    only where it shares ``LEAST_SHARED`` of them with a text of another class, and has not
    met all such texts at an earlier sketch.
    """
    placed = shared.select(F.col("rank.text").alias("text"), "windows", "sketch", "place").join(
        classes.withColumnRenamed("text_key", "text"), "text", "left"
    ).withColumn("component", F.coalesce("component", "text"))
    several = placed.withColumn("class", F.xxhash64("component")).groupBy("sketch").agg(
        F.min("class").alias("a"), F.max("class").alias("b"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    ).where("a != b")
    placed = placed.join(several.select("sketch", "blocks"), "sketch").join(
        texts.select(F.col("text_key").alias("text"), "sketches"), "text"
    ).withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    meet = checkpoint(
        placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "with"), "high": F.greatest("own", "with")}).drop("with", "blocks")
    )
    meet = _with_partner(meet, F.size(F.array_intersect("sketches", "e_sketches")) >= LEAST_SHARED)
    # From here on, only the sketches before the shared one matter.
    meet = checkpoint(meet.withColumn("sketches", F.slice("sketches", 1, F.col("place"))).drop("place"))
    meet = checkpoint(_with_partner(meet, ~F.arrays_overlap("sketches", "e_sketches")))
    bodies = _bodies(rows, meet.select(F.col("text").alias("text_key")).distinct())
    meet = meet.join(bodies.withColumnRenamed("text_key", "text"), "text")
    return checkpoint(meet.groupBy(*_MEETING).applyInPandas(link_classes, "u binary, v binary"))


def _links(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts, found in ``rows`` by their key, are similar."""
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("text_key")).distinct()
    bodies = checkpoint(_bodies(rows, wanted))
    return checkpoint(
        pairs.join(bodies.select(F.col("text_key").alias("u"), F.col("body").alias("text_u")), "u")
        .join(bodies.select(F.col("text_key").alias("v"), F.col("body").alias("text_v")), "v")
        .withColumn("share", alignment("text_u", "text_v"))
        .where(F.col("share") >= SIMILARITY).select("u", "v")
    )


def _classes(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return connected_components(nodes, links).withColumnRenamed("node", "text_key")


def _members(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` of every row of ``docs``, with the ``component`` of near copies its text is in."""
    text = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text")).otherwise("")
    rows = docs.select(*keys, F.unhex(F.md5(text)).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = checkpoint(rows.select(*keys, "text_key", sketch_texts("text").alias("sketched")).select(*keys, "text_key", "sketched.*"))
    texts = checkpoint(sketched.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("windows").alias("windows"), F.first("sketches").alias("sketches")
    ))
    # Few sketches occur in several texts. The others are left out by a filter of fixed size.
    repeated = texts.select(F.explode("sketches").alias("sketch")).groupBy("sketch").count().where("count > 1")
    following = F.expr("transform(sketches, (s, i) -> struct(i as place, s as sketch, sketches[(i + 1) % size(sketches)] as next))")
    spread = texts.select(
        F.struct((-F.col("copies")).alias("copies"), F.col("text_key").alias("text"), "windows").alias("rank"), "windows",
        F.inline(following),
    )
    shared = checkpoint(mark_members(spread, ["sketch"], bit_table(repeated, ["sketch"]), "repeated").where("repeated").drop("repeated"))
    links = _links(checkpoint(_candidates(shared)), rows)
    classes = checkpoint(_classes(links))
    found = _links_across(texts, shared, classes, rows)
    if not found.isEmpty():
        classes = _classes(links.unionByName(found))
    return sketched.select(*keys, "text_key").join(classes, "text_key", "left").select(
        *keys, F.coalesce("component", "text_key").alias("component")
    )


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs``; a class is named by its smallest id.

    Two texts are linked when at least 0.8 of their five-word windows align; equal texts
    are always in one class, and so are NULL, empty and blank texts. A shorter text is one
    window. A class has the NULL id only if none of its rows has an id. Repeated rows are
    copies of each other; other columns play no part.
    """
    members = _members(docs, "doc_id")
    # Stored, so that Spark can split a class that holds many rows in the join below.
    names = checkpoint(members.groupBy("component").agg(F.min("doc_id").alias("class_id")))
    return members.join(names, "component").select("doc_id", "class_id")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies: the one with the smallest id, if any has an id.

    Rows are told apart by a key of their own, so ids may be missing or occur on several texts.
    """
    key = free_name(docs, "_row")
    stored = store_with_keys(docs, key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("row"))).alias("first")
    kept = _members(stored, "doc_id", key).groupBy("component").agg(first)
    return stored.join(kept.select(F.col("first.row").alias(key)), key, "left_semi").select(*docs.columns)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(read_table(spark, base_dir, "documents"))
