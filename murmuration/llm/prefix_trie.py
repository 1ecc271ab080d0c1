"""The trie of all conversation prefixes, with totals of what shared prefixes save.

Sequences of turns are cut at half their height, each half again, and so on; all parts of
one height are handled in one pass, so a trie of height h takes about log2(h) passes. On the
way down, every prefix that ends at a cut gets a name from the name of the part above and
the turns between. On the way up, the totals of a lower trie are grafted onto the nodes of
the part above it. Turns stay rows throughout, so neither a long conversation nor a prefix
that most conversations share has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .tables import read_table

_BLOCK_BITS = 12


def _digest(*parts: Column) -> Column:
    """A 128-bit hash, long enough to stand for its content."""
    return F.unhex(F.md5(F.concat(*[p.cast("binary") for p in parts])))


def _in_order(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, label, size)``: each turn's place in its conversation, from 0.

    A conversation is ordered in blocks of 4,096 turn numbers, so a very long one is spread
    over many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("size"),
        _digest(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("label"),
        F.coalesce(F.shiftright(F.col("turn").cast("long"), _BLOCK_BITS), F.lit(-(2**62))).alias("block"),
    )
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").count().select(
        "conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped")
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "label")
    placed = rows.withColumn("place", F.row_number().over(inside) - 1).join(blocks, ["conv_id", "block"])
    return placed.select("conv_id", (F.col("place") + F.col("skipped")).alias("place"), "label", "size")


def _name_prefixes(parts: DataFrame, height: int) -> DataFrame:
    """``(conv_id, depth, name)`` for every prefix of the sequences in ``parts``.

    Pairs of neighbours form sequences of half the height, whose prefixes are named first.
    Each of the other prefixes is one of those and one more part.
    """
    if height <= 1:
        return parts.select("conv_id", F.lit(1).cast("long").alias("depth"), _digest(F.col("label")).alias("name"))
    left, right = (F.max(F.when(F.col("place") % 2 == side, F.col("label"))) for side in (0, 1))
    pairs = parts.groupBy("conv_id", F.shiftright("place", 1).alias("place")).agg(left.alias("left"), right.alias("right"))
    pairs = checkpoint(pairs.where("right is not null").select("conv_id", "place", _digest(F.col("left"), F.col("right")).alias("label")))
    even = checkpoint(_name_prefixes(pairs, height // 2).withColumn("depth", F.col("depth") * 2))
    above = even.select("conv_id", F.col("depth").alias("place"), F.col("name").alias("above"))
    odd = parts.where(F.col("place") % 2 == 0).join(above, ["conv_id", "place"], "left").select(
        "conv_id", (F.col("place") + 1).alias("depth"), _digest(F.coalesce("above", F.lit(b"")), F.col("label")).alias("name")
    )
    return even.unionByName(odd)


def _graft_totals(own: DataFrame, paths: DataFrame, height: int) -> DataFrame:
    """``(name, n_leaves, saved_tokens)`` summed over the subtree of every node.

    ``own`` has each node's share, its depth and one of its members. Parts of height 1, 2,
    4, ... are joined in pairs: the root of each lower part adds its total so far to the
    nodes above it in the upper part.
    """
    sums = [F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    shares, part = own, 1
    while part <= height:
        roots = shares.where(F.col("depth") % (2 * part) == part).groupBy("name", "depth").agg(*sums)
        upward = roots.select(
            "conv_id", "n_leaves", "saved_tokens", F.explode(F.sequence(F.col("depth") - part, F.col("depth") - 1)).alias("depth")
        )
        grafted = checkpoint(upward.join(paths, ["conv_id", "depth"]).groupBy("name", "depth").agg(*sums))
        shares, part = shares.unionByName(grafted), 2 * part
    return shares.groupBy("name").agg(*sums[1:])


def _hash_members(ends: DataFrame) -> DataFrame:
    """``(name, ends_sha256)``: the hash of the conversations that end at a node, as a sorted list.

    Lists are written in pieces of at most 4,096 numbers and hashed piece by piece, so no
    list has to fit into memory.
    """
    pieces = ends.groupBy("name", F.shiftright("conv_id", _BLOCK_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = state = None
        for batch in batches:
            done = []
            for node, ids in zip(batch["name"], batch["ids"]):
                if node != name:
                    if state:
                        done.append((name, state.hexdigest()))
                    name, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if state:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])

    return pieces.repartition("name").sortWithinPartitions("name", "piece").mapInPandas(hash_lists, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different sequence of first turns, from the root without turns down.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns count in the order of ``turn``, NULL first, ties in an order that depends
    on their content alone. A NULL role or text is empty; turns without a ``conv_id`` are left out.
    ``conversations`` lists further ``conv_id`` values, whose conversations may have no turns.
    Without any conversation the result is empty.

    A node is named by ``depth`` and ``conv_id``, the smallest conversation that starts with it,
    and its parent by ``parent_conv_id``. ``n_convs`` counts the conversations that start with it,
    ``n_children`` its children, ``n_leaves`` the nodes without children at or below it.
    ``saved_tokens`` is what storing shared turns once saves at or below it, with one token a
    UTF-8 byte. ``ends_sha256`` hashes the comma-joined ids of the conversations that end there.
    """
    places = checkpoint(_in_order(turns))
    height = places.agg(F.max("place") + 1).first()[0] or 0
    lengths = places.groupBy("conv_id").agg(F.count("*").alias("depth"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("depth"))
        lengths = lengths.unionByName(listed).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    lengths = checkpoint(lengths)
    roots = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"))
    paths = checkpoint(roots.unionByName(_name_prefixes(places, height)))

    nodes = paths.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    sizes = places.select("conv_id", (F.col("place") + 1).alias("depth"), "size")
    nodes = checkpoint(nodes.join(above, ["conv_id", "depth"], "left").join(sizes, ["conv_id", "depth"], "left"))
    children = checkpoint(nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children")))
    own = checkpoint(
        nodes.join(children, "name", "left").select(
            "name", "depth", "conv_id", F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))).alias("saved_tokens"),
        )
    )
    totals = _graft_totals(own, paths, height)
    ends = _hash_members(lengths.join(paths, ["conv_id", "depth"]).select("name", "conv_id"))
    counted = checkpoint(nodes.join(children, "name", "left").join(totals, "name").join(ends, "name", "left"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix trie of all stored conversations."""
    return prefix_trie(read_table(spark, base_dir, "conversations"))
