"""The prefix trie against a plain one built in memory."""

import hashlib
import random
from collections import defaultdict

from murmuration.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth int"


def plain_trie(conversations):
    """The expected rows for ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in below)
        if node:
            children[node[:-1]].append(node)
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield (
            min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )


def found(spark, conversations, listed=None):
    rows = [(c, i, role, text, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), listed).collect()), key=str)


def test_equals_a_plain_trie(spark):
    # Turns made up for the test: a common opening, long conversations that part late, odd texts.
    draw = random.Random(3)
    opening = [("system", "be brief"), ("user", "é😀")]
    conversations = {i: opening + [("user", draw.choice("ab")) for _ in range(draw.randrange(9))] for i in range(40)}
    conversations |= {100: [("user", "x")] * 37, 101: [("user", "x")] * 36 + [("user", "y" * 50_000)], 12_000: [("user", "")], -7: [("", "user")]}
    assert found(spark, conversations) == sorted(plain_trie(conversations), key=str)


def test_nulls_repeated_rows_and_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (2, 5, "", ""), (2, 9_999_999, "user", "b"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    wanted = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]}
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == sorted(plain_trie(wanted), key=str)


def test_conversations_without_turns(spark):
    listed = spark.createDataFrame([(4,), (1,), (4,), (None,)], "conv_id long")
    wanted = {1: [("user", "a")], 4: []}
    assert found(spark, {1: [("user", "a")]}, listed) == sorted(plain_trie(wanted), key=str)
    assert found(spark, {}, listed) == sorted(plain_trie({1: [], 4: []}), key=str)
    assert found(spark, {}) == []
