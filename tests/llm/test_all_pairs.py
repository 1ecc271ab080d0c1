"""Similarity joins against a comparison of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from murmuration.llm import line_dedup, near_copies


def edited(rng, words, edits):
    words = list(words)
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"new{rng.randrange(10_000)}"
    return words


def windows(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def alike(a, b):
    return len(a & b) / len(a | b) >= 0.8


def made_up_texts(rng, count, words):
    """Families of texts that differ in up to six words, in random order."""
    bases = [[f"w{rng.randrange(3000)}" for _ in range(words)] for _ in range(count // 6)]
    texts = [" ".join(edited(rng, b, edits)) for b in bases for edits in (0, 1, 2, 3, 4, 6)]
    rng.shuffle(texts)
    return texts


def test_lines_that_resemble_an_earlier_one_go(spark):
    rng = random.Random(11)
    lines = made_up_texts(rng, 240, 60)
    lines += rng.sample(lines, 20) + ["a b", "a b", "a c"]
    docs = [(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range((len(lines) + 2) // 3)]
    sets = [windows(x) for x in lines]
    wanted = [x for i, x in enumerate(lines) if not any(alike(sets[i], sets[j]) for j in range(i))]
    found = line_dedup.dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [x for r in found for x in r.text.split("\n") if x] == wanted
    assert len(wanted) < len(lines) - 40


def test_similar_texts_share_a_class(spark):
    rng = random.Random(12)
    texts = made_up_texts(rng, 240, 120)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    sets = [windows(x) for x in texts]
    parent = list(range(len(texts)))  # smallest text each one is linked to
    for i in range(len(texts)):
        for j in range(i):
            if alike(sets[i], sets[j]) and parent[i] != parent[j]:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    assert classes == dict(enumerate(parent))
    assert len(set(parent)) < len(texts) - 40


def test_two_texts_meet_at_one_of_the_sketches_they_share(spark, monkeypatch):
    stored, store = [], near_copies.checkpoint

    def kept(df):
        stored.append(store(df))
        return stored[-1]

    monkeypatch.setattr(near_copies, "checkpoint", kept)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join([*words[:300], *(f"new{i}" for i in range(100))]), None, " ", "other words"]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1]), (1, texts[1])]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, found)) == sorted(
        f"Row(doc_id={doc}, class_id={name})" for doc, name in [(0, 0), (None, 0), (1, 1), (1, 1), (1, 1), (2, 2), (3, 2), (4, 4)]
    )
    meetings = [df for df in stored if {"sketch", "low", "high"} <= set(df.columns)]
    assert meetings[0].where("sketch is not null").count() > 4 and meetings[-1].count() == 2


def test_every_line_counts_when_windows_are_ranked(spark):
    lines = spark.createDataFrame([(" ".join(f"w{i}x{k}" for k in range(5)),) for i in range(400)], "line string")
    lines = lines.withColumn("line_key", F.xxhash64("line"))
    ranks = line_dedup._rarity(lines)
    counted = lines.select(F.explode(line_dedup._windows("line")).alias("w")).select(F.pmod("w", F.lit(len(ranks))).alias("b")).distinct()
    assert sorted(r.b for r in counted.collect()) == np.flatnonzero(ranks).tolist()


def test_lines_are_compared_without_python_workers(spark, monkeypatch):
    plans, store = [], line_dedup.checkpoint

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df)

    monkeypatch.setattr(line_dedup, "checkpoint", stored)
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, f" {text}\tend"), (3, "other line")], "doc_id long, text string")
    found = line_dedup.dedup_lines(docs.coalesce(1))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert [r.text for r in found.orderBy("doc_id").collect()] == [text, "", "other line"]
    assert len(plans) > 5 and not [p for p in plans if "Python" in p or "InArrow" in p or "InPandas" in p]


def test_uneven_spaces_do_not_change_the_windows_of_a_line(spark):
    lines = ["a b c d e f", " a  b\tc\rd \x0b e\ff ", "a b", "a\tb "]
    found = [r.w for r in spark.createDataFrame([(x,) for x in lines], "line string").select(line_dedup._windows("line").alias("w")).collect()]
    assert found[0] == found[1] and len(found[0]) == 2
    assert found[2] == found[3] and len(found[2]) == 1
