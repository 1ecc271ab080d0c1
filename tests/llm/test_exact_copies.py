"""Exact de-duplication against a plain grouping of the same texts."""

import hashlib
import os
import re

import pytest

from murmuration.llm import exact_copies

SCHEMA = "doc_id long, text string, kept string, _hash int, Word string"
# Made up for the test: blank texts, copies with other white space, equal starts, repeated ids and rows.
TEXTS = [None, "", " \t\n\x0b\x0c\r", "a b", "ab", "a  b", "b a", "x" * 70 + "1", "x" * 70 + "2", "x" * 70 + "1 ", "é ü", "éü", "y" * 200_000, "y" * 200_000]


def wanted(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    for bare, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        yield from ((doc_id, keep, len(members), doc_id == keep, digest) for _, doc_id in members)


def test_marks_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame([(i, t, "old", 7, "w") for i, t in enumerate(TEXTS)], SCHEMA)
    found = exact_copies.mark_copies(docs, hash_all=True)
    assert found.columns == ["doc_id", "_hash", "Word", "text_sha256", "keep_id", "group_size", "kept"]
    got = found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(wanted(enumerate(TEXTS)))
    assert {(r["_hash"], r.Word) for r in found.collect()} == {(7, "w")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_a_plain_grouping(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_copies.exact_copies(spark, base).collect())) == sorted(wanted(rows))


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a "), (None, "b"), (None, "b"), (2, "c"), (2, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_copies.drop_copies(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, "a "), (None, "b"), (2, "c"), (2, "d")], key=str)
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0
