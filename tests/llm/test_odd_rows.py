"""Every operator takes NULLs, empty and long texts, repeated rows, clashing names and empty tables."""

import pytest
from pyspark.sql import functions as F

from murmuration.llm import (
    line_dedup, near_copies, packing, personal_data, pieces, quality, repetition, sharding, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, spans string, kept string, shard int, ids string"
WORDS = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " \n ", "one", WORDS, WORDS, WORDS + " more", "long " * 30_000, "x" * 100_000, "1." * 3000, "é\x00ü 😀\n\né"]
ROWS = [(i, t, None, None, "a", "b", 1, "c") for i, t in enumerate(TEXTS)] + [(None, "no id", "en", "s", None, None, None, None)] * 2

OPERATORS = {
    "lines": line_dedup.dedup_lines,
    "classes": near_copies.near_copy_classes,
    "packing": lambda d: packing.pack_documents(d, tokens=True).select("doc_id").distinct(),
    "spans": personal_data.find_personal_data,
    "redact": personal_data.redact,
    "pieces": pieces.encode_texts,
    "statistics": quality.with_statistics,
    "repetition": repetition.judge_repetition,
    "shards": sharding.shard_documents,
    "tokens": token_counts.count_tokens,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_all_have_a_result(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = [r.doc_id for r in OPERATORS[name](docs).select("doc_id").collect()]
    wanted = [r[0] for r in ROWS]
    if name == "packing":  # one row per different id here
        wanted = list(set(wanted))
    assert sorted(found, key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    docs = spark.createDataFrame([], SCHEMA)
    assert OPERATORS[name](docs).where(F.lit(True)).count() == 0
