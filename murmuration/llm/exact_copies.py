"""Exact de-duplication by progressive refinement.

Texts are equal when they are identical without white space. Documents are grouped by the
length of that text, then by a hash of its start; only documents that share both with
another one have their full text hashed and compared. No text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .bit_filter import bit_table, mark_members
from .numbering import store_with_keys
from .tables import free_name, read_table, replace_columns

START = 64
_SPACES = " \n\t\r\x0b\x0c"
_RESULT = ["keep_id", "group_size", "kept"]


def without_spaces(text: Column) -> Column:
    """``text`` without ASCII white space; a NULL text is empty."""
    bare = F.coalesce(text, F.lit(""))
    for space in _SPACES:
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return bare


def mark_copies(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Say for every row of ``docs`` which document stays of those with an equal text.

    Returns all columns but ``text``, and ``keep_id`` (``doc_id`` of the row that stays),
    ``group_size`` and ``kept``. The row with the most characters before white space was
    removed stays; ties go to the smallest ``doc_id``, a NULL one first, and among rows equal in
    both to any one of them. NULL, empty and blank texts are equal. With ``hash_all``, the column
    ``text_sha256`` holds the hash of every text without its white space, also of those
    that need none for the comparison. Existing columns with these names are replaced.
    """
    docs = replace_columns(docs, [*_RESULT, *(["text_sha256"] if hash_all else [])])
    others = [c for c in docs.columns if c != "text"]
    names = ["_bare", "_length", "_start", "_chars", "_key", "_shared", "_hash", "_best", "_size"]
    bare, length, start, chars, key, shared, full, best, size = (free_name(docs, n) for n in names)
    measured = docs.withColumn(bare, without_spaces(F.col("text"))).withColumns(
        {length: F.length(bare), start: F.xxhash64(F.left(F.col(bare), F.lit(START)))}
    )
    # On huge inputs most texts get a full hash, still without a shuffle.
    several = bit_table(measured.groupBy(length, start).count().where("count > 1"), [length, start])
    text_hash = F.sha2(bare, 256)
    rows = checkpoint(
        mark_members(measured, [length, start], several, shared).select(
            *others, F.length("text").alias(chars), F.monotonically_increasing_id().alias(key), shared,
            (text_hash if hash_all else F.when(F.col(shared), text_hash)).alias(full),
        )
    )
    first = F.min(F.struct(-F.coalesce(chars, F.lit(0)), "doc_id", key))
    # Stored, so that Spark can split a group that holds many rows in the join below.
    groups = checkpoint(rows.where(shared).groupBy(full).agg(first.alias(best), F.count("*").alias(size)).where(F.col(size) > 1))
    hashed = [F.col(full).alias("text_sha256")] if hash_all else []
    alone = [F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")]
    together = [
        F.when(F.col(size).isNull(), F.col("doc_id")).otherwise(F.col(f"{best}.doc_id")).alias("keep_id"),
        F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(key) == F.col(f"{best}.{key}"), F.lit(True)).alias("kept"),
    ]
    return rows.where(~F.col(shared)).select(*others, *hashed, *alone).unionByName(
        rows.where(shared).join(groups, full, "left").select(*others, *hashed, *together)
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``mark_copies``."""
    key = free_name(docs, "_row")
    keyed = store_with_keys(docs, key)
    dropped = mark_copies(keyed.select("doc_id", "text", key)).where("not kept").select(key)
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts, and its text's hash."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return mark_copies(docs, hash_all=True).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
