"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone; there is no ring
table to store or ship. Going from n to n+1 shards moves about one document in n+1, and
only into the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .numbering import number_rows
from .tables import read_table, replace_columns

SHARDS = 40


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``.

    A key jumps upward from shard 0: from shard b its next stop is (b + 1) / r rounded
    down, with r uniform in (0, 1] drawn from the key and the jump's number; the last stop
    below ``shards`` is its shard. Each jump climbs at least one shard, so ``shards`` jumps
    always suffice. Nearly every key is done after a few more than ln(shards), and only the
    others evaluate the long remainder.
    """

    def jumps(state: Column, first: int, last: int) -> Column:
        def jump(s: Column, i: Column) -> Column:
            r = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(2**53))
            stop = F.floor((s["next"] + 1) / r)
            return F.when(s["next"] >= shards, s).otherwise(
                F.struct(s["next"].alias("shard"), F.least(stop, F.lit(shards).cast("long")).alias("next"))
            )

        return F.aggregate(F.sequence(F.lit(first), F.lit(last)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = min(shards, 4 * math.ceil(math.log(shards + 1)) + 8)
    state = jumps(start, 1, usual)
    if usual < shards:
        state = F.when(state["next"] >= shards, state).otherwise(jumps(state, usual + 1, shards))
    return state["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, ``slot`` (0, 1, ... inside the shard) and ``grown_shard``.

    ``grown_shard`` is the shard the document would have with one more shard. A NULL key
    hashes like any other value, so all NULL keys share a shard; repeated rows stay and
    get slots of their own. Existing columns with the result's names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    docs = replace_columns(docs, ["shard", "slot", "grown_shard"])
    # All other columns only break ties among equal keys.
    keys = [key, *[c for c, kind in docs.dtypes if c != key and "map<" not in kind and "variant" not in kind]]
    placed = docs.withColumn("shard", jump_hash(F.col(key), shards))
    return number_rows(placed, "shard", keys, "slot").withColumn("grown_shard", jump_hash(F.col(key), shards + 1))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` under ``path``, one folder per shard, in files of at most ``rows_per_file`` rows."""
    (
        shard_documents(docs, shards).withColumn("_file", F.expr(f"slot div {rows_per_file}"))
        .repartition("shard", "_file").drop("_file")
        .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document lies in 40 shards, with its size, checksum and shard after growth."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_documents(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
