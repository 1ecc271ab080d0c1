"""Token totals by source, language and tokenizer version, kept current by signed changes.

Every batch of changes is one folder of signed rows per document and one of their sums. A
new, revised or deleted document first takes back what earlier batches hold for it, then
adds its new count, if any. Totals are the sum of all batches' sums. A batch that is
committed again replaces its own folders, so retries change nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from murmuration.sources.workspace import job_dir

from .batches import map_column
from .tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GROUP = ["source", "lang", "version"]
_ENTRIES = "doc_id long, source string, lang string, version string, docs long, tokens long"
_TOTALS = "source string, lang string, version string, docs long, tokens long"


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("counting", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _vocabulary(spark: SparkSession, path: str | None) -> tuple[str, Broadcast]:
    """The vocabulary's file name, and its content for the executors."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        return os.path.basename(path), spark.sparkContext.broadcast(file.read())


def token_ids(docs: DataFrame, name: str, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id`` and, as ``name``, the token ids of ``text``; a NULL text has NULL ids.

    The path defaults as in ``count_tokens``.
    """
    _, vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    def encoder() -> Callable[[str], np.ndarray]:
        encode = _encoding(vocabulary.value).encode_to_numpy
        return lambda text: encode(text, disallowed_special=()).astype(np.int32)

    return map_column(docs, "text", name, ArrayType(IntegerType()), encoder, ["doc_id"])


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id, source, lang, version, tokens`` of every row; a NULL text has no tokens.

    ``version`` is the vocabulary's file name. The path defaults to the byte-level
    vocabulary in the folder TOKENIZER_DIR names.
    """
    version, vocabulary = _vocabulary(docs.sparkSession, vocabulary_path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(vocabulary.value).encode_ordinary
        return pd.Series([0 if not t else len(encode(t)) for t in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("version"), count("text").alias("tokens"))


def commit_batch(root: str, batch: int, changes: DataFrame) -> None:
    """Apply one numbered batch of changes to the totals under ``root``.

    ``changes`` has the columns of ``count_tokens``: the documents' new counts, with NULL
    ``tokens`` for a deleted document. Batches are numbered in the order they apply.
    Rows that share an id in one batch all count; a later change of that id replaces them
    all. A document without an id can be added but not changed. NULL sources and languages
    are groups of their own.
    """
    spark = changes.sparkSession
    keys = ["doc_id", "version"]
    added = changes.where(F.col("tokens").isNotNull()).select(*keys, "source", "lang", F.lit(1).cast("long").alias("docs"), "tokens")
    if batch > 0 and (held := _read(spark, root, "entries", _ENTRIES, batch)) is not None:
        touched = changes.select(*keys).distinct()
        before = held.join(touched, keys).groupBy(*keys, "source", "lang").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        undone = before.where("docs != 0 or tokens != 0").withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")})
        added = added.unionByName(undone)
    entries = f"{root}/entries/batch={batch}"
    added.select("doc_id", *_GROUP, "docs", "tokens").write.mode("overwrite").parquet(entries)
    sums = spark.read.schema(_ENTRIES).parquet(entries).groupBy(*_GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{root}/totals/batch={batch}")


def _read(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None) -> DataFrame | None:
    """All batches of ``table``, or those before one; None if there are none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    rows = spark.read.schema(f"{schema}, batch long").parquet(f"{root}/{table}")
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``source, lang, version, docs, tokens`` over all committed batches, without empty groups."""
    rows = _read(spark, root, "totals", _TOTALS)
    if rows is None:
        return spark.createDataFrame([], _TOTALS)
    return rows.groupBy(*_GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0 or tokens != 0")


def token_totals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Count the tokens of every document as the first batch of a rollup, and return its totals."""
    root = job_dir(spark, "token-counts", root)
    commit_batch(root, 0, count_tokens(read_table(spark, base_dir, "documents")))
    return totals(spark, root)
