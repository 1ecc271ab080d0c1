"""Packing documents into token-budget batches with little padding.

Tokens are those of the byte-pair vocabulary that token counts use, plus one that ends the
document. Dynamic programming over the histogram of all lengths picks the bucket
lengths that give the least padding; inside a bucket, rows fill batches of a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .numbering import number_rows
from .tables import read_table
from .token_counts import token_ids

WINDOW = 4096  # longest row; longer documents continue in further rows
BUCKETS = 16
BATCH_TOKENS = 262_144


def best_buckets(counts: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` row lengths that pad the lengths in ``counts`` least, in total.

    ``best[j]`` is the least padded size of the j shortest lengths. One more bucket that
    ends at length j and starts after i adds length j for each row in between.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([counts[int(x)] for x in lengths], dtype=np.float64)])
    n = len(lengths)
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    starts = []
    for _ in range(min(buckets, n)):
        new, start = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            size = best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            i = int(size.argmin())
            if size[i] < new[j]:
                new[j], start[j] = size[i], i
        best = new
        starts.append(start)
    ends, j = [], n
    for start in reversed(starts):
        if start[j] >= 0:
            ends.append(int(lengths[j - 1]))
            j = int(start[j])
    return ends[::-1]


def pack_documents(
    docs: DataFrame, window: int = WINDOW, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, tokens: bool = False,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """One row per piece of a document, placed in a batch.

    Returns ``doc_id, piece, start, length, bucket_length, batch, slot`` and, if asked
    for, the ids of the piece's ``tokens`` (without the end token). A document longer than
    ``window`` tokens is cut into full windows and a remainder. ``batch`` counts from 0
    inside its bucket; a batch holds at most ``batch_tokens`` tokens, padding included. A
    NULL or empty text is one row that holds the end token; repeated rows each get a
    place; other columns are left out.
    """
    if batch_tokens < window:
        raise ValueError("batch_tokens must be at least window")
    encoded = token_ids(docs.select("doc_id", "text"), "_ids", vocabulary_path).withColumn("_ids", F.coalesce("_ids", F.array().cast("array<int>")))
    # Stored, as the texts would be encoded again for the histogram and for each numbering pass.
    pieces = checkpoint(
        encoded.select("doc_id", (F.size("_ids") + 1).cast("long").alias("_total"), *(["_ids"] if tokens else []))
    ).select("*", F.explode(F.expr(f"sequence(0L, (_total - 1) div {window})")).alias("piece"))
    start = F.col("piece") * window
    pieces = pieces.select(
        "doc_id", "piece", start.alias("start"), F.least(F.lit(window), F.col("_total") - start).cast("int").alias("length"),
        *([F.expr(f"slice(_ids, cast(piece * {window} + 1 as int), {window})").alias("tokens")] if tokens else []),
    )
    # At most `window` different lengths come to the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    bounds = F.array(*[F.lit(b) for b in best_buckets(histogram, buckets) or [window]])
    pieces = pieces.withColumn("bucket_length", F.array_min(F.filter(bounds, lambda b: b >= F.col("length"))))
    per_batch = F.expr(f"{batch_tokens} div bucket_length")
    numbered = number_rows(pieces, "bucket_length", ["doc_id", "piece", "length"], "_row")
    return numbered.select(
        "doc_id", "piece", "start", "length", "bucket_length",
        F.floor(F.col("_row") / per_batch).alias("batch"), (F.col("_row") % per_batch).cast("int").alias("slot"),
        *(["tokens"] if tokens else []),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tokens of every piece of every document, with their batch and slot."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokens=True)
