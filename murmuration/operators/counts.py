"""Applying emitted per-language counts to stored count tables.

A running count in update mode emits, per micro-batch, the changed keys with their running
totals. Two ways to apply them:

* ``replace`` -- the stored value becomes the latest emitted total (right for totals);
* ``add``     -- the emitted value is added to the stored one (right for per-batch deltas;
                 on running totals it over-counts, as an additive sink does).

Either way a batch delivered twice is applied once: updates are stored with their run and
batch ids and a replay replaces the earlier delivery, so the table, read as an
aggregate over all batches, is unchanged by replays and by row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_totals(updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``replace`` semantics: per key, the count from the highest batch id that lists it."""
    keys = keys or ["run_id", "language"]
    return updates.groupBy(*keys).agg(F.max_by("count", "batch_id").alias("count"))


def upsert_language_counts_replace(updates: DataFrame) -> DataFrame:
    """Each run's count table after applying its emitted totals by replacement."""
    return latest_totals(updates.distinct(), ["run_id", "language"])


UPSERT_LANGUAGE_COUNTS_REPLACE_SQL = """
SELECT run_id, language, arg_max(count, batch_id) AS count
FROM (SELECT DISTINCT * FROM count_updates) GROUP BY run_id, language
"""


def upsert_language_counts_add(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored counts plus the sum of every distinct delivered batch's emitted values."""
    added = updates.distinct().groupBy("language").agg(F.sum("count").alias("added"))
    base = stored.select("language", F.col("count").alias("stored"))
    joined = base.join(added, base["language"].eqNullSafe(added["language"]), "full_outer")
    return joined.select(
        F.coalesce(base["language"], added["language"]).alias("language"),
        (F.coalesce("stored", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("bigint").alias("count"),
    )


UPSERT_LANGUAGE_COUNTS_ADD_SQL = """
WITH a AS (SELECT language, sum(count) AS added FROM (SELECT DISTINCT * FROM count_updates) GROUP BY language)
SELECT coalesce(s.language, a.language) AS language, CAST(coalesce(s.count, 0) + coalesce(a.added, 0) AS BIGINT) AS count
FROM language_counts s FULL OUTER JOIN a ON s.language IS NOT DISTINCT FROM a.language
"""
