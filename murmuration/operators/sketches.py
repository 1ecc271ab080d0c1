"""Heavy hitters of a key column: which keys hold at least a given share of all rows.

Counting is a grouped count with map-side partial aggregation, so each task ships one
partial count per key it saw and a key holding a third of the rows costs one row per
task in the shuffle. Shares are therefore exact, well inside the allowed estimate error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """``(key, est_share)`` for every key whose share of rows is at least ``min_share``."""
    total = df.agg(F.count("*")).scalar()
    counts = df.groupBy(key).agg(F.count("*").alias("n"))
    return counts.select(key, (F.col("n") / total).alias("est_share")).where(F.col("est_share") >= min_share)
