"""Exact order statistics per group without gathering a group in one task.

``kth_smallest`` finds, for every group, the k-th smallest value of a BIGINT column by
radix selection over four 16-bit digits. Each round counts values per (group, digit) --
partial aggregation bounds the shuffle by 65,536 digits per group, whatever the group's
size -- then keeps the digit whose cumulative count reaches k and narrows k. A group that
holds a third of all rows costs the same per-task memory as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.sources import workspace

_SIGN = -(1 << 63)
_DIGIT_BITS = 16
_ROUNDS = 64 // _DIGIT_BITS


def kth_smallest(df: DataFrame, group: list[str], value: str, targets: DataFrame) -> DataFrame:
    """Group columns plus ``value``: the ``k``-th smallest (1-based) ``value`` of each group.

    ``df`` is scanned once per round, so pass a materialised table. ``targets`` holds the group columns and ``k``; groups whose k exceeds their row count
    get no row. NULL values are ignored; NULL group keys are matched null-safely.
    """
    # Unsigned order of a signed long: flip the sign bit.
    keyed = df.where(F.col(value).isNotNull()).select(*group, (F.col(value).bitwiseXOR(F.lit(_SIGN))).alias("_u"))
    state = workspace.checkpoint(targets.select(*group, F.col("k").cast("bigint").alias("_k"), F.lit(0).cast("bigint").alias("_prefix")))
    for r in range(_ROUNDS):
        shift = 64 - _DIGIT_BITS * (r + 1)
        high_shift = shift + _DIGIT_BITS
        cond = [keyed[g].eqNullSafe(state[g]) for g in group]
        if r > 0:
            cond.append(F.shiftrightunsigned(keyed["_u"], high_shift) == state["_prefix"])
        live = keyed.join(state, cond, "left_semi")
        digit = F.shiftrightunsigned(F.col("_u"), shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))
        hist = live.groupBy(*group, digit.alias("_d")).agg(F.count("*").alias("_n"))
        w = Window.partitionBy(*group).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_n").over(w))
        joined = hist.join(state, [hist[g].eqNullSafe(state[g]) for g in group]).select(
            *[hist[g] for g in group], "_d", "_n", "_cum", "_k", "_prefix"
        )
        chosen = joined.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
        state = workspace.checkpoint(
            chosen.select(
                *group,
                (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k"),
                F.shiftleft(F.col("_prefix"), _DIGIT_BITS).bitwiseOR(F.col("_d")).alias("_prefix"),
            )
        )
    return state.select(*group, F.col("_prefix").bitwiseXOR(F.lit(_SIGN)).alias(value))
