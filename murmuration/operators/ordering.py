"""Row numbers in a given order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint


def number_rows(df: DataFrame, order: list[str], name: str, group: list[str] | None = None) -> DataFrame:
    """``df`` with a number from 0 without gaps for each row, in ``order``, inside each ``group``.

    The rows are sorted into ranges that are numbered side by side, each from where the
    ranges before it end. Rows that are equal in ``order`` are numbered in any order.
    """
    group = group or []
    ranged = checkpoint(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    # One row per range and group; the constant keeps a window over all ranges explicit.
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*group, "_range").count().select(*group, "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_range").orderBy(*order)
    placed = ranged.withColumn(name, F.row_number().over(inside) - 1).join(starts, [*group, "_range"])
    return placed.withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start")
