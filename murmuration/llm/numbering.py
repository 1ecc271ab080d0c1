"""Keys of single rows, and gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .tables import free_name

BUCKETS = 256


def store_with_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a stored table with a key of its own for every row, in the new column ``name``.

    The key tells rows apart that share an id, have none or are equal. It is stored, as it
    could differ each time it is computed.
    """
    return checkpoint(df.withColumn(name, F.monotonically_increasing_id()))


def number_rows(df: DataFrame, group: str, keys: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the new column ``name``.

    A group is cut into ``BUCKETS`` hash buckets of its ``keys``, so a group that holds most
    rows is still numbered by many tasks. The position of a row is its place in its bucket
    plus the sizes of the buckets before it; the order therefore looks random but is the
    same in every run.
    """
    bucket, place, offset = (free_name(df, n) for n in ("_bucket", "_place", "_offset"))
    df = df.withColumn(bucket, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, bucket).agg(F.count("*").alias(offset))
        .select(group, bucket, F.coalesce(F.sum(offset).over(before), F.lit(0)).alias(offset))
    )
    inside = Window.partitionBy(group, bucket).orderBy(*keys)
    return (
        df.withColumn(place, F.row_number().over(inside) - 1)
        .join(offsets, [group, bucket])
        .withColumn(name, F.col(place) + F.col(offset))
        .drop(bucket, place, offset)
    )
