"""Replay-safe micro-batch sinks for ``foreachBatch``.

Structured Streaming may hand the same micro-batch to ``foreachBatch`` twice (after a
failure between the write and the commit). These sinks make that harmless: each batch's
rows are written to ``<path>/batch_id=<n>``, replacing whatever an earlier attempt of the
same batch wrote, and the table is read as a deterministic aggregate over all batch
folders. The folders are also the record of which batches were applied.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchFolderSink:
    """``foreachBatch`` callable writing each micro-batch to its own overwritten folder.

    ``prepare`` turns the micro-batch into the rows to store (default: as they are).
    ``after`` is called with the batch id once the folder is written, for follow-up work
    such as materialising the current table.
    """

    def __init__(
        self,
        path: str,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        after: Callable[[SparkSession, int], None] | None = None,
    ):
        self.path = path
        self.prepare = prepare
        self.after = after

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        rows = self.prepare(df) if self.prepare else df
        rows.write.mode("overwrite").parquet(self.batch_path(batch_id))
        if self.after:
            self.after(df.sparkSession, batch_id)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path`` with a ``batch_id`` column; empty when none exists yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), False)])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as e:  # no batch written yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise


def store_delivery(rows: DataFrame, path: str, batch_keys: list[str]) -> DataFrame:
    """Store ``rows``, which may hold many batches, in one new folder; returns the rows of all stored batches.

    ``batch_keys`` name a batch. One that was delivered before counts as delivered last, so
    delivering it again changes nothing. The number of folders grows with the deliveries,
    not with the batches.
    """
    spark, schema = rows.sparkSession, rows.schema
    stored = T.StructType([*schema.fields, T.StructField("delivery", T.LongType())])
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    last = None
    if location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location):
        last = spark.read.schema(stored).parquet(path).agg(F.max("delivery")).first()[0]
    delivery = 0 if last is None else last + 1
    rows.write.mode("overwrite").parquet(os.path.join(path, f"delivery={delivery}"))
    newest = F.max("delivery").over(Window.partitionBy(*batch_keys))
    every = spark.read.schema(stored).parquet(path).withColumn("newest", newest)
    return every.where("delivery = newest").select(*schema.names)


def latest_by_key(batches: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the values from the highest batch id that lists it (``replace`` upsert)."""
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def read_version(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
    """The table version written for ``batch_id`` under ``path``, or None if there is none."""
    try:
        return spark.read.schema(schema).parquet(os.path.join(path, f"batch_id={batch_id}"))
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
