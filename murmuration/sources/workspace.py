"""Where jobs put the state and results they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (read
from the session), so every executor and a restarted driver see the same files. Each run
takes its own sub-folder unless the caller passes a location to resume from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the session names none."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def keep_unions_whole(spark: SparkSession) -> None:
    """Make Spark shuffle the rows of a union before it groups or joins them.

    Spark 4.1 skips that shuffle when all parts of the union are partitioned on the same
    keys, even if adaptive execution has merged the partitions of only some parts. Groups
    then fall apart, which showed as repeated rows. Every job that reads a table or stores
    one switches this shortcut off for its session.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()``, but computes ``df`` once (an
    RDD checkpoint runs the plan a second time to write its files), and the result keeps
    its schema and column statistics for the optimizer. Iterative jobs call it once per
    round, so plans stay short and a lost executor costs one round, not the whole loop. Jobs
    store many such tables, so they are compressed harder than Spark does by default.
    """
    spark = df.sparkSession
    keep_unions_whole(spark)
    path = os.path.join(checkpoint_root(spark), "murmuration", "tables", uuid.uuid4().hex)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, location: str | None = None) -> str:
    """A folder for one run of ``job``: ``location`` if given, else a fresh one under the checkpoint root."""
    if location:
        return location
    return os.path.join(checkpoint_root(spark), "murmuration", job, uuid.uuid4().hex)
