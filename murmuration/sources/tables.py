"""Reading and writing the post service's tables.

Tables are Parquet folders (or single Parquet files) named after the table, read with the
declared schema from :mod:`murmuration.schemas` so types never depend on inference. A JDBC
reader covers a relational store holding the tables; it partitions the scan
on a numeric key so every executor reads a slice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from murmuration import schemas
from murmuration.sources.workspace import keep_unions_whole


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of table ``name`` as a file stream takes it.

    A stream reads all part files of a folder. A single file only passes as a pattern, so
    its last letter becomes one.
    """
    path = table_path(base_dir, name)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    is_file = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location).isFile()
    return f"{path[:-1]}[{path[-1]}]" if is_file else path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Filters and projections applied to the result reach the Parquet scan, so a query that
    needs two columns reads two columns.
    """
    keep_unions_whole(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet; ``partition_by`` folders allow idempotent replays."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a relational table over JDBC, split into ``num_partitions`` range scans.

    Connection options (user, password, driver) come from the caller; none is stored here.
    Filters on the result are pushed into the database's ``WHERE`` clause.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write rows to a relational table from the executors, in JDBC batches."""
    df.write.jdbc(url, table, mode=mode, properties=properties)
