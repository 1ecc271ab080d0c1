"""Reading the tables this package works on, and naming working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def replace_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns named like the result columns in ``names`` (case ignored)."""
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])
