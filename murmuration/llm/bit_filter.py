"""A table of bits of fixed size that finds the rows whose key may be in a set, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmuration.sources.workspace import checkpoint

from .tables import free_name

_WORDS = 1 << 17


def _bit(keys: list[str]) -> tuple[Column, Column]:
    """The table row and the bit in it that stand for a key."""
    code = F.xxhash64(*keys)
    place = F.pmod(F.shiftrightunsigned(code, 20), F.lit(64)).cast("int")
    return F.pmod(code, F.lit(_WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bit_table(members: DataFrame, keys: list[str]) -> DataFrame:
    """A bit for every value of ``keys`` in ``members``, 64 to a row and at most 131,072 rows.

    However many members there are, the table can be broadcast. Other keys may share a bit with
    them; on huge inputs most do, so the table only saves work and never decides alone.
    """
    word, bit = _bit(keys)
    return checkpoint(members.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))


def mark_members(df: DataFrame, keys: list[str], table: DataFrame, name: str) -> DataFrame:
    """``df`` with ``name``: whether the row's ``keys`` may be in the set that ``table`` stands for."""
    word_name, bits_name = free_name(df, "_word"), free_name(df, "_bits")
    word, bit = _bit(keys)
    found = df.withColumn(word_name, word).join(F.broadcast(table.toDF(word_name, bits_name)), word_name, "left")
    return found.withColumn(name, F.coalesce(F.col(bits_name).bitwiseAND(bit) != 0, F.lit(False))).drop(word_name, bits_name)
