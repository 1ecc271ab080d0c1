"""Parsing the stream consumer's timing log lines.

A line such as ``Batch 3: 4.92 seconds`` becomes ``(batch_id=3, seconds=4.92)``. The rule:
strip surrounding white space, split on every ``:``, take the second white-space separated
word of the first piece as an integer and the first word of the second piece as a decimal
number. The words ``Batch`` and ``seconds`` are not checked, so ``Run 7 : 3 ms`` reads as
``(7, 3.0)``. Each field is NULL on its own when missing or unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_EDGES = r"^\s+|\s+$"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NOT_A_NUMBER = r"^[+-]?(?i)nan$"
INFINITE = r"^[+-]?(?i)(inf|infinity)$"


def _words(piece: Column) -> Column:
    stripped = F.regexp_replace(piece, WHITESPACE_EDGES, "")
    return F.when(stripped != "", F.split(stripped, r"\s+"))


def parse_batch_id(line: Column) -> Column:
    pieces = F.split(F.regexp_replace(line, WHITESPACE_EDGES, ""), ":")
    word = F.get(_words(F.get(pieces, 0)), 1)
    return F.when(word.rlike(INTEGER), word.try_cast("bigint"))


def parse_seconds(line: Column) -> Column:
    pieces = F.split(F.regexp_replace(line, WHITESPACE_EDGES, ""), ":")
    word = F.get(_words(F.get(pieces, 1)), 0)
    sign = F.when(word.startswith("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return (
        F.when(word.rlike(DECIMAL), word.try_cast("double"))
        .when(word.rlike(NOT_A_NUMBER), F.lit(float("nan")))
        .when(word.rlike(INFINITE), sign * F.lit(float("inf")))
    )


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
