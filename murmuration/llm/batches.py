"""Running a Python function over one column in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

PIECE_BYTES = 2_000_000


def _pieces(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that hold about ``PIECE_BYTES`` each, but at least one row."""
    if pa.types.is_list(column.type):
        sizes = pc.multiply(pc.list_value_length(column), 4)
    else:
        sizes = pc.binary_length(column)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero(np.diff(ends // PIECE_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(ends)]):
        yield int(start), int(end - start)


def _values(column: pa.Array) -> list:
    """The values of ``column`` as Python objects. The numbers of all its lists are converted at once."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)):
        return column.to_pylist()
    numbers = column.flatten()
    if numbers.null_count:
        return column.to_pylist()
    flat = numbers.to_numpy().tolist()
    ends = np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    there = column.is_valid().to_pylist()
    return [flat[start:end] if valid else None for start, end, valid in zip([0, *ends], ends, there)]


def map_column(df: DataFrame, source: str, name: str, kind: DataType, prepare: Callable[[], Callable], keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) and the new column ``name``.

    ``prepare`` runs once per task and gives the function of one ``source`` value; NULL gives
    NULL. A batch of rows is worked through and sent back in small pieces, so memory
    doesn't grow with the batch.
    """
    keep = df.columns if keep is None else keep
    schema = StructType([*[df.schema[c] for c in keep], StructField(name, kind)])
    rows = df.select(*[df[c] for c in keep], df[source].alias("_source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        function, target = prepare(), to_arrow_type(kind)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for start, length in _pieces(column):
                values = [None if v is None else function(v) for v in _values(column.slice(start, length))]
                others = batch.slice(start, length).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, pa.array(values, target)], names=[*keep, name])

    return rows.mapInArrow(run, schema)
