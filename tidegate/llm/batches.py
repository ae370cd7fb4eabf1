"""Apply Python functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

# Spark's batches can hold tens of megabytes, and intermediate arrays are many times larger than the
# input text. Batches are split into chunks of about this many bytes or list elements, plus one row.
_PART_SIZE = 1 << 18


class RowError(ValueError):
    """Raised when a row cannot be fully processed. ``row`` is its index within the batch."""

    def __init__(self, row: int, reason: object) -> None:
        super().__init__(str(reason))
        self.row = row


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence[Any]],
    result_ddl: str,
) -> DataFrame:
    """Replace the string or array column ``input_col`` with the columns computed by ``func``.

    ``result_ddl`` is the schema of the new columns. ``func`` returns one sequence per column, with
    one value per row. All other columns pass through unless a new column has the same name.

    Invalid UTF-8 in a string column is first replaced with U+FFFD. A :class:`RowError` fails the
    job and reports the value of the row's first pass-through column, which is usually its ID.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    num_results = len(result_schema)
    lower_names = [name.lower() for name in df.columns]
    input_index = lower_names.index(input_col.lower())
    passthrough = [
        i
        for i, name in enumerate(lower_names)
        if i != input_index and name not in result_schema.names
    ]
    before = [i for i in passthrough if i < input_index]
    after = [i for i in passthrough if i > input_index]
    fields = [
        *(df.schema[i] for i in before),
        *result_schema,
        *(df.schema[i] for i in after),
    ]
    positional_names = _positional_column_names(len(passthrough) + num_results)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batches, input_index):
            try:
                results = zip(func(chunk.column(input_index)), arrow_types, strict=True)
            except RowError as error:
                row_labels = (
                    f"{lower_names[i]} {chunk.column(i)[error.row]}"
                    for i in passthrough
                )
                raise ValueError(f"{next(row_labels, 'A row')}: {error}") from error
            columns = [pa.array(values, arrow_type) for values, arrow_type in results]
            columns = [*map(chunk.column, before), *columns, *map(chunk.column, after)]
            yield pa.RecordBatch.from_arrays(columns, positional_names)

    # Use positional names internally to support arbitrary column names.
    schema = StructType()
    for positional_name, field in zip(positional_names, fields):
        schema.add(positional_name, field.dataType)
    renamed_df = df.toDF(*_positional_column_names(len(lower_names)))
    if isinstance(df.schema[input_index].dataType, StringType):
        renamed_df = renamed_df.withColumn(
            renamed_df.columns[input_index], F.make_valid_utf8(renamed_df[input_index])
        )
    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *(field.name for field in fields)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row i holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _positional_column_names(count: int) -> list[str]:
    return [f"_{i}" for i in range(count)]


def _parts(
    batches: Iterable[pa.RecordBatch], column_index: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(column_index)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_func(values).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // _PART_SIZE
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
