"""Process Spark partitions with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sources.workers import map_batches

# Small enough for the arrays derived from a slice to fit in the CPU cache.
_SLICE_LENGTH = 2**19


def pieces(
    batches: Iterable[pa.RecordBatch], column: str | int, length: int = _SLICE_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``length`` bytes or list items of ``column``."""
    for batch in batches:
        values = batch.column(column)
        size_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(size_fn(values).fill_null(0).to_numpy(), dtype=np.int64) // length
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
    *,
    keep_inputs: bool = False,
    piece_length: int = _SLICE_LENGTH,
) -> DataFrame:
    """Apply ``func`` to ``input_cols`` as Arrow arrays and append the ``output_ddl`` columns.

    Input columns are dropped unless ``keep_inputs`` is set. Batches are sliced by the size of the
    first input column. Output columns replace existing columns of the same name.
    """
    new_fields = StructType.fromDDL(output_ddl)
    retained_df = df.drop(*new_fields.names, *([] if keep_inputs else input_cols))
    names = [name.lower() for name in df.columns]
    input_idx = [names.index(name) for name in input_cols]
    retained_idx = [
        index for index, name in enumerate(df.columns) if name in retained_df.columns
    ]
    schema = StructType([*retained_df.schema, *new_fields])

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, input_idx[0], piece_length):
            outputs = func(*batch.select(input_idx).columns)
            yield pa.record_batch(
                [*batch.select(retained_idx).columns, *outputs], names=schema.names
            )

    # Rename columns by position so that the caller's names cannot cause ambiguous references.
    return map_batches(
        df.toDF(*(f"_{index}" for index in range(len(names)))), add_columns, schema
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
