"""Audit columns for the raw layer: a gapless row id, the load timestamp and the source file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    localtimestamp,
    raise_error,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialized

# Large enough to broadcast the offsets of four million files, at two longs each.
_MAX_OFFSET_BYTES = 64 * 2**20


@contextmanager
def audit_columns(
    files: DataFrame,
    fields: Sequence[Column | str],
    source_file: Column,
    ids_after: int = 0,
) -> Iterator[DataFrame]:
    """The ``fields`` of whole Parquet files with audit columns, to be stored within the block.

    A row's id is its position in its file plus the rows of all earlier files. Only those counts are
    shuffled, and since the files never change, a retried task gives every row the same id again.
    """
    df = files.select(
        *fields,
        source_file.alias("_source_file"),
        xxhash64("_metadata.file_path").alias("_file"),
        (col("_metadata.row_index") + 1).alias("_position"),
    )
    row_count = when(count("*") == F.max("_position"), count("*")).otherwise(
        raise_error("row ids need whole Parquet files, without a filter")
    )
    file_offset = F.sum("size").over(Window.orderBy("_file")) - col("size")
    file_row_counts = df.groupBy("_file").agg(row_count.alias("size"))
    with materialized(
        file_row_counts.select("_file", file_offset.alias("_offset"))
    ) as offsets:
        yield join_lookup(df, offsets, ["_file"], "left", _MAX_OFFSET_BYTES).select(
            *df.columns[: len(fields)],
            (col("_offset") + col("_position") + ids_after).alias("_row_id"),
            localtimestamp().alias("_loaded_at"),
            "_source_file",
        )
