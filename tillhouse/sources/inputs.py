"""Read a data folder: one Parquet file or folder per raw table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.files import join
from tillhouse.sources.schemas import INPUT_SCHEMAS

_BATCH_BYTES = 256 * 2**30


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return join(data_dir, f"{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def file_stream_reader(spark: SparkSession, **options: object) -> DataStreamReader:
    """Create a file stream reader with a micro-batch size limit that ``options`` can override.

    ``maxFileAge`` is raised because Spark otherwise ignores files a week older than the newest.
    """
    batch_limit = (
        {} if "maxFilesPerTrigger" in options else {"maxBytesPerTrigger": _BATCH_BYTES}
    )
    return spark.readStream.options(
        **{"maxFileAge": "36500d", **batch_limit, **options}
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, **options: object
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = file_stream_reader(spark, **options).schema(INPUT_SCHEMAS[table])
    # A file stream requires a folder or a glob. Use a glob so that a single file also matches.
    return reader.parquet(input_path(data_dir, f"{{{table}}}"))
