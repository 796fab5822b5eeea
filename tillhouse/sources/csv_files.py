"""Read incoming CSV files as string columns, preserving malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.sources.files import Folder
from tillhouse.sources.workers import map_batches

log = logging.getLogger("tillhouse")

MALFORMED_LINE = "_malformed_line"
CRLF = "\r\n"

# Matches a quoted or unquoted field and its trailing comma, anchored at the previous match's end.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def read_csv_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str = CRLF
) -> DataFrame:
    """Read all lines of the files at ``path`` for ``parse_csv_lines``. Large files are split.

    Pass ``spark.read`` or ``spark.readStream``. Only ``line_sep`` terminates a line, so a bare CR
    or LF stays inside its field. A file that does not contain ``line_sep`` is instead read by a
    single task and split on LF during parsing.
    """
    text = col("value")
    metadata = col("_metadata")
    # The reader strips the three-byte byte order mark (BOM), if present.
    is_whole_file = (metadata.file_size - octet_length(text)).isin(0, 3)
    # Spark reports the name URI-encoded. Escape plus signs so they are not decoded as spaces.
    file_name = url_decode(replace(metadata.file_name, lit("+"), lit("%2B")))
    return reader.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        text.alias("line"),
        file_name.alias("_source_file"),
        when(metadata.file_block_start == 0, xxhash64(metadata.file_path))
        .otherwise(0)
        .alias("opened"),
        is_whole_file.alias("is_whole_file"),
    )


def parse_csv_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``lines`` into the columns ``fields`` and ``_source_file``, preserving read order.

    Skips exactly one header line per file, and any line that is empty or contains only spaces.
    Empty fields become null; other values are unquoted but otherwise unchanged. A line with the
    wrong field count or invalid quoting is stored verbatim in ``MALFORMED_LINE``.
    """
    line, parts = col("line"), col("parts")
    marked = map_batches(
        lines, _mark_first_lines, f"{lines.schema.toDDL()}, is_first boolean"
    )
    lf_lines = when(col("is_first") & col("is_whole_file"), split(line, "\n"))
    data_lines = (
        marked.select(
            "_source_file", "is_first", posexplode(lf_lines.otherwise(array(line)))
        )
        .filter("(pos > 0 OR NOT is_first) AND trim(col) != ''")
        .select(
            "_source_file", col("col").alias("line"), _split(col("col")).alias("parts")
        )
    )
    is_well_formed = array_size(parts).eqNullSafe(len(fields))
    return data_lines.select(
        *(nullif(get(parts, i), lit("")).alias(name) for i, name in enumerate(fields)),
        when(~is_well_formed, line).alias(MALFORMED_LINE),
        "_source_file",
    )


def check_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Check for names starting with a dot or an underscore, which Spark silently skips.

    Raises ``ValueError`` for hidden CSV files. Logs other hidden paths, such as partial uploads.
    """
    hidden_paths = Folder(spark, path).hidden_paths()
    if hidden_csvs := [
        entry for entry in hidden_paths if entry.lower().endswith(".csv")
    ]:
        raise ValueError(
            f"rename these files without their leading '.' or '_': {hidden_csvs}"
        )
    for entry in hidden_paths:
        log.warning("%s is hidden by its name and is not loaded", entry)


def _mark_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag first lines by detecting file boundaries in a task, as Spark has no line numbers."""
    file_ids = [0]
    for batch in batches:
        file_ids = np.append(file_ids[-1], batch["opened"])
        is_first = (file_ids[1:] != file_ids[:-1]) & (file_ids[1:] != 0)
        yield batch.append_column("is_first", pa.array(is_first))


def _split(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        regexp_replace(terminated_line, _FIELD_PATTERN, "") == "",
        transform(regexp_extract_all(terminated_line, lit(_FIELD_PATTERN)), unquote),
    )
