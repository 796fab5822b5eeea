"""Export CSV files to a stable path for dashboard tools that read flat files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder, ManagedFolder, join

# UTF-8 with a header; quotes inside a quoted field are escaped by doubling.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use a null sentinel that never occurs in the data (two Unicode noncharacters), so an unquoted
# empty field still reads as null while a quoted one remains an empty string.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\ufdd0\ufdd1"}


class CsvExport:
    """A CSV export stored as numbered files (``<name>-00000.csv``, ...) in ``<root>/<name>``.

    Nulls are written as empty fields and empty strings are quoted, so readers can tell them apart.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self._spark = spark
        self._root = root
        self._name = name
        self.path = join(root, name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the export with ``rows``, preserving their order.

        All rows are written to a staging directory, then each file is replaced atomically. Stale
        files are truncated to the header rather than deleted. The export as a whole is not atomic,
        so rerun it if interrupted.
        """
        staging = ManagedFolder(self._spark, self._root, "draft")
        target = Folder(self._spark, self.path)
        try:
            rows.write.options(**_WRITE_OPTIONS).csv(staging.path)
            parts = [name for name in staging.names() if name.startswith("part-")]
            parts.sort(key=lambda name: int(name.split("-")[1]))
            staged_files = {
                f"{self._name}-{i:05}.csv": part for i, part in enumerate(parts)
            }
            for name in set(target.names()) - staged_files.keys():
                if re.fullmatch(rf"{re.escape(self._name)}-\d{{5,}}\.csv", name):
                    staging.write_new_text(name, ",".join(rows.columns) + "\n")
                    staged_files[name] = name
            target.create()
            for name, staged_name in staged_files.items():
                staging.hand_over(staged_name, target, name)
        finally:
            staging.remove()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the export with ``schema``, or by default as string columns named by the header."""
        return self._spark.read.options(**_READ_OPTIONS).csv(self.path, schema)
