"""Versioned Parquet tables with atomic commits.

Overwriting in place deletes the old rows before the new ones are durable. Instead, each write goes
to a new subfolder. Once Spark finishes, a numbered manifest in ``_versions`` lists the subfolders
that now make up the table. Readers use the latest manifest and never see an incomplete write. Only
one job may write to a table at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder, ManagedFolder, join
from tillhouse.sources.scratch import materialized
from tillhouse.sources.splits import small_splits, get_sort_split_bytes

_WRITE_PREFIX = "write"


@dataclass(frozen=True)
class Layout:
    """A table layout: partitioned by the integer column ``partition_by``, sorted by ``sort_by``.

    Rows are sorted within each file. A ``large`` table has about as many rows as its source, so
    the source is read in splits that are small enough to sort.
    """

    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    large: bool = False

    @property
    def order(self) -> list[str]:
        """The partition column, if any, followed by the sort columns."""
        return [name for name in (self.partition_by, *self.sort_by) if name]


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    ``notes`` holds job metadata, committed atomically with the data. ``rows_written`` is the total
    number of rows written since the table was last replaced.
    """

    number: int = 0
    schema: Mapping[str, Any] = field(default_factory=dict)
    folders: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    rows_written: int = 0


class StoredTable:
    """Read and write the table at ``path``. Each write returns the number of rows written.

    To keep long-running streams from accumulating old data, writes made through this instance are
    deleted after being unreferenced for ``grace_seconds``. No other files are ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        grace_seconds: int = 3600,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._grace_seconds = grace_seconds
        self._on_change = on_change
        self._versions = Folder(spark, join(path, "_versions"))
        self._seen = Version()
        self._last_used: dict[ManagedFolder, float] = {}

    def version(self) -> Version:
        """Return the current version, which is numbered 0 until the first write is committed."""
        version_number, step = self._seen.number, 1
        while step:
            if self._versions.has(f"{version_number + step}.json"):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._seen.number:
            self._seen = self._version_at(version_number)
        return self._seen

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def note(self, key: str, default: Any = None) -> Any:
        """Return the current version's metadata value for ``key``, or ``default``."""
        return self.version().notes.get(key, default)

    def folders(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        return [join(self.path, folder) for folder in self.version().folders]

    def only_grew_since(self, version_number: int) -> bool:
        """Return whether all files of the given version are still part of the table."""
        return version_number > 0 and set(
            self._version_at(version_number).folders
        ) <= set(self.version().folders)

    def read(self, added_since: int = 0) -> DataFrame:
        """Read a snapshot of the current rows, or of those written after version ``added_since``."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no finished table is stored at {self.path}")
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        excluded = set(self._version_at(added_since).folders)
        paths = [
            join(self.path, folder)
            for folder in version.folders
            if folder not in excluded
        ]
        return reader.parquet(*paths).selectExpr(*schema.names)

    def select_statement(self) -> str:
        """Build SQL that reads the current version in a single scan, for a persistent view."""
        dtypes = dict(self.read().dtypes)
        folders = self.version().folders
        if not folders:
            null_columns = ", ".join(
                f"NULL::{dtype} AS {name}" for name, dtype in dtypes.items()
            )
            return f"SELECT {null_columns} WHERE false"
        columns = {name: name for name in dtypes}
        if partition_col := self.layout.partition_by:
            value = "regexp_extract(_metadata.file_path, '=([^/=]*)/[^/]*$')"
            columns[partition_col] = (
                f"try_cast({value} AS {dtypes[partition_col]}) AS {partition_col}"
            )
        pattern = join(
            Folder(self.spark, self.path).uri(), "{" + ",".join(folders) + "}"
        )
        return f"SELECT {', '.join(columns.values())} FROM parquet.`{pattern}`"

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the table with ``rows`` and replace all job metadata with ``notes``."""
        return self._write([rows], self.version(), Version(notes=notes))

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append ``rows``, creating the table if it does not exist."""
        return self.replace_partitions(rows, [], **notes)

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[int], **notes: Any
    ) -> int:
        """Overwrite the given partitions with ``rows``, leaving all other files unchanged."""
        return self.replace_in_parts([rows], partition_values, **notes)

    def replace_in_parts(
        self, dfs: Sequence[DataFrame], partition_values: Collection[int], **notes: Any
    ) -> int:
        """Like ``replace_partitions``, but write one or more ``dfs`` in order and commit once."""
        current = self.version()
        for df in dfs:
            if (
                current.number
                and df.columns != StructType.fromJson(current.schema).names
            ):
                raise ValueError(
                    f"the columns {df.columns} are not those stored at {self.path}"
                )
        replaced_suffixes = tuple(
            f"/{self.layout.partition_by}={value}" for value in partition_values
        )
        retained_folders = [
            folder
            for folder in current.folders
            if not folder.endswith(replaced_suffixes)
        ]
        notes = {**current.notes, **notes}
        return self._write(
            dfs, current, replace(current, folders=retained_folders, notes=notes)
        )

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        keep: Column | None = None,
        **notes: Any,
    ) -> int:
        """Upsert ``changes_df`` on ``keys``, rewriting only the affected partitions.

        A change that fails the ``keep`` predicate deletes the matching rows and is not inserted.
        The keys must be non-null and must determine the partition.
        """
        keep = lit(True) if keep is None else keep
        if not self.exists():
            return self.replace(changes_df.filter(keep), **notes)
        partition_col = self.layout.partition_by
        with materialized(changes_df) as source_df:
            affected_partitions = [
                row[0] for row in source_df.select(partition_col).distinct().collect()
            ]
            target_df = self.read().filter(col(partition_col).isin(affected_partitions))
            unchanged_df = target_df.join(source_df, list(keys), "left_anti")
            merged_df = (
                source_df.filter(keep)
                .unionByName(unchanged_df)
                .hint("rebalance", partition_col)
            )
            return self.replace_partitions(merged_df, affected_partitions, **notes)

    def compact(self) -> int:
        """Compact small files in a single write without a shuffle, preserving rows and metadata."""
        return self.replace(self.read(), **self.version().notes)

    def stale_folders(self) -> list[str]:
        """List folders left by superseded or aborted writes. Valid only while no job is writing."""
        current_folders = set(self.version().folders)
        in_use = _get_write_folders(current_folders)
        stale = []
        for write_folder in Folder(self.spark, self.path).names():
            if (
                write_folder.startswith(f"{_WRITE_PREFIX}=")
                and write_folder not in in_use
            ):
                stale.append(write_folder)
            elif write_folder in in_use and self.layout.partition_by:
                stale.extend(
                    sorted(set(self._folders_of(write_folder)) - current_folders)
                )
        return [join(self.path, folder) for folder in stale]

    def publish(self, version: Version) -> None:
        """Commit ``version`` as current. Fail if another job committed that number first."""
        self._versions.write_new_text(
            f"{version.number}.json", json.dumps(asdict(version))
        )

    def _version_at(self, version_number: int) -> Version:
        if not version_number:
            return Version()
        return Version(**json.loads(self._versions.read_text(f"{version_number}.json")))

    def _write(self, dfs: Sequence[DataFrame], current: Version, base: Version) -> int:
        """Write ``dfs`` and commit them on top of ``base`` as the version after ``current``."""
        version_number = current.number + 1
        schema = dfs[0].schema.jsonValue()
        target = ManagedFolder(
            self.spark, self.path, f"{_WRITE_PREFIX}={version_number}"
        )
        row_count = sum(self._add_files(df, target) for df in dfs)
        folders = [*base.folders, *self._folders_of(target.name)]
        self.publish(
            Version(
                version_number,
                schema,
                folders,
                base.notes,
                base.rows_written + row_count,
            )
        )
        self._on_change()
        self._last_used[target] = time.monotonic()
        self._expire_own_writes(in_use=_get_write_folders([*folders, *current.folders]))
        return row_count

    def _add_files(self, rows: DataFrame, target: ManagedFolder) -> int:
        layout, observation = self.layout, Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        sorted_df = (
            observed_df.sortWithinPartitions(*layout.order)
            if layout.order
            else observed_df
        )
        # Keep row groups small: files split only between them, and the next layer may need to sort.
        writer = sorted_df.write.option(
            "parquet.block.size", get_sort_split_bytes(self.spark) // 2
        )
        with small_splits(self.spark) if layout.large else nullcontext():
            writer.parquet(target.path, mode="append", partitionBy=layout.partition_by)
        return observation.get["rows"]

    def _folders_of(self, write_folder: str) -> list[str]:
        if not self.layout.partition_by:
            return [write_folder]
        names = Folder(self.spark, join(self.path, write_folder)).names()
        return [
            join(write_folder, name)
            for name in names
            if name.startswith(self.layout.partition_by)
        ]

    def _expire_own_writes(self, in_use: Collection[str]) -> None:
        now = time.monotonic()
        for write_folder, last_used in list(self._last_used.items()):
            if write_folder.name in in_use:
                self._last_used[write_folder] = now
            elif now - last_used >= self._grace_seconds:
                write_folder.remove()
                del self._last_used[write_folder]


def _get_write_folders(folders: Collection[str]) -> set[str]:
    return {folder.split("/")[0] for folder in folders}
