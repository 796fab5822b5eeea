"""Limit the input split size for tasks that must buffer all the rows they read.

A sale takes five to ten bytes in a Parquet file and a few hundred in a sort, so one of Spark's
default 128 MB splits expands to several gigabytes.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SORT_SPLIT_BYTES_KEY = "spark.tillhouse.maxSortSplitBytes"
_DEFAULT_SORT_SPLIT_BYTES = 8 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Matches the number of small files that fit in one split under Spark's defaults.
_FILES_PER_SPLIT = 32

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def get_sort_split_bytes(spark: SparkSession) -> int:
    """Return the maximum split size, in bytes, for a task that sorts its input."""
    return int(spark.conf.get(SORT_SPLIT_BYTES_KEY, str(_DEFAULT_SORT_SPLIT_BYTES)))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at ``get_sort_split_bytes``.

    Split size is a session-level setting, so scans in other threads are also affected. Contexts
    may overlap; the original settings are restored when the last one exits.
    """
    split_bytes = get_sort_split_bytes(spark)
    limits = {
        _MAX_PARTITION_BYTES_KEY: split_bytes,
        _OPEN_COST_KEY: split_bytes // _FILES_PER_SPLIT,
    }
    with _lock:
        if not _active_contexts[spark]:
            _saved_settings[spark] = {key: spark.conf.get(key, None) for key in limits}
            for key, limit in limits.items():
                spark.conf.set(key, min(limit, _parse_bytes(spark.conf.get(key))))
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, value in _saved_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    """Convert a Spark size string, such as 4096, 4096b, 256k or 128MB, to a byte count."""
    text = size.strip().lower().removesuffix("b")
    return int(text.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(text[-1]) + 1)
