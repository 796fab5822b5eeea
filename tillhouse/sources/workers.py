"""Run the library's Python functions in tasks, whether or not the executors have it installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import join
from tillhouse.sources.scratch import create_scratch_folder

_ARCHIVE = "tillhouse-modules.zip"
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship the library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to current and future executors via the shared scratch folder."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        folder = create_scratch_folder(spark, "modules")
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files("tillhouse"), "tillhouse")
        folder.write_new(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(join(folder.uri(), _ARCHIVE))
        _shipped_contexts.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, join(path, entry.name))
        elif entry.name.endswith(".py"):
            archive.writestr(join(path, entry.name), entry.read_bytes())
