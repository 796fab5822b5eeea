"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedFolder, join


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder that is deleted when the Spark application ends."""
    folder = ManagedFolder(spark, _get_scratch_root(spark), f"tillhouse-{label}")
    folder.remove_on_exit()
    return folder


def _write_and_read(
    rows: DataFrame, folder: ManagedFolder, split_by: str | None = None
) -> DataFrame:
    path = join(folder.path, "rows")
    rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch files and read them back, to avoid recomputing a reused result.

    Unlike a checkpoint, the files give the optimizer accurate size statistics, which it needs to
    choose a join strategy.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits.

    The files are partitioned by the ``split_by`` column, if given.
    """
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder, split_by)
    finally:
        folder.remove()
