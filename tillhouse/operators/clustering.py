"""Range-partition rows so that output files cover separate ranges of the sort key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

ROWS_PER_SORT_TASK_KEY = "spark.tillhouse.rowsPerSortTask"
_DEFAULT_ROWS_PER_SORT_TASK = 1_000_000


def get_sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for sorting ``row_count`` rows, at least one per core."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_SORT_TASK_KEY, str(_DEFAULT_ROWS_PER_SORT_TASK))
    )
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def cluster_by_range(
    df: DataFrame, sort_keys: Sequence[str], estimated_rows: int | None = None
) -> DataFrame:
    """Range-partition by ``sort_keys`` so that filters on them can skip whole files.

    The partition count is based on the row count, since one split of compressed files can hold tens
    of millions of rows. Pass ``estimated_rows`` to avoid counting them. The input partition id breaks
    ties, so rows with a skewed key are spread across tasks.
    """
    row_count = df.count() if estimated_rows is None else estimated_rows
    num_partitions = max(
        df.rdd.getNumPartitions(), get_sort_task_count(df.sparkSession, row_count)
    )
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.repartitionByRange(
        num_partitions, *sort_keys, "_origin"
    ).drop("_origin")
