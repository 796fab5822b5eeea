"""Collect DataFrame metrics during a downstream job using Spark's Observation API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    when,
)

from tillhouse.functions.measures import alias_columns

# ``monotonically_increasing_id`` starts each partition at a multiple of this.
_PARTITION_ID_STRIDE = 2**33


class ObservedMetrics:
    """Aggregate ``measures`` of a table, collected by the first job that fully scans ``rows``."""

    def __init__(self, table: DataFrame, **measures: Column) -> None:
        self._direct = table.agg(*alias_columns(measures))
        self._observation = Observation()
        row_id = col("_place")
        partition_starts = collect_list(
            when(row_id % _PARTITION_ID_STRIDE == 0, row_id)
        ).alias("_starts")
        with_row_id = table.withColumn("_place", monotonically_increasing_id())
        self.rows = with_row_id.observe(
            self._observation, partition_starts, *alias_columns(measures)
        ).drop("_place")

    def totals(self) -> DataFrame:
        """Return the measures as one row. Blocks until the job finishes, so run the job first.

        Spark drops an observation when a downstream stage is empty, and double-counts recomputed
        partitions. Both cases fall back to a separate scan of the table.
        """
        if self._observation._jo.getRow().length() == 0:
            return self._direct
        observed = self._observation.get
        if len(observed["_starts"]) > len(set(observed["_starts"])):
            return self._direct
        metrics = {
            name: lit(observed[name]).cast(dtype) for name, dtype in self._direct.dtypes
        }
        return self._direct.sparkSession.range(0, 1, 1, 1).select(
            *alias_columns(metrics)
        )
