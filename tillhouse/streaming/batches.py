"""Write a stream to a warehouse in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.files import join
from tillhouse.sources.splits import small_splits
from tillhouse.sources.tables import StoredTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A job that passes each micro-batch's new or changed ``rows`` and its batch ID to ``store``.

    The last batch may be replayed after a restart. The checkpoint is stored inside the warehouse,
    so that it is copied and restored together with its tables.

    Every state partition writes files in every batch. ``state_partitions`` prevents a small state
    store from inheriting the thousands of shuffle partitions configured for the full sales data.

    A ``large`` job writes every input row to sorted files, so ``run`` reads in small splits.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    state_partitions: int | None = None
    large: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", or else ``availableNow``."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option(
                "checkpointLocation", join(self.warehouse.root, "_streams", self.name)
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.store)
        )
        conf = self.rows.sparkSession.conf
        shuffle_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        if (
            not self.state_partitions
            or int(shuffle_partitions) <= self.state_partitions
        ):
            return writer.start()
        # A streaming query copies the session config at startup, so it is safe to restore afterward.
        conf.set(_SHUFFLE_PARTITIONS_KEY, self.state_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, shuffle_partitions)

    def run(self, interval: str | None = None) -> None:
        """Start the query and await termination. Errors from a failed batch are propagated."""
        # Limit the split size here, because splits are planned before ``store`` receives a batch.
        with small_splits(self.rows.sparkSession) if self.large else nullcontext():
            self.start(interval).awaitTermination()

    def catch_up(self) -> None:
        """Process all available data, then stop. Errors from a failed batch are propagated."""
        self.run()


def append_idempotent(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it has already been committed to the table."""
    if table.note("stream_batch", -1) < batch_id:
        table.append(df, stream_batch=batch_id)
