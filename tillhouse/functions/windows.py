"""Window expressions. Each window partition runs in one task, so use only on aggregated data."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from tillhouse.functions.measures import percent


def rank_within_group(measure_col: str, *partition_cols: str) -> Column:
    """Rank by ``measure_col`` descending, nulls last. Ties share a rank and leave gaps."""
    return (
        rank()
        .over(Window.partitionBy(*partition_cols).orderBy(desc(measure_col)))
        .cast("long")
    )


def group_total(measure_col: Column | str, *partition_cols: str) -> Column:
    """Sum ``measure_col`` per window partition, or over all rows if ``partition_cols`` is empty."""
    return F.sum(measure_col).over(Window.partitionBy(*partition_cols))


def share_of_total(measure_col: str, *partition_cols: str, places: int = 2) -> Column:
    """Return ``measure_col`` as a rounded percentage of its ``group_total``."""
    return percent(col(measure_col), group_total(measure_col, *partition_cols), places)


def range_lag(
    value_col: str, order_col: Column, offset: int, *partition_cols: str
) -> Column:
    """Return the value at exactly ``order_col - offset`` in the partition, or null if absent.

    Unlike ``lag``, this does not skip over gaps such as a missing year or week.
    """
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rangeBetween(-offset, -offset)
    )
    return F.max(value_col).over(window)
