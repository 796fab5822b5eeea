"""Select the top N rows per group or across a whole DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, with a 1-based ``position`` column.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``n``
    rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def most_popular_per_group(
    counts: DataFrame, keys: Sequence[str], item_col: str, keep_ties: bool = True
) -> DataFrame:
    """Return the rows with the most ``transactions`` in each group.

    If ``keep_ties`` is false, ties are broken by the lowest ``item_col`` value, with nulls last.
    """
    if not keep_ties:
        return first_per_group(
            counts, keys, [desc("transactions"), asc_nulls_last(item_col)]
        )
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("transactions")))
    return counts.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def preview_top_n(
    df: DataFrame, order_by: Sequence[Column | str] = (), n: int = 10
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, or ``n`` arbitrary rows if it is empty."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
