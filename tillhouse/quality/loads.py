"""Ingestion checks for duplicate file loads and late-arriving sales."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, min_by, trunc, when

from tillhouse.functions.measures import or_zero
from tillhouse.functions.sketches import row_hash
from tillhouse.functions.windows import group_total
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.joins import join_lookup
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.schemas import SALES_FIELDS
from tillhouse.sources.scratch import materialize

_SOURCE_FILE_COLUMN = "_source_file"
_DIGEST_ATTEMPTS = 5


def _row_digest(attempt: int) -> Column:
    return row_hash(SALES_FIELDS, seed=attempt)


def duplicate_loads(
    raw: DataFrame, row_digest: Callable[[int], Column] = _row_digest
) -> DataFrame:
    """Find files that contain exactly the same rows as an earlier file, in any order.

    Identical sales are valid, so duplicate loads can only be detected at file level. Files are
    grouped by the sum of their row hashes, which shuffles one row per file. Only files with
    matching sums are compared row by row. On a hash collision the check retries with a different
    hash, so collisions affect cost but never correctness.
    """
    sales = raw.filter(col(_SOURCE_FILE_COLUMN).isNotNull())
    digest_window = Window.partitionBy("digest", "row_count")
    for attempt in range(_DIGEST_ATTEMPTS):
        file_digests = sales.groupBy(_SOURCE_FILE_COLUMN).agg(
            count("*").alias("row_count"),
            F.min("_row_id").alias("first_row_id"),
            F.sum(row_digest(attempt).cast("decimal(20,0)")).alias("digest"),
        )
        grouped_files = file_digests.select(
            "*",
            min_by(_SOURCE_FILE_COLUMN, "first_row_id")
            .over(digest_window)
            .alias("copy_of"),
            F.min("first_row_id").over(digest_window).alias("group"),
            count("*").over(digest_window).alias("files"),
        )
        candidates = materialize(grouped_files.filter(col("files") > 1))
        if (
            candidates.isEmpty()
            or _find_mismatched_rows(sales, candidates).count() == 0
        ):
            duplicates = candidates.filter(col(_SOURCE_FILE_COLUMN) != col("copy_of"))
            return duplicates.select(
                _SOURCE_FILE_COLUMN, "copy_of", "row_count", "first_row_id"
            )
    raise RuntimeError(
        f"different files had equal digests {_DIGEST_ATTEMPTS} times in a row"
    )


def _find_mismatched_rows(sales: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between files in the same candidate group."""
    return (
        join_lookup(
            sales,
            candidates.select(_SOURCE_FILE_COLUMN, "group", "files"),
            [_SOURCE_FILE_COLUMN],
            "inner",
        )
        .groupBy("group", "files", *SALES_FIELDS, _SOURCE_FILE_COLUMN)
        .count()
        .groupBy("group", "files", *SALES_FIELDS, "count")
        .agg(count("*").alias("agreeing_files"))
        .filter(col("agreeing_files") != col("files"))
    )


def late_arrival_profile(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profile ingestion delay in days per sale month, to show when monthly totals are final."""
    month, delay = "month_start", col("delay")
    by_month_and_delay = filter_valid_sales(raw, rules).groupBy(
        trunc("sale_date", "month").alias(month),
        datediff(col("_loaded_at").cast("date"), "sale_date").alias("delay"),
    )
    known_delay_count = when(delay.isNotNull(), col("count"))
    cumulative_count = F.sum(known_delay_count).over(
        Window.partitionBy(month).orderBy(delay)
    )
    reached_p99 = cumulative_count * 100 >= group_total(known_delay_count, month) * 99

    def count_sales_where(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("count"))))

    return (
        by_month_and_delay.count()
        .withColumn("nearly_all", reached_p99)
        .groupBy(month)
        .agg(
            F.sum("count").alias("transactions"),
            count_sales_where(delay < 0).alias("early"),
            count_sales_where(delay.between(0, 1)).alias("on_time"),
            count_sales_where(delay.between(2, 7)).alias("late_week"),
            count_sales_where(delay > 7).alias("late_longer"),
            count_sales_where(delay.isNull()).alias("unknown_delay"),
            F.max(delay).alias("max_delay_days"),
            F.min(when(col("nearly_all"), delay)).alias("p99_delay_days"),
        )
    )
