"""Streaming aggregations over raw sales: marts, alerts and product rankings.

The state store holds one row per group, so it grows with the number of days, cities and products
rather than with sales volume. Each micro-batch emits the new totals of the groups it changed, so
the writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    lit,
    unix_date,
    year,
)

from tillhouse.operators.cleaning import clean_sales
from tillhouse.operators.enrichment import enrich_sales
from tillhouse.operators.marts import daily_sales
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.violations import weekly_violations
from tillhouse.reports.trends import trailing_best_sellers
from tillhouse.streaming.batches import StreamJob

# Enough for several million groups.
STATE_PARTITIONS = 16


def maintain_daily_sales(
    warehouse: Warehouse, raw_df: DataFrame, catalog_df: DataFrame
) -> StreamJob:
    """Maintain the ``daily_sales`` mart, updating past days when late sales arrive.

    The stream's totals overwrite the stored ones, so it must include all sales for the days it covers.
    """
    daily_df = daily_sales(
        enrich_sales(clean_sales(raw_df, warehouse.rules), catalog_df)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table("daily_sales").upsert(batch_df, ["sale_date", "channel"])

    return StreamJob(
        warehouse, "daily_sales", daily_df, process_batch, STATE_PARTITIONS
    )


def maintain_anomaly_alerts(
    warehouse: Warehouse, raw_df: DataFrame, min_flagged: int = 3, min_pct: int = 10
) -> StreamJob:
    """Maintain ``anomaly_alerts``: the city-weeks whose flagged sales reach both thresholds.

    An alert is deleted when later sales bring its flagged percentage below ``min_pct``.
    """
    weekly_df = weekly_violations(clean_sales(raw_df, warehouse.rules))
    flagged = col("flagged")
    is_anomalous = (flagged >= min_flagged) & (
        flagged * 100 >= col("transactions") * min_pct
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.withColumn("sale_year", year("week_start"))
        warehouse.table("anomaly_alerts").upsert(
            changes_df, ["city", "week_start"], keep=is_anomalous
        )

    return StreamJob(
        warehouse, "anomaly_alerts", weekly_df, process_batch, STATE_PARTITIONS
    )


def maintain_trending_products(
    warehouse: Warehouse, raw_df: DataFrame, days: int = 7, top_n: int = 5
) -> StreamJob:
    """Maintain ``trending_products``: the best sellers in each trailing window of ``days`` days.

    Sales are pre-aggregated by day, and only the daily counts are expanded into windows. Only
    windows that overlap the changed date range are re-ranked.
    """
    counts_df = (
        clean_sales(raw_df, warehouse.rules)
        .groupBy("sale_year", "sale_date", "sku")
        .count()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        product_days = warehouse.table("product_days")
        product_days.upsert(
            batch_df.withColumn("batch", lit(batch_id)), ["sale_date", "sku"]
        )
        daily_df = product_days.read()
        day = unix_date("sale_date")
        min_day, max_day = (
            daily_df.filter(col("batch") == batch_id)
            .agg(F.min(day), F.max(day))
            .first()
        )
        start = date_from_unix_date(lit(min_day))
        end = date_from_unix_date(lit(max_day) + days - 1)
        in_range_df = daily_df.filter(
            col("sale_date").between(date_sub(start, days - 1), end)
        )
        rankings_df = trailing_best_sellers(in_range_df, days, top_n)
        affected_df = rankings_df.filter(col("window_end").between(start, end))
        changes_df = affected_df.withColumn("sale_year", year("window_end"))
        warehouse.table("trending_products").upsert(changes_df, ["window_end"])

    return StreamJob(
        warehouse, "trending_products", counts_df, process_batch, STATE_PARTITIONS
    )
