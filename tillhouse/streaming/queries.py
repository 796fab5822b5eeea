"""One-off runs of the streaming jobs. Each streams a data folder's files into a table in a
temporary warehouse and returns that table once all available data has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import NORMALIZED_COLUMNS
from tillhouse.operators.enrichment import PRODUCT_COLUMNS, REVENUE_COLUMNS
from tillhouse.operators.queries import sku_details_cleaned
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import read_input, stream_input
from tillhouse.streaming import aggregates, corrections, loads


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return the enriched sales with their row IDs."""
    warehouse = Warehouse.temporary(spark)
    raw_df = stream_input(spark, data_dir, "sales_raw")
    loads.enrich_sales_stream(
        warehouse, raw_df, sku_details_cleaned(spark, data_dir)
    ).catch_up()
    return warehouse.read("sales_enriched").select(
        "_row_id", "sale_date", *PRODUCT_COLUMNS, *NORMALIZED_COLUMNS, *REVENUE_COLUMNS
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sales and return the daily sales mart."""
    warehouse = Warehouse.temporary(spark)
    raw_df = stream_input(spark, data_dir, "sales_raw")
    aggregates.maintain_daily_sales(
        warehouse, raw_df, sku_details_cleaned(spark, data_dir)
    ).catch_up()
    return warehouse.read("daily_sales")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-weeks whose rule violations reach the alert thresholds."""
    warehouse = Warehouse.temporary(spark)
    raw_df = stream_input(spark, data_dir, "sales_raw")
    aggregates.maintain_anomaly_alerts(warehouse, raw_df).catch_up()
    return warehouse.read("anomaly_alerts").drop("sale_year")


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best sellers in each trailing seven-day window."""
    warehouse = Warehouse.temporary(spark)
    raw_df = stream_input(spark, data_dir, "sales_raw")
    aggregates.maintain_trending_products(warehouse, raw_df).catch_up()
    return warehouse.read("trending_products").drop("sale_year")


def stream_restated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corrections and return the restated monthly revenue per channel."""
    warehouse = Warehouse.temporary(spark)
    raw_df = read_input(spark, data_dir, "sales_raw")
    catalog_df = sku_details_cleaned(spark, data_dir)
    updates_df = stream_input(spark, data_dir, "sales_updates")
    corrections.maintain_restated_revenue(
        warehouse, raw_df, catalog_df, updates_df
    ).catch_up()
    return warehouse.read("restated_revenue")


def stream_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the return notices received within thirty days of their sale."""
    warehouse = Warehouse.temporary(spark)
    raw_df = stream_input(spark, data_dir, "sales_raw")
    updates_df = stream_input(spark, data_dir, "sales_updates")
    corrections.match_returns(warehouse, raw_df, updates_df).catch_up()
    return warehouse.read("return_matches")
