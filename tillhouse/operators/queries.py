"""Compute the cleaned tables and marts directly from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, enrichment, marts, prices, restatement
from tillhouse.sources.inputs import read_input


def sku_details_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with parsed prices, product families and price tiers."""
    return cleaning.clean_catalog(read_input(spark, data_dir, "sku_details_raw"))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, date and SKU of every sale that has a SKU and a parseable date."""
    valid = cleaning.filter_valid_sales(read_input(spark, data_dir, "sales_raw"))
    return valid.select("_row_id", "sale_date", "sku")


def sale_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date parts, period start dates and labels for each distinct sale date."""
    return cleaning.with_calendar(
        valid_sales(spark, data_dir).select("sale_date").distinct()
    )


def normalized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sale's normalized channel, city, payment method, flags and charge."""
    normalized = cleaning.normalize_sales(read_input(spark, data_dir, "sales_raw"))
    return cleaning.filter_valid_sales(normalized).select(
        "_row_id", *cleaning.NORMALIZED_COLUMNS
    )


def sales_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales, typed and normalized, with calendar columns and rule-violation flags."""
    return cleaning.clean_sales(read_input(spark, data_dir, "sales_raw"))


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales enriched with product details, revenue and refunds."""
    catalog = sku_details_cleaned(spark, data_dir)
    return enrichment.enrich_sales(sales_cleaned(spark, data_dir), catalog)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: one row per date and channel."""
    return marts.daily_sales(sales_enriched(spark, data_dir))


def sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart: one row per product and quarter."""
    return marts.sku_performance(sales_enriched(spark, data_dir))


def city_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product name for each city and year, including ties."""
    return marts.city_best_sellers(sales_enriched(spark, data_dir))


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart: one row per city, quarter and best seller of the year."""
    return marts.city_performance(sales_enriched(spark, data_dir))


def event_return_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event mart: one row per event flag, product family, channel and city."""
    return marts.event_return_analysis(sales_enriched(spark, data_dir))


def revenue_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by month and SKU, using the price in effect on each sale date."""
    history = prices.price_history(read_input(spark, data_dir, "sku_revisions"))
    return prices.revenue_at_historic_prices(sales_cleaned(spark, data_dir), history)


def restatement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly deltas caused by late sales, returns, voids, repairs and corrections."""
    raw, updates = (
        read_input(spark, data_dir, table) for table in ("sales_raw", "sales_updates")
    )
    return restatement.restatement_bridge(
        raw, updates, sku_details_cleaned(spark, data_dir)
    )
