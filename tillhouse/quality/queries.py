"""Data quality queries that run directly on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.functions.measures import money_sum
from tillhouse.operators import enrichment, marts
from tillhouse.operators.queries import (
    sales_cleaned,
    sales_enriched,
    sku_details_cleaned,
)
from tillhouse.quality import loads, profiles, reconciliation, spellings, violations
from tillhouse.quality.tallies import ObservedMetrics
from tillhouse.sources.inputs import read_input


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct counts, null counts and date range of the raw sales."""
    return profiles.raw_profile(read_input(spark, data_dir, "sales_raw"))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw sales field, using approximate distinct counts to reduce cost."""
    return profiles.approx_raw_profile(read_input(spark, data_dir, "sales_raw"))


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that violate a delivery-charge or payment rule."""
    return violations.anomalies(sales_cleaned(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rule violations by reason."""
    return violations.anomaly_summary(sales_cleaned(spark, data_dir))


def delivery_charge_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delivery overcharges and undercharges per city and month."""
    return violations.delivery_charge_leakage(sales_cleaned(spark, data_dir))


def duplicate_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files that duplicate an earlier load."""
    return loads.duplicate_loads(read_input(spark, data_dir, "sales_raw"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingestion delay of each month's sales."""
    return loads.late_arrival_profile(read_input(spark, data_dir, "sales_raw"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile transaction counts and revenue from the raw table through to each mart."""
    cleaned_metrics = ObservedMetrics(
        sales_cleaned(spark, data_dir), transactions=count("*")
    )
    enriched_metrics = ObservedMetrics(
        enrichment.enrich_sales(
            cleaned_metrics.rows, sku_details_cleaned(spark, data_dir)
        ),
        transactions=count("*"),
        total_revenue=money_sum("total_revenue"),
    )
    totals = marts.shared_totals(enriched_metrics.rows)
    return reconciliation.layer_reconciliation(
        read_input(spark, data_dir, "sales_raw"),
        cleaned_metrics.totals(),
        enriched_metrics.totals(),
        *marts.finalize_marts(totals).values(),
    )


def catalog_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SKUs that are missing, duplicated or unpriced in the catalog."""
    catalog = sku_details_cleaned(spark, data_dir)
    return reconciliation.catalog_key_check(sales_cleaned(spark, data_dir), catalog)


def mart_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the daily, product and city marts."""
    mart_names = "daily_sales", "sku_performance", "city_performance"
    totals = marts.shared_totals(sales_enriched(spark, data_dir), mart_names)
    return reconciliation.mart_previews(*marts.finalize_marts(totals).values())


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel and payment codes that have no mapping rule."""
    return spellings.unmapped_codes(read_input(spark, data_dir, "sales_raw"))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspelled city names and suggest a canonical name for each."""
    return spellings.city_spelling_variants(sales_cleaned(spark, data_dir))
