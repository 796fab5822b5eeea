"""Run each job on a data directory using a temporary warehouse, and return its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tillhouse.functions.measures import sums, volume_and_revenue
from tillhouse.operators.marts import MARTS, finalize_marts, shared_totals
from tillhouse.operators.queries import (
    sales_cleaned,
    sales_enriched,
    sku_details_cleaned,
)
from tillhouse.plans import catalog, corrections, delivery, gold, silver
from tillhouse.plans.bronze import StagedTable, load_bronze
from tillhouse.plans.refresh import describe_tables
from tillhouse.plans.runs import Run
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.estimates import assortment_reach
from tillhouse.sources.inputs import input_path, read_input
from tillhouse.sources.schemas import SALES_FIELDS


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze layer from the typed staging tables and return the raw sales."""
    warehouse = Warehouse.temporary(spark)
    load_bronze(
        Run(warehouse),
        sales=StagedTable(input_path(data_dir, "sales_staging"), "sales.csv"),
        catalog=StagedTable(input_path(data_dir, "sku_details_raw"), "catalog.csv"),
    )
    return warehouse.read("sales_raw").drop("_loaded_at")


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver layer and return control totals for its tables and the anomalies view."""
    warehouse = Warehouse.temporary(spark)
    silver.load_silver(Run(warehouse), partial(read_input, spark, data_dir))
    return describe_tables(warehouse, [*silver.SILVER_TABLES, "anomalies"]).select(
        "table_name",
        "row_count",
        "distinct_skus",
        "first_date",
        "last_date",
        "total_revenue",
    )


def silver_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict silver load and return the validation findings, even if validation fails."""
    run = Run(Warehouse.temporary(spark))
    try:
        return silver.load_silver_strict(run, partial(read_input, spark, data_dir))
    except silver.LoadRefused as error:
        return error.findings


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales dropped by cleaning and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    silver.quarantine_rejected(warehouse, partial(read_input, spark, data_dir))
    return warehouse.read("rejected_sales")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched sales clustered by date, SKU and city, and return a table summary."""
    warehouse = Warehouse.temporary(spark)
    raw_df = read_input(spark, data_dir, "sales_raw")
    silver.cluster_enriched(
        warehouse, sales_enriched(spark, data_dir), expected_rows=raw_df.count()
    )
    sku_city_totals_df = (
        warehouse.read("sales_enriched")
        .groupBy("month_start", "channel", "sku", "city")
        .agg(
            *volume_and_revenue(),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )
    return sku_city_totals_df.groupBy("month_start", "channel").agg(
        *sums("transactions", "total_revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count_distinct("sku").alias("skus"),
        count_distinct("city").alias("cities"),
    )


def _warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    run = Run(Warehouse.temporary(spark))
    run.store("sales_enriched", partial(sales_enriched, spark, data_dir))
    gold.load_gold(run)
    return run.warehouse


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four marts from stored enriched sales and return their control totals."""
    return describe_tables(_warehouse_with_marts(spark, data_dir), MARTS).select(
        "table_name",
        "row_count",
        "transactions",
        "total_revenue",
        "max_return_rate_pct",
    )


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fifteen standard reports from the stored layers and return their row counts."""
    warehouse = _warehouse_with_marts(spark, data_dir)
    return delivery.describe_reports(warehouse, delivery.publish_reports(warehouse))


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four marts as CSV and return the city mart read back from its export."""
    warehouse = Warehouse.temporary(spark)
    marts = finalize_marts(shared_totals(sales_enriched(spark, data_dir)))
    delivery.export_csv(warehouse, marts)
    return delivery.csv_export(warehouse, "city_performance").read(
        marts["city_performance"].schema
    )


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected sales into a copy of the raw sales and return the merged table."""
    warehouse = Warehouse.temporary(spark)
    corrections.init_merged_sales(warehouse, read_input(spark, data_dir, "sales_raw"))
    corrections.merge_sales_updates(
        warehouse, read_input(spark, data_dir, "sales_updates")
    )
    return warehouse.read("merged_sales").select(
        "_row_id", *SALES_FIELDS, "update_id", "change"
    )


def _updated_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    raw_df = read_input(spark, data_dir, "sales_raw")
    job = corrections.IncrementalMarts(
        warehouse, raw_df, sku_details_cleaned(spark, data_dir), [name]
    )
    job.start()
    job.apply(read_input(spark, data_dir, "sales_updates"))
    return warehouse.read(name)


def daily_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart, apply late and corrected sales, and return the updated mart."""
    return _updated_mart(spark, data_dir, "daily_sales")


def sku_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart, apply late and corrected sales, and return the re-ranked mart."""
    return _updated_mart(spark, data_dir, "sku_performance")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price revisions into the catalog and return the current record for each product."""
    warehouse = Warehouse.temporary(spark)
    catalog.merge_catalog(warehouse, read_input(spark, data_dir, "sku_details_raw"))
    catalog.merge_price_notices(warehouse, read_input(spark, data_dir, "sku_revisions"))
    return warehouse.read("current_catalog").drop("entry_id")


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history, with the validity period of each price."""
    warehouse = Warehouse.temporary(spark)
    catalog.store_price_history(warehouse, read_input(spark, data_dir, "sku_revisions"))
    return warehouse.read("price_history")


def approx_assortment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct city-product pairs per period."""
    warehouse = Warehouse.temporary(spark)
    gold.store_assortment_sketches(warehouse, sales_cleaned(spark, data_dir))
    return assortment_reach(warehouse.read("assortment_sketches"))
