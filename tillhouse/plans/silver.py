"""Silver layer: the cleaned catalog, cleaned sales, enriched sales and anomalies view."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp

from tillhouse.operators import cleaning
from tillhouse.operators.clustering import cluster_by_range
from tillhouse.operators.enrichment import enrich_sales
from tillhouse.plans.runs import Run, run_concurrently
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.profiles import malformed_values
from tillhouse.rules import Rules
from tillhouse.sources.scratch import materialize

SILVER_TABLES = ("sku_details_cleaned", "sales_cleaned", "sales_enriched")

# Reads "sales_raw" or "sku_details_raw" by name. Jobs default to the warehouse's bronze layer.
RawReader = Callable[[str], DataFrame]


class LoadRefused(Exception):
    """Raised on malformed values in a strict load. ``findings`` has one row per checked column."""

    def __init__(self, findings: DataFrame) -> None:
        self.findings = findings
        super().__init__(
            "; ".join(
                f"{row.column_name} is malformed in {row.malformed_rows} rows,"
                f" first in row {row.first_row_id}"
                for row in findings.filter("malformed_rows > 0").collect()
            )
        )


def stamped_catalog(rules: Rules, raw: DataFrame) -> DataFrame:
    """Return the cleaned catalog with its bronze and silver load timestamps."""
    cleaned_df = cleaning.clean_catalog(raw, rules, carry=["_loaded_at"])
    renamed_df = cleaned_df.withColumnRenamed("_loaded_at", "_bronze_loaded_at")
    return renamed_df.withColumn("_silver_loaded_at", localtimestamp())


def stamped_sales(rules: Rules, raw: DataFrame) -> DataFrame:
    """Return the cleaned sales with their silver load timestamp."""
    return cleaning.clean_sales(raw, rules).withColumn(
        "_silver_loaded_at", localtimestamp()
    )


def enrich_sales_with_id(cleaned_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Enrich the sales, retaining ``_row_id`` so streams can identify already processed rows."""
    return enrich_sales(cleaned_df, catalog_df, carry=["_row_id"])


def load_silver(
    run: Run, raw: RawReader | None = None, keep_cleaned_sales: bool = False
) -> None:
    """Overwrite the three silver tables and register the ``anomalies`` view.

    Malformed flags, charges and prices become null; ``load_silver_strict`` raises instead. If
    only the catalog has changed, set ``keep_cleaned_sales`` to skip re-cleaning the sales.
    """
    warehouse = run.warehouse
    read_raw = raw or run.warehouse.read
    cleaners = {
        "sku_details_cleaned": (stamped_catalog, "sku_details_raw"),
        "sales_cleaned": (stamped_sales, "sales_raw"),
    }

    def write_cleaned(name: str) -> None:
        clean, source_name = cleaners[name]
        run.store(
            name,
            lambda: clean(warehouse.rules, read_raw(source_name)),
            [] if raw else [source_name],
        )

    def build_enriched() -> DataFrame:
        return enrich_sales_with_id(
            *map(warehouse.read, ("sales_cleaned", "sku_details_cleaned"))
        )

    with run.stage("silver layer"):
        tables_to_rebuild = ["sku_details_cleaned"] if keep_cleaned_sales else cleaners
        run_concurrently(warehouse.spark, write_cleaned, tables_to_rebuild)
        run.store("sales_enriched", build_enriched, list(cleaners))
        warehouse.register_views("anomalies")


def load_silver_strict(run: Run, raw: RawReader | None = None) -> DataFrame:
    """Load silver and return validation findings, or raise ``LoadRefused`` without loading."""
    read_raw = raw or run.warehouse.read
    with run.stage("validation"):
        validation_df = malformed_values(
            read_raw("sales_raw"), read_raw("sku_details_raw"), run.warehouse.rules
        )
        findings = materialize(validation_df)
        if not findings.first().load_accepted:
            raise LoadRefused(findings)
    load_silver(run, raw)
    return findings


def quarantine_rejected(warehouse: Warehouse, raw: RawReader | None = None) -> int:
    """Overwrite ``rejected_sales`` with the raw sales dropped by cleaning and return the count."""
    sales_df = (raw or warehouse.read)("sales_raw")
    rejected_df = cleaning.rejected_sales(sales_df, warehouse.rules)
    return warehouse.table("rejected_sales").replace(rejected_df.hint("rebalance"))


def cluster_enriched(
    warehouse: Warehouse,
    enriched_df: DataFrame | None = None,
    expected_rows: int | None = None,
) -> int:
    """Write the enriched sales (default: the stored table) globally sorted by date, SKU and city.

    A regular load sorts only within files, which avoids a shuffle and is enough while sales arrive
    roughly in date order. This job shuffles once so each date spans a contiguous range of files.
    Pass an approximate ``expected_rows`` to avoid counting sales that are not yet stored.
    """
    table = warehouse.table("sales_enriched")
    sales_df, notes = (
        (table.read(), table.version().notes)
        if enriched_df is None
        else (enriched_df, {})
    )
    # Calendar columns are derived from the date and are cheaper to recompute than to shuffle.
    pruned_df = sales_df.drop(
        *(name for name in cleaning.CALENDAR_COLUMNS if name != "sale_date")
    )
    clustered_df = cluster_by_range(pruned_df, table.layout.sort_by, expected_rows)
    output_df = cleaning.with_calendar(clustered_df, warehouse.rules)
    return table.replace(output_df.select(*sales_df.columns), **notes)
