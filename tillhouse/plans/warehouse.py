"""Medallion warehouse with raw (bronze), cleaned (silver) and mart (gold) layers under one root."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.quality.violations import ANOMALIES_SQL, anomalies
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.files import Folder, join
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Layout, StoredTable

LAYERS = ("bronze", "silver", "gold")

# Marker file indicating that the warehouse's tables are published as metastore views.
_PUBLISHED = "_published"


def _year_partitioned_layout(*sort_by: str, large: bool = False) -> Layout:
    return Layout("sale_year", sort_by, large)


def _sorted_layout(*sort_by: str) -> Layout:
    return Layout(None, sort_by)


# Table layouts by layer, chosen for partition pruning and data skipping on common filters.
TABLES = {
    "bronze": {
        "sales_raw": Layout(),
        "sku_details_raw": Layout(),
        "malformed_sales_lines": Layout(),
        "malformed_catalog_lines": Layout(),
        # All raw sales with the updates merged in.
        "merged_sales": Layout("id_block", ["_row_id"], large=True),
        # Incremental mart state: each updated sale's latest version, and the last batch's changes.
        "updated_sales": Layout("id_block", ["_row_id"], large=True),
        "last_sale_changes": Layout(),
    },
    "silver": {
        "sku_details_cleaned": _sorted_layout("sku"),
        "sales_cleaned": _year_partitioned_layout("sale_date", "channel", large=True),
        "sales_enriched": _year_partitioned_layout(
            "sale_date", "sku", "city", large=True
        ),
        "rejected_sales": Layout(),
        "current_catalog": _sorted_layout("sku"),
        "price_history": _sorted_layout("sku", "valid_from"),
        # Streamed sales and return notices, and the matches between them.
        "return_candidates": Layout("is_notice", ["_row_id"], large=True),
        "return_matches": _sorted_layout("update_id"),
    },
    "gold": {
        "daily_sales": _year_partitioned_layout("sale_date", "channel"),
        "sku_performance": _sorted_layout("sale_year", "sku"),
        "city_performance": _sorted_layout("sale_year", "city"),
        "event_return_analysis": _sorted_layout(
            "is_event_day", "city", "product_family"
        ),
        # Partial aggregates for each mart, so new sales can be added incrementally.
        "daily_sales_totals": Layout(),
        "sku_performance_totals": Layout(),
        "city_performance_totals": Layout(),
        "event_return_analysis_totals": Layout(),
        # Daily and product mart aggregates that support retracting sales.
        "restated_totals": _sorted_layout("sale_date"),
        "restated_product_totals": _sorted_layout("sale_year", "sku"),
        "price_list_effects": _sorted_layout("sku"),
        "restated_revenue": _sorted_layout("month_start"),
        "anomaly_alerts": _year_partitioned_layout("week_start", "city"),
        # Sales per product and day, used to rank trending products.
        "product_days": _year_partitioned_layout("sale_date"),
        "trending_products": _year_partitioned_layout("window_end", "position"),
        "assortment_sketches": _sorted_layout("month_start"),
        "return_risk_model": _sorted_layout("factor"),
    },
}
LAYER_BY_TABLE = {name: layer for layer, tables in TABLES.items() for name in tables}


class Warehouse:
    """Tables under ``root`` and their business rules. Every executor needs access to ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.root = root
        self.rules = rules
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, rules: Rules = DEFAULT_RULES) -> Warehouse:
        """Create an empty scratch warehouse that lasts until the Spark application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path, rules)

    def create_layers(self) -> None:
        """Create any missing layer directories."""
        for layer in LAYERS:
            Folder(self.spark, join(self.root, layer)).create()

    def table(self, name: str) -> StoredTable:
        """Return the named table from ``TABLES``, whether or not it has been written yet."""
        layer = LAYER_BY_TABLE[name]
        update_view = partial(self.update_view, name)
        return self.table_at(
            join(layer, name), TABLES[layer][name], on_change=update_view
        )

    def table_at(
        self, relative_path: str, layout: Layout, **options: object
    ) -> StoredTable:
        """Return the table at a path relative to the warehouse root."""
        if relative_path not in self._tables:
            path = join(self.root, relative_path)
            self._tables[relative_path] = StoredTable(
                self.spark, path, layout, **options
            )
        return self._tables[relative_path]

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, or the ``anomalies`` view over the cleaned sales."""
        if name == "anomalies":
            return anomalies(self.read("sales_cleaned"))
        return self.table(name).read()

    def read_days(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read rows in an inclusive sale date range, pruning year partitions outside it."""
        df = self.read(name)
        if "sale_date" not in df.columns:
            raise ValueError(f"{name} has no sale dates to filter on")
        if "sale_year" in df.columns:
            df = df.filter(col("sale_year").between(start_date.year, end_date.year))
        return df.filter(col("sale_date").between(start_date, end_date))

    def stored_names(self) -> list[str]:
        """List the tables and views that are currently readable."""
        names = [name for name in LAYER_BY_TABLE if self.table(name).exists()]
        return [*names, "anomalies"] if "sales_cleaned" in names else names

    def register_views(self, *names: str) -> None:
        """Register current snapshots of the named tables (all by default) as temporary views."""
        for name in names or self.stored_names():
            self.read(name).createOrReplaceTempView(name)

    def publish_to_catalog(self) -> None:
        """Define each table as a view in a database named after its layer, as ``gold.daily_sales``.

        With a shared metastore, other sessions and dashboard tools then find them. From now on,
        every job that changes a table also brings its view up to date.
        """
        if not (root := Folder(self.spark, self.root)).has(_PUBLISHED):
            root.write_new_text(_PUBLISHED, "")
        for name in LAYER_BY_TABLE:
            self.update_view(name)

    def update_view(self, name: str) -> None:
        """Point the table's view at its current files, if the warehouse is published."""
        if Folder(self.spark, self.root).has(_PUBLISHED) and self.table(name).exists():
            views = {name: self.table(name).select_statement()}
            if name == "sales_cleaned":
                views["anomalies"] = ANOMALIES_SQL.format(
                    cleaned="silver.sales_cleaned"
                )
            for layer in LAYERS:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            for view, statement in views.items():
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {LAYER_BY_TABLE[name]}.{view} AS {statement}"
                )
