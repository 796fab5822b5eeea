"""Gold layer: the four aggregated marts used by reports and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models.return_risk import fit_with_holdout_year
from tillhouse.operators.marts import MARTS
from tillhouse.plans.delivery import update_exports
from tillhouse.plans.runs import Run, log, run_concurrently
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.estimates import assortment_sketches
from tillhouse.reports.summaries import event_uplift_check


def load_gold(run: Run) -> None:
    """Replace the four marts from the stored enriched sales, and log the event uplift check."""
    warehouse = run.warehouse
    with run.stage("gold layer"):
        enriched_df = warehouse.read("sales_enriched")

        def write_mart(name: str) -> None:
            run.store(name, lambda: MARTS[name].build(enriched_df), ["sales_enriched"])

        run_concurrently(warehouse.spark, write_mart, MARTS)
        update_exports(warehouse)
        for row in event_uplift_check(
            warehouse.read("event_return_analysis")
        ).collect():
            log.info("event uplift check: %s", row.asDict())


def store_assortment_sketches(
    warehouse: Warehouse, cleaned_df: DataFrame | None = None
) -> int:
    """Overwrite the monthly sketches used by ``estimates.assortment_reach``."""
    cleaned_df = warehouse.read("sales_cleaned") if cleaned_df is None else cleaned_df
    return warehouse.table("assortment_sketches").replace(
        assortment_sketches(cleaned_df)
    )


def store_return_risk_model(warehouse: Warehouse) -> int:
    """Train the return risk model, holding out the latest year, and save it for scoring."""
    sales_df = warehouse.read("sales_cleaned")
    catalog_df = warehouse.read("sku_details_cleaned")
    model, _ = fit_with_holdout_year(sales_df, catalog_df)
    return warehouse.table("return_risk_model").replace(model)
