"""Apply a new price list to the stored sales and marts, and report its impact."""

from __future__ import annotations

from tillhouse.operators.prices import price_list_effects
from tillhouse.plans.bronze import Source, load_bronze
from tillhouse.plans.gold import load_gold
from tillhouse.plans.runs import Run
from tillhouse.plans.silver import load_silver
from tillhouse.plans.warehouse import Warehouse


def apply_price_list(warehouse: Warehouse, price_list: Source) -> None:
    """Overwrite the catalog, reprice all historical sales, and write ``price_list_effects``.

    The cleaned sales are reused unchanged. The resulting enriched sales and marts match a full
    rebuild with the new catalog, so applying a price list is idempotent.
    """
    compared_tables = ("sku_details_cleaned", "sku_performance")
    before_dfs = [warehouse.read(name) for name in compared_tables]
    run = Run(warehouse)
    load_bronze(run, catalog=price_list)
    load_silver(run, keep_cleaned_sales=True)
    load_gold(run)
    after_dfs = [warehouse.read(name) for name in compared_tables]
    run.store("price_list_effects", lambda: price_list_effects(*before_dfs, *after_dfs))
