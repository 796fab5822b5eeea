"""Maintain the current catalogue and the price history from price revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators import prices
from tillhouse.plans.warehouse import Warehouse


def _merge_entries(warehouse: Warehouse, entries: DataFrame) -> int:
    table = warehouse.table("current_catalog")
    if table.exists():
        entries = table.read().unionByName(entries)
    return table.replace(prices.get_latest_entries(entries))


def merge_catalog(warehouse: Warehouse, catalog_raw: DataFrame) -> int:
    """Upsert a raw catalogue into ``current_catalog`` and return the resulting product count."""
    return _merge_entries(
        warehouse, prices.catalog_entries(catalog_raw, warehouse.rules)
    )


def merge_price_notices(warehouse: Warehouse, revisions: DataFrame) -> int:
    """Upsert price revisions into ``current_catalog``, ignoring stale or duplicate revisions."""
    return _merge_entries(
        warehouse, prices.revision_entries(revisions, warehouse.rules)
    )


def store_price_history(warehouse: Warehouse, revisions: DataFrame) -> int:
    """Rebuild ``price_history`` from all revisions and return the number of validity periods."""
    history = prices.price_history(revisions, warehouse.rules)
    return warehouse.table("price_history").replace(history)
