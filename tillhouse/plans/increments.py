"""Incrementally load appended raw sales into all four marts, processing only the new rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.marts import MARTS
from tillhouse.plans.delivery import update_exports
from tillhouse.plans.runs import Run, TableLoad, run_concurrently
from tillhouse.plans.silver import enrich_sales_with_id, stamped_catalog, stamped_sales
from tillhouse.plans.warehouse import Warehouse


def extend_layers(warehouse: Warehouse) -> list[TableLoad]:
    """Incrementally update the silver and gold layers to match a full refresh from bronze.

    Each table records the last source version it processed and reads only rows appended since.
    An overwritten or rewritten source, or a new catalog, triggers a full reload.
    Safe to rerun after a failure. If the rules change, run a full refresh instead.
    """
    run, rules = Run(warehouse), warehouse.rules

    def enrich(sales_df: DataFrame) -> DataFrame:
        return enrich_sales_with_id(sales_df, warehouse.read("sku_details_cleaned"))

    def update_mart(name: str) -> None:
        mart, totals_name = MARTS[name], f"{name}_totals"
        _load_increment(run, totals_name, ["sales_enriched"], mart.totals, mart.add)
        run.store(name, lambda: mart.finish(warehouse.read(totals_name)), [totals_name])

    with run.stage("silver layer"):
        _load_increment(
            run,
            "sku_details_cleaned",
            ["sku_details_raw"],
            partial(stamped_catalog, rules),
        )
        _load_increment(
            run, "sales_cleaned", ["sales_raw"], partial(stamped_sales, rules)
        )
        _load_increment(
            run, "sales_enriched", ["sales_cleaned", "sku_details_cleaned"], enrich
        )
        warehouse.register_views("anomalies")
    with run.stage("gold layer"):
        run_concurrently(warehouse.spark, update_mart, MARTS)
        update_exports(warehouse)
    return run.loads


def _load_increment(
    run: Run,
    name: str,
    inputs: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Transform the first input's new rows and append them, or merge them if ``merge`` is given."""
    target, (source_name, *lookup_names) = run.warehouse.table(name), inputs
    source = run.warehouse.table(source_name)

    def write(stamp: dict[str, int]) -> int:
        processed_versions = target.note("stamp", {})
        last_version = processed_versions.get(source_name, 0)
        if not source.only_grew_since(last_version) or any(
            processed_versions[n] != stamp[n] for n in lookup_names
        ):
            return target.replace(transform(source.read()), stamp=stamp)
        if last_version == stamp[source_name]:
            return 0
        increment_df = transform(source.read(added_since=last_version))
        if merge:
            return target.replace(merge(target.read(), increment_df), stamp=stamp)
        return target.append(increment_df, stamp=stamp)

    run.step(name, write, inputs)
