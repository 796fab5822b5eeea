"""Run a full warehouse refresh layer by layer, and compute control totals for its tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.functions.measures import MONEY_TYPE
from tillhouse.operators.marts import MARTS
from tillhouse.plans.bronze import CATALOG, SALES, Source, load_bronze
from tillhouse.plans.gold import load_gold
from tillhouse.plans.runs import Run, TableLoad
from tillhouse.plans.silver import (
    SILVER_TABLES,
    RawReader,
    load_silver,
    load_silver_strict,
)
from tillhouse.plans.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse

REFRESHED_TABLES = (SALES.name, CATALOG.name, *SILVER_TABLES, *MARTS)


def refresh(
    warehouse: Warehouse,
    sales: Source | None = None,
    catalog: Source | None = None,
    *,
    layers: Collection[str] = LAYERS,
    raw: RawReader | None = None,
    strict: bool = False,
    resume: bool = False,
) -> list[TableLoad]:
    """Rebuild ``layers`` in order, each from its upstream layer, and return per-table load stats.

    ``sales`` and ``catalog`` are the bronze sources; pass ``raw`` to use external raw tables instead.
    An error aborts the downstream layers. Each table is overwritten atomically.
    Rerun with ``resume`` to skip the tables that the interrupted run completed.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {sorted(unknown_layers)}")
    warehouse.create_layers()
    run = Run(warehouse, resume)
    if "bronze" in layers:
        load_bronze(run, sales, catalog)
    if "silver" in layers:
        (load_silver_strict if strict else load_silver)(run, raw)
    if "gold" in layers:
        load_gold(run)
    return run.loads


def describe_tables(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return one row of control totals per table. A metric is null if its column is missing."""

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(name)

        def build_metric(
            agg_func: Callable[[str], Column], data_type: str, *columns: str
        ) -> Column:
            existing_columns = [column for column in columns if column in df.columns]
            return (
                agg_func(existing_columns[0]) if existing_columns else lit(None)
            ).cast(data_type)

        return df.agg(
            lit(LAYER_BY_TABLE.get(name, "silver")).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            build_metric(count_distinct, "long", "sku").alias("distinct_skus"),
            build_metric(F.min, "date", "sale_date").alias("first_date"),
            build_metric(F.max, "date", "sale_date").alias("last_date"),
            build_metric(F.sum, "long", "transactions", "total_transactions").alias(
                "transactions"
            ),
            build_metric(F.sum, MONEY_TYPE, "total_revenue").alias("total_revenue"),
            build_metric(F.max, "double", "return_rate_pct").alias(
                "max_return_rate_pct"
            ),
        )

    return reduce(DataFrame.unionByName, map(describe_table, names))
