"""Tests that incremental loads match a full rebuild and read only newly appended sales."""

import itertools
import random
from functools import partial

import pytest

from tests.builders import CATALOG, frame, generate_edge_case_tables, product, make_sale
from tests.support import (
    Stopped,
    assert_matches_sql,
    run_cases_concurrently,
    make_crashing_warehouse,
    warehouse_table_sql,
    values,
)
from tillhouse.operators.marts import MARTS
from tillhouse.plans.increments import extend_layers
from tillhouse.plans.refresh import refresh
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import read_input


def load(
    warehouse: Warehouse, table_name: str, rows: list[dict], append: bool = False
) -> None:
    table = warehouse.table(table_name)
    (table.append if append else table.replace)(
        frame(warehouse.spark, table_name, rows)
    )


def test_incremental_marts_match_full_rebuild_after_crash(spark, odd_dir):
    def check_recovery(crash_table: str, published: bool) -> None:
        warehouse = Warehouse.temporary(spark)
        tables = generate_edge_case_tables()
        random.Random(crash_table).shuffle(tables["sales_raw"])
        first_batch, second_batch, third_batch = (
            tables["sales_raw"][i::3] for i in range(3)
        )
        load(warehouse, "sku_details_raw", tables["sku_details_raw"])
        load(warehouse, "sales_raw", first_batch)
        extend_layers(warehouse)
        load(warehouse, "sales_raw", second_batch, append=True)
        with pytest.raises(Stopped):
            extend_layers(make_crashing_warehouse(warehouse, crash_table, published))
        load(warehouse, "sales_raw", third_batch, append=True)
        extend_layers(warehouse)
        for name in ("sales_enriched", "anomalies", *MARTS):
            assert_matches_sql(warehouse.read(name), warehouse_table_sql(name), odd_dir)

    crash_tables = ["sales_enriched", "event_return_analysis_totals"]
    run_cases_concurrently(
        spark, check_recovery, itertools.product(crash_tables, [False, True])
    )


def test_reads_only_new_sales_until_source_is_replaced(warehouse, odd_dir):
    def run_incremental_load() -> tuple:
        rows_written = {step.table: step.rows for step in extend_layers(warehouse)}
        (revenue,) = values(warehouse.read("daily_sales"), "total_revenue")
        return rows_written["sales_cleaned"], rows_written["sales_enriched"], revenue

    load(warehouse, "sku_details_raw", CATALOG)
    load(warehouse, "sales_raw", [make_sale()] * 5)
    refresh(warehouse, layers=["silver"])
    load(
        warehouse,
        "sales_raw",
        [make_sale(_row_id=6), make_sale(_row_id=7)],
        append=True,
    )
    assert run_incremental_load() == (2, 2, 7 * 3499)
    load(warehouse, "sku_details_raw", [product("SKU0001", "Wall plug", "100")])
    assert run_incremental_load() == (0, 7, 7 * 600)
    load(warehouse, "sales_raw", [make_sale()])
    assert run_incremental_load() == (1, 1, 600)
    refresh(
        warehouse, layers=["silver"], raw=partial(read_input, warehouse.spark, odd_dir)
    )
    assert run_incremental_load() == (1, 1, 600)
