"""Tests that discrepancies are attributed to the faulty layer. Sales and faults are synthetic."""

import pytest
from pyspark.sql.functions import col, count, desc, explode, lit

from tests.builders import CATALOG, create_data_dir, make_sale
from tests.support import assert_matches_sql, values
from tillhouse.expected_sql import expected_sql
from tillhouse.operators import enrichment, marts
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY, join_lookup
from tillhouse.quality.queries import layer_reconciliation
from tillhouse.quality.tallies import ObservedMetrics


def collect_differences(spark, base_dir, column: str) -> dict:
    sales = [make_sale(), make_sale(), make_sale(sku="SKU0003"), make_sale(date=None)]
    data_dir = create_data_dir(base_dir, sales_raw=sales, sku_details_raw=CATALOG)
    differences = values(layer_reconciliation(spark, data_dir), "table_name", column)
    return {table: difference for table, difference in differences if difference}


@pytest.mark.parametrize(
    ("fault", "gained"),
    [
        (lambda df: df.filter("sku_name = 'Wall plug'"), -1),
        (lambda df: df.filter("sku_name = 'None such'"), -3),
        (lambda df: df.withColumn("copy", explode(lit([1, 2]))), 3),
    ],
    ids=["one lost", "all lost", "doubled"],
)
def test_join_fault_is_not_attributed_to_cleaning(
    spark, tmp_path, monkeypatch, fault, gained
):
    monkeypatch.setattr(
        enrichment, "join_lookup", lambda *args: fault(join_lookup(*args))
    )
    differences = collect_differences(spark, tmp_path, "transactions_diff")
    assert differences == {"sales_cleaned": -1, "sales_enriched": gained}


def test_detects_inflated_revenue_in_product_mart(spark, tmp_path, monkeypatch):
    def inflate_totals(enriched, shared_totals=marts.shared_totals):
        totals = shared_totals(enriched)
        inflated = totals["sku_performance"].withColumn(
            "total_revenue", col("total_revenue") + 5
        )
        return totals | {"sku_performance": inflated}

    monkeypatch.setattr(marts, "shared_totals", inflate_totals)
    assert collect_differences(spark, tmp_path, "revenue_diff") == {
        "sku_performance": 10
    }


def test_reconciles_layers_with_salted_join(spark, odd_dir, configure):
    configure(BROADCAST_LIMIT_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result = layer_reconciliation(spark, odd_dir)
    assert_matches_sql(result, expected_sql("layer_reconciliation"), odd_dir)


def test_recomputed_rows_are_not_double_counted(spark):
    metrics = ObservedMetrics(spark.range(0, 100, 1, 4), transactions=count("*"))
    # Range partitioning scans the rows an extra time to sample partition boundaries.
    metrics.rows.repartitionByRange(2, desc("id")).collect()
    assert values(metrics.totals(), "transactions") == [100]
