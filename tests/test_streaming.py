"""Tests that streaming output is independent of arrival order, batch size and restarts."""

import itertools
import os
import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    add_parquet_file,
    generate_edge_case_tables,
    make_cleaned_catalog,
    make_sale,
)
from tests.support import (
    assert_matches_sql,
    run_cases_concurrently,
    connect,
    make_crashing_warehouse,
    values,
)
from tillhouse.expected_sql import expected_sql
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY
from tillhouse.operators.queries import sku_details_cleaned
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import read_input, stream_input
from tillhouse.streaming import aggregates, corrections, loads

# Maps each stream's expected SQL name to its output tables. The first table holds the result.
STREAMS = {
    "stream_silver_load": ["sales_enriched", "rejected_sales"],
    "stream_daily_sales": ["daily_sales"],
    "stream_anomaly_alerts": ["anomaly_alerts"],
    "stream_trending_products": ["trending_products", "product_days"],
    "stream_restated_revenue": ["restated_revenue", "restated_totals"],
    "stream_return_matching": ["return_matches", "return_candidates"],
}


def run_streaming_job(table_name: str, warehouse, source_dir: str, odd_dir: str):
    spark = warehouse.spark
    sales_stream = stream_input(spark, source_dir, "sales_raw", maxFilesPerTrigger=1)
    updates_stream = stream_input(
        spark, source_dir, "sales_updates", maxFilesPerTrigger=1
    )
    catalog_df = sku_details_cleaned(spark, odd_dir)
    match table_name:
        case "sales_enriched":
            return loads.enrich_sales_stream(warehouse, sales_stream, catalog_df)
        case "daily_sales":
            return aggregates.maintain_daily_sales(warehouse, sales_stream, catalog_df)
        case "anomaly_alerts":
            return aggregates.maintain_anomaly_alerts(warehouse, sales_stream)
        case "trending_products":
            return aggregates.maintain_trending_products(warehouse, sales_stream)
        case "restated_revenue":
            raw_df = read_input(spark, odd_dir, "sales_raw")
            return corrections.maintain_restated_revenue(
                warehouse, raw_df, catalog_df, updates_stream
            )
        case "return_matches":
            return corrections.match_returns(warehouse, sales_stream, updates_stream)


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_handles_out_of_order_data_and_recovers_from_crash(
    spark, odd_dir, tmp_path, statement
):
    result_table = STREAMS[statement][0]
    expected_query = expected_sql(statement)

    def check_recovery(stop_at: str, published: bool) -> None:
        warehouse = Warehouse.temporary(spark)
        source_dir = tmp_path / f"{stop_at}-{published}"
        input_tables = {
            name: generate_edge_case_tables()[name]
            for name in ("sales_raw", "sales_updates")
        }
        for rows in input_tables.values():
            random.Random(source_dir.name).shuffle(rows)

        def write_batch(batch_index: int) -> str:
            for name, rows in input_tables.items():
                add_parquet_file(source_dir, name, rows[batch_index::3])
            return str(source_dir)

        run_streaming_job(result_table, warehouse, write_batch(0), odd_dir).catch_up()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_streaming_job(
                result_table,
                make_crashing_warehouse(warehouse, stop_at, published),
                write_batch(1),
                odd_dir,
            ).catch_up()
        run_streaming_job(result_table, warehouse, write_batch(2), odd_dir).catch_up()

        stored_df = warehouse.read(result_table).select(
            *connect(odd_dir).sql(expected_query).columns
        )
        assert not stored_df.isEmpty()
        assert_matches_sql(stored_df, expected_query, odd_dir)
        if result_table == "sales_enriched":
            rejected_df = warehouse.read("rejected_sales")
            assert_matches_sql(rejected_df, expected_sql("rejected_sales"), odd_dir)

    run_cases_concurrently(
        spark, check_recovery, itertools.product(STREAMS[statement], [False, True])
    )


def test_alert_is_retracted_when_late_sales_lower_anomaly_rate(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(*sales: dict) -> list:
        add_parquet_file(tmp_path, "sales_raw", sales)
        sales_stream = stream_input(spark, str(tmp_path), "sales_raw")
        aggregates.maintain_anomaly_alerts(warehouse, sales_stream).catch_up()
        return values(warehouse.read("anomaly_alerts"), "flagged_pct")

    assert ingest_and_get_alerts(*[make_sale(delivery_charges="0")] * 2) == []
    assert ingest_and_get_alerts(
        make_sale(delivery_charges="0"), *[make_sale()] * 27
    ) == [10.0]
    assert ingest_and_get_alerts(make_sale("2030-01-01"), make_sale()) == []


def test_running_stream_updates_results_with_fixed_state_partitions(
    spark, warehouse, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    add_parquet_file(tmp_path, "sales_raw", [make_sale()])
    sales_stream = stream_input(spark, str(tmp_path), "sales_raw")
    query = aggregates.maintain_daily_sales(
        warehouse, sales_stream, make_cleaned_catalog(spark)
    ).start("1 second")
    try:
        query.processAllAvailable()
        assert values(warehouse.read("daily_sales"), "total_transactions") == [1]
        add_parquet_file(tmp_path, "sales_raw", [make_sale(), make_sale()])
        query.processAllAvailable()
        assert values(warehouse.read("daily_sales"), "total_transactions") == [3]
        (state_operator,) = query.recentProgress[0].stateOperators
        assert state_operator.numShufflePartitions == aggregates.STATE_PARTITIONS
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        query.stop()


def test_large_catalog_join_uses_more_partitions_than_state_store(
    warehouse, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT_KEY, -1)
    add_parquet_file(tmp_path, "sales_raw", [make_sale()])
    sales_stream = stream_input(warehouse.spark, str(tmp_path), "sales_raw")
    query = aggregates.maintain_daily_sales(
        warehouse, sales_stream, make_cleaned_catalog(warehouse.spark)
    ).start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#.*, (\d+)\), ", plan)
    assert sorted(shuffles) == [("sale_date", "16"), ("sku", "40"), ("sku", "40")]


@pytest.mark.parametrize("stop_at", ["sales_raw", "malformed_sales_lines"])
def test_landing_files_are_ingested_exactly_once_with_contiguous_row_ids(
    warehouse, tmp_path, stop_at
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_file(file_name: str) -> None:
        # Synthetic point-of-sale export with one truncated line.
        line = "2024-03-01,SKU0001,online,Arden,card,0,0,500"
        (landing_dir / file_name).write_text(
            f"header\r\n{line}\r\n{line}\r\n2024-03-01,SKU\r\n"
        )

    write_landing_file("a.csv")
    loads.ingest_landing_files(warehouse, str(landing_dir)).catch_up()
    write_landing_file("b.csv")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        loads.ingest_landing_files(
            make_crashing_warehouse(warehouse, stop_at), str(landing_dir)
        ).catch_up()
    for table_name in ("sales_raw", "malformed_sales_lines"):
        warehouse.table(table_name).compact()
        assert len(warehouse.table(table_name).folders()) == 1
    write_landing_file("c.csv")
    os.utime(landing_dir / "c.csv", (1, 1))
    loads.ingest_landing_files(warehouse, str(landing_dir)).catch_up()

    file_names = ["a.csv", "b.csv", "c.csv"]
    stored_rows = values(warehouse.read("sales_raw"), "_row_id", "_source_file")
    assert sorted(stored_rows) == list(enumerate(sorted(file_names * 2), 1))
    assert (
        sorted(values(warehouse.read("malformed_sales_lines"), "_source_file"))
        == file_names
    )
