"""End-to-end tests of the layer loads, from input files to published reports, on synthetic data."""

import logging
from datetime import date
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.builders import CATALOG, create_data_dir, product, make_sale
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    make_crashing_warehouse,
    warehouse_table_sql,
    values,
)
from tillhouse.expected_sql import expected_sql
from tillhouse.operators.audit import audit_columns
from tillhouse.operators.marts import MARTS
from tillhouse.operators.queries import sales_enriched
from tillhouse.plans import delivery, queries, silver
from tillhouse.plans.bronze import CsvFiles, StagedTable
from tillhouse.plans.refresh import REFRESHED_TABLES, describe_tables, refresh
from tillhouse.plans.reporting import STANDARD_REPORTS
from tillhouse.plans.warehouse import LAYERS, Warehouse
from tillhouse.sources.inputs import read_input
from tillhouse.sources.schemas import SALES_FIELDS

HEADER = ",".join(SALES_FIELDS)
LINE = "2024-03-01,SKU0001,online,Arden,card,0,0,500"
SILVER_AND_GOLD_TABLES = [*silver.SILVER_TABLES, *MARTS]


def deliver(path: Path, *lines: str) -> CsvFiles:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return CsvFiles(str(path.parent))


def refresh_silver_and_gold(warehouse: Warehouse, data_dir: str, **options):
    read_raw = partial(read_input, warehouse.spark, data_dir)
    return refresh(warehouse, layers=["silver", "gold"], raw=read_raw, **options)


def content(warehouse: Warehouse, table_name: str):
    return to_multiset(warehouse.read(table_name).drop("_silver_loaded_at"))


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    refresh_silver_and_gold(warehouse, odd_dir)
    return warehouse


def test_bronze_load_parses_quoted_csv_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    quoted = '"########", sku1 ,"","Old ""Brook"", East",,a\\b, ,"500"'
    malformed = ["2024-03-01,SKU0001", f"{LINE},", "export halted", "," * 30_000]
    file_name = "till 1+2 100%.csv"
    lines = [
        f"\ufeff{HEADER}",
        LINE,
        "",
        "   ",
        LINE,
        HEADER,
        quoted,
        ",,,,,,,",
        *malformed,
    ]
    refresh(warehouse, deliver(tmp_path / "in" / file_name, *lines), layers=["bronze"])
    raw_df = warehouse.read("sales_raw").orderBy("_row_id")
    assert values(raw_df, *SALES_FIELDS) == [
        tuple(LINE.split(",")),
        tuple(LINE.split(",")),
        SALES_FIELDS,
        ("########", " sku1 ", None, 'Old "Brook", East', None, "a\\b", " ", "500"),
        (None,) * 8,
    ]
    assert values(raw_df, "_row_id", "_source_file") == [
        (row_id, file_name) for row_id in range(1, 6)
    ]
    quarantined = values(
        warehouse.read("malformed_sales_lines"), "line", "_source_file"
    )
    assert quarantined == [(line, file_name) for line in malformed]


def test_row_ids_are_contiguous_across_input_splits(warehouse, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    deliver(tmp_path / "in" / "older" / "small.csv", HEADER, LINE)
    deliver(tmp_path / "in" / "nothing.csv", HEADER)
    files = deliver(tmp_path / "in" / "large.csv", HEADER, *[LINE, LINE, "junk"] * 1500)
    refresh(warehouse, files, layers=["bronze"])
    assert sorted(values(warehouse.read("sales_raw"), "_row_id")) == list(
        range(1, 3002)
    )


def test_audit_columns_rejects_filtered_input(spark, small_dir):
    filtered_df = read_input(spark, small_dir, "sales_raw").where("channel = 'online'")
    with pytest.raises(PySparkException, match="whole Parquet files"):
        with audit_columns(filtered_df, ["sku"], lit("sales.csv")):
            pass


def test_staged_sales_are_cast_to_strings_with_contiguous_row_ids(spark, small_dir):
    raw_df = queries.bronze_load(spark, small_dir)
    assert_matches_sql(
        raw_df.drop("_row_id"), expected_sql("staged_sales_as_text"), small_dir
    )
    assert sorted(values(raw_df, "_row_id")) == list(range(1, raw_df.count() + 1))


def test_missing_staging_column_fails_before_any_table_is_loaded(
    spark, warehouse, tmp_path
):
    staged_df = spark.createDataFrame(
        [(1, "Plug", 9.5)], "SKU int, sku_name string, sku_price double"
    )
    sales = deliver(tmp_path / "in" / "sales.csv", HEADER, LINE)
    with pytest.raises(ValueError, match="sku_price"):
        refresh(warehouse, sales, StagedTable(staged_df.drop("sku_price"), "list.csv"))
    assert warehouse.stored_names() == []
    refresh(warehouse, catalog=StagedTable(staged_df, "list.csv"), layers=["bronze"])
    stored_df = warehouse.read("sku_details_raw").drop("_loaded_at")
    assert stored_df.collect() == [("1", "Plug", "9.5", 1, "list.csv")]


def test_full_refresh_is_idempotent(warehouse, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tillhouse")
    in_store_cod = "2024-03-02,SKU0001,instore,Arden,cod,0,1,0"
    sales = deliver(
        tmp_path / "sales" / "march.csv", HEADER, LINE, in_store_cod, HEADER
    )
    catalog = deliver(
        tmp_path / "list" / "a.csv", "\ufeffsku,name,price", 'SKU0001,Plug,"2,999"'
    )
    for _ in range(2):
        loads = refresh(warehouse, sales, catalog)
        stats_df = describe_tables(warehouse, REFRESHED_TABLES)
        assert values(stats_df, "row_count") == [3, 1, 1, 2, 2, 2, 1, 1, 2]
        assert values(stats_df, "total_revenue") == [None] * 4 + [6498] * 5
        assert {load.table: load.rows for load in loads} == dict(
            values(stats_df, "table_name", "row_count")
        )
    assert warehouse.spark.sql("SELECT city FROM anomalies").collect() == [("Arden",)]
    assert "silver.sales_cleaned: 2 rows in" in caplog.text
    assert "event uplift check" in caplog.text


@pytest.mark.parametrize("name", SILVER_AND_GOLD_TABLES)
def test_stored_tables_match_expected_sql(built, odd_dir, name):
    stored_df = built.read(name).drop("_bronze_loaded_at", "_silver_loaded_at")
    assert_matches_sql(stored_df, warehouse_table_sql(name), odd_dir)


@pytest.mark.parametrize(
    "stop_at", ["sales_cleaned", "sales_enriched", "sku_performance"]
)
def test_resumed_refresh_matches_uninterrupted_refresh(
    warehouse, built, odd_dir, stop_at
):
    with pytest.raises(Stopped):
        refresh_silver_and_gold(make_crashing_warehouse(warehouse, stop_at), odd_dir)
    completed_tables = set(warehouse.stored_names()) - {"anomalies"}
    assert stop_at not in completed_tables and warehouse.table(stop_at).stale_folders()
    assert stop_at in MARTS or not completed_tables & set(MARTS)

    loads = refresh_silver_and_gold(warehouse, odd_dir, resume=True)
    assert {load.table for load in loads if load.rows is None} == completed_tables
    assert all(
        content(warehouse, name) == content(built, name)
        for name in SILVER_AND_GOLD_TABLES
    )
    assert all(
        load.rows is None
        for load in refresh_silver_and_gold(warehouse, odd_dir, resume=True)
    )


def test_resumed_refresh_rebuilds_stale_tables_from_previous_run(
    warehouse, odd_dir, tmp_path
):
    refresh_silver_and_gold(warehouse, odd_dir)
    new_data_dir = create_data_dir(
        tmp_path / "newer", sales_raw=[make_sale()], sku_details_raw=CATALOG
    )
    with pytest.raises(Stopped):
        refresh_silver_and_gold(
            make_crashing_warehouse(warehouse, "sales_enriched"), new_data_dir
        )
    assert warehouse.read("daily_sales").count() > 1
    refresh_silver_and_gold(warehouse, new_data_dir, resume=True)
    assert values(warehouse.read("daily_sales"), "total_revenue") == [3499]


@pytest.mark.parametrize(
    "sales, catalog, blocker",
    [
        ([make_sale(return_flag="maybe")], [], "return_flag"),
        ([make_sale(event_flag="1.0")], [], "event_flag"),
        ([make_sale(delivery_charges="500.5")], [], "delivery_charges"),
        ([], [product("SKU0002", "Plug", "n/a")], "sku_price"),
    ],
)
def test_strict_load_fails_on_single_malformed_value(
    warehouse, tmp_path, sales, catalog, blocker
):
    def run_strict_load(dir_name: str, **tables) -> None:
        read_raw = partial(
            read_input, warehouse.spark, create_data_dir(tmp_path / dir_name, **tables)
        )
        refresh(warehouse, layers=["silver"], raw=read_raw, strict=True)

    tolerated_sales = [
        make_sale(return_flag=" ", delivery_charges=None),
        make_sale("junk", return_flag="maybe"),
    ]
    run_strict_load("sound", sales_raw=tolerated_sales, sku_details_raw=CATALOG)
    with pytest.raises(silver.LoadRefused, match=f"^{blocker} is malformed in 1 rows"):
        run_strict_load(
            "faulty",
            sales_raw=[make_sale(), make_sale(), *sales],
            sku_details_raw=catalog,
        )
    assert [warehouse.read(name).count() for name in silver.SILVER_TABLES] == [
        len(CATALOG),
        1,
        1,
    ]


def test_published_reports_are_complete_and_sorted(built, odd_dir):
    versions = [built.table(name).version() for name in SILVER_AND_GOLD_TABLES]
    row_counts = delivery.publish_reports(built)
    assert list(row_counts) == list(STANDARD_REPORTS) and len(row_counts) == 15
    for name, row_count in row_counts.items():
        assert_matches_sql(
            delivery.read_report(built, name), expected_sql(name), odd_dir
        )
        assert delivery.read_report(built, name).count() == row_count
    cities = values(delivery.read_report(built, "payment_crosstab"), "city")
    assert cities == sorted(cities)
    assert versions == [built.table(name).version() for name in SILVER_AND_GOLD_TABLES]


def test_export_overwrites_previous_export_without_data_loss(built):
    delivery.export_csv(
        built, {name: built.read(name).repartition(3) for name in MARTS}
    )
    export_dirs = delivery.export_marts(built)
    for name in MARTS:
        export, mart_df = delivery.csv_export(built, name), built.read(name)
        assert export_dirs[name] == export.path == f"{built.root}/exports/{name}"
        assert to_multiset(export.read(mart_df.schema)) == to_multiset(mart_df)
        pandas_dfs = [
            pd.read_csv(file, dtype=str) for file in Path(export.path).glob("*.csv")
        ]
        assert pd.concat(pandas_dfs).shape == (mart_df.count(), len(mart_df.columns))
    assert {path.name for path in Path(built.root, "exports").iterdir()} == set(MARTS)


def test_date_filter_prunes_clustered_table_scan(warehouse, data_dir, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    enriched_df = sales_enriched(warehouse.spark, data_dir)
    date_range = (date(2024, 3, 1), date(2024, 3, 7))
    rows_written = silver.cluster_enriched(warehouse, enriched_df)
    filtered_df = warehouse.read_days("sales_enriched", *date_range)
    assert filtered_df.dtypes == enriched_df.dtypes
    assert to_multiset(filtered_df) == to_multiset(
        enriched_df.where(col("sale_date").between(*date_range))
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numPartitions").value() == 1
    assert 0 < scan.longMetric("numOutputRows").value() < rows_written / 10


def test_published_views_are_qualified_by_layer(built, spark):
    built.publish_to_catalog()
    try:
        for view in (
            "silver.sales_enriched",
            "silver.anomalies",
            "gold.city_performance",
        ):
            assert to_multiset(spark.newSession().table(view)) == to_multiset(
                built.read(view.split(".")[1])
            )
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE {layer} CASCADE")
