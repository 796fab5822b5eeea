"""End-to-end tests that run CLI commands in sequence on one warehouse, as an operator would."""

from pathlib import Path

import pytest

from tests.builders import (
    CATALOG,
    add_parquet_file,
    create_data_dir,
    generate_edge_case_tables,
    make_sale,
)
from tests.support import assert_matches_sql, values
from tillhouse.cli import main
from tillhouse.expected_sql import expected_sql
from tillhouse.operators.marts import MARTS
from tillhouse.plans.delivery import read_report
from tillhouse.plans.reporting import REPORTS
from tillhouse.plans.warehouse import LAYERS


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args: str, status: int = 0) -> str:
        assert main(["--warehouse", warehouse.root, *args]) == status
        return capsys.readouterr().out

    return run_command


def test_delivers_all_reports_from_loaded_warehouse(run, warehouse, odd_dir, empty_dir):
    sales_path = f"{odd_dir}/sales_raw.parquet"
    catalog_path = f"{odd_dir}/sku_details_raw.parquet"
    run("refresh", "--sales-staging", sales_path, "--catalog-staging", catalog_path)
    run("merge-prices", odd_dir)
    run("update-mart", empty_dir)
    for command in ("quarantine", "cluster", "sketch", "train"):
        run(command)
    assert len(run("deliver", "--reports", *REPORTS).splitlines()) == len(REPORTS)
    for name in ("layer_reconciliation", "sales_cube", "revenue_at_historic_prices"):
        assert_matches_sql(read_report(warehouse, name), expected_sql(name), odd_dir)
    assert len(run("export").splitlines()) == 4
    _, export_dir = run("export", "--reports", "headline_kpis").split()
    (csv_path,) = Path(export_dir).glob("*.csv")
    assert csv_path.read_text().startswith("transactions,total_revenue,")
    assert "rejected_sales" in run("status")
    assert "In-Store" in run("report", "channel_distribution")
    single_day_report = run(
        "report", "monthly_trend", "--days", "2020-02-25", "2020-02-25"
    )
    assert "Feb 2020" in single_day_report and "Mar 2020" not in single_day_report
    run("report", "raw_profile", "--days", "2020-02-25", "2020-02-25", status=1)
    assert "2020-02-25" in run("preview", "daily_sales", "--order-by", "sale_date")
    assert "Čerín" in run("sql", "SELECT DISTINCT city FROM anomalies")
    assert "silver/sales_enriched/" in run("stale")


def test_stream_processes_all_available_data(run, warehouse, odd_dir):
    run("stream", "return-matches", odd_dir)
    expected = expected_sql("stream_return_matching")
    assert_matches_sql(warehouse.read("return_matches"), expected, odd_dir)


def test_nightly_load_propagates_new_files_to_marts(run, warehouse, tmp_path):
    # Synthetic price list and point-of-sale exports.
    (tmp_path / "list.csv").write_text("sku,name,price\nSKU0001,Plug,100\n")
    run("refresh", "--catalog-csv", str(tmp_path / "list.csv"), "--layers", "bronze")
    (tmp_path / "landing").mkdir()
    for night in (1, 2):
        line = "2024-03-01,SKU0001,online,Arden,card,0,0,500"
        (tmp_path / "landing" / f"{night}.csv").write_text(f"header\n{line}\n")
        run("stream", "landing-files", str(tmp_path / "landing"))
        run("extend")
        assert values(warehouse.read("city_performance"), "total_revenue") == [
            600 * night
        ]


def test_stream_after_refresh_does_not_duplicate_sales(
    run, warehouse, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    sales = tables["sales_raw"]
    catalog = tables["sku_details_raw"]
    raw_dir = create_data_dir(
        tmp_path / "raw", sales_raw=sales[::2], sku_details_raw=catalog
    )
    run("refresh", "--raw", raw_dir, "--layers", "silver")
    run("quarantine", "--raw", raw_dir)
    add_parquet_file(tmp_path / "raw", "sales_raw", sales[1::2])
    run("stream", "enriched-sales", raw_dir)
    run("refresh", "--layers", "gold")
    for name in (*MARTS, "rejected_sales"):
        assert_matches_sql(warehouse.read(name), expected_sql(name), odd_dir)


def test_published_tables_and_exports_update_after_every_load(run, spark, tmp_path):
    def assert_published_totals(sale_count: int, revenue: int) -> None:
        reader_session = spark.newSession()
        exported_df = reader_session.read.csv(
            str(tmp_path / "out" / "daily_sales"), header=True
        )
        assert reader_session.table("silver.anomalies").count() == sale_count
        assert values(reader_session.table("gold.daily_sales"), "total_revenue") == [
            revenue
        ]
        assert values(exported_df, "total_revenue") == [f"{revenue}.00"]

    def write_csv(name: str, *lines: str) -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(["header", *lines]))
        return str(tmp_path / name)

    # Synthetic price lists and point-of-sale exports.
    line = "2024-03-01,SKU0001,online,Arden,card,0,0,0"
    refresh_args = [
        "refresh",
        "--catalog-csv",
        write_csv("list.csv", "SKU0001,Plug,100"),
        "--sales-csv",
    ]
    run(*refresh_args, write_csv("first.csv", line))
    try:
        run("publish", "--exports", str(tmp_path / "out"))
        assert_published_totals(1, 100)
        run(*refresh_args, write_csv("second.csv", line, line))
        assert_published_totals(2, 200)
        run(
            "stream",
            "landing-files",
            str(Path(write_csv("landing/third.csv", line)).parent),
        )
        run("extend")
        assert_published_totals(3, 300)
        reprice_output = run("reprice", write_csv("new.csv", "SKU0001,Plug,110"))
        assert "|SKU0001|changed|3|300.00|330.00|0.00|0.00|" in reprice_output.replace(
            " ", ""
        )
        assert_published_totals(3, 330)
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")


def test_loads_rules_from_file(run, warehouse, tmp_path):
    (tmp_path / "rules.json").write_text('{"proper_charges": {"Online": 300}}')
    raw_dir = create_data_dir(
        tmp_path / "raw", sales_raw=[make_sale()], sku_details_raw=CATALOG
    )
    run(
        "--rules",
        str(tmp_path / "rules.json"),
        "refresh",
        "--raw",
        raw_dir,
        "--layers",
        "silver",
    )
    assert values(warehouse.read("anomalies"), "delivery_charges") == [500]


def test_failures_return_nonzero_exit_status(run, warehouse, odd_dir, tmp_path, caplog):
    run("refresh", "--raw", odd_dir, "--layers", "silver", "gold", "--strict", status=1)
    assert "return_flag is malformed" in caplog.text
    run("refresh", "--sales-csv", str(tmp_path / "missing"), status=1)
    run("refresh", "--layers", "gold", status=1)
    run("refresh", status=1)
    run("status", status=1)
    assert warehouse.stored_names() == []
