"""Publish reports as tables, and export marts or reports as CSV files."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tillhouse.functions.labels import first_match
from tillhouse.operators.marts import MARTS
from tillhouse.plans.reporting import ANALYSES, REPORTS, STANDARD_REPORTS
from tillhouse.plans.runs import log, run_concurrently
from tillhouse.plans.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.reports.analyses import aggregate_analysis_cells
from tillhouse.sources.exports import CsvExport
from tillhouse.sources.files import Folder, join
from tillhouse.sources.scratch import materialized
from tillhouse.sources.tables import Layout, StoredTable

_EXPORT_ROOTS = "_export_roots"


def report_table(warehouse: Warehouse, report_name: str) -> StoredTable:
    """Return the output table for a report."""
    return warehouse.table_at(join("reports", report_name), Layout())


def publish_reports(
    warehouse: Warehouse, report_names: Collection[str] = tuple(STANDARD_REPORTS)
) -> dict[str, int]:
    """Run reports on the warehouse, write each to its own table, and return their row counts.

    The standard analyses share a single scan of the enriched sales.
    """
    spark = warehouse.spark
    row_counts = dict.fromkeys(report_names, 0)

    def write_report(name: str, cells_df: DataFrame | None = None) -> None:
        report_df = (
            REPORTS[name].run(warehouse)
            if cells_df is None
            else REPORTS[name].build(cells_df)
        )
        row_counts[name] = report_table(warehouse, name).replace(report_df)
        log.info("report %s: %d rows", name, row_counts[name])

    def write_analyses(names: Collection[str]) -> None:
        with materialized(
            aggregate_analysis_cells(warehouse.read("sales_enriched"))
        ) as cells_df:
            run_concurrently(spark, lambda name: write_report(name, cells_df), names)

    jobs = [partial(write_report, name) for name in row_counts if name not in ANALYSES]
    if analysis_names := ANALYSES.keys() & row_counts:
        jobs.insert(0, partial(write_analyses, analysis_names))
    run_concurrently(spark, lambda job: job(), jobs)
    return row_counts


def describe_reports(warehouse: Warehouse, report_names: Iterable[str]) -> DataFrame:
    """Return the source layer and stored row count of each published report."""
    single_row_df = warehouse.spark.range(0, 1, 1, 1)
    names = list(report_names)
    zero_counts_df = single_row_df.select(
        explode(lit(names)).alias("report"), lit(0).alias("rows")
    )
    report_dfs = [
        report_table(warehouse, name).read().select(lit(name), lit(1)) for name in names
    ]
    report_col = col("report")
    source_layer = first_match(
        (report_col == name, LAYER_BY_TABLE[REPORTS[name].tables[0]]) for name in names
    )
    return (
        reduce(DataFrame.union, report_dfs, zero_counts_df)
        .groupBy(report_col)
        .agg(source_layer.alias("source_layer"), F.sum("rows").alias("row_count"))
    )


def read_report(warehouse: Warehouse, report_name: str) -> DataFrame:
    """Read a published report, preserving the order in which its rows were written."""
    report_df = report_table(warehouse, report_name).read()
    return report_df.orderBy("_metadata.file_name", "_metadata.row_index")


def csv_export(warehouse: Warehouse, name: str, root: str | None = None) -> CsvExport:
    """Return a mart or report's CSV export under ``root`` (default: ``<warehouse>/exports``)."""
    return CsvExport(warehouse.spark, root or join(warehouse.root, "exports"), name)


def export_csv(
    warehouse: Warehouse, results: Mapping[str, DataFrame], root: str | None = None
) -> dict[str, str]:
    """Overwrite each result's CSV export and return the paths, which are stable across runs."""

    def write_export(name: str) -> str:
        export = csv_export(warehouse, name, root)
        export.replace(results[name])
        log.info("export %s: written to %s", name, export.path)
        return export.path

    return dict(zip(results, run_concurrently(warehouse.spark, write_export, results)))


def export_marts(warehouse: Warehouse, root: str | None = None) -> dict[str, str]:
    """Export the four stored marts as CSV and return their output paths."""
    marts = {name: warehouse.read(name).hint("rebalance") for name in MARTS}
    return export_csv(warehouse, marts, root)


def publish(warehouse: Warehouse, export_root: str | None = None) -> None:
    """Publish stable names and paths for dashboards, which later jobs refresh automatically.

    Registers the tables in the metastore and, if ``export_root`` is given, exports the marts
    there as CSV. Views are refreshed on every change; exports are refreshed on each gold layer
    load.
    """
    warehouse.publish_to_catalog()
    if export_root:
        config_dir = Folder(warehouse.spark, join(warehouse.root, _EXPORT_ROOTS))
        config_dir.write_next_text(Folder(warehouse.spark, export_root).uri())
        if all(warehouse.table(name).exists() for name in MARTS):
            update_exports(warehouse)


def update_exports(warehouse: Warehouse) -> None:
    """Re-export the marts to the most recently published export root, if there is one."""
    config_dir = Folder(warehouse.spark, join(warehouse.root, _EXPORT_ROOTS))
    if latest_version := config_dir.last_number():
        export_marts(warehouse, config_dir.read_text(str(latest_version)))
