"""Build, update and query a retail sales warehouse."""

from __future__ import annotations

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillhouse.operators.ranking import preview_top_n
from tillhouse.plans import catalog, corrections, delivery, gold, silver
from tillhouse.plans.bronze import CsvFiles, Source, StagedTable
from tillhouse.plans.increments import extend_layers
from tillhouse.plans.refresh import describe_tables, refresh
from tillhouse.plans.reporting import REPORTS, STANDARD_REPORTS
from tillhouse.plans.repricing import apply_price_list
from tillhouse.plans.runs import log
from tillhouse.plans.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.session import build_session
from tillhouse.sources.inputs import read_input, stream_input
from tillhouse.streaming import aggregates, loads
from tillhouse.streaming.corrections import maintain_restated_revenue, match_returns

Arguments = argparse.Namespace

_LINE_ENDINGS = {"crlf": "\r\n", "lf": "\n", "cr": "\r"}
_STREAMS = (
    "landing-files",
    "enriched-sales",
    "daily-sales",
    "anomaly-alerts",
    "trending-products",
    "restated-revenue",
    "return-matches",
)


def _build_source(csv: str | None, staging: str | None, line_end: str) -> Source | None:
    if staging:
        return StagedTable(staging, posixpath.basename(staging.rstrip("/")))
    return CsvFiles(csv, _LINE_ENDINGS[line_end]) if csv else None


def _raw(warehouse: Warehouse, args: Arguments) -> silver.RawReader:
    return (
        partial(read_input, warehouse.spark, args.raw) if args.raw else warehouse.read
    )


def _show(rows: DataFrame, args: Arguments) -> None:
    rows.show(args.rows, truncate=False)


def _refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild all layers in order, or some of them."""
    raw = _raw(warehouse, args) if args.raw or args.merged else None
    refresh(
        warehouse,
        _build_source(args.sales_csv, args.sales_staging, args.line_end),
        _build_source(args.catalog_csv, args.catalog_staging, args.line_end),
        layers=args.layers,
        raw=corrections.with_merged_sales(warehouse, raw) if args.merged else raw,
        strict=args.strict,
        resume=args.resume,
    )


def _extend(warehouse: Warehouse, args: Arguments) -> None:
    """Carry the sales appended to the raw layer through to the marts, without a rebuild."""
    extend_layers(warehouse)


def _deliver(warehouse: Warehouse, args: Arguments) -> None:
    """Store reports, by default the fifteen standard ones, and print their folders."""
    for name in delivery.publish_reports(warehouse, args.reports or STANDARD_REPORTS):
        print(name, *delivery.report_table(warehouse, name).folders())


def _export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the four marts, or some reports, as CSV and print their folders."""
    if args.reports:
        results = {name: REPORTS[name].run(warehouse) for name in args.reports}
        folders = delivery.export_csv(warehouse, results, args.to)
    else:
        folders = delivery.export_marts(warehouse, args.to)
    for name, folder in folders.items():
        print(name, folder)


def _report(warehouse: Warehouse, args: Arguments) -> None:
    """Print one report, check or forecast."""
    _show(REPORTS[args.name].run(warehouse, args.days), args)


def _preview(warehouse: Warehouse, args: Arguments) -> None:
    """Print the first rows of a table."""
    _show(preview_top_n(warehouse.read(args.table), args.order_by, args.rows), args)


def _status(warehouse: Warehouse, args: Arguments) -> None:
    """Print control figures of every stored table."""
    if not (names := warehouse.stored_names()):
        raise FileNotFoundError(f"no table is stored below {warehouse.root}")
    describe_tables(warehouse, names).show(len(names), truncate=False)


def _sql(warehouse: Warehouse, args: Arguments) -> None:
    """Run Spark SQL on the stored tables, which go by their names."""
    warehouse.register_views()
    _show(warehouse.spark.sql(args.statement), args)


def _publish(warehouse: Warehouse, args: Arguments) -> None:
    """Keep views in the databases bronze, silver and gold, and CSV exports, current from now on."""
    if warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "no metastore is configured, so the views will end with this command"
        )
    delivery.publish(warehouse, args.exports)


def _quarantine(warehouse: Warehouse, args: Arguments) -> None:
    """Store the raw sales that cleaning drops, with their reasons."""
    sales = silver.quarantine_rejected(warehouse, _raw(warehouse, args))
    log.info("%d sales rejected", sales)


def _cluster(warehouse: Warehouse, args: Arguments) -> None:
    """Rewrite the enriched sales in one order of date, product and city."""
    sales = silver.cluster_enriched(warehouse)
    log.info("%d sales rewritten", sales)


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Pack the small files of a table that a stream, now stopped, has appended to."""
    rows = warehouse.table(args.table).compact()
    log.info("%d rows rewritten", rows)


def _sketch(warehouse: Warehouse, args: Arguments) -> None:
    """Store the monthly summaries behind the assortment reach report."""
    months = gold.store_assortment_sketches(warehouse)
    log.info("%d months summarised", months)


def _train(warehouse: Warehouse, args: Arguments) -> None:
    """Train and store the model behind the return risk report."""
    effects = gold.store_return_risk_model(warehouse)
    log.info("%d effects stored", effects)


def _merge_sales(warehouse: Warehouse, args: Arguments) -> None:
    """Merge a data folder's sales_updates into a stored copy of the raw sales."""
    if args.start or not warehouse.table("merged_sales").exists():
        corrections.init_merged_sales(warehouse, _raw(warehouse, args)("sales_raw"))
    updates = read_input(warehouse.spark, args.folder, "sales_updates")
    corrections.merge_sales_updates(warehouse, updates)


def _update_mart(warehouse: Warehouse, args: Arguments) -> None:
    """Apply a data folder's sales_updates to the stored daily mart, product mart or both."""
    raw = _raw(warehouse, args)("sales_raw")
    products = warehouse.read("sku_details_cleaned")
    mart = corrections.IncrementalMarts(warehouse, raw, products, args.marts)
    if args.start or not warehouse.table("updated_sales").exists():
        mart.start()
    mart.apply(read_input(warehouse.spark, args.folder, "sales_updates"))


def _merge_prices(warehouse: Warehouse, args: Arguments) -> None:
    """Build the current catalogue and the price history from a data folder's sku_revisions."""
    notices = read_input(warehouse.spark, args.folder, "sku_revisions")
    catalog.merge_catalog(warehouse, _raw(warehouse, args)("sku_details_raw"))
    catalog.merge_price_notices(warehouse, notices)
    catalog.store_price_history(warehouse, notices)


def _reprice(warehouse: Warehouse, args: Arguments) -> None:
    """Apply a new price list to all past sales, and print the products that it changes."""
    apply_price_list(warehouse, CsvFiles(args.price_list, _LINE_ENDINGS[args.line_end]))
    _show(
        warehouse.read("price_list_effects")
        .filter("change != 'unchanged'")
        .orderBy("sku"),
        args,
    )


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Keep a table current from CSV files that land in a folder, or from a data folder."""
    sales = partial(stream_input, warehouse.spark, args.folder, "sales_raw")
    updates = partial(stream_input, warehouse.spark, args.folder, "sales_updates")
    loaded = partial(read_input, warehouse.spark, args.folder, "sales_raw")
    products = partial(warehouse.read, "sku_details_cleaned")
    match args.name:
        case "landing-files":
            job = loads.ingest_landing_files(
                warehouse, args.folder, _LINE_ENDINGS[args.line_end]
            )
        case "enriched-sales":
            job = loads.enrich_sales_stream(warehouse, sales(), products())
        case "daily-sales":
            job = aggregates.maintain_daily_sales(warehouse, sales(), products())
        case "anomaly-alerts":
            job = aggregates.maintain_anomaly_alerts(warehouse, sales())
        case "trending-products":
            job = aggregates.maintain_trending_products(warehouse, sales())
        case "restated-revenue":
            job = maintain_restated_revenue(warehouse, loaded(), products(), updates())
        case "return-matches":
            job = match_returns(warehouse, sales(), updates())
    job.run(args.every)


def _stale(warehouse: Warehouse, args: Arguments) -> None:
    """List the folders that no table uses any more, for a retention job to remove."""
    reports = [delivery.report_table(warehouse, name) for name in REPORTS]
    for table in [*map(warehouse.table, LAYER_BY_TABLE), *reports]:
        for folder in table.stale_folders():
            print(folder)


def build_parser() -> argparse.ArgumentParser:
    """The command line: options that describe the warehouse, then one command."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder or URI of the tables"
    )
    parser.add_argument(
        "--rules", type=Path, help="JSON file of business rules to change"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Warehouse, Arguments], None],
        reads_raw: bool = False,
        rows: int = 0,
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        if reads_raw:
            added.add_argument(
                "--raw", metavar="FOLDER", help="data folder to use as raw layer"
            )
        if rows:
            added.add_argument("--rows", type=int, default=rows, help="rows to print")
        return added

    load = command(_refresh, reads_raw=True)
    for table in ("sales", "catalog"):
        source = load.add_mutually_exclusive_group()
        source.add_argument(
            f"--{table}-csv", metavar="PATH", help="delivered CSV files"
        )
        source.add_argument(
            f"--{table}-staging", metavar="PATH", help="typed Parquet table"
        )
    load.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    load.add_argument(
        "--merged", action="store_true", help="clean the result of merge-sales"
    )
    load.add_argument("--strict", action="store_true", help="refuse malformed values")
    load.add_argument("--resume", action="store_true", help="finish the last run")

    deliver = command(_deliver)
    export = command(_export)
    for writer in (deliver, export):
        writer.add_argument("--reports", nargs="+", choices=REPORTS, metavar="NAME")
    export.add_argument(
        "--to", metavar="FOLDER", help="instead of the warehouse's exports folder"
    )
    command(_publish).add_argument(
        "--exports", metavar="FOLDER", help="where to export the marts"
    )
    reprice = command(_reprice, rows=100)
    reprice.add_argument("price_list", metavar="CSV")
    report = command(_report, rows=100)
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {entry.summary()}" for name, entry in REPORTS.items()
    )
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    preview = command(_preview, rows=10)
    preview.add_argument("table", choices=[*LAYER_BY_TABLE, "anomalies"])
    preview.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN")
    command(_sql, rows=100).add_argument("statement")
    for run in (_extend, _status, _cluster, _sketch, _train, _stale):
        command(run)
    command(_compact).add_argument("table", choices=LAYER_BY_TABLE)
    command(_quarantine, reads_raw=True)
    command(_merge_prices, reads_raw=True).add_argument("folder")
    for run in (_merge_sales, _update_mart):
        merge = command(run, reads_raw=True)
        merge.add_argument("folder")
        merge.add_argument(
            "--start", action="store_true", help="first forget all earlier updates"
        )
        if run is _update_mart:
            restated = corrections.RESTATED_TOTALS
            merge.add_argument(
                "--marts", nargs="+", choices=restated, default=["daily_sales"]
            )
    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("folder")
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, such as "1 minute"'
    )
    for reader in (load, reprice, stream):
        reader.add_argument(
            "--line-end", choices=_LINE_ENDINGS, default="crlf", help="of CSV files"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if the job failed or was refused."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        rules = (
            Rules.from_json(args.rules.read_text("utf-8"))
            if args.rules
            else DEFAULT_RULES
        )
        args.run(Warehouse(build_session(args.local), args.warehouse, rules), args)
    except (silver.LoadRefused, PySparkException, OSError, ValueError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
