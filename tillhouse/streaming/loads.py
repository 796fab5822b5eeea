"""Append incoming rows to the raw and cleaned layers with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import clean_sales, rejected_sales
from tillhouse.operators.versions import build_id_range_filter
from tillhouse.plans.bronze import SALES, sort_out_lines
from tillhouse.plans.runs import run_concurrently
from tillhouse.plans.silver import enrich_sales_with_id
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.csv_files import CRLF, read_csv_lines, check_no_hidden_files
from tillhouse.sources.inputs import file_stream_reader
from tillhouse.streaming.batches import StreamJob, append_idempotent


def _append_all(
    warehouse: Warehouse, outputs: dict[str, DataFrame], batch_id: int
) -> None:
    def append(table_name: str) -> None:
        append_idempotent(warehouse.table(table_name), outputs[table_name], batch_id)

    run_concurrently(warehouse.spark, append, outputs)


def ingest_landing_files(
    warehouse: Warehouse, landing_dir: str, line_sep: str = CRLF, **options: object
) -> StreamJob:
    """Append sales CSV files from ``landing_dir`` to the raw table, continuing its ID sequence.

    Malformed lines and hidden files are handled as in a batch load. A file must be complete when
    it appears, so upload it under a temporary name such as ``.till.csv.part`` first.
    """
    check_no_hidden_files(warehouse.spark, landing_dir)
    lines_df = read_csv_lines(
        file_stream_reader(warehouse.spark, **options), landing_dir, line_sep
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        check_no_hidden_files(warehouse.spark, landing_dir)
        last_id = warehouse.table(SALES.name).version().rows_written
        with sort_out_lines(batch_df, SALES.fields, last_id) as (
            valid_df,
            malformed_df,
        ):
            _append_all(
                warehouse,
                {SALES.name: valid_df, SALES.malformed: malformed_df},
                batch_id,
            )

    return StreamJob(warehouse, "landing_files", lines_df, process_batch)


def enrich_sales_stream(
    warehouse: Warehouse, raw_df: DataFrame, catalog_df: DataFrame
) -> StreamJob:
    """Append valid sales to ``sales_enriched`` and the rest to ``rejected_sales``.

    A sale is skipped if its ``_row_id`` is already in the target table, for example from a refresh.
    The stream must therefore use the same row IDs as the raw table used to refresh the warehouse.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            "sales_enriched": enrich_sales_with_id(
                clean_sales(batch_df, warehouse.rules), catalog_df
            ),
            "rejected_sales": rejected_sales(batch_df, warehouse.rules).hint(
                "rebalance"
            ),
        }
        in_id_range = build_id_range_filter(batch_df)
        for table_name, df in outputs.items():
            if warehouse.table(table_name).exists():
                existing_ids_df = (
                    warehouse.read(table_name).filter(in_id_range).select("_row_id")
                )
                if not existing_ids_df.isEmpty():
                    outputs[table_name] = df.join(
                        existing_ids_df, "_row_id", "left_anti"
                    ).select(*df.columns)
        _append_all(warehouse, outputs, batch_id)

    return StreamJob(warehouse, "sales_enriched", raw_df, process_batch, large=True)
