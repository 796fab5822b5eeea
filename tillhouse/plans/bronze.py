"""The bronze layer: ingest every source field as an unmodified string and add audit columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, localtimestamp

from tillhouse.operators.audit import audit_columns
from tillhouse.plans.runs import Run, log, run_concurrently
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import CRLF, MALFORMED_LINE
from tillhouse.sources.schemas import CATALOG_FIELDS, SALES_FIELDS
from tillhouse.sources.scratch import materialized
from tillhouse.sources.staging import staged_fields_as_text


@dataclass(frozen=True)
class RawTable:
    """A raw table's name, source fields and quarantine table for malformed lines."""

    name: str
    fields: Sequence[str]
    malformed: str


SALES = RawTable("sales_raw", SALES_FIELDS, "malformed_sales_lines")
CATALOG = RawTable("sku_details_raw", CATALOG_FIELDS, "malformed_catalog_lines")


@contextmanager
def sort_out_lines(
    lines: DataFrame, fields: Sequence[str], ids_after: int = 0
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse CSV lines once and yield the well-formed rows and the malformed lines for writing."""
    records = csv_files.parse_csv_lines(lines, fields)
    flagged = records.withColumn("_sound", isnull(MALFORMED_LINE))
    with materialized(flagged, split_by="_sound") as parsed:
        is_valid = col("_sound")
        source_file = col("_source_file")
        malformed = parsed.filter(~is_valid).select(
            col(MALFORMED_LINE).alias("line"),
            localtimestamp().alias("_loaded_at"),
            source_file,
        )
        with audit_columns(
            parsed.filter(is_valid), fields, source_file, ids_after
        ) as raw_df:
            yield raw_df, malformed


@dataclass(frozen=True)
class CsvFiles:
    """A CSV source: a single file, a glob pattern, or a directory read recursively."""

    path: str
    line_end: str = CRLF

    def loader(self, warehouse: Warehouse, raw: RawTable) -> Callable[..., int]:
        """Validate the source path and return a function that overwrites the raw table."""
        csv_files.check_no_hidden_files(warehouse.spark, self.path)
        lines = csv_files.read_csv_lines(warehouse.spark.read, self.path, self.line_end)

        def load(**metadata: object) -> int:
            with sort_out_lines(lines, raw.fields) as (raw_df, malformed):
                malformed_count = warehouse.table(raw.malformed).replace(malformed)
                log.info(
                    "bronze.%s: %d lines set aside", raw.malformed, malformed_count
                )
                return warehouse.table(raw.name).replace(raw_df, **metadata)

        return load


@dataclass(frozen=True)
class StagedTable:
    """A typed staging table (Parquet path or DataFrame) and the file it was imported from."""

    table: str | DataFrame
    source_file: str

    def loader(self, warehouse: Warehouse, raw: RawTable) -> Callable[..., int]:
        """Check for required columns and return a function that overwrites the raw table."""
        is_path = isinstance(self.table, str)
        staged = warehouse.spark.read.parquet(self.table) if is_path else self.table
        fields = staged_fields_as_text(staged, raw.fields)

        def load(**metadata: object) -> int:
            with (
                nullcontext(staged) if is_path else materialized(staged) as source_df,
                audit_columns(source_df, fields, lit(self.source_file)) as raw_df,
            ):
                return warehouse.table(raw.name).replace(raw_df, **metadata)

        return load


Source = CsvFiles | StagedTable


def load_bronze(
    run: Run, sales: Source | None = None, catalog: Source | None = None
) -> None:
    """Overwrite each raw table that has a source, validating all sources before loading any."""
    warehouse = run.warehouse
    with run.stage("bronze layer"):
        sources = [
            (raw, source)
            for raw, source in ((SALES, sales), (CATALOG, catalog))
            if source
        ]
        if not sources:
            raise ValueError(
                "the raw layer needs a source for the sales or the catalogue"
            )
        loaders = {raw.name: source.loader(warehouse, raw) for raw, source in sources}
        run_concurrently(
            warehouse.spark, lambda name: run.step(name, loaders[name]), loaders
        )
