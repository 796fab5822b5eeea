"""Apply late-arriving and corrected sales to stored tables incrementally.

Updates are idempotent: the result does not depend on batching, ordering or replay after a failure.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.sketches import row_hash
from tillhouse.operators import restatement, versions
from tillhouse.operators.cleaning import clean_sales
from tillhouse.operators.clustering import get_sort_task_count
from tillhouse.operators.enrichment import enrich_sales
from tillhouse.operators.joins import get_broadcast_limit
from tillhouse.operators.marts import DAILY, MARTS
from tillhouse.operators.versions import IdBlocks
from tillhouse.plans.runs import log, run_concurrently
from tillhouse.plans.silver import RawReader
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.schemas import SALES_FIELDS
from tillhouse.sources.scratch import materialized
from tillhouse.sources.splits import small_splits
from tillhouse.sources.tables import StoredTable

_ID_BYTES = 8

# Caps a merge's job count and total broadcast size. Remaining blocks fall back to a shuffle.
_MAX_PASSES = 32

# Maps each mart that supports retractions to its signed totals table.
RESTATED_TOTALS = {
    "daily_sales": "restated_totals",
    "sku_performance": "restated_product_totals",
}


def _init_versions_table(
    table: StoredTable, raw: DataFrame, blocks: IdBlocks, **notes: object
) -> int:
    columns = {"change": lit("kept"), "id_block": blocks.block()}
    versions_df = versions.to_initial_versions(raw).withColumns(columns)
    return table.replace(versions_df, id_blocks=asdict(blocks), **notes)


def _with_id_block(table: StoredTable, rows: DataFrame) -> DataFrame:
    return rows.withColumn("id_block", IdBlocks(**table.note("id_blocks")).block())


def _filter_by_blocks(rows: DataFrame, block_ids: Collection[int]) -> DataFrame:
    return rows.filter(col("id_block").isin(*block_ids))


def _count_rows_per_block(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("id_block").count().collect())


def _plan_merge_passes(
    update_counts: Mapping[int, int], target_counts: Mapping[int, int], max_ids: int
) -> list[list[int]]:
    """Group mostly unchanged blocks into broadcast passes of at most ``max_ids`` updates each."""
    passes, remaining_capacity = [], 0
    for block, count in sorted(update_counts.items()):
        if count <= max_ids and 2 * count < target_counts.get(block, 0):
            if count > remaining_capacity:
                passes.append([])
                remaining_capacity = max_ids
            passes[-1].append(block)
            remaining_capacity -= count
    return passes[:_MAX_PASSES]


def _merge_versions(table: StoredTable, updates_df: DataFrame, **notes: object) -> int:
    """Merge ``updates_df`` into the affected ``id_block`` partitions with minimal shuffling.

    If the batch's ids exceed the broadcast limit, it is merged in multiple passes that each fit.
    Only blocks not assigned to a pass are fully shuffled.
    """
    blocks = IdBlocks(**table.note("id_blocks"))
    target_df = table.read()
    update_counts = _count_rows_per_block(updates_df)
    max_ids = get_broadcast_limit(table.spark) // _ID_BYTES

    def get_merge_inputs(block_ids: Collection[int]) -> tuple[DataFrame, DataFrame]:
        return _filter_by_blocks(target_df, block_ids), _filter_by_blocks(
            updates_df, block_ids
        )

    if not update_counts or sum(update_counts.values()) <= max_ids:
        parts = [
            versions.merge_versions_broadcast(*get_merge_inputs(update_counts), blocks)
        ]
    else:
        target_counts = _count_rows_per_block(
            _filter_by_blocks(target_df, update_counts)
        )
        passes = _plan_merge_passes(update_counts, target_counts, max_ids)
        parts = [
            versions.merge_versions_broadcast(*get_merge_inputs(block_ids), blocks)
            for block_ids in passes
        ]
        if shuffle_blocks := set(update_counts).difference(*passes):
            num_tasks = get_sort_task_count(
                table.spark,
                sum(update_counts[n] + target_counts.get(n, 0) for n in shuffle_blocks),
            )
            parts.append(
                versions.merge_versions(
                    *get_merge_inputs(shuffle_blocks), blocks, num_tasks
                )
            )
    return table.replace_in_parts(parts, update_counts, **notes)


def init_merged_sales(warehouse: Warehouse, raw: DataFrame) -> int:
    """Initialize ``merged_sales``, the target of ``merge_sales_updates``, from the raw sales."""
    return _init_versions_table(
        warehouse.table("merged_sales"), raw, IdBlocks.for_rows(raw.count())
    )


def merge_sales_updates(warehouse: Warehouse, updates_df: DataFrame) -> int:
    """Upsert updates into ``merged_sales``, rewriting only the affected id blocks.

    An older version never overwrites a newer one. Returns the number of rows rewritten.
    """
    table = warehouse.table("merged_sales")
    latest_df = _with_id_block(table, versions.get_latest_versions(updates_df))
    with small_splits(warehouse.spark), materialized(latest_df) as materialized_df:
        row_count = _merge_versions(table, materialized_df)
    log.info("bronze.merged_sales: %d rows rewritten", row_count)
    return row_count


def with_merged_sales(warehouse: Warehouse, raw: RawReader) -> RawReader:
    """Wrap ``raw`` to read ``merged_sales`` as ``sales_raw``, so a refresh includes the updates."""
    return lambda name: (
        warehouse.read("merged_sales") if name == "sales_raw" else raw(name)
    )


def _checksum(rows: DataFrame) -> str:
    return str(rows.agg(F.sum(row_hash(rows.columns).cast("decimal(28,0)"))).first()[0])


def _fingerprint_load(raw: DataFrame) -> str:
    """Fingerprint raw sales by file metadata, hashing row contents only if it is unavailable."""
    try:
        metadata = raw.metadataColumn("_metadata")
    except AnalysisException:
        return _checksum(raw.select("_row_id", *SALES_FIELDS))
    file_columns = [
        metadata[f"file_{field}"].alias(field)
        for field in ("name", "size", "modification_time")
    ]
    return _checksum(raw.groupBy(*file_columns).count())


class IncrementalMarts:
    """Incrementally maintains marts so they match a full rebuild with all updates applied.

    The raw sales are never rewritten or re-aggregated. For each batch, superseded versions are
    looked up and retracted from the stored totals, and the new versions are added.
    A batch's changes are persisted first, and each table records the last batch it applied, so
    recovery after a failure runs only the missing steps.

    A sale must be retracted at the value it was added with. Updates are therefore rejected until
    ``start`` is called again if ``raw`` is reloaded, a price in the cleaned ``catalog`` changes,
    a refresh overwrites a mart, or a different set of ``marts`` is given.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw: DataFrame,
        catalog: DataFrame,
        marts: Sequence[str] = ("daily_sales",),
    ) -> None:
        self._warehouse = warehouse
        self._raw = raw
        self._catalog = catalog
        self._changes = warehouse.table("last_sale_changes")
        self._updated = warehouse.table("updated_sales")
        self._totals = {name: warehouse.table(RESTATED_TOTALS[name]) for name in marts}

    @cached_property
    def _basis(self) -> dict[str, object]:
        price_checksum = _checksum(self._catalog.select("sku", "sku_name", "sku_price"))
        return {
            "raw": _fingerprint_load(self._raw),
            "prices": price_checksum,
            "marts": sorted(self._totals),
        }

    def start(self) -> None:
        """Initialize the marts from the raw sales, discarding any previously applied updates."""
        batch = self._changes.version().number
        sales = self._raw.withColumn("sign", lit(1))
        for name, totals in self._totals.items():
            start_version = totals.version().number
            totals.replace(
                self._signed_totals(name, sales, batch),
                batch=batch,
                start=start_version,
            )
        blocks = IdBlocks.for_rows(self._raw.count())
        _init_versions_table(
            self._updated, self._raw.filter(lit(False)), blocks, batch=batch
        )
        for name, totals in self._totals.items():
            mart_df = MARTS[name].finish(totals.read())
            notes = totals.version().notes
            self._warehouse.table(name).replace(mart_df, basis=self._basis, **notes)

    def apply(self, updates_df: DataFrame) -> None:
        """Apply a batch of updates to the marts."""
        for name, totals in self._totals.items():
            mart_table = self._warehouse.table(name)
            if (
                mart_table.note("start") != totals.note("start")
                or mart_table.note("basis") != self._basis
            ):
                raise ValueError(
                    f"{name} was not started from these raw sales, prices and marts"
                )
        self._absorb_changes()
        with materialized(versions.get_latest_versions(updates_df)) as latest_df:
            prior_updates_df = self._updated.read().select(*versions.VERSION_COLUMNS)
            existing_df = versions.to_initial_versions(self._raw).unionByName(
                prior_updates_df
            )
            candidates_df = existing_df.filter(
                versions.build_id_range_filter(latest_df)
            )
            row_count = self._changes.replace(
                versions.compute_sale_changes(candidates_df, latest_df)
            )
        log.info("%d sale versions to add or take back", row_count)
        self._absorb_changes()

    def _signed_totals(self, name: str, sales: DataFrame, batch: int) -> DataFrame:
        cleaned_df = clean_sales(sales, self._warehouse.rules, carry=["sign"])
        enriched_df = enrich_sales(cleaned_df, self._catalog, carry=["sign"])
        return restatement.signed_totals(MARTS[name], enriched_df).withColumn(
            "batch", lit(batch)
        )

    def _absorb_changes(self) -> None:
        batch = self._changes.version().number
        steps = [
            self._remember_versions,
            *(partial(self._restate, name) for name in self._totals),
        ]
        run_concurrently(self._warehouse.spark, lambda step: step(batch), steps)

    def _restate(self, name: str, batch: int) -> None:
        mart = MARTS[name]
        mart_table = self._warehouse.table(name)
        totals = self._totals[name]
        if totals.note("batch") < batch:
            combined_df = totals.read().unionByName(
                self._signed_totals(name, self._changes.read(), batch)
            )
            merged_df = restatement.merge_signed_totals(mart, combined_df)
            totals.replace(merged_df, batch=batch, start=totals.note("start"))
        if mart_table.note("batch") == batch:
            return
        has_sales = col("total_transactions") > 0
        if mart is DAILY:
            changed_df = mart.finish(totals.read().filter(col("batch") == batch))
            mart_table.upsert(
                changed_df, ["sale_date", "channel"], keep=has_sales, batch=batch
            )
        else:
            # Overwrite the whole mart, since a change to one group can affect any other's rank.
            notes = {**mart_table.version().notes, "batch": batch}
            mart_table.replace(mart.finish(totals.read().filter(has_sales)), **notes)

    def _remember_versions(self, batch: int) -> None:
        if self._updated.note("batch") < batch:
            new_versions_df = _with_id_block(
                self._updated, self._changes.read().filter("sign = 1")
            )
            _merge_versions(self._updated, new_versions_df, batch=batch)
