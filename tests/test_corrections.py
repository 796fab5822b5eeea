"""Test that updates produce the same tables regardless of batching, ordering or crashes."""

import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import broadcast, col, floor, shiftleft

from tests.builders import (
    CATALOG,
    frame,
    generate_edge_case_tables,
    product,
    make_cleaned_catalog,
    make_sale,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    to_multiset,
    run_cases_concurrently,
    make_crashing_warehouse,
    values,
)
from tillhouse.expected_sql import expected_sql
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY
from tillhouse.operators.queries import sku_details_cleaned
from tillhouse.operators.versions import IdBlocks, build_id_range_filter
from tillhouse.plans import catalog, corrections
from tillhouse.plans.corrections import IncrementalMarts
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import read_input
from tillhouse.sources.schemas import SALES_FIELDS


@pytest.fixture(scope="module")
def batches(spark):
    updates = generate_edge_case_tables()["sales_updates"]
    random.Random(3).shuffle(updates)
    return [frame(spark, "sales_updates", updates[i::3]) for i in range(3)]


def make_edge_case_marts(warehouse, data_dir) -> IncrementalMarts:
    raw_df = read_input(warehouse.spark, data_dir, "sales_raw")
    return IncrementalMarts(
        warehouse, raw_df, sku_details_cleaned(warehouse.spark, data_dir)
    )


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    warehouse, odd_dir, batches
):
    corrections.init_merged_sales(
        warehouse, read_input(warehouse.spark, odd_dir, "sales_raw")
    )
    with pytest.raises(Stopped):
        corrections.merge_sales_updates(
            make_crashing_warehouse(warehouse, "merged_sales"), batches[1]
        )
    for batch_df in [*batches, batches[0]]:
        corrections.merge_sales_updates(warehouse, batch_df)
    merged_df = warehouse.read("merged_sales").select(
        "_row_id", *SALES_FIELDS, "update_id", "change"
    )
    assert_matches_sql(merged_df, expected_sql("sales_upsert"), odd_dir)


def test_merge_rewrites_only_affected_id_blocks(spark, warehouse):
    ids = [-(2**63), -1, 2**22, 2**22 + 1, 2**63 - 1]
    raw_df = frame(spark, "sales_raw", [make_sale(_row_id=row_id) for row_id in ids])
    corrections.init_merged_sales(warehouse, raw_df)
    updates_df = frame(spark, "sales_updates", [make_sale(_row_id=2**22, city=None)])
    assert corrections.merge_sales_updates(warehouse, updates_df) == 2
    assert values(
        warehouse.read("merged_sales").orderBy("_row_id"), "city", "change"
    ) == [
        (None, "updated") if row_id == 2**22 else ("Arden", "kept") for row_id in ids
    ]


def make_sales_in_blocks(
    spark, table: str, num_blocks: int, rows_per_block: int, **fields: object
):
    """Build synthetic sales using the first ``rows_per_block`` IDs of each block."""
    row_id = shiftleft(col("id") % num_blocks, 22) + floor(col("id") / num_blocks)
    ids_df = spark.range(num_blocks * rows_per_block).select(row_id.alias("_row_id"))
    return ids_df.crossJoin(
        broadcast(frame(spark, table, [make_sale(**fields)]).drop("_row_id"))
    )


def count_shuffled_rows(spark, action) -> int:
    sc = spark.sparkContext
    job_group = f"shuffles of {id(action)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(600_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long-running session, Spark evicts skipped stages from the status store immediately.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_stage_ids
    )


def test_batch_over_broadcast_limit_does_not_shuffle_unchanged_sales(
    spark, warehouse, configure
):
    configure(BROADCAST_LIMIT_KEY, 200)
    corrections.init_merged_sales(
        warehouse, make_sales_in_blocks(spark, "sales_raw", 4, 1000)
    )
    updates_df = make_sales_in_blocks(spark, "sales_updates", 5, 10, city="Brook")
    shuffled_rows = count_shuffled_rows(
        spark, lambda: corrections.merge_sales_updates(warehouse, updates_df)
    )
    assert 0 < shuffled_rows < 400
    assert to_multiset(warehouse.read("merged_sales").select("city", "change")) == {
        ("Arden", "kept"): 3960,
        ("Brook", "updated"): 40,
        ("Brook", "inserted"): 10,
    }


def test_multi_pass_merge_is_complete_and_published_atomically(
    spark, warehouse, configure, monkeypatch
):
    configure(BROADCAST_LIMIT_KEY, 80)
    monkeypatch.setattr(corrections, "_MAX_PASSES", 2)
    corrections.init_merged_sales(
        warehouse, make_sales_in_blocks(spark, "sales_raw", 3, 100)
    )
    newer_df = make_sales_in_blocks(spark, "sales_updates", 4, 6, update_id=2)
    with pytest.raises(Stopped):
        corrections.merge_sales_updates(
            make_crashing_warehouse(warehouse, "merged_sales", published=True), newer_df
        )
    older_df = make_sales_in_blocks(spark, "sales_updates", 4, 10, update_id=1)
    assert corrections.merge_sales_updates(warehouse, older_df) == 310
    assert to_multiset(
        warehouse.read("merged_sales").select("update_id", "change")
    ) == {
        (None, "kept"): 270,
        (2, "updated"): 18,
        (1, "updated"): 12,
        (2, "inserted"): 6,
        (1, "inserted"): 4,
    }


def test_id_range_filter_covers_batch_and_skips_largest_gaps(spark):
    def filter_ids(
        batch_ids: list[int], table_ids: list[int], max_ranges: int
    ) -> list[int]:
        batch_df = frame(
            spark, "sales_raw", [make_sale(_row_id=row_id) for row_id in batch_ids]
        )
        table_df = frame(
            spark, "sales_raw", [make_sale(_row_id=row_id) for row_id in table_ids]
        )
        return values(
            table_df.filter(build_id_range_filter(batch_df, max_ranges)), "_row_id"
        )

    assert filter_ids([3, 50, 52, 90], list(range(100)), 3) == [3, 50, 51, 52, 90]
    assert filter_ids([-(2**63), 2**63 - 1], [-(2**63), 0, 2**63 - 1], 2) == [
        -(2**63),
        2**63 - 1,
    ]
    assert filter_ids([], [1], 2) == []


@pytest.mark.parametrize("rows", [0, 10**6, 10**9, 10**13])
def test_id_block_count_is_bounded(rows):
    blocks = IdBlocks.for_rows(rows)
    assert blocks.count <= 2056 and blocks.count << blocks.bits >= 2 * rows


def test_daily_mart_matches_full_rebuild_after_crash_at_any_step(
    spark, odd_dir, batches
):
    def check_recovery(crash_table: str, published: bool) -> None:
        warehouse = Warehouse.temporary(spark)
        make_edge_case_marts(warehouse, odd_dir).start()
        with pytest.raises(Stopped):
            make_edge_case_marts(
                make_crashing_warehouse(warehouse, crash_table, published), odd_dir
            ).apply(batches[0])
        for batch_df in (batches[2].unionByName(batches[1]), batches[0]):
            make_edge_case_marts(warehouse, odd_dir).apply(batch_df)
        mart_df = warehouse.read("daily_sales")
        assert_matches_sql(mart_df, expected_sql("daily_sales_incremental"), odd_dir)

    tables = ["last_sale_changes", "restated_totals", "daily_sales", "updated_sales"]
    run_cases_concurrently(
        spark, check_recovery, itertools.product(tables, [False, True])
    )


def test_corrections_move_void_and_repair_sales_and_drop_empty_groups(spark, warehouse):
    raw_sales = [
        make_sale(day)
        for day in ("2022-01-01", "2024-03-01", "2024-03-02", "junk", "2024-03-05")
    ]
    marts = IncrementalMarts(
        warehouse, frame(spark, "sales_raw", raw_sales), make_cleaned_catalog(spark)
    )
    marts.start()
    (unchanged_partition,) = [
        f for f in warehouse.table("daily_sales").folders() if f.endswith("=2022")
    ]
    updates = [
        make_sale("2024-03-09", _row_id=2),
        make_sale("2024-03-02", None, _row_id=3),
        make_sale("2024-03-04", _row_id=4),
        make_sale("2024-03-05", _row_id=5, delivery_charges=None, return_flag=None),
    ]
    marts.apply(frame(spark, "sales_updates", updates))
    columns = ["sale_date", "total_revenue", "total_returns"]
    assert sorted(values(warehouse.read("daily_sales"), *columns)) == [
        (date(2022, 1, 1), 3499, 0),
        (date(2024, 3, 4), 3499, 0),
        (date(2024, 3, 5), None, None),
        (date(2024, 3, 9), 3499, 0),
    ]
    assert unchanged_partition in warehouse.table("daily_sales").folders()


def test_rejects_updates_when_mart_is_uninitialized_or_stale(spark, warehouse):
    def make_marts(
        sale_count: int, catalog_rows: list[dict] = CATALOG
    ) -> IncrementalMarts:
        raw_df = frame(spark, "sales_raw", [make_sale()] * sale_count)
        return IncrementalMarts(
            warehouse, raw_df, make_cleaned_catalog(spark, catalog_rows)
        )

    def assert_update_rejected(marts: IncrementalMarts) -> None:
        with pytest.raises(ValueError, match="not started"):
            marts.apply(
                frame(spark, "sales_updates", [make_sale(_row_id=1, return_flag="1")])
            )

    assert_update_rejected(make_marts(1))
    make_marts(1).start()
    assert_update_rejected(make_marts(2))
    assert_update_rejected(
        make_marts(1, [product("SKU0001", "Wall plug", "3,100"), *CATALOG[1:]])
    )
    warehouse.table("daily_sales").replace(warehouse.read("daily_sales"))
    assert_update_rejected(make_marts(1))
    assert values(warehouse.read("daily_sales"), "total_revenue") == [3499]


@pytest.mark.parametrize("stored", [True, False])
def test_rejects_updates_after_reload_with_same_row_count(spark, warehouse, stored):
    def reload_and_make_marts(sale: dict) -> IncrementalMarts:
        warehouse.table("sales_raw").replace(
            raw_df := frame(spark, "sales_raw", [sale])
        )
        raw_df = warehouse.read("sales_raw") if stored else raw_df
        return IncrementalMarts(warehouse, raw_df, make_cleaned_catalog(spark))

    reload_and_make_marts(make_sale()).start()
    with pytest.raises(ValueError, match="not started"):
        reload_and_make_marts(make_sale(sku="SKU0011")).apply(
            frame(spark, "sales_updates", [make_sale(_row_id=1, sku=None)])
        )
    assert values(warehouse.read("daily_sales"), "total_revenue") == [3499]


def test_catalog_merge_ignores_stale_price_notices(spark, warehouse):
    def with_loaded_at(month: int | None, entry: dict) -> dict:
        return entry | {"_loaded_at": month and datetime(2024, month, 1)}

    raw_df = frame(
        spark, "sku_details_raw", [with_loaded_at(6, entry) for entry in CATALOG[:3]]
    )
    notices = [
        with_loaded_at(5, product("SKU0001", "Older", "1")),
        with_loaded_at(None, product("SKU0001", "Undated", "2")),
        with_loaded_at(6, product("sku0003 ", "Same time", "3")),
        with_loaded_at(7, product("SKU0009", None, None)),
    ]
    catalog.merge_price_notices(warehouse, frame(spark, "sku_revisions", notices))
    catalog.merge_catalog(warehouse, raw_df)
    merged_rows = to_multiset(warehouse.read("current_catalog"))
    assert sorted(
        values(warehouse.read("current_catalog"), "sku", "sku_name", "origin")
    ) == [
        ("SKU0001", "Wall plug", "catalog"),
        ("SKU0003", "Same time", "revision"),
        ("SKU0009", None, "revision"),
    ]
    catalog.merge_price_notices(warehouse, frame(spark, "sku_revisions", notices))
    assert to_multiset(warehouse.read("current_catalog")) == merged_rows
