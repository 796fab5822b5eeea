"""Tests that the input to each sort task stays bounded regardless of the data volume per core."""

import pytest
from pyspark.sql.functions import broadcast

from tests.builders import CATALOG, frame, make_cleaned_catalog, make_sale
from tests.support import Stopped, values
from tillhouse.plans.increments import extend_layers
from tillhouse.sources.inputs import file_stream_reader
from tillhouse.sources.splits import SORT_SPLIT_BYTES_KEY, small_splits
from tillhouse.streaming.loads import enrich_sales_stream

NUM_SALES = 60_000
SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def loaded(spark, warehouse, configure):
    """Return a warehouse with synthetic raw sales in one file much larger than the split size."""
    configure(SORT_SPLIT_BYTES_KEY, 16_000)
    template_df = frame(spark, "sales_raw", [make_sale()]).drop("_row_id")
    raw_df = (
        spark.range(0, NUM_SALES, 1, 1)
        .toDF("_row_id")
        .crossJoin(broadcast(template_df))
    )
    warehouse.table("sales_raw").replace(raw_df)
    warehouse.table("sku_details_raw").replace(frame(spark, "sku_details_raw", CATALOG))
    return warehouse


def assert_sorted_in_small_partitions(stored_df) -> None:
    rows_per_file = values(stored_df.groupBy("_metadata.file_path").count(), "count")
    assert sum(rows_per_file) == NUM_SALES
    assert max(rows_per_file) < NUM_SALES / 8


def test_incremental_load_limits_rows_per_task(loaded):
    extend_layers(loaded)
    assert_sorted_in_small_partitions(loaded.read("sales_cleaned"))
    assert_sorted_in_small_partitions(loaded.read("sales_enriched"))
    assert values(loaded.read("daily_sales"), "total_transactions") == [NUM_SALES]


def test_stream_limits_rows_per_task_when_processing_backlog(spark, loaded):
    raw_table = loaded.table("sales_raw")
    sales_stream = (
        file_stream_reader(spark)
        .schema(raw_table.read().schema)
        .parquet(*raw_table.folders())
    )
    enrich_sales_stream(loaded, sales_stream, make_cleaned_catalog(spark)).catch_up()
    assert_sorted_in_small_partitions(loaded.read("sales_enriched"))


@pytest.mark.parametrize(
    ("own", "lowered"), [(None, 2**23), ("1GB", 2**23), ("64k", 2**16)]
)
def test_split_size_is_restored_after_overlapping_and_failed_writes(
    spark, own, lowered
):
    session = spark.newSession()
    if own:
        session.conf.set(SPLIT_SIZE_CONF, own)
    first_context = small_splits(session)
    first_context.__enter__()
    with pytest.raises(Stopped), small_splits(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(SPLIT_SIZE_CONF) == str(lowered)
        raise Stopped
    assert session.conf.get(SPLIT_SIZE_CONF, None) == own
