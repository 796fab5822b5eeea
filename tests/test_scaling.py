"""Scalability tests for query plans, join strategies, data skew, task retries and cluster setup."""

import re
import sys
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id, udf, when

from tests.support import (
    assert_matches_sql,
    to_multiset,
    discover_query_functions,
    started_early,
    values,
)
from tillhouse.expected_sql import expected_sql
from tillhouse.operators.audit import audit_columns
from tillhouse.operators.joins import BROADCAST_LIMIT_KEY, fits_broadcast, salted_join
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.workers import map_batches

QUERIES = discover_query_functions("operators", "quality", "reports")
JOBS = discover_query_functions("plans", "streaming")
BATCH_QUERIES = QUERIES | discover_query_functions("models", "plans")

# Maximum scans of row-level sales (raw or stored) for queries that need more than one.
SCAN_COUNTS = {
    # One scan to compute statistics or fit a model, and one to select or score rows.
    "duplicate_load_check": 2,
    "sales_sample_extract": 2,
    "payment_method_imputation": 2,
    "return_risk_model": 2,
    # One scan to build the mart, and one to look up the updated sales.
    "daily_sales_incremental": 2,
    "sku_performance_incremental": 2,
    # One scan to write the sales, then a column-pruned scan per mart or set of control totals.
    "clustered_write": 2,
    "silver_load": 5,
    "gold_load": 5,
    "analysis_reports": 6,
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def plans(request, spark, small_dir):
    """Capture every physical plan each query executes, including those for materialized results."""

    def collect_plans(name: str) -> list[str]:
        spark.sparkContext.setJobDescription(f"plans of {name}")
        BATCH_QUERIES[name](session, small_dir).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty(600_000)
        iterator = status_store.executionsList().iterator()
        all_executions = (iterator.next() for _ in iter(iterator.hasNext, False))
        query_executions = [
            e for e in all_executions if e.description() == f"plans of {name}"
        ]
        return [
            e.physicalPlanDescription().split("== Initial Plan ==")[0]
            for e in query_executions
        ]

    session = spark.newSession()
    status_store = spark._jsparkSession.sharedState().statusStore()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.ui.explainMode", "simple")
    with started_early(request, collect_plans) as futures:
        yield futures


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_stays_within_sales_scan_limit(plans, name):
    plan = "\n".join(plans[name].result())
    assert re.search(r"Location: \S+ paths\)\[[^\]]*(\.parquet|/rows)\]", plan)
    sales_pattern = r"(?:sales_raw\.parquet|/sales_(?:raw|cleaned|enriched)/)"
    assert len(
        re.findall(rf"FileScan.*{sales_pattern}.*ReadSchema: struct<\w", plan)
    ) <= SCAN_COUNTS.get(name, 1)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    assert name not in QUERIES or not re.search("InPandas|InArrow", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_final_plan(QUERIES["product_month_heatmap"](spark, small_dir))
    assert "ReadSchema: struct<date:string,sku:string>" in plan
    assert "PushedFilters: [IsNotNull(sku)]" in plan


def test_catalog_is_broadcast_only_within_size_limit(spark, small_dir, configure):
    plan = get_final_plan(QUERIES["sales_enriched"](spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    configure(BROADCAST_LIMIT_KEY, 100)
    assert not fits_broadcast(read_input(spark, small_dir, "sku_details_raw"))
    assert "SortMergeJoin" in get_final_plan(
        QUERIES["sales_enriched"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_enriched",
        "product_sales_gaps",
        "duplicate_load_check",
        "sales_upsert",
        "daily_sales_incremental",
        "stream_daily_sales",
        "stream_return_matching",
    ],
)
def test_results_are_correct_without_broadcast_joins_or_aqe(
    spark, odd_dir, configure, name
):
    configure(BROADCAST_LIMIT_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    assert_matches_sql(
        (QUERIES | JOBS)[name](spark, odd_dir), expected_sql(name), odd_dir
    )


@pytest.fixture
def skewed(spark):
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 7).when(id_col % 50 > 0, id_col % 1000)
    facts_df = spark.range(0, 12_000, 1, 24).withColumn("key", join_key)
    return facts_df, spark.range(600).select(
        (id_col % 500).alias("key"), id_col.alias("entry")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts_df, lookup_df = skewed
    salted_df = salted_join(facts_df, lookup_df, ["key"], how, rows_per_task=100)
    assert to_multiset(salted_df) == to_multiset(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = salted_join(*skewed, ["key"], rows_per_task=200)
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) >= 10


def test_task_retries_do_not_drop_or_duplicate_rows_or_ids(spark, warehouse):
    @udf("long", useArrow=False)
    def fail_first_attempt(row_id: int) -> int:
        if row_id % 5000 == 0 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")
        return row_id

    table = warehouse.table("sales_raw")
    with audit_columns(
        materialize(spark.range(0, 40_000, 1, 3)), ["id"], lit("a.csv")
    ) as df:
        assert (
            table.replace(df.withColumn("_row_id", fail_first_attempt("_row_id")))
            == 40_000
        )
    ids, row_ids = zip(*values(table.read(), "id", "_row_id"))
    assert (sorted(ids), sorted(row_ids)) == (
        list(range(40_000)),
        list(range(1, 40_001)),
    )


def test_library_modules_are_shipped_to_executors(spark):
    def list_shipped_modules(batches):
        archive = next(
            path for path in sys.path if path.endswith("tillhouse-modules.zip")
        )
        yield pa.record_batch({"name": zipfile.ZipFile(archive).namelist()})

    module_paths = values(
        map_batches(spark.range(0, 1, 1, 1), list_shipped_modules, "name string"),
        "name",
    )
    assert "tillhouse/sources/csv_files.py" in module_paths


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "rows")
