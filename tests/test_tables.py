"""Tests that table writes are atomic and that a job cleans up only its own stale files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from tests.support import to_multiset, values
from tillhouse.operators.clustering import cluster_by_range
from tillhouse.sources.exports import CsvExport
from tillhouse.sources.tables import Layout, StoredTable, Version

BY_YEAR = Layout("year", ["key"])


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "a table"), BY_YEAR)


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(data, "year int, key string, amount int")


def test_round_trip_preserves_rows_and_column_order(table, rows):
    input_df = rows((2023, "a", 1), (2023, "a", 1), (2024, None, None))
    assert table.replace(input_df, source="first") == 3
    assert table.read().dtypes == input_df.dtypes
    assert to_multiset(table.read()) == to_multiset(input_df)
    assert table.note("source") == "first"


def test_missing_table_raises_and_empty_table_keeps_schema(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(rows()) == 0
    assert (table.read().columns, table.read().count()) == (
        ["year", "key", "amount"],
        0,
    )
    assert table.spark.sql(table.select_statement()).dtypes == table.read().dtypes


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((2023, "a", 1)))
    failing_expr = when(col("amount") < 9, col("amount")).otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2023, "b", 2), (2024, "c", 9)).withColumn("amount", failing_expr)
        )
    assert values(StoredTable(spark, table.path, BY_YEAR).read(), "key") == ["a"]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.replace(
        rows((1, "a", 1), (11, "b", 2), (11, "c", 3), (11, "d", 4), (12, "e", 5))
    )
    (unaffected_partition,) = [
        folder for folder in table.folders() if folder.endswith("=1")
    ]
    changes_df = rows((11, "b", 20), (11, "c", 0), (12, "e", 0), (13, "f", 6))
    table.upsert(changes_df, ["key"], keep=col("amount") > 0)
    assert to_multiset(table.read()) == to_multiset(
        rows((1, "a", 1), (11, "b", 20), (11, "d", 4), (13, "f", 6))
    )
    assert unaffected_partition in table.folders()
    assert to_multiset(table.spark.sql(table.select_statement())) == to_multiset(
        table.read()
    )
    assert sorted(Path(folder).name for folder in table.stale_folders()) == [
        "year=11",
        "year=12",
    ]


def test_append_rejects_schema_mismatch(table, rows):
    table.append(rows((2023, "a", 1)), first=1)
    table.append(rows((2023, "b", 2)), second=2)
    with pytest.raises(ValueError):
        table.append(rows((2023, "c", 3)).drop("amount"))
    assert sorted(values(table.read(), "key")) == ["a", "b"]
    assert (table.version().rows_written, table.version().notes) == (
        2,
        {"first": 1, "second": 2},
    )


def test_job_removes_only_its_own_stale_versions(spark, table, rows):
    table.replace(rows((2023, "earlier job", 0)))
    (earlier_job_dir,) = table.folders()
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.write_text("not ours")
    later_job_table = StoredTable(spark, table.path, BY_YEAR, grace_seconds=0)
    for amount in range(6):
        snapshot_df = later_job_table.read()
        later_job_table.replace(rows((2023, "later job", amount)))
        assert snapshot_df.count() == 1
    assert StoredTable(spark, table.path, BY_YEAR).version().number == 7
    assert Path(earlier_job_dir).exists() and unrelated_file.exists()
    assert len(later_job_table.stale_folders()) == 2


def test_reader_snapshot_is_isolated_from_later_writes(table, rows):
    table.replace(rows((2023, "a", 0)))
    snapshot_df = table.read()
    for amount in range(1, 4):
        table.replace(rows((2023, "a", amount)))
    assert values(snapshot_df, "amount") == [0]


def test_two_jobs_cannot_publish_the_same_version(table, rows):
    table.replace(rows((2023, "a", 1)))
    with pytest.raises(FileExistsError):
        table.publish(Version(number=1))


def test_range_clustering_orders_files_and_splits_hot_key(spark, table):
    key = when(col("id") % 2 == 0, 500).otherwise(col("id") % 1000)
    input_df = spark.range(0, 24_000, 1, 24).select(
        lit(2024).alias("year"), key.alias("key")
    )
    table.replace(cluster_by_range(input_df, table.layout.order))
    by_file = table.read().groupBy("_metadata.file_name")
    file_stats_df = by_file.agg(F.min("key"), F.max("key"), F.count("*"))
    _, min_keys, max_keys, rows_per_file = zip(*sorted(file_stats_df.collect()))
    assert to_multiset(table.read()) == to_multiset(input_df)
    assert all(
        max_key <= next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )
    assert max(rows_per_file) < 6000


@pytest.mark.parametrize("count", [12_000, 24_000])
def test_clustered_partition_size_is_bounded_regardless_of_split_size(
    spark, configure, count
):
    configure("spark.tillhouse.rowsPerSortTask", 1000)
    clustered_df = cluster_by_range(spark.range(0, count, 1, 2), ["id"])
    rows_per_partition = values(
        clustered_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == count
    assert max(rows_per_partition) < 2000


def test_view_over_multiple_appends_uses_single_scan_with_partition_pruning(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), BY_YEAR)
    for year in (2023, 2024, 2024):
        table.append(spark.sql(f"SELECT 1 AS key, {year} AS year"))
    filtered_df = spark.sql(table.select_statement()).filter("year = 2024")
    assert filtered_df.collect() == [(1, 2024)] * 2
    scans = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (scans.size(), scans.head().longMetric("numFiles").value()) == (1, 2)


def test_export_deletes_no_files_and_keeps_previous_output_on_failure(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path), "ids")
    export.replace(spark.range(0, 3, 1, 3))
    (tmp_path / "ids" / "notes.txt").write_text("mine")
    with pytest.raises(PySparkException):
        export.replace(spark.range(3).select(raise_error("no rows").cast("long")))
    assert (tmp_path / "ids" / "ids-00002.csv").read_text() == "id\n2\n"
    export.replace(spark.range(7, 8, 1, 1))
    assert {file.name: file.read_text() for file in tmp_path.glob("*/[!.]*")} == {
        "ids-00000.csv": "id\n7\n",
        "ids-00001.csv": "id\n",
        "ids-00002.csv": "id\n",
        "notes.txt": "mine",
    }


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic city names that cover CSV edge cases.
    cities = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        "Čerín 東京",
    ]
    cities += [
        "two\nlines",
        "two\r\nlines",
        "old\rline",
        "#1",
        "null",
        "city",
        "\ttab",
        "\ufeffx",
    ]
    input_df = spark.createDataFrame(
        [(city, city) for city in cities], "city string, name string"
    )
    export = CsvExport(spark, str(tmp_path), "cities")
    export.replace(input_df)
    assert to_multiset(export.read(input_df.schema)) == to_multiset(input_df)
    files = list(Path(export.path).glob("*.csv"))
    assert all(file.read_text().startswith("city,name\n") for file in files)
    assert any('\n,\n"",""\n' in file.read_text() for file in files)
