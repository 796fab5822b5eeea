"""Test helpers for comparing DataFrames, checking them against DuckDB and simulating crashes."""

from __future__ import annotations

import importlib
import inspect
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.expected_sql import expected_sql
from tillhouse.plans.runs import run_concurrently
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import Version

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def to_multiset(df: DataFrame) -> Counter:
    """Collect the DataFrame and count the occurrences of each row."""
    return Counter(tuple(row) for row in df.collect())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 5) for value in row if isinstance(value, float)]


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order."""
    expected = connect(data_dir).sql(query)
    types = [str(dtype).lower() for dtype in expected.types]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    actual_rows = to_multiset(actual_df)
    expected_rows = Counter(expected.fetchall())
    extra = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(extra, missing):
        assert all(map(_same, row, expected_row)), f"{row} should be {expected_row}"


def warehouse_table_sql(table: str) -> str:
    """Return the reference SQL for a warehouse table. Enriched sales are stored with their IDs."""
    return expected_sql(
        "enriched_sales_with_ids" if table == "sales_enriched" else table
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order as tuples, or as scalars for a single column."""
    rows = [tuple(row[name] for name in columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def discover_query_functions(
    *packages: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"tillhouse.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Stopped(Exception):
    """Raised by tests to simulate a job crash."""


def make_crashing_warehouse(
    warehouse: Warehouse, table: str, published: bool = False
) -> Warehouse:
    """Return a warehouse on the same storage that crashes just before or after publishing ``table``."""
    crashing_warehouse = Warehouse(warehouse.spark, warehouse.root, warehouse.rules)
    original_publish = crashing_warehouse.table(table).publish

    def crash(version: Version) -> None:
        if published:
            original_publish(version)
        raise Stopped(table)

    crashing_warehouse.table(table).publish = crash
    return crashing_warehouse


def run_cases_concurrently(
    spark: SparkSession, check: Callable[..., None], cases: Iterable[tuple]
) -> None:
    """Run independent test cases concurrently, since each mostly waits for small Spark jobs."""

    def run_case(case: tuple) -> None:
        try:
            check(*case)
        except BaseException as error:
            error.add_note(f"case: {case}")
            raise

    run_concurrently(spark, run_case, cases)


@contextmanager
def started_early(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work(name)`` to a thread pool for each selected test using the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(8) as pool:
        names = [test.callspec.params["name"] for test in tests]
        yield {name: pool.submit(work, name) for name in names}
        pool.shutdown(cancel_futures=True)
