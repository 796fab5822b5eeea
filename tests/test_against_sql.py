"""Check every query that can be expressed in SQL against its reference SQL on DuckDB."""

import pytest

from tests.support import assert_matches_sql, discover_query_functions, started_early
from tillhouse.expected_sql import expected_sql

QUERIES = discover_query_functions(
    "operators", "quality", "reports", "models", "plans", "streaming"
)

# Approximations, fitted models and arbitrary row IDs; other tests check their properties.
QUERIES_WITHOUT_SQL = {
    "approx_assortment_reach",
    "approx_raw_profile",
    "bronze_load",
    "city_segments",
    "city_spelling_variants",
    "event_demand_model",
    "event_revenue_lift_interval",
    "payment_method_imputation",
    "return_rate_shrinkage",
    "return_risk_model",
    "sales_sample_extract",
    "seasonal_forecast_backtest",
    "seasonal_revenue_forecast",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    def compare(name: str) -> None:
        for data_dir in (small_dir, odd_dir, empty_dir):
            assert_matches_sql(
                QUERIES[name](spark, data_dir), expected_sql(name), data_dir
            )

    with started_early(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", sorted(QUERIES_WITHOUT_SQL - {"bronze_load", "approx_raw_profile"})
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
