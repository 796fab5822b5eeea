"""Tests for sort order, thresholds and very large counts, which unordered row comparisons miss."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    make_cleaned_sales,
    enriched,
    frame,
    make_cleaned_catalog,
    make_sale,
)
from tests.support import discover_query_functions, values
from tillhouse.functions.sketches import row_hash
from tillhouse.quality.loads import duplicate_loads
from tillhouse.reports import analyses, disruptions, events
from tillhouse.sources.schemas import SALES_FIELDS

QUERIES = discover_query_functions("reports", "quality")

# A leading minus sign means descending order. Nulls sort as the lowest value.
SORT_ORDERS = {
    "anomaly_summary": ["-occurrences"],
    "channel_distribution": ["-transactions"],
    "monthly_trend": ["month_start"],
    "returns_by_family_tier": ["-return_rate_pct"],
    "net_negative_segments": ["-return_rate_pct"],
    "city_revenue_ranking": ["-total_revenue"],
    "event_return_crosstab": ["is_event_day", "is_returned"],
    "payment_crosstab": ["city"],
    "annual_channel_summary": ["sale_year", "channel"],
    "monthly_channel_summary": ["sale_year", "sale_month"],
    "top_skus_per_year": ["sale_year", "revenue_rank_in_year"],
    "bottom_skus_per_year": ["sale_year", "-revenue_rank_in_year"],
    "city_leaderboard": ["sale_year", "revenue_rank"],
    "family_return_uplift": ["-return_rate_uplift"],
}


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_reports_have_expected_sort_order(spark, odd_dir, name):
    rows = QUERIES[name](spark, odd_dir).collect()
    expected = list(rows)
    for sort_key in reversed(SORT_ORDERS[name]):
        column, descending = sort_key.lstrip("-"), sort_key.startswith("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]), reverse=descending
        )
    assert len(rows) > 1
    assert rows == expected


def test_refunds_equal_to_gross_revenue_count_as_net_negative(spark):
    sales = [
        make_sale(city="Even"),
        make_sale(city="Even", return_flag="1"),
        make_sale(city="Fine"),
    ]
    assert values(analyses.net_negative_segments(enriched(spark, sales)), "city") == [
        "Even"
    ]


@pytest.mark.parametrize("sales_per_day, found", [(32, True), (31, False)])
def test_detects_outage_at_exactly_four_standard_deviations(
    spark, sales_per_day, found
):
    sales = [
        make_sale("2024-03-01", city="A"),
        make_sale("2024-03-02", city="B"),
    ] * sales_per_day
    outliers_df = disruptions.city_day_outliers(make_cleaned_sales(spark, sales))
    outage = ("A", date(2024, 3, 2), 0, 16.0, -4.0, "low")
    assert (outage in outliers_df.collect()) == found


def test_sales_gap_requires_seven_days_between_sales(spark):
    sales = [make_sale(day) for day in ("2024-03-01", "2024-03-08", "2024-03-16")]
    sales += [
        make_sale(day, "SKU9999") for day in ("2024-01-01", "2024-03-09", "2024-03-15")
    ]
    gaps_df = disruptions.product_sales_gaps(
        make_cleaned_sales(spark, sales), make_cleaned_catalog(spark)
    )
    assert gaps_df.collect() == [
        ("SKU0001", date(2024, 3, 9), date(2024, 3, 15), 7, 1.0)
    ]


def test_association_measures_do_not_overflow_on_large_counts(spark):
    count = 4 * 10**12
    cell_counts = [
        (count, 0, 0, count + 1),
        (count, count, count, count),
        (0, count, 0, count),
    ]
    contingency_df = spark.createDataFrame(
        cell_counts, "a long, b long, c long, d long"
    )
    measures_df = events.with_association_measures(contingency_df, "a", "b", "c", "d")
    assert values(measures_df, "phi", "odds_ratio", "significant") == [
        (1.0, None, True),
        (0.0, 1.0, False),
        (None, None, False),
    ]


@pytest.mark.parametrize("collisions", [0, 1])
def test_files_are_duplicates_only_when_row_multisets_match(spark, collisions):
    x = make_sale(city=None, payment_method="cash")
    y = make_sale(city="cash", payment_method=None)
    files = [
        ("first", [x, x, y]),
        ("other counts", [x, y, y]),
        ("reordered", [y, x, x]),
        ("other counts again", [y, y, x]),
        ("empty text", [x, x, y | {"payment_method": ""}]),
        ("part", [x, y]),
        (None, [x, x, y]),
    ]
    sales = [row | {"_source_file": name} for name, rows in files for row in rows]
    raw_df = frame(spark, "sales_raw", sales)

    def build_hash_expr(attempt: int):
        return lit(0) if attempt < collisions else row_hash(SALES_FIELDS)

    duplicates_df = duplicate_loads(raw_df, build_hash_expr)
    assert sorted(duplicates_df.collect()) == [
        ("other counts again", "other counts", 3, 10),
        ("reordered", "first", 3, 7),
    ]
