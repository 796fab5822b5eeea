"""Test marts and reports against hand-calculated results for nine sales.

The test data covers ties, groups whose flags are all null, and half-up rounding.
"""

from collections import Counter
from datetime import date

import pytest

from tests.builders import enriched, frame, product, make_cleaned_catalog, make_sale
from tests.support import values
from tillhouse.operators import marts
from tillhouse.operators.restatement import restatement_bridge
from tillhouse.quality.profiles import raw_profile
from tillhouse.quality.spellings import unmapped_codes
from tillhouse.reports import analyses, dashboards, summaries, trends
from tillhouse.reports.events import event_comparison
from tillhouse.sources.scratch import materialize

PLUG = "SKU0001"
MOUSE = "SKU0003"
WATCH = "SKU0011"
CATALOG = [product(PLUG, "Plug", "100"), product(MOUSE, "Mouse", "3,000")]
CATALOG += [product(WATCH, "Watch", "8,002")]
SALES = [
    make_sale("2023-01-10", PLUG, "online", "Arden", "card", "0", "0", "500"),
    make_sale("2023-01-10", PLUG, "online", "Arden", "cod", "1", "0", "500"),
    make_sale("2023-01-11", PLUG, "online", "Arden", "cod", None, "0", "500"),
    make_sale("2023-04-05", MOUSE, "instore", "Arden", "card", "0", "1", "0"),
    make_sale("2023-04-05", MOUSE, "instore", "Dale", "cash", "1", "1", "0"),
    make_sale("2023-07-01", MOUSE, "instore", "Dale", "bt", "0", "0", "0"),
    make_sale("2024-01-02", WATCH, "instore", "Dale", None, None, None, "0"),
    make_sale("2024-01-02", PLUG, "online", "Dale", "cash", "1", "1", "500"),
    make_sale(None),
]


def assert_rows_equal(df, columns: str, *expected_rows: tuple) -> None:
    """Assert that rows match in any order, comparing ``columns`` or all columns if it is empty."""
    assert Counter(values(df, *(columns.split() or df.columns))) == Counter(
        expected_rows
    )


@pytest.fixture(scope="module")
def sales(spark):
    return materialize(enriched(spark, SALES, CATALOG))


@pytest.fixture(scope="module", params=["one by one", "from shared totals"])
def mart(request, sales):
    if request.param == "one by one":
        return {
            name: definition.build(sales) for name, definition in marts.MARTS.items()
        }
    return marts.finalize_marts(marts.shared_totals(sales))


def test_sku_performance_mart_and_top_and_bottom_skus(mart):
    quarterly_df = mart["sku_performance"]
    assert_rows_equal(
        quarterly_df.drop(
            "sku_name", "product_family", "price_tier", "sku_price", "sale_year"
        ),
        "",
        (MOUSE, "Q2 2023", 2, 3000, 1, 50.0, 3000, 0, 2, 2, 0, 1),
        (MOUSE, "Q3 2023", 1, 3000, 0, 0.0, 0, 0, 1, 0, 1, 1),
        (PLUG, "Q1 2023", 3, 1200, 1, 33.33, 100, 3, 0, 0, 3, 3),
        (WATCH, "Q1 2024", 1, 8002, None, None, 0, 0, 1, 0, 0, 1),
        (PLUG, "Q1 2024", 1, 0, 1, 100.0, 100, 1, 0, 1, 0, 2),
    )
    top_df = summaries.top_skus_per_year(quarterly_df, 1)
    bottom_df = summaries.bottom_skus_per_year(quarterly_df, 2)
    assert_rows_equal(
        top_df, "sale_year sku", (2023, MOUSE), (2023, MOUSE), (2024, WATCH)
    )
    assert_rows_equal(
        bottom_df, "sale_year sku", (2023, PLUG), (2024, PLUG), (2024, WATCH)
    )


def test_event_mart_and_uplift_summaries(mart):
    events_df = mart["event_return_analysis"]
    assert_rows_equal(
        events_df,
        "",
        (False, "Charger", "Online", "Arden", 3, 1200, 1, 33.33, 400.0, 1.5),
        (False, "Mouse", "In-Store", "Dale", 1, 3000, 0, 0.0, 3000.0, 1.0),
        (True, "Charger", "Online", "Dale", 1, 0, 1, 100.0, 0.0, 1.0),
        (True, "Mouse", "In-Store", "Arden", 1, 3000, 0, 0.0, 3000.0, 1.0),
        (True, "Mouse", "In-Store", "Dale", 1, 0, 1, 100.0, 0.0, 1.0),
        (None, "Smartwatch", "In-Store", "Dale", 1, 8002, None, None, 8002.0, 1.0),
    )
    assert_rows_equal(
        summaries.event_uplift_summary(events_df),
        "",
        (False, 1.25, 16.67, 4, 4200),
        (True, 1.0, 66.67, 3, 3000),
        (None, 1.0, None, 1, 8002),
    )
    assert_rows_equal(
        summaries.family_return_uplift(events_df),
        "",
        ("Charger", 100.0, 33.33, 66.67, 1, 3),
        ("Mouse", 100.0, 0.0, 100.0, 1, 1),
        ("Smartwatch", None, None, None, 0, 0),
    )


def test_city_leaderboard_has_one_row_per_tied_top_sku(mart):
    assert_rows_equal(
        summaries.city_leaderboard(mart["city_performance"]),
        "sale_year city total_revenue cod_pct most_popular_sku revenue_rank",
        (2023, "Arden", 3000, 0.0, "Plug", 1),
        (2023, "Dale", 3000, 0.0, "Mouse", 1),
        (2023, "Arden", 1200, 66.67, "Plug", 3),
        (2023, "Dale", 0, 0.0, "Mouse", 4),
        (2024, "Dale", 8002, 0.0, "Plug", 1),
        (2024, "Dale", 8002, 0.0, "Watch", 1),
    )


def test_daily_mart_summaries(mart):
    daily_df = mart["daily_sales"]
    columns = "channel total_transactions total_delivery_income avg_return_rate_pct avg_order_value"
    assert_rows_equal(
        summaries.annual_channel_summary(daily_df),
        f"sale_year {columns}",
        (2023, "Online", 3, 1500, 50.0, 450.0),
        (2023, "In-Store", 3, 0, 25.0, 2250.0),
        (2024, "Online", 1, 500, 100.0, 0.0),
        (2024, "In-Store", 1, 0, None, 8002.0),
    )
    assert_rows_equal(
        summaries.monthly_channel_summary(daily_df).filter("sale_year = 2023"),
        f"sale_month {columns}",
        (1, "Online", 3, 1500, 50.0, 450.0),
        (4, "In-Store", 2, 0, 50.0, 1500.0),
        (7, "In-Store", 1, 0, 0.0, 3000.0),
    )
    expected_yearly = (2023, 6, 7200, None, None, 33.33), (
        2024,
        2,
        8002,
        7200,
        11.14,
        50.0,
    )
    assert_rows_equal(trends.yearly_growth(daily_df), "", *expected_yearly)
    expected_monthly = (1200, 1200), (4200, 4200), (7200, 7200), (8002, 15202)
    assert_rows_equal(
        trends.cumulative_revenue(daily_df),
        "ytd_revenue running_revenue",
        *expected_monthly,
    )
    assert_rows_equal(
        dashboards.quarterly_channel_revenue(daily_df).filter("sale_quarter = 1"),
        "quarter_label channel transactions total_revenue revenue_share_pct",
        ("Q1 2023", "Online", 3, 1200, 100.0),
        ("Q1 2024", "Online", 1, 0, 0.0),
        ("Q1 2024", "In-Store", 1, 8002, 100.0),
    )


@pytest.mark.parametrize("shared", [False, True])
def test_analysis_reports(sales, shared):
    df = materialize(analyses.aggregate_analysis_cells(sales)) if shared else sales
    expected_channels = ("Online", 4, 50.0, 1200, 100.0), (
        "In-Store",
        4,
        50.0,
        14002,
        4251.0,
    )
    assert_rows_equal(analyses.channel_distribution(df), "", *expected_channels)
    assert_rows_equal(
        analyses.monthly_trend(df).drop("month_start"),
        "",
        (2023, "Jan 2023", 3, 1200, 1, 50.0),
        (2023, "Apr 2023", 2, 3000, 1, 50.0),
        (2023, "Jul 2023", 1, 3000, 0, 0.0),
        (2024, "Jan 2024", 2, 8002, 1, 100.0),
    )
    assert_rows_equal(
        analyses.returns_by_family_tier(df),
        "",
        ("Charger", "Budget", 4, 2, 50.0, 200),
        ("Mouse", "Mid-Range", 3, 1, 33.33, 3000),
        ("Smartwatch", "Premium", 1, None, None, 0),
    )
    expected_segments = ("Charger", "Dale", 1, 1, 100.0, 100, 0), (
        "Mouse",
        "Dale",
        2,
        1,
        50.0,
        3000,
        3000,
    )
    assert_rows_equal(analyses.net_negative_segments(df), "", *expected_segments)
    expected_cities = ("Dale", 4, 11002, 3525.5, 66.67, "Cash"), (
        "Arden",
        4,
        4200,
        825.0,
        33.33,
        "COD",
    )
    assert_rows_equal(analyses.city_revenue_ranking(df), "", *expected_cities)
    assert_rows_equal(
        analyses.event_return_crosstab(df),
        "",
        (None, None, 1, 100.0),
        (False, None, 1, 25.0),
        (False, False, 2, 50.0),
        (False, True, 1, 25.0),
        (True, False, 1, 33.33),
        (True, True, 2, 66.67),
    )
    assert_rows_equal(
        analyses.payment_crosstab(df), "", ("Arden", 0, 2, 2, 0), ("Dale", 2, 0, 0, 1)
    )


def test_dashboard_datasets(sales):
    assert_rows_equal(
        dashboards.product_revenue_share(sales),
        "sku family_revenue share_of_total_pct",
        (PLUG, 1200, 7.89),
        (MOUSE, 6000, 39.47),
        (WATCH, 8002, 52.64),
    )
    assert_rows_equal(
        dashboards.product_month_heatmap(sales).filter("product_family = 'Charger'"),
        "month_start transactions",
        (date(2023, 1, 1), 3),
        (date(2024, 1, 1), 1),
    )
    assert_rows_equal(
        dashboards.city_channel_split(sales),
        "",
        ("Dale", "In-Store", 3, 11002, 75.0, 11002, 1),
        ("Dale", "Online", 1, 0, 25.0, 11002, 1),
        ("Arden", "In-Store", 1, 3000, 25.0, 4200, 2),
        ("Arden", "Online", 3, 1200, 75.0, 4200, 2),
    )
    assert_rows_equal(
        dashboards.payment_mix(sales).filter("scope = 'national'"),
        "payment_method share_pct payment_rank",
        *((method, 25.0, 1) for method in ("Card", "Cash", "COD")),
        *((method, 12.5, 4) for method in ("Bank Transfer", "Other")),
    )


def test_event_comparison_uses_pooled_rates(sales):
    assert_rows_equal(
        event_comparison(sales),
        "",
        (True, None, 3, 4, 3000, 4200, 3100, 100, 66.67, 25.0, 41.67, 166.67),
        (False, "Charger", 1, 3, 0, 1200, 100, 100, 100.0, 33.33, 66.67, 200.0),
        (False, "Mouse", 2, 1, 3000, 3000, 3000, 0, 50.0, 0.0, 50.0, None),
        (False, "Smartwatch", 0, 0, *[None] * 8),
    )


def test_raw_sales_profile_and_unmapped_codes(spark):
    profile_df = raw_profile(
        frame(spark, "sales_raw", [*SALES, make_sale("3/9/2020", None, city=None)])
    )
    assert_rows_equal(
        profile_df, "", (10, 6, 3, 2, 1, 1, 1, 1, "2023-01-10", "3/9/2020")
    )
    kiosk_sales = [
        make_sale("2024-05-01", channel="Kiosk "),
        make_sale(channel="kiosk"),
    ]
    kiosk_sales += [make_sale("?", channel="kiosk")]
    assert_rows_equal(
        unmapped_codes(frame(spark, "sales_raw", SALES + kiosk_sales)),
        "",
        ("channel", "kiosk", 2, date(2024, 3, 1), date(2024, 5, 1)),
        ("payment_method", None, 1, date(2024, 1, 2), date(2024, 1, 2)),
    )


def test_restatement_bridge_classifies_changes_by_reason(spark):
    updates = [
        SALES[0] | {"_row_id": 1, "return_flag": "1"},
        SALES[2] | {"_row_id": 3, "sku": None},
        SALES[3] | {"_row_id": 4, "sku": WATCH},
        SALES[3] | {"_row_id": 4, "sku": PLUG},
        make_sale(_row_id=9),
        make_sale(_row_id=10, return_flag="1"),
    ]
    raw_df = frame(spark, "sales_raw", SALES)
    updates_df = frame(spark, "sales_updates", updates)
    assert_rows_equal(
        restatement_bridge(raw_df, updates_df, make_cleaned_catalog(spark, CATALOG)),
        "",
        (date(2023, 1, 1), "returned", 0, -600, 100),
        (date(2023, 1, 1), "voided", -1, -600, 0),
        (date(2023, 4, 1), "corrected", 0, -2900, 0),
        (date(2024, 3, 1), "repaired", 1, 600, 0),
        (date(2024, 3, 1), "late_sale", 1, 0, 100),
    )
