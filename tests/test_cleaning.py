"""Test cleaning on synthetic edge cases, with expected values derived by hand from the business rules."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    CATALOG,
    make_cleaned_sales,
    enriched,
    frame,
    product,
    make_cleaned_catalog,
    make_sale,
)
from tests.support import to_multiset, values
from tillhouse.operators import cleaning, marts
from tillhouse.quality import violations
from tillhouse.reports import analyses, dashboards
from tillhouse.rules import Rules

SALES = [
    make_sale("2023-01-01", "sku0001", "ONLINE", "A", "bt", "0", "1", "500"),
    make_sale("2023-01-07", "SKU0003", "instore", "A", "cash", "1", "0", "0"),
    make_sale("2023-12-31", "SKU0011", "online", None, None, "1", "0", "500"),
    make_sale("2024-02-29", "SKU0001", "instore", "B", "cod", "0", "0", "250"),
    make_sale("2024-03-01", "SKU0001", "instore", "B", "cod", "0", "0", "0"),
    make_sale("2024-03-01", "SKU0003", "online", "B", "card", "0", "0", "0"),
    make_sale("2024-03-01", "SKU0003", "online", "B", "card", None, None, None),
    make_sale("2024-03-02", "SKU9999", "phone", "B", "wallet", "0", "0", "7"),
    make_sale("2023-02-30"),
    make_sale("2023-05-05", None),
    make_sale(None, None),
]


def test_clean_catalog_derives_price_family_and_tier(spark):
    assert values(
        make_cleaned_catalog(spark), "sku_price", "product_family", "price_tier"
    ) == [
        (2999, "Charger", "Budget"),
        (3000, "Mouse", "Mid-Range"),
        (Decimal("7999.99"), "Power Bank", "Mid-Range"),
        (8000, "Smartwatch", "Premium"),
        (None, "Unknown", "Premium"),
    ]


def test_every_sale_is_either_valid_or_rejected(spark):
    raw_df = frame(spark, "sales_raw", SALES)
    assert values(cleaning.filter_valid_sales(raw_df), "_row_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert values(cleaning.rejected_sales(raw_df), "_row_id", "reject_reason") == [
        (9, "unreadable_date"),
        (10, "missing_sku"),
        (11, "missing_date"),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Adak"])
def test_week_start_for_sunday_is_next_monday(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    columns = ["day_of_week", "week_start", "day_of_year", "quarter_label", "day_type"]
    assert values(make_cleaned_sales(spark, SALES), *columns)[:4] == [
        (1, date(2023, 1, 2), 1, "Q1 2023", "Weekend"),
        (7, date(2023, 1, 2), 7, "Q1 2023", "Weekend"),
        (1, date(2024, 1, 1), 365, "Q4 2023", "Weekend"),
        (5, date(2024, 2, 26), 60, "Q1 2024", "Weekday"),
    ]


def test_codes_ignore_case_and_trailing_spaces_only(spark):
    sales = [
        make_sale(
            sku="sku0001  ", channel="InStore ", city="Arden  ", payment_method="Bt "
        ),
        make_sale(sku=" sku0001", channel=" online", city="", payment_method="card\t"),
        make_sale(sku="", channel=None, city=None, payment_method=None),
    ]
    assert values(
        make_cleaned_sales(spark, sales), "sku", "channel", "city", "payment_method"
    ) == [
        ("SKU0001", "In-Store", "Arden", "Bank Transfer"),
        (" SKU0001", "Unknown", "", "Other"),
        ("", "Unknown", "Unknown", "Other"),
    ]


def test_sale_violating_both_rules_is_reported_once_as_delivery_anomaly(spark):
    sales_df = make_cleaned_sales(spark, SALES)
    assert values(sales_df, "delivery_anomaly", "cod_instore_anomaly")[3] == (1, 1)
    assert values(violations.anomalies(sales_df), "_row_id", "anomaly_reason") == [
        (4, "In-store order has non-zero delivery charge"),
        (5, "COD payment used for in-store transaction"),
        (6, "Online order has unexpected delivery charge"),
    ]
    summary_df = violations.anomaly_summary(sales_df)
    assert values(summary_df, "occurrences", "pct_of_total") == [(1, 12.5)] * 3


def test_revenue_for_non_returned_returned_and_unpriced_sales(spark):
    assert values(
        enriched(spark, SALES), "gross_revenue", "total_revenue", "refund_amount"
    ) == [
        (2999, 3499, 0),
        (0, 0, 3000),
        (0, 0, 8000),
        (2999, 3249, 0),
        (2999, 2999, 0),
        (3000, 3000, 0),
        (3000, None, 0),
        (None, None, 0),
    ]


def test_duplicate_catalog_sku_duplicates_joined_sales(spark):
    catalog = [*CATALOG, product("sku0001 ", "Wall plug", "2,999")]
    assert list(
        to_multiset(enriched(spark, [make_sale(), make_sale()], catalog)).values()
    ) == [4]


def test_null_return_flags_count_in_headline_rate_but_not_event_day_rate(spark):
    sales_df = enriched(spark, [row | {"event_flag": "0"} for row in SALES])
    assert values(
        dashboards.headline_kpis(sales_df), "total_revenue", "return_rate_pct"
    ) == [(12747, 25.0)]
    assert values(analyses.event_day_impact(sales_df), "return_rate_pct") == [28.57]


def test_tied_best_sellers_duplicate_city_rows_and_leave_rank_gaps(spark):
    sales_df = enriched(spark, SALES)
    columns = ["sale_year", "revenue_rank", "city", "most_popular_sku"]
    assert sorted(values(marts.city_performance(sales_df), *columns)) == [
        (2023, 1, "A", "Desk mouse"),
        (2023, 1, "A", "Wall plug"),
        (2023, 3, "Unknown", "Wrist unit"),
        (2024, 1, "B", "Desk mouse"),
        (2024, 1, "B", "Wall plug"),
    ]
    assert sorted(
        values(marts.city_performance(sales_df, keep_ties=False), *columns)
    ) == [
        (2023, 1, "A", "Desk mouse"),
        (2023, 2, "Unknown", "Wrist unit"),
        (2024, 1, "B", "Desk mouse"),
    ]


def test_cleaning_applies_custom_rules(spark):
    rules = Rules.from_json("""{
        "channel_codes": {"WEB": "Online"},
        "product_families": {"Plug": ["SKU0001"]},
        "tier_ceilings": {"Dear": 8000, "Cheap": 3000.5},
        "proper_charges": {"Online": 300},
        "missing_payment": "Unknown",
        "extra_date_formats": ["d.M.yyyy"],
        "iso_weeks": true,
        "fold_city_case": true
    }""")
    raw_df = frame(
        spark,
        "sales_raw",
        [make_sale("1.1.2023", "SKU0001", "web", "PORT arden", None)],
    )
    columns = ["week_start", "channel", "city", "payment_method", "delivery_anomaly"]
    assert values(cleaning.clean_sales(raw_df, rules), *columns) == [
        (date(2022, 12, 26), "Online", "Port Arden", "Unknown", 1)
    ]
    catalog_df = cleaning.clean_catalog(
        frame(spark, "sku_details_raw", CATALOG[:3]), rules
    )
    assert values(catalog_df, "product_family", "price_tier") == [
        ("Plug", "Cheap"),
        ("Unknown", "Cheap"),
        ("Unknown", "Dear"),
    ]
