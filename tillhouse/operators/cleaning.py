"""Parse, normalize and flag raw sales and catalogue rows. No step shuffles, and all support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from tillhouse.functions import dates, labels, parsing
from tillhouse.functions.reuse import built_once
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.schemas import SALES_FIELDS

CALENDAR_COLUMNS = (
    "sale_date",
    "sale_year",
    "sale_month",
    "day_of_year",
    "day_of_week",
    "sale_quarter",
    "week_start",
    "month_start",
    "quarter_start",
    "quarter_label",
    "day_type",
)
NORMALIZED_COLUMNS = (
    "channel",
    "city",
    "payment_method",
    "is_returned",
    "is_event_day",
    "delivery_charges",
)
ANOMALY_FLAGS = ("delivery_anomaly", "cod_instore_anomaly")
CLEANED_COLUMNS = (
    *CALENDAR_COLUMNS,
    "sku",
    *NORMALIZED_COLUMNS,
    *ANOMALY_FLAGS,
    "_row_id",
)
CATALOG_COLUMNS = ("sku", "sku_name", "sku_price", "product_family", "price_tier")


@built_once
def _parse_sale_date(rules: Rules) -> Column:
    return parsing.parse_date(col("date"), rules.extra_date_formats)


@built_once
def _calendar_columns(rules: Rules) -> dict[str, Column]:
    sale_date = col("sale_date")
    return {
        **dates.calendar_parts(sale_date),
        **dates.period_starts(sale_date, rules.iso_weeks),
        **dates.calendar_labels(sale_date),
    }


@built_once
def _normalized_columns(rules: Rules) -> dict[str, Column]:
    expected_charges = list(rules.proper_charges.values())
    return {
        "channel": labels.normalize_channel(col("channel"), rules),
        "city": labels.normalize_city(col("city"), rules),
        "payment_method": labels.normalize_payment(col("payment_method"), rules),
        "is_returned": parsing.parse_flag(col("return_flag")),
        "is_event_day": parsing.parse_flag(col("event_flag")),
        "delivery_charges": parsing.parse_int(
            col("delivery_charges"), usual=expected_charges
        ),
    }


@built_once
def _anomaly_flags(rules: Rules) -> dict[str, Column]:
    channel = col("channel")
    return {
        "delivery_anomaly": labels.delivery_anomaly(
            channel, col("delivery_charges"), rules
        ),
        "cod_instore_anomaly": labels.cod_instore_anomaly(
            channel, col("payment_method")
        ),
    }


@built_once
def _product_details(rules: Rules) -> dict[str, Column]:
    sku = labels.normalize_sku(col("sku"))
    price = parsing.parse_price(col("sku_price"))
    return {
        "sku": sku,
        "sku_price": price,
        "product_family": labels.product_family(sku, rules),
        "price_tier": labels.price_tier(price, rules),
    }


def clean_catalog(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Normalize SKUs, parse prices and derive product family and price tier. No row is dropped.

    ``carry`` lists input columns to pass through alongside the cleaned ones.
    """
    return raw.withColumns(_product_details(rules)).selectExpr(*CATALOG_COLUMNS, *carry)


def _with_sale_date(raw: DataFrame, rules: Rules) -> DataFrame:
    # Exploding a one-element array changes no row but blocks predicate pushdown, so each date is
    # parsed once rather than in every filter. It also splits the generated Java method, which keeps
    # the upstream parsing and a downstream join small enough for the JVM to optimize.
    parsed = raw.withColumn("sale_date", _parse_sale_date(rules))
    return parsed.withColumn("sale_date", explode(array("sale_date")))


def filter_valid_sales(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep sales with a SKU and a parseable date, adding ``sale_date`` and normalizing the SKU.

    No other check drops a sale, so an invalid city or payment code never understates revenue.
    """
    sales_with_sku = raw.filter("sku IS NOT NULL").withColumn(
        "sku", labels.normalize_sku(col("sku"))
    )
    return _with_sale_date(sales_with_sku, rules).filter("sale_date IS NOT NULL")


def rejected_sales(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the raw sales that ``filter_valid_sales`` drops, unchanged, with a ``reject_reason``."""
    reason = (
        when(col("date").isNull(), "missing_date")
        .when(col("sale_date").isNull(), "unreadable_date")
        .otherwise("missing_sku")
    )
    return (
        _with_sale_date(raw, rules)
        .filter(col("sale_date").isNull() | col("sku").isNull())
        .select("_row_id", *SALES_FIELDS, "_source_file", reason.alias("reject_reason"))
    )


def normalize_sales(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert raw codes to labels, flags and a numeric charge. Malformed values become null."""
    return sales.withColumns(_normalized_columns(rules))


def with_calendar(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add date parts, period start dates and calendar labels derived from ``sale_date``."""
    return df.withColumns(_calendar_columns(rules))


def clean_sales(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return valid sales, parsed and normalized, with calendar columns and two anomaly flags.

    Flagged sales are retained. Identical rows are separate sales, so they are not deduplicated.
    ``carry`` lists input columns to pass through.
    """
    sales = with_calendar(filter_valid_sales(normalize_sales(raw, rules), rules), rules)
    return sales.withColumns(_anomaly_flags(rules)).selectExpr(*CLEANED_COLUMNS, *carry)
