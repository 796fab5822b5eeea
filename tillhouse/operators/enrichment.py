"""Join product details to cleaned sales and derive revenue and refund measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.measures import AMOUNT_TYPE
from tillhouse.functions.reuse import built_once
from tillhouse.operators.joins import join_lookup

PRODUCT_COLUMNS = ("sku", "sku_name", "product_family", "price_tier", "sku_price")
REVENUE_COLUMNS = ("gross_revenue", "total_revenue", "refund_amount")
ENRICHED_COLUMNS = (
    "sale_date",
    "sale_year",
    "sale_month",
    "sale_quarter",
    "day_of_week",
    "day_type",
    "week_start",
    "month_start",
    "quarter_start",
    "quarter_label",
    *PRODUCT_COLUMNS,
    "channel",
    "city",
    "payment_method",
    "is_returned",
    "is_event_day",
    "delivery_charges",
    *REVENUE_COLUMNS,
    "units_sold",
)


@built_once
def revenue_measures() -> dict[str, Column]:
    """Return the revenue, refund and quantity expressions for a single-unit sale.

    A returned sale has zero revenue and refunds its price. Any other sale, including one with a null
    return flag, earns its price (gross) or its price plus delivery (total; null if either is null).
    """
    is_returned = col("is_returned")
    zero = lit(0).cast(AMOUNT_TYPE)
    price = col("sku_price").cast(AMOUNT_TYPE)
    price_with_delivery = (price + col("delivery_charges").cast(AMOUNT_TYPE)).cast(
        AMOUNT_TYPE
    )
    return {
        "gross_revenue": when(is_returned, zero).otherwise(price),
        "total_revenue": when(is_returned, zero).otherwise(price_with_delivery),
        "refund_amount": when(is_returned, price).otherwise(zero),
        "units_sold": lit(1),
    }


def enrich_sales(
    cleaned: DataFrame, catalog: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Left-join cleaned sales to the catalogue and add revenue measures. The result feeds all marts.

    Unmatched sales are retained with null product columns. Duplicate catalogue SKUs fan out their
    sales; ``catalog_key_check`` detects both. ``carry`` lists ``cleaned`` columns to pass through.
    """
    joined = join_lookup(cleaned, catalog.select(*PRODUCT_COLUMNS), ["sku"])
    return joined.withColumns(revenue_measures()).selectExpr(*ENRICHED_COLUMNS, *carry)


def recover_cleaned_counts(product_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Derive each SKU's cleaned ``transactions`` count from its enriched ``total_transactions``.

    Enrichment repeats a sale once per ``catalog`` entry, so dividing by that count avoids a rescan.
    """
    enriched_counts = product_totals.groupBy("sku").agg(
        F.sum("total_transactions").alias("enriched")
    )
    joined = enriched_counts.join(catalog.groupBy("sku").count(), "sku", "left")
    return joined.selectExpr("sku", "enriched DIV coalesce(count, 1) AS transactions")
