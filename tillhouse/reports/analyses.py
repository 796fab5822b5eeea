"""Standard analyses that need a finer grain than the marts provide.

Each accepts the enriched ``sales``, or the output of ``aggregate_analysis_cells`` so that several
analyses can share one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when, year

from tillhouse.functions.dates import month_label
from tillhouse.functions.measures import (
    flag_count,
    leader,
    money_sum,
    alias_columns,
    or_zero,
    percent,
    ratio,
    sums,
)
from tillhouse.functions.reuse import built_once
from tillhouse.functions.windows import share_of_total
from tillhouse.rules import BANK_TRANSFER, CARD, CASH, COD

_CELL_KEYS = (
    "month_start",
    "product_family",
    "price_tier",
    "city",
    "channel",
    "payment_method",
    "is_event_day",
    "is_returned",
)


def aggregate_analysis_cells(enriched: DataFrame) -> DataFrame:
    """Pre-aggregate sales to a grain that supports every analysis in this module.

    The output size is bounded by key cardinality rather than sales volume.
    """
    return _totals(enriched, *_CELL_KEYS)


@built_once
def _measures() -> dict[str, Column]:
    return {
        "transactions": count("*"),
        "total_revenue": money_sum("total_revenue"),
        "gross_revenue": money_sum("gross_revenue"),
        "total_refund_value": money_sum("refund_amount"),
        "revenue_rows": count("total_revenue"),
        "prices": money_sum("sku_price"),
        "priced": count("sku_price"),
        "returns": flag_count("is_returned"),
        "known_flags": count("is_returned"),
    }


def _totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate all measures by ``keys``. Spark prunes any that are unused downstream."""
    is_aggregated = "transactions" in sales.columns
    return sales.groupBy(*keys).agg(
        *(sums(*_measures()) if is_aggregated else alias_columns(_measures()))
    )


def _known_return_rate() -> Column:
    return percent(col("returns"), col("known_flags")).alias("return_rate_pct")


def _return_measures() -> list[Column]:
    return [
        col("transactions").alias("total_units"),
        col("returns").alias("returned_units"),
        percent(col("returns"), col("transactions")).alias("return_rate_pct"),
        col("total_refund_value"),
    ]


def channel_distribution(sales: DataFrame) -> DataFrame:
    """Return volume, share, revenue and mean list price per channel, highest volume first."""
    channel_totals = _totals(sales, "channel").select(
        "channel",
        "transactions",
        share_of_total("transactions").alias("pct_of_total"),
        "total_revenue",
        ratio(col("prices"), col("priced"), places=0).alias("avg_price_pkr"),
    )
    return channel_totals.orderBy(desc("transactions"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Report volume, revenue and returns in month order. The return rate excludes null flags."""
    month = col("month_start")
    monthly_totals = _totals(sales, "month_start").select(
        month,
        year(month).alias("sale_year"),
        month_label(month).alias("month_label"),
        "transactions",
        "total_revenue",
        "returns",
        _known_return_rate(),
    )
    return monthly_totals.orderBy(month)


def returns_by_family_tier(sales: DataFrame) -> DataFrame:
    """Aggregate returns and refunds by product family and price tier, highest return rate first."""
    keys = "product_family", "price_tier"
    return_totals = _totals(sales, *keys).select(*keys, *_return_measures())
    return return_totals.orderBy(desc("return_rate_pct"))


def net_negative_segments(sales: DataFrame) -> DataFrame:
    """Find (product family, city) segments whose refunds equal or exceed their gross revenue."""
    return (
        _totals(sales, "product_family", "city")
        .select("product_family", "city", *_return_measures(), "gross_revenue")
        .filter(col("total_refund_value") >= col("gross_revenue"))
        .orderBy(desc("return_rate_pct"))
    )


def event_day_impact(sales: DataFrame) -> DataFrame:
    """Compute volume, revenue and return rate by the row-level event flag."""
    return _totals(sales, "is_event_day").select(
        "is_event_day",
        "transactions",
        "total_revenue",
        ratio(col("total_revenue"), col("revenue_rows")).alias("avg_revenue_per_txn"),
        _known_return_rate(),
    )


def city_revenue_ranking(sales: DataFrame) -> DataFrame:
    """Rank cities by revenue, with basket value, return rate and most used payment method."""
    city_payment_totals = _totals(sales, "city", "payment_method")
    city_totals = city_payment_totals.groupBy("city").agg(
        *sums("transactions", "total_revenue"),
        ratio(F.sum("prices"), F.sum("priced")).alias("avg_basket_value_pkr"),
        percent(F.sum("returns"), F.sum("known_flags")).alias("return_rate_pct"),
        leader("payment_method", "transactions").alias("top_payment_method"),
    )
    return city_totals.orderBy(desc("total_revenue"))


def event_return_crosstab(sales: DataFrame) -> DataFrame:
    """Count sales by event flag and return flag, with each count's share of its event group."""
    keys = "is_event_day", "is_returned"
    crosstab = _totals(sales, *keys).select(
        *keys,
        col("transactions").alias("count"),
        share_of_total("transactions", "is_event_day").alias("pct_within_event_group"),
    )
    return crosstab.orderBy(*keys)


def payment_crosstab(sales: DataFrame) -> DataFrame:
    """Pivot each city's sales count into one column per known payment method, ordered by city."""
    pivot_cols = {
        "cash_txns": CASH,
        "card_txns": CARD,
        "cod_txns": COD,
        "bt_txns": BANK_TRANSFER,
    }
    transaction_count = (
        col("transactions") if "transactions" in sales.columns else lit(1)
    )
    counts = {
        name: or_zero(F.sum(when(col("payment_method") == method, transaction_count)))
        for name, method in pivot_cols.items()
    }
    return sales.groupBy("city").agg(*alias_columns(counts)).orderBy("city")
