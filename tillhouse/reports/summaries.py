"""Standard reports computed from the marts, without reading transaction-level data.

Averages are unweighted means of the marts' rounded values. For pooled rates, use
``trends.yearly_growth`` and ``events.event_comparison``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, try_divide, when

from tillhouse.functions.measures import or_zero, ratio, sums

_RANK_COLUMN = "revenue_rank_in_year"
_RANKED_PRODUCT_COLUMNS = (
    "sale_year",
    "sku",
    "sku_name",
    "product_family",
    "price_tier",
    "total_revenue",
    "return_rate_pct",
    _RANK_COLUMN,
)


def _to_decimal(column: str) -> Column:
    """Cast a mart column rounded to two places to decimal, so sums and differences are exact."""
    return col(column).cast("decimal(20,2)")


def _channel_summary(daily: DataFrame, *period_columns: str) -> DataFrame:
    def mean(column: str) -> Column:
        return try_divide(F.sum(_to_decimal(column)).cast("double"), count(column))

    summary = daily.groupBy(*period_columns, "channel").agg(
        *sums("total_transactions", "total_units", "total_revenue", "gross_revenue"),
        *sums("total_delivery_income", "total_returns", "total_refunds"),
        mean("return_rate_pct").alias("avg_return_rate_pct"),
        *sums("event_day_txns"),
        mean("avg_order_value").alias("avg_order_value"),
    )
    return summary.orderBy(*period_columns, "channel")


def annual_channel_summary(daily: DataFrame) -> DataFrame:
    """Roll up the daily mart by year and channel."""
    return _channel_summary(daily, "sale_year")


def monthly_channel_summary(daily: DataFrame) -> DataFrame:
    """Roll up the daily mart by month and channel."""
    return _channel_summary(daily, "sale_year", "sale_month")


def top_skus_per_year(products: DataFrame, ranks: int = 5) -> DataFrame:
    """Return the product-quarters in each year's top ``ranks`` revenue ranks, best first."""
    top = products.filter(col(_RANK_COLUMN) <= ranks)
    return top.select(*_RANKED_PRODUCT_COLUMNS).orderBy("sale_year", _RANK_COLUMN)


def bottom_skus_per_year(products: DataFrame, ranks: int = 5) -> DataFrame:
    """Return the product-quarters in each year's bottom ``ranks`` revenue ranks, worst first."""
    max_rank = F.max(_RANK_COLUMN).over(Window.partitionBy("sale_year"))
    bottom = products.withColumn("cut", max_rank - ranks).filter(
        col(_RANK_COLUMN) > col("cut")
    )
    return bottom.select(*_RANKED_PRODUCT_COLUMNS).orderBy(
        "sale_year", desc(_RANK_COLUMN)
    )


def city_leaderboard(cities: DataFrame) -> DataFrame:
    """Sort the city mart by year and revenue rank, dropping the quarter and transaction count."""
    output_columns = cities.drop("sale_year", "quarter_label", "transactions").columns
    return cities.select("sale_year", *output_columns).orderBy(
        "sale_year", "revenue_rank"
    )


def event_uplift_summary(events: DataFrame) -> DataFrame:
    """Compute the event mart's mean daily volume, mean return rate and totals per event flag."""

    def mean(column: str) -> Column:
        return ratio(F.sum(_to_decimal(column)), count(column))

    return events.groupBy("is_event_day").agg(
        mean("avg_daily_txns").alias("avg_txns_per_day"),
        mean("return_rate_pct").alias("avg_return_rate_pct"),
        F.sum("transactions").alias("total_transactions"),
        *sums("total_revenue"),
    )


def event_uplift_check(events: DataFrame) -> DataFrame:
    """Compare event and non-event day averages as a sanity check after each mart refresh."""
    return event_uplift_summary(events).drop("total_transactions", "total_revenue")


def family_return_uplift(events: DataFrame) -> DataFrame:
    """Compare each family's highest channel-city return rate on event and non-event days.

    A single returned sale can yield a 100% rate, so the support columns give each sample size.
    """
    by_family = events.repartition("product_family")
    rates = by_family.groupBy("product_family", "is_event_day", "return_rate_pct").agg(
        F.sum("transactions").alias("support")
    )

    def max_rate_with_support(condition: Column) -> Column:
        rate = col("return_rate_pct")
        return F.max(
            when(condition & rate.isNotNull(), struct(rate.alias("rate"), "support"))
        )

    is_event = col("is_event_day")
    max_rates = rates.groupBy("product_family").agg(
        max_rate_with_support(is_event).alias("event"),
        max_rate_with_support(~is_event).alias("other"),
    )
    return max_rates.select(
        "product_family",
        col("event.rate").alias("return_rate_event_day"),
        col("other.rate").alias("return_rate_non_event"),
        (_to_decimal("event.rate") - _to_decimal("other.rate"))
        .cast("double")
        .alias("return_rate_uplift"),
        or_zero("event.support").alias("event_day_support"),
        or_zero("other.support").alias("non_event_support"),
    ).orderBy(desc("return_rate_uplift"))
