"""Datasets for the product, geography, time and payment dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.dates import day_bit, day_block
from tillhouse.functions.measures import (
    flag_count,
    leader,
    money_sum,
    or_zero,
    percent,
    sums,
    volume_and_revenue,
)
from tillhouse.functions.windows import group_total, rank_within_group, share_of_total
from tillhouse.rules import COD

CUBE_DIMENSIONS = ("sale_year", "product_family", "city", "channel")


def expand_scopes(
    totals: DataFrame, overall_scope: str, scopes: Mapping[str, str]
) -> DataFrame:
    """Explode each aggregated row into one row per ``scope``, with its column as ``scope_value``.

    ``overall_scope`` names the grand-total scope, whose value is null.
    """
    values = {overall_scope: lit(None).cast("string")} | {
        s: col(c) for s, c in scopes.items()
    }
    structs = [
        struct(lit(s).alias("scope"), v.alias("scope_value")) for s, v in values.items()
    ]
    return totals.select("*", inline(array(*structs)))


def headline_kpis(enriched: DataFrame) -> DataFrame:
    """Return one row with volume, revenue, return rate, and top family, city and payment method."""
    dimensions = ["product_family", "city", "payment_method"]
    dimension_totals = (
        enriched.groupBy(*dimensions)
        .agg(*volume_and_revenue(), flag_count("is_returned").alias("returns"))
        .groupingSets([[dimension] for dimension in dimensions], *dimensions)
        .agg(*sums("transactions", "total_revenue", "returns"))
    )

    def when_dimension(dimension: str, measure: str) -> Column:
        return when(col(dimension).isNotNull(), col(measure))

    # payment_method is never null, so its grouping set sums to the grand totals.
    transactions = or_zero(F.sum(when_dimension("payment_method", "transactions")))
    cod_transactions = or_zero(
        F.sum(when(col("payment_method") == COD, col("transactions")))
    )
    return dimension_totals.agg(
        transactions.alias("transactions"),
        F.sum(when_dimension("payment_method", "total_revenue")).alias("total_revenue"),
        percent(F.sum(when_dimension("payment_method", "returns")), transactions).alias(
            "return_rate_pct"
        ),
        percent(cod_transactions, transactions).alias("cod_pct"),
        leader("product_family", "total_revenue").alias("top_family"),
        F.max(when_dimension("product_family", "total_revenue")).alias(
            "top_family_revenue"
        ),
        leader("city", "total_revenue").alias("top_city"),
        F.max(when_dimension("city", "total_revenue")).alias("top_city_revenue"),
        leader("payment_method", "transactions").alias("top_payment_method"),
    )


def product_revenue_share(enriched: DataFrame) -> DataFrame:
    """Compute each product's share of family and total revenue for the product treemap."""
    product_revenue = enriched.groupBy("product_family", "sku", "sku_name").agg(
        money_sum("total_revenue").alias("total_revenue")
    )
    return product_revenue.select(
        "*",
        group_total("total_revenue", "product_family").alias("family_revenue"),
        share_of_total("total_revenue", "product_family").alias("share_of_family_pct"),
        share_of_total("total_revenue").alias("share_of_total_pct"),
    )


def quarterly_channel_revenue(daily: DataFrame) -> DataFrame:
    """Roll up the daily mart by quarter and channel, with each channel's quarterly revenue share."""
    quarter = F.quarter("sale_date").alias("sale_quarter")
    totals = daily.groupBy("sale_year", quarter, "quarter_label", "channel").agg(
        F.sum("total_transactions").alias("transactions"), *sums("total_revenue")
    )
    return totals.withColumn(
        "revenue_share_pct", share_of_total("total_revenue", "quarter_label")
    )


def product_month_heatmap(enriched: DataFrame) -> DataFrame:
    """Count sales per product family and month, one row per non-empty heatmap cell."""
    return enriched.groupBy("product_family", "month_start").agg(
        count("*").alias("transactions")
    )


def city_channel_split(enriched: DataFrame) -> DataFrame:
    """Break down each city's sales by channel, with the city's total revenue and revenue rank."""
    city_channel_totals = enriched.groupBy("city", "channel").agg(*volume_and_revenue())
    city_totals = city_channel_totals.groupBy("city").agg(
        F.sum("transactions").alias("city_transactions"),
        F.sum("total_revenue").alias("city_revenue"),
        collect_list(struct("channel", "transactions", "total_revenue")).alias(
            "channels"
        ),
    )
    ranked = city_totals.withColumn(
        "city_revenue_rank", rank_within_group("city_revenue")
    )
    return ranked.select("*", inline("channels")).select(
        *city_channel_totals.columns,
        percent(col("transactions"), col("city_transactions")).alias(
            "share_in_city_pct"
        ),
        "city_revenue",
        "city_revenue_rank",
    )


def payment_mix(enriched: DataFrame) -> DataFrame:
    """Compute the share and rank of each payment method nationally, per city and per channel."""
    counts = enriched.groupBy("city", "channel", "payment_method").count()
    scope_keys = ["scope", "scope_value"]
    return (
        expand_scopes(counts, "national", {"city": "city", "channel": "channel"})
        .groupBy(*scope_keys, "payment_method")
        .agg(F.sum("count").alias("transactions"))
        .select(
            "*",
            share_of_total("transactions", *scope_keys).alias("share_pct"),
            rank_within_group("transactions", *scope_keys).alias("payment_rank"),
        )
    )


def sales_cube(enriched: DataFrame) -> DataFrame:
    """Build a cube over year, family, city and channel so dashboard filters avoid scanning sales.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 for year to 1 for channel.
    Sales are pre-aggregated into 64-day blocks before being exploded into the 16 grouping sets.
    """
    sale_date = col("sale_date")
    additive_measures = ("transactions", "returns", "total_revenue", "total_refunds")
    base_totals = enriched.groupBy(
        *CUBE_DIMENSIONS, day_block(sale_date).alias("block")
    ).agg(
        *volume_and_revenue(),
        count_if("is_returned").alias("returns"),
        money_sum("refund_amount").alias("total_refunds"),
        bit_or(day_bit(sale_date)).alias("days"),
    )
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(2**bit) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return (
        base_totals.withColumn("rolled_up", grouping_ids)
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *CUBE_DIMENSIONS, "block")
        .agg(*sums(*additive_measures), bit_or("days").alias("days"))
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sums(*additive_measures), F.sum(bit_count("days")).alias("selling_days"))
    )
