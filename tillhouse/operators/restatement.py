"""Restate previously reported totals for late-arriving and corrected sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, when

from tillhouse.functions.measures import MONEY_TYPE, or_zero, sums
from tillhouse.operators.cleaning import clean_sales
from tillhouse.operators.enrichment import enrich_sales
from tillhouse.operators.marts import Mart
from tillhouse.operators.versions import (
    to_initial_versions,
    get_latest_versions,
    build_id_range_filter,
    compute_sale_changes,
)
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.scratch import materialize

# Maps each nullable sum to its source column in the enriched sales.
_NULLABLE_SUMS = {
    "total_revenue": "total_revenue",
    "gross_revenue": "gross_revenue",
    "total_delivery_income": "delivery_charges",
    "total_returns": "is_returned",
    "total_refunds": "refund_amount",
    "returns": "is_returned",
    "total_refund_cost": "refund_amount",
}


def signed_totals(mart: Mart, enriched: DataFrame) -> DataFrame:
    """Aggregate a mart's totals weighted by ``sign``: 1 adds a sale and -1 retracts it.

    A sum with no input values is null rather than zero. Each nullable sum is paired with a count
    of its non-null inputs, to detect when retractions should reset it to null.
    """
    measures = mart.measures()
    nullable = [name for name in measures if name in _NULLABLE_SUMS]
    measures = measures | {
        f"{name}_rows": count(_NULLABLE_SUMS[name]) for name in nullable
    }
    signed_aggs = [
        (measure * col("sign")).alias(name) for name, measure in measures.items()
    ]
    return enriched.groupBy(*mart.keys, "sign").agg(*signed_aggs).drop("sign")


def merge_signed_totals(mart: Mart, totals: DataFrame) -> DataFrame:
    """Sum signed totals by the mart's grouping keys, keeping the latest ``batch`` per group."""
    additive_cols = totals.drop(*mart.keys, "batch").columns
    merged = totals.groupBy(*mart.keys).agg(
        *sums(*additive_cols), F.max("batch").alias("batch")
    )
    nullable = [name for name in additive_cols if name in _NULLABLE_SUMS]
    return merged.withColumns(
        {name: when(col(f"{name}_rows") > 0, col(name)) for name in nullable}
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Roll up the daily mart's volume, returns, revenue and refunds by month and channel."""
    return daily.groupBy(
        trunc("sale_date", "month").alias("month_start"), "channel"
    ).agg(
        F.sum("total_transactions").alias("transactions"),
        or_zero(F.sum("total_returns")).alias("returns"),
        *sums("total_revenue", "total_refunds"),
    )


def restatement_bridge(
    raw: DataFrame, updates: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the monthly deltas caused by the updates, broken down by ``reason``.

    The reason is ``late_sale`` if the sale was never loaded, ``repaired`` if only its new version
    is valid, ``voided`` if only its old version is valid, ``returned`` if it has since been
    returned, and ``corrected`` otherwise. Only updated sales are cleaned and priced, and each
    month's rows sum to its total restatement.
    """
    latest = materialize(get_latest_versions(updates))
    changes = compute_sale_changes(
        to_initial_versions(raw).filter(build_id_range_filter(latest)), latest
    )
    sale_window = Window.partitionBy("_row_id")
    sign = col("sign")
    flagged = changes.withColumn("was_loaded", F.min(sign).over(sale_window) < 0)
    reason = (
        when(~col("was_loaded"), "late_sale")
        .when(F.sum(sign).over(sale_window) > 0, "repaired")
        .when(F.sum(sign).over(sale_window) < 0, "voided")
        .when(F.sum(when(col("is_returned"), sign)).over(sale_window) > 0, "returned")
        .otherwise("corrected")
    )
    valid = clean_sales(flagged, rules, carry=["sign", "was_loaded"]).withColumn(
        "reason", reason
    )
    return (
        enrich_sales(valid, catalog, carry=["sign", "reason"])
        .groupBy("month_start", "reason")
        .agg(
            F.sum(sign).alias("transactions_change"),
            or_zero(F.sum(sign * col("total_revenue")))
            .cast(MONEY_TYPE)
            .alias("revenue_change"),
            or_zero(F.sum(sign * col("refund_amount")))
            .cast(MONEY_TYPE)
            .alias("refunds_change"),
        )
    )
