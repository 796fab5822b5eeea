"""Compact summaries of large sales datasets: quantiles, distinct counts and a weighted sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from tillhouse.functions.sketches import distinct_sketch, row_hash
from tillhouse.functions.windows import group_total
from tillhouse.operators.sampling import stratified_sample

_VALUE_BAND = 10_000

SAMPLE_COLUMNS = (
    "_row_id",
    "sale_date",
    "sale_year",
    "sku",
    "channel",
    "city",
    "payment_method",
    "is_returned",
    "is_event_day",
)


def order_value_quantiles(
    enriched: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute order value percentiles per city and channel, excluding returned orders.

    Order value is a list price plus a delivery charge, so its cardinality is low and a frequency
    count is both exact and far cheaper than a quantile sketch. The cumulative count is partitioned
    into bands of 10,000 currency units, so no task holds all of a group's values even if they are
    all distinct.
    """
    keys, value = ["city", "channel"], col("value")
    non_returned_value = when(col("is_returned"), None).otherwise(col("total_revenue"))
    # Counting the column instead of filtering on it lets both uses below share one scan.
    value_counts = (
        enriched.groupBy(*keys, non_returned_value.alias("value"))
        .agg(count(non_returned_value).alias("count"))
        .filter(col("count") > 0)
        .withColumn("band", coalesce(floor(value / _VALUE_BAND), lit(0)))
    )
    band_counts = value_counts.groupBy(*keys, "band").agg(
        F.sum("count").alias("in_band")
    )
    cumulative_count = F.sum("in_band").over(Window.partitionBy(*keys).orderBy("band"))
    offsets = band_counts.select(
        *keys,
        "band",
        (cumulative_count - col("in_band")).alias("below_band"),
        group_total("in_band", *keys).alias("sales_counted"),
    )
    cumulative_in_band = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value)
    )

    def percentile(p: int) -> Column:
        reaches_percentile = col("up_to_value") * 100 >= col("sales_counted") * p
        return F.min(when(reaches_percentile, value)).alias(f"p{p}")

    return (
        value_counts.join(offsets, [*keys, "band"])
        .withColumn("up_to_value", col("below_band") + cumulative_in_band)
        .groupBy(*keys, "sales_counted")
        .agg(*map(percentile, percentiles))
    )


def assortment_sketches(cleaned: DataFrame) -> DataFrame:
    """Build each month's sales count and HLL sketch (at most 16 KB) of city-product pairs sold."""
    pairs = cleaned.select("month_start", row_hash(["city", "sku"]).alias("pair"))
    return pairs.groupBy("month_start").agg(
        count("*").alias("transactions"), distinct_sketch("pair").alias("city_products")
    )


def assortment_reach(sketches: DataFrame) -> DataFrame:
    """Estimate city-product pair counts by month, year and overall from ``assortment_sketches``."""
    month = col("month_start")
    starts = {
        "month": month,
        "year": trunc(month, "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(period_type).alias("period_type"), start.alias("period_start"))
        for period_type, start in starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("city_products")).alias(
                "approx_city_products"
            ),
        )
    )


def sales_sample(cleaned: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Draw a weighted sample stratified by city and year, small enough for a desktop tool."""
    sales = cleaned.select(*SAMPLE_COLUMNS)
    return stratified_sample(sales, ["city", "sale_year"], "_row_id", one_in, seed)
