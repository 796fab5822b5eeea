"""Detect demand spikes, outages and stock-outs in daily sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    map_from_entries,
    sqrt,
    struct,
    trunc,
    try_element_at,
    try_multiply,
    when,
)

from tillhouse.functions.measures import or_zero
from tillhouse.functions.windows import group_total
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize


def _sales_by_date() -> Column:
    """Aggregate one month's daily counts into a date-to-count map of at most 31 entries."""
    return map_from_entries(collect_list(struct("sale_date", "count")))


def city_day_outliers(
    cleaned: DataFrame, min_score: int = 4, min_difference: int = 3
) -> DataFrame:
    """Return the days on which a city's sales count deviates sharply from the national pattern.

    The expected count is the city's monthly share of national sales times the national daily count,
    which accounts for promotions and weekends. The score is the residual in Poisson standard
    deviations. Days on which the city had no sales are also scored, so outages are detected.
    """
    month = trunc("sale_date", "month").alias("month")
    city_daily = cleaned.groupBy("city", "sale_date").count()
    city_monthly = city_daily.groupBy("city", month).agg(
        F.sum("count").alias("city_month"), _sales_by_date().alias("city_days")
    )
    national_monthly = (
        city_daily.groupBy("sale_date")
        .agg(F.sum("count").alias("count"))
        .groupBy(month)
        .agg(
            F.sum("count").alias("nation_month"), _sales_by_date().alias("nation_days")
        )
    )
    daily_counts = (
        city_monthly.join(national_monthly, "month")
        .select("*", explode("nation_days").alias("sale_date", "nation_day"))
        .withColumn("transactions", or_zero(try_element_at("city_days", "sale_date")))
    )

    # Scale both threshold checks by the monthly total so they use exact integer arithmetic.
    total = col("nation_month").cast("decimal(18,0)")
    expected = col("nation_day").cast("decimal(18,0)") * col("city_month")
    residual = col("transactions") * total - expected
    squared_residual = try_multiply(residual, residual)
    meets_score = squared_residual.isNull() | (
        squared_residual >= min_score**2 * expected * total
    )
    return daily_counts.filter(
        (F.abs(residual) >= min_difference * total) & meets_score
    ).select(
        "city",
        "sale_date",
        "transactions",
        (expected.cast("double") / total).alias("expected"),
        (residual.cast("double") / sqrt(expected * total)).alias("score"),
        when(residual > 0, "high").otherwise("low").alias("direction"),
    )


def product_sales_gaps(
    cleaned: DataFrame, catalog: DataFrame, min_days: int = 7
) -> DataFrame:
    """Find gaps between consecutive sales of a catalog product, which suggest stock-outs.

    ``missed_sales`` is the product's overall sales share times the total sales during the gap.
    """
    product_daily = materialize(cleaned.groupBy("sku", "sale_date").count())
    daily_totals = product_daily.groupBy("sale_date").agg(
        F.sum("count").alias("day_sales")
    )
    running_totals = daily_totals.select(
        "*",
        F.sum("day_sales").over(Window.orderBy("sale_date")).alias("sales_so_far"),
        group_total("day_sales").alias("all_sales"),
    )
    sku_window = Window.partitionBy("sku").orderBy("sale_date")
    previous_sale_date = lag("sale_date").over(sku_window)
    gap_sales = (
        col("sales_so_far") - col("day_sales") - lag("sales_so_far").over(sku_window)
    )
    share = group_total("count", "sku") / col("all_sales")
    return (
        join_lookup(product_daily, catalog.select("sku"), ["sku"], "left_semi")
        .join(running_totals, "sale_date")
        .select(
            "sku",
            date_add(previous_sale_date, 1).alias("gap_start"),
            date_sub("sale_date", 1).alias("gap_end"),
            (datediff("sale_date", previous_sale_date) - 1).alias("gap_days"),
            (gap_sales * share).alias("missed_sales"),
        )
        .filter(col("gap_days") >= min_days)
    )
