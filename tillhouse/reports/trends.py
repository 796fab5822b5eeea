"""Daily, weekly, monthly and yearly revenue trends.

All window functions run over rows already aggregated by period, so window size is bounded by the
number of dates or products, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.measures import (
    MONEY_TYPE,
    growth_percent,
    money_sum,
    or_zero,
    percent,
    rounded_quotient,
    sums,
    volume_and_revenue,
)
from tillhouse.functions.windows import group_total, rank_within_group, range_lag
from tillhouse.operators.ranking import top_per_group


def _volume_and_revenue_or_zero() -> list[Column]:
    revenue = or_zero(money_sum("total_revenue"))
    return [count("*").alias("transactions"), revenue.alias("revenue")]


def yearly_growth(daily: DataFrame) -> DataFrame:
    """Compute annual revenue growth and pooled return rate. Partial years are not adjusted."""
    yearly = daily.groupBy("sale_year").agg(
        F.sum("total_transactions").alias("transactions"),
        *sums("total_revenue", "total_returns"),
    )
    previous = range_lag("total_revenue", col("sale_year"), 1)
    return yearly.withColumn("previous_revenue", previous).select(
        "sale_year",
        "transactions",
        "total_revenue",
        "previous_revenue",
        growth_percent(col("total_revenue"), col("previous_revenue")).alias(
            "growth_pct"
        ),
        percent(col("total_returns"), col("transactions")).alias("return_rate_pct"),
    )


def cumulative_revenue(daily: DataFrame) -> DataFrame:
    """Compute year-to-date and all-time running revenue for each month in the daily mart."""
    month = trunc("sale_date", "month").alias("month_start")
    monthly = daily.groupBy(month, "sale_year").agg(*sums("total_revenue"))
    running_window = Window.orderBy("month_start")
    return monthly.select(
        "*",
        F.sum("total_revenue")
        .over(running_window.partitionBy("sale_year"))
        .alias("ytd_revenue"),
        F.sum("total_revenue").over(running_window).alias("running_revenue"),
    )


def weekly_channel_trend(daily: DataFrame) -> DataFrame:
    """Compute weekday and weekend revenue per week and channel, with week-over-week growth."""

    def sum_revenue(day_type: str) -> Column:
        return F.sum(when(col("day_type") == day_type, col("total_revenue")))

    weekly = daily.groupBy("week_start", "channel").agg(
        F.sum("total_transactions").alias("transactions"),
        *sums("total_revenue"),
        sum_revenue("Weekday").alias("weekday_revenue"),
        sum_revenue("Weekend").alias("weekend_revenue"),
    )
    previous = range_lag("total_revenue", unix_date("week_start"), 7, "channel")
    growth = growth_percent(col("total_revenue"), col("earlier"))
    return weekly.withColumn("earlier", previous).select(
        *weekly.columns, growth.alias("growth_pct")
    )


def rolling_city_revenue(enriched: DataFrame) -> DataFrame:
    """Compute each city's daily revenue from first to last sale, with 7- and 28-day rolling totals.

    Days without sales are zero-filled. The year-ago lag is 364 days, so that weekdays align.
    """
    day = col("sale_date")
    city_window = Window.partitionBy("city").orderBy("sale_date")
    city_daily = enriched.groupBy("city", day).agg(*_volume_and_revenue_or_zero())
    days_covered = coalesce(datediff(lead(day).over(city_window), day), lit(1))
    offset = col("offset")
    gap_filled = (
        city_daily.withColumn("days_covered", days_covered)
        .withColumn("offset", explode(sequence(lit(0), col("days_covered") - 1)))
        .select(
            "city",
            date_add(day, offset).alias("sale_date"),
            when(offset == 0, col("transactions")).otherwise(0).alias("transactions"),
            when(offset == 0, col("revenue")).otherwise(0).alias("revenue"),
        )
    )

    def rolling_revenue(days: int) -> Column:
        total = col("running") - or_zero(lag("running", days).over(city_window))
        return total.cast(MONEY_TYPE).alias(f"revenue_{days}d")

    return (
        gap_filled.withColumn("running", F.sum("revenue").over(city_window))
        .select(*gap_filled.columns, rolling_revenue(7), rolling_revenue(28))
        .withColumn("revenue_28d_year_ago", lag("revenue_28d", 364).over(city_window))
    )


def yearly_sku_ranking(enriched: DataFrame) -> DataFrame:
    """Rank products by annual revenue, with prior-year rank and cumulative revenue share."""
    products = enriched.groupBy("sale_year", "sku").agg(*volume_and_revenue())
    running_window = Window.partitionBy("sale_year").orderBy(desc("total_revenue"))
    ranked = products.select(
        "*",
        rank_within_group("total_revenue", "sale_year").alias("revenue_rank"),
        F.sum("total_revenue").over(running_window).alias("cumulative"),
        group_total("total_revenue", "sale_year").alias("year_revenue"),
    )
    return ranked.select(
        *products.columns,
        "revenue_rank",
        range_lag("revenue_rank", col("sale_year"), 1, "sku").alias("previous_rank"),
        percent(col("cumulative"), col("year_revenue")).alias("cumulative_share_pct"),
    )


def revenue_growth_drivers(enriched: DataFrame) -> DataFrame:
    """Decompose year-over-year revenue change per city and family into volume and value effects.

    The volume effect is the change in transactions times the previous year's revenue per sale; the
    value effect is the remainder. New and discontinued segments are included, so a year's changes
    sum to its total growth.
    """
    segments = enriched.groupBy("sale_year", "city", "product_family").agg(
        *_volume_and_revenue_or_zero()
    )

    def sum_for_year(measure: str, years_ago: int) -> Column:
        return or_zero(F.sum(when(col("years_ago") == years_ago, col(measure))))

    year_over_year = (
        segments.withColumn("years_ago", explode(lit([0, 1])))
        .withColumn("sale_year", col("sale_year") + col("years_ago"))
        .groupBy("sale_year", "city", "product_family")
        .agg(
            sum_for_year("transactions", 0).alias("transactions"),
            sum_for_year("transactions", 1).alias("previous_transactions"),
            sum_for_year("revenue", 0).alias("revenue"),
            sum_for_year("revenue", 1).alias("previous_revenue"),
        )
    )
    txns = col("transactions")
    prev_txns = col("previous_transactions")
    is_comparable = (
        least(group_total(txns, "sale_year"), group_total(prev_txns, "sale_year")) > 0
    )
    change = (col("revenue") - col("previous_revenue")).cast(MONEY_TYPE)
    volume_effect = rounded_quotient(
        (txns - prev_txns) * col("previous_revenue"), prev_txns
    )
    return (
        year_over_year.withColumn("comparable", is_comparable)
        .filter("comparable")
        .select(
            *year_over_year.columns,
            change.alias("revenue_change"),
            coalesce(volume_effect.cast(MONEY_TYPE), change).alias("volume_effect"),
        )
        .withColumn("value_effect", (change - col("volume_effect")).cast(MONEY_TYPE))
    )


def trailing_best_sellers(
    product_daily: DataFrame, days: int = 7, top_n: int = 5
) -> DataFrame:
    """Return the top SKUs per trailing window, given a ``count`` per ``sale_date`` and ``sku``."""
    end = col("window_end")
    totals = (
        product_daily.withColumn("ahead", explode(lit(list(range(days)))))
        .groupBy(date_add("sale_date", col("ahead")).alias("window_end"), "sku")
        .agg(F.sum("count").alias("transactions"))
    )
    return top_per_group(
        totals, ["window_end"], [desc("transactions"), "sku"], top_n
    ).select(
        date_sub(end, days - 1).alias("window_start"),
        end,
        "position",
        "sku",
        "transactions",
    )
