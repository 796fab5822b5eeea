"""Measure the impact of promotional event days on revenue and returns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.measures import (
    flag_count,
    money_sum,
    alias_columns,
    or_zero,
    percent,
    sums,
)

# Chi-square critical value for one degree of freedom at the 5% significance level.
CHI_SQUARE_95 = 3.841


def net_event_votes() -> Column:
    """Return the count of sales flagged as event-day minus the count flagged as non-event.

    A few sales have a flag inconsistent with the rest of their date, so dates are classified by
    majority vote: a positive result means an event day.
    """
    return count_if("is_event_day") - count_if(~col("is_event_day"))


def _decimal_count(name: str) -> Column:
    """Cast a count to decimal, since the product of two counts can overflow 64 bits."""
    return or_zero(name).cast("decimal(18,0)")


def _rollup_by_family(sales: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Aggregate additive measures per family, adding an ``is_total`` row even for empty input."""
    family_totals = sales.groupBy("product_family").agg(*alias_columns(measures))
    empty_total = sales.sparkSession.range(0, 1, 1, 1).select(
        lit(True).alias("is_total")
    )
    return (
        family_totals.withColumn("is_total", explode(lit([False, True])))
        .withColumn("product_family", when(~col("is_total"), col("product_family")))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", "product_family")
        .agg(*sums(*measures))
    )


def event_comparison(enriched: DataFrame) -> DataFrame:
    """Compare event and non-event days on revenue, refunds and pooled return rate.

    Return rate uplift is computed from unrounded rates, in percentage points and as a percentage.
    """
    by_flag = enriched.groupBy("product_family", "is_event_day").agg(
        count("*").alias("transactions"),
        money_sum("total_revenue").alias("revenue"),
        money_sum("refund_amount").alias("refunds"),
        flag_count("is_returned").alias("returns"),
    )
    conditions = {"event": col("is_event_day"), "non_event": ~col("is_event_day")}
    totals = _rollup_by_family(
        by_flag,
        {
            f"{prefix}_{measure}": F.sum(when(condition, col(measure)))
            for measure in ("transactions", "revenue", "refunds", "returns")
            for prefix, condition in conditions.items()
        },
    )
    n_event = _decimal_count("event_transactions")
    n_other = _decimal_count("non_event_transactions")
    event_returns = col("event_returns")
    other_returns = col("non_event_returns")
    uplift_numerator = event_returns * n_other - other_returns * n_event
    return totals.select(
        "is_total",
        "product_family",
        n_event.cast("long").alias("event_transactions"),
        n_other.cast("long").alias("non_event_transactions"),
        *(
            f"{prefix}_{measure}"
            for measure in ("revenue", "refunds")
            for prefix in conditions
        ),
        percent(event_returns, n_event).alias("event_return_rate_pct"),
        percent(other_returns, n_other).alias("non_event_return_rate_pct"),
        percent(uplift_numerator, n_event * n_other).alias("uplift_points"),
        percent(uplift_numerator, other_returns * n_event).alias("uplift_pct"),
    )


def event_return_association(enriched: DataFrame) -> DataFrame:
    """Measure the association between event days and returns: phi, chi-square and odds ratio."""
    is_event = col("is_event_day")
    is_returned = col("is_returned")
    cells = {
        "event_returned": count_if(is_event & is_returned),
        "event_kept": count_if(is_event & ~is_returned),
        "other_returned": count_if(~is_event & is_returned),
        "other_kept": count_if(~is_event & ~is_returned),
    }
    counts = _rollup_by_family(enriched, cells).fillna(0, list(cells))
    return with_association_measures(
        counts.filter(col("is_total") | (greatest(*cells) > 0)), *cells
    )


def with_association_measures(counts: DataFrame, *cells: str) -> DataFrame:
    """Add 2x2 contingency table statistics; ``cells`` names the four counts in row-major order."""
    a, b, c, d = map(_decimal_count, cells)
    marginal_product = ((a + b) * (c + d)).cast("double") * ((a + c) * (b + d)).cast(
        "double"
    )
    unclamped_phi = (a * d - b * c).cast("double") / sqrt(marginal_product)
    phi = when(
        marginal_product > 0, greatest(lit(-1.0), least(lit(1.0), unclamped_phi))
    )
    chi_square = (a + b + c + d) * col("phi") ** 2
    odds_ratio = try_divide((a * d).cast("double"), (b * c).cast("double"))
    return counts.withColumn("phi", phi).select(
        "*",
        chi_square.alias("chi_square"),
        when(col("phi").isNotNull(), odds_ratio).alias("odds_ratio"),
        coalesce(chi_square > CHI_SQUARE_95, lit(False)).alias("significant"),
    )


def event_period_lift(
    enriched: DataFrame, days_before: int = 14, days_after: int = 7
) -> DataFrame:
    """Compare daily revenue in each period of consecutive event days with nearby non-event days."""
    daily_totals = enriched.groupBy("sale_date").agg(
        (net_event_votes() > 0).alias("is_event"),
        count("*").alias("transactions"),
        or_zero(money_sum("total_revenue")).alias("revenue"),
    )
    day_number = unix_date("sale_date")
    date_window = Window.orderBy(day_number)
    non_event_revenue = when(~col("is_event"), col("revenue"))

    def mean_non_event_revenue(start_offset: int, end_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, end_offset)
        total = F.sum(non_event_revenue).over(frame).cast("double")
        return try_divide(total, count(non_event_revenue).over(frame))

    # Gaps and islands: day number minus the running event-day count is constant within a period.
    period_id = day_number - count_if("is_event").over(date_window)
    periods = (
        daily_totals.select(
            "*",
            period_id.alias("run"),
            mean_non_event_revenue(-days_before, -1).alias("before"),
            mean_non_event_revenue(1, days_after).alias("after"),
        )
        .filter("is_event")
        .groupBy("run")
        .agg(
            F.min("sale_date").alias("start_date"),
            F.max("sale_date").alias("end_date"),
            *sums("transactions"),
            (F.sum("revenue").cast("double") / count("*")).alias("event_daily_revenue"),
            min_by("before", "sale_date").alias("before_daily_revenue"),
            max_by("after", "sale_date").alias("after_daily_revenue"),
        )
    )
    return periods.drop("run").select(
        "*",
        try_divide("event_daily_revenue", "before_daily_revenue").alias("lift_ratio"),
        try_divide("after_daily_revenue", "before_daily_revenue").alias("after_ratio"),
    )
