"""Forecast many monthly revenue series at once, with a linear trend or a seasonal growth model."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.dates import month_from_number, month_number
from tillhouse.functions.measures import money_sum, or_zero
from tillhouse.functions.windows import group_total
from tillhouse.models.smoothing import (
    HYPERPARAMETERS,
    SERIES_KEYS,
    TOTAL,
    fill_months,
    smoothed_forecasts,
)
from tillhouse.models.trading_months import TradingMonths
from tillhouse.reports.dashboards import expand_scopes
from tillhouse.sources.scratch import materialize

_TEST_MONTHS = 12
_MIN_TRAINING_MONTHS = 24


def monthly_series(enriched: DataFrame, scopes: Mapping[str, str]) -> DataFrame:
    """Aggregate ``revenue`` and ``days`` with sales by ``month`` number, overall and per scope."""
    aggregated_df = enriched.groupBy("month_start", *scopes.values()).agg(
        or_zero(money_sum("total_revenue")).alias("revenue"),
        expr("bit_or(shiftleft(1L, day(sale_date)))").alias("days"),
    )
    return (
        expand_scopes(aggregated_df, TOTAL, scopes)
        .filter((col("scope") == TOTAL) | col("scope_value").isNotNull())
        .groupBy(*SERIES_KEYS, month_number(col("month_start")).alias("month"))
        .agg(F.sum("revenue").alias("revenue"), bit_count(bit_or("days")).alias("days"))
    )


def _get_month_range(monthly_df: DataFrame) -> tuple[int, int]:
    return tuple(
        monthly_df.agg(or_zero(F.min("month")), or_zero(F.max("month"))).first()
    )


def trend_forecast(enriched: DataFrame, horizon: int = 12) -> DataFrame:
    """Extrapolate a least-squares trend of monthly revenue: overall, per channel and per family.

    Months without sales inside a series count as 0. Zeros do not contribute to the regression
    sums, so those months do not need to be filled in.
    """
    monthly_df = monthly_series(
        enriched, {"channel": "channel", "family": "product_family"}
    )
    first_month = F.min("month")
    last_month = F.max("month")
    revenue = F.sum("revenue")
    num_months = last_month - first_month + 1
    moment = (
        2 * F.sum(col("month") * col("revenue")) - (first_month + last_month) * revenue
    )
    trends_df = monthly_df.groupBy(*SERIES_KEYS).agg(
        num_months.alias("history_months"),
        last_month.alias("last"),
        ((first_month + last_month) / 2).alias("middle"),
        (revenue.cast("double") / num_months).alias("mean"),
        try_divide(6 * moment.cast("double"), num_months**3 - num_months).alias(
            "slope"
        ),
    )
    history_end, month = col("end"), col("month")
    return (
        trends_df.withColumn("end", F.max("last").over(Window.partitionBy()))
        .withColumn("month", explode(sequence(history_end + 1, history_end + horizon)))
        .select(
            *SERIES_KEYS,
            month_from_number(month).alias("forecast_month"),
            "history_months",
            (col("mean") + col("slope") * (month - col("middle"))).alias(
                "forecast_revenue"
            ),
        )
    )


def _reconcile_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Scale forecasts and errors so that each scope's forecasts sum to the total in every month."""
    total = F.max(when(col("scope") == TOTAL, col("forecast")))
    target_total = total.over(Window.partitionBy("month"))
    scale = try_divide(target_total, group_total("forecast", "month", "scope"))
    equal_share = target_total / group_total(lit(1), "month", "scope")
    return forecasts_df.withColumns(
        {
            "forecast": coalesce(col("forecast") * scale, equal_share),
            "error": col("error") * coalesce(scale, lit(1.0)),
        }
    )


def seasonal_forecast(
    enriched: DataFrame,
    horizon: int = 12,
    coverage: float = 0.95,
    origin: date | None = None,
) -> DataFrame:
    """Forecast monthly revenue overall and per channel, family and city, with prediction intervals.

    The best model is selected per series and reported in ``season``, ``growth`` and ``smoothing``.
    Forecasts are reconciled so that channels, families and cities each sum to the monthly total.

    The forecast starts after the month of ``origin``, which defaults to the last complete trading
    month, ignoring isolated sales dated later. If the history ends in a partial month, that month
    is scaled up to account for its missing days.
    """
    scopes = {"channel": "channel", "family": "product_family", "city": "city"}
    monthly_df = materialize(monthly_series(enriched, scopes))
    calendar = TradingMonths.of(monthly_df.filter(col("scope") == TOTAL))
    origin_month = (
        calendar.last_complete()
        if origin is None
        else 12 * origin.year + origin.month - 1
    )
    latest_month, observed_fraction = calendar.latest()
    full_month_revenue = col("revenue") / when(
        col("month") == latest_month, observed_fraction
    ).otherwise(1.0)
    forecasts_df = smoothed_forecasts(
        monthly_df.withColumn("revenue", full_month_revenue), origin_month, horizon
    )
    forecast = col("forecast")
    margin = col("error") * NormalDist().inv_cdf((1 + coverage) / 2)
    return _reconcile_forecasts(forecasts_df).select(
        *SERIES_KEYS,
        month_from_number(col("month")).alias("forecast_month"),
        forecast.alias("forecast_revenue"),
        greatest(forecast - margin, lit(0.0)).alias("lower_revenue"),
        (forecast + margin).alias("upper_revenue"),
        "history_months",
        "weighted_months",
        *HYPERPARAMETERS,
    )


def seasonal_backtest(enriched: DataFrame) -> DataFrame:
    """Backtest each family's forecast against actuals, holding out the last twelve months.

    ``naive_revenue`` is the seasonal naive baseline: the same month of the previous year. The
    forecast is null if there are fewer than 24 training months.
    """
    monthly_df = materialize(monthly_series(enriched, {"family": "product_family"}))
    first_month, last_month = _get_month_range(monthly_df)
    month = col("month")
    train_end = last_month - _TEST_MONTHS
    forecasts_df = _reconcile_forecasts(
        smoothed_forecasts(monthly_df, train_end, _TEST_MONTHS)
    )
    families_df = monthly_df.filter(col("scope") != TOTAL)
    prior_year_revenue = lag("revenue", 12).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(month)
    )
    has_enough_history = lit(train_end - first_month + 1 >= _MIN_TRAINING_MONTHS)
    return (
        fill_months(families_df, lit(max(first_month, train_end - 11)), last_month)
        .withColumn("naive_revenue", prior_year_revenue)
        .filter(month > train_end)
        .join(forecasts_df, [*SERIES_KEYS, "month"], "left")
        .select(
            col("scope_value").alias("product_family"),
            month_from_number(month).alias("month_start"),
            col("revenue").alias("actual_revenue"),
            "naive_revenue",
            when(has_enough_history, or_zero("forecast")).alias("forecast_revenue"),
        )
    )
