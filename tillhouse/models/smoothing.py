"""Seasonal exponential smoothing with automatic model selection, for any number of monthly series.

A series is modelled as level x growth x season. Growth and season are each omitted, taken from the
total, or estimated from the series itself; a small town has too few sales for its own estimates.
The level is updated by exponential smoothing. Each candidate model is one row that Spark fits in
parallel, and the one with the lowest corrected Akaike information criterion (AICc) is selected
(Hyndman et al., "Forecasting with Exponential Smoothing", 2008).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.labels import first_match
from tillhouse.functions.measures import or_zero
from tillhouse.models.trading_months import TradingMonths
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import materialize

SERIES_KEYS = ("scope", "scope_value")
TOTAL = "total"
HYPERPARAMETERS = ("season", "growth", "smoothing")

_COMPONENT_SOURCES = ["none", TOTAL, "own"]
_SMOOTHING_WEIGHTS = [0.0, 0.1, 0.25, 0.5, 0.9]
_PARAMETER_COUNTS = {"season": 11, "growth": 1}

# Trading months used to initialise the level, and required to estimate growth and seasonality.
_OPENING_MONTHS, _PATTERN_MONTHS = 6, 24

# Bounds on the annual growth factor and the monthly seasonal factor.
_MIN_GROWTH = 0.25
_MAX_GROWTH = 4.0
_MIN_SEASON = 0.01


def fill_months(monthly: DataFrame, first_month: Column, last_month: int) -> DataFrame:
    """Zero-fill each series' missing months from the aggregate ``first_month`` to ``last_month``."""
    series = monthly.groupBy(*SERIES_KEYS).agg(
        sequence(first_month, lit(last_month)).alias("months"),
        map_from_entries(collect_list(struct("month", "revenue"))).alias("by_month"),
    )
    return series.withColumn("month", explode("months")).select(
        *SERIES_KEYS,
        "month",
        or_zero(try_element_at("by_month", "month")).alias("revenue"),
    )


def smoothed_forecasts(monthly: DataFrame, last_month: int, horizon: int) -> DataFrame:
    """Return each series' ``forecast`` and standard ``error`` for the months after ``last_month``.

    ``monthly`` has the ``revenue`` and trading ``days`` per series and ``month`` index, and includes
    the total series. The fit uses every month up to ``last_month``, weighted by ``TradingMonths``;
    ``weighted_months`` is the sum of those weights. The extrapolated annual growth factor is
    clipped to between 0.25 and 4.
    """
    spark = monthly.sparkSession
    monthly = monthly.filter(col("month") <= last_month)
    calendar = TradingMonths.of(
        monthly.filter(col("scope") == TOTAL), last_month
    ).frame(spark, horizon)
    observed = when(
        col("month") <= last_month, greatest(col("revenue").cast("double"), lit(0.0))
    )

    def estimate_components(series: DataFrame) -> DataFrame:
        months = fill_months(series, F.min("month"), last_month + horizon).withColumn(
            "revenue", observed
        )
        return _with_growth_and_seasonality(
            join_lookup(months, calendar, ["month"], "inner")
        )

    total_components = estimate_components(
        monthly.filter(col("scope") == TOTAL)
    ).selectExpr(
        "month",
        "own_growth total_growth",
        "own_season total_season",
        "volume total_volume",
    )
    # Repartition explicitly: Spark sizes tasks by their input, which is tiny relative to the fitting cost.
    components = estimate_components(
        monthly.repartition(spark.sparkContext.defaultParallelism, *SERIES_KEYS)
    )
    joined = join_lookup(components, materialize(total_components), ["month"], "inner")
    fitted = _fit_levels(_build_candidates(joined, last_month))
    best_models = first_per_group(
        fitted, SERIES_KEYS, ["criterion", "parameters", *HYPERPARAMETERS]
    )
    forecast = col("fit.level") * col("ahead.pattern")
    error = when(col("weighted_months") > 1.5, _standard_error()).otherwise(forecast)
    return best_models.select("*", posexplode("future").alias("step", "ahead")).select(
        *SERIES_KEYS,
        "ahead.month",
        forecast.alias("forecast"),
        error.alias("error"),
        "history_months",
        "weighted_months",
        *HYPERPARAMETERS,
    )


def _standard_error() -> Column:
    """Return the residual standard error, inflated for parameter, level and trend uncertainty at ``step``."""
    months = col("weighted_months")
    num_params = col("estimated")
    step = col("step")
    variance = col("fit.squares") / greatest(months - num_params, lit(1))
    drift = step * col("smoothing") ** 2
    midpoint_offset = step + (months + 1) / 2
    extrapolation = when(
        col("growth") != "none", 12 * midpoint_offset**2 / months**3
    ).otherwise(0)
    return col("ahead.scale") * sqrt(
        variance * (1 + num_params / months + drift + extrapolation)
    )


def _with_growth_and_seasonality(months: DataFrame) -> DataFrame:
    """Add growth and seasonal factors, and an ``opens`` flag for the months that initialise the level.

    The factors are null for a series with less than two years of trading or without revenue.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    revenue = col("revenue")
    weight = col("weight")
    ordered_window = series_window.orderBy("month")
    season_window = Window.partitionBy(*SERIES_KEYS, col("month") % 12)
    window_columns = {
        "before": lag(revenue, 12).over(ordered_window),
        "pair_weight": weight * lag(weight, 12).over(ordered_window),
        "opens": F.round(F.sum(weight).over(ordered_window)) <= _OPENING_MONTHS,
        "volume": F.sum(weight * revenue).over(series_window),
    }
    current, prior_year = (
        F.sum(col("pair_weight") * col(name)) for name in ("revenue", "before")
    )
    yoy_growth = coalesce(
        try_divide(current.over(series_window), prior_year.over(series_window)),
        lit(1.0),
    )
    clipped_growth = least(greatest(yoy_growth, lit(_MIN_GROWTH)), lit(_MAX_GROWTH))
    active_months = F.round(F.sum("openness").over(series_window))
    has_enough_data = (active_months >= _PATTERN_MONTHS) & (col("volume") > 0)

    def detrended_mean(window: WindowSpec) -> Column:
        weighted_sum = F.sum(weight * revenue / col("own_growth"))
        return try_divide(weighted_sum.over(window), F.sum(weight).over(window))

    season = coalesce(
        try_divide(detrended_mean(season_window), detrended_mean(series_window)),
        lit(1.0),
    )
    return (
        months.withColumns(window_columns)
        .withColumn(
            "own_growth", when(has_enough_data, clipped_growth ** (col("elapsed") / 12))
        )
        .withColumn(
            "own_season", when(has_enough_data, greatest(season, lit(_MIN_SEASON)))
        )
    )


def _build_candidates(months: DataFrame, last_month: int) -> DataFrame:
    """Build one row per series and season/growth combination, with ``past`` and ``future`` arrays."""

    def select_factor(component: str) -> Column:
        cases = [
            (col(component) == source, col(f"{source}_{component}"))
            for source in (TOTAL, "own")
        ]
        return first_match(cases, 1.0)

    def collect_months(condition: Column) -> Column:
        month = struct("month", "revenue", "pattern", "scale", "weight", "opens")
        return sort_array(collect_list(when(condition, month)))

    # Residuals grow with revenue. Normalising them by a common scale keeps the models comparable.
    scale = coalesce(col("total_season") * col("total_growth"), lit(1.0))
    return (
        months.withColumn("season", explode(lit(_COMPONENT_SOURCES)))
        .withColumn("growth", explode(lit(_COMPONENT_SOURCES)))
        .withColumns(
            {
                "pattern": select_factor("season") * select_factor("growth"),
                "scale": scale,
            }
        )
        .filter(col("pattern").isNotNull())
        .groupBy(*SERIES_KEYS, "season", "growth")
        .agg(
            collect_months(col("revenue").isNotNull()).alias("past"),
            collect_months(col("month") > last_month).alias("future"),
            F.count("revenue").cast("int").alias("history_months"),
            F.sum("weight").alias("weighted_months"),
            or_zero(F.max(try_divide("volume", "total_volume"))).alias("share"),
        )
    )


def _fit_levels(candidates: DataFrame) -> DataFrame:
    """Fit each candidate to its history with every smoothing weight, and score the ``fit`` by AICc."""
    smoothing = col("smoothing")
    n = col("weighted_months")

    def make_state(level: Column, sse: Column) -> Column:
        return struct(level.alias("level"), sse.alias("squares"))

    def update_state(state: Column, month: Column) -> Column:
        residual = month.revenue - state.level * month.pattern
        level = state.level + smoothing * month.weight * residual / month.pattern
        return make_state(
            level, state.squares + month.weight * (residual / month.scale) ** 2
        )

    def sum_initial_months(field: str) -> Column:
        initial_months = F.filter("past", lambda month: month.opens | (smoothing == 0))
        weighted_values = transform(
            initial_months, lambda month: month.weight * month[field]
        )
        return aggregate(weighted_values, lit(0.0), lambda acc, x: acc + x)

    def count_parameters(shared_weight: Column) -> Column:
        count = 1 + (smoothing > 0).cast("int")
        for component, num_params in _PARAMETER_COUNTS.items():
            cases = [
                (col(component) == "own", 1),
                (col(component) == TOTAL, shared_weight),
            ]
            count += num_params * first_match(cases, 0)
        return count

    initial_state = make_state(
        or_zero(
            try_divide(sum_initial_months("revenue"), sum_initial_months("pattern"))
        ),
        lit(0.0),
    )
    k = col("parameters")
    penalty = when(n > k + 1, 2 * k * n / (n - k - 1)).otherwise(float("inf"))
    return (
        candidates.withColumn("smoothing", explode(lit(_SMOOTHING_WEIGHTS)))
        .withColumns(
            {
                "fit": aggregate("past", initial_state, update_state),
                # A series influences the total's components only in proportion to its revenue share.
                "parameters": count_parameters(col("share")),
                "estimated": count_parameters(lit(1)),
            }
        )
        .withColumn("criterion", n * log(col("fit.squares") + 1e-9) + penalty)
    )
