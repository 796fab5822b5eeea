"""Estimate the event-day lift of each product family and its uncertainty.

Spark aggregates sales to one row per family and trading day. Each family is then fitted in a
single task, with its row count bounded by the number of calendar days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    weekday,
    when,
)

from tillhouse.functions.dates import month_number
from tillhouse.functions.measures import or_zero, volume_and_revenue
from tillhouse.functions.windows import group_total
from tillhouse.reports.events import net_event_votes
from tillhouse.rules import DEFAULT_RULES, UNKNOWN, Rules
from tillhouse.sources.workers import ship_library

_BOOTSTRAP_BATCH_SIZE = 100
_NEWTON_STEPS = 200


def daily_family_sales(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``transactions`` and ``revenue`` per family and date.

    Every family with sales gets a row for every date with any sale, zero-filled where needed.
    """
    family = col("product_family")
    metrics_entry = struct(family, struct("transactions", "total_revenue"))
    daily_df = (
        enriched.groupBy("sale_date", family)
        .agg(*volume_and_revenue(), net_event_votes().alias("votes"))
        .groupBy("sale_date")
        .agg(
            (F.sum("votes") > 0).alias("is_event"),
            map_from_entries(
                collect_list(when(family.isNotNull(), metrics_entry))
            ).alias("sold"),
        )
    )
    family_metrics = try_element_at("sold", family)
    families = sorted({*rules.product_families, UNKNOWN})
    return (
        daily_df.withColumn("product_family", explode(lit(families)))
        .withColumn("transactions", or_zero(family_metrics.transactions))
        .withColumn("revenue", or_zero(family_metrics.total_revenue).cast("double"))
        .withColumn("family_sales", group_total("transactions", "product_family"))
        .where(col("family_sales") > 0)
        .select(family, "sale_date", "is_event", "transactions", "revenue")
    )


def revenue_lift_interval(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES, draws: int = 4000, seed: int = 0
) -> DataFrame:
    """Estimate each family's revenue lift with a 95% confidence interval.

    Lift is the ratio of mean revenue on event days to mean revenue on other days. The interval is
    a percentile bootstrap that resamples event and non-event days separately.
    """

    def bootstrap_lift(family_pdf: pd.DataFrame) -> pd.DataFrame:
        event_revenue, baseline_revenue = (
            np.sort(family_pdf.revenue[family_pdf.is_event == is_event])
            for is_event in (True, False)
        )
        lift = ci_lower = ci_upper = None
        if (
            len(event_revenue)
            and len(baseline_revenue)
            and round(baseline_revenue.sum(), 2)
        ):
            rng = np.random.default_rng(seed)
            event_means, baseline_means = (
                _bootstrap_means(sample, draws, rng)
                for sample in (event_revenue, baseline_revenue)
            )
            is_valid = np.round(baseline_means * len(baseline_revenue), 2) != 0
            lift = event_revenue.mean() / baseline_revenue.mean()
            ratios = event_means[is_valid] / baseline_means[is_valid]
            ci_lower, ci_upper = np.quantile(
                ratios, [0.025, 0.975], method="inverted_cdf"
            )
        family = family_pdf.product_family.iloc[0]
        return pd.DataFrame(
            [
                (
                    family,
                    len(event_revenue),
                    len(baseline_revenue),
                    lift,
                    ci_lower,
                    ci_upper,
                )
            ]
        )

    ship_library(enriched.sparkSession)
    by_family = daily_family_sales(enriched, rules).groupBy("product_family")
    return by_family.applyInPandas(
        bootstrap_lift,
        "product_family string, event_days bigint, other_days bigint,"
        " lift_ratio double, lift_low double, lift_high double",
    )


def _bootstrap_means(
    values: np.ndarray, draws: int, rng: np.random.Generator
) -> np.ndarray:
    batch_starts = range(0, draws, _BOOTSTRAP_BATCH_SIZE)
    return np.concatenate(
        [
            rng.choice(values, (_BOOTSTRAP_BATCH_SIZE, len(values))).mean(axis=1)
            for _ in batch_starts
        ]
    )


def event_demand_model(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate each family's event-day sales multiplier, controlling for month and weekday.

    The multiplier is the Poisson maximum-likelihood estimate, or null if there is no unique,
    finite, positive estimate.
    """
    daily_df = daily_family_sales(enriched, rules)
    counts_df = daily_df.groupBy(
        "product_family",
        month_number(col("sale_date")).alias("month"),
        weekday("sale_date").alias("weekday"),
        col("is_event").cast("int").alias("event"),
    ).agg(F.sum("transactions").alias("sales"), count("*").alias("days"))

    def fit_family(family_pdf: pd.DataFrame) -> pd.DataFrame:
        months, month_idx = np.unique(family_pdf.month, return_inverse=True)
        sales, exposure = np.zeros((2, len(months), 7, 2))
        sales[month_idx, family_pdf.weekday, family_pdf.event] = family_pdf.sales
        exposure[month_idx, family_pdf.weekday, family_pdf.event] = family_pdf.days
        totals = family_pdf.sales.sum(), family_pdf.sales[family_pdf.event == 1].sum()
        family = family_pdf.product_family.iloc[0]
        return pd.DataFrame([(family, *totals, event_multiplier(sales, exposure))])

    ship_library(enriched.sparkSession)
    return counts_df.groupBy("product_family").applyInPandas(
        fit_family,
        "product_family string, transactions bigint, event_transactions bigint,"
        " event_multiplier double",
    )


def event_multiplier(sales: np.ndarray, exposure: np.ndarray) -> float | None:
    """Fit a Poisson regression with Newton's method and return the event multiplier.

    ``sales`` and ``exposure`` (day counts) are indexed by month, weekday and event (0 or 1). The
    month effects have a closed form, so only the weekday and event coefficients are optimized.
    """
    active_idx = np.ix_(sales.any(axis=(1, 2)), sales.any(axis=(0, 2)))
    sales = sales[active_idx]
    exposure = exposure[active_idx]
    if not (
        _can_shift_event_sales(sales, exposure, 1)
        and _can_shift_event_sales(sales, exposure, -1)
    ):
        return None
    num_months, num_weekdays, _ = sales.shape
    weekday_dummies = np.eye(num_weekdays)[:, 1:].repeat(2, axis=0)
    design = np.column_stack([weekday_dummies, np.tile([0, 1], num_weekdays)])
    sales = sales.reshape(num_months, -1)
    exposure = exposure.reshape(num_months, -1)
    month_sales = sales.sum(axis=1, keepdims=True)
    coefficients = np.zeros(num_weekdays)
    for _ in range(_NEWTON_STEPS):
        weights = exposure * np.exp(design @ coefficients)
        fitted = weights * month_sales / weights.sum(axis=1, keepdims=True)
        gradient = (sales - fitted).sum(axis=0) @ design
        month_moments = fitted @ design
        fisher_info = design.T * fitted.sum(axis=0) @ design - month_moments.T @ (
            month_moments / month_sales
        )
        step = np.linalg.lstsq(fisher_info, gradient, rcond=1e-14)[0]
        coefficients += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(gradient).max() < 1e-12 * sales.sum():
            return float(np.exp(coefficients[-1]))
    raise RuntimeError(f"the event multiplier did not settle in {_NEWTON_STEPS} steps")


def _can_shift_event_sales(
    sales: np.ndarray, exposure: np.ndarray, direction: int
) -> bool:
    """Check whether event sales can rise (1) or fall (-1) with month and weekday totals fixed.

    The multiplier is finite and unique if and only if both are possible. Moving sales within
    months along a cycle of weekdays preserves those totals, so this uses Floyd-Warshall to detect
    a positive-gain cycle.
    """
    event_value = direction * np.arange(2.0)
    removal_gain = np.where(sales > 0, -event_value, -np.inf).max(axis=2)
    insertion_gain = np.where(exposure > 0, event_value, -np.inf).max(axis=2)
    gain = (removal_gain[:, :, None] + insertion_gain[:, None, :]).max(axis=0)
    for via in range(len(gain)):
        gain = np.maximum(gain, gain[:, [via]] + gain[[via], :])
    return bool(gain.diagonal().max() > 0)
