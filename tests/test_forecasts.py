"""Tests that forecasts recover known patterns, sum to the total and beat holdout baselines."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from tests.builders import enriched, make_sale
from tests.support import values
from tillhouse.models import forecasts
from tillhouse.operators.queries import sales_enriched
from tillhouse.sources.scratch import materialize

SEASONAL_PATTERN = [2, 1, 1, 1, 1, 2, 1, 1, 1, 2, 5, 4]


def make_doubling_sales(years: int) -> list[dict]:
    """Return sales whose monthly counts follow ``SEASONAL_PATTERN`` and double each year."""
    return [
        make_sale(f"{2020 + year}-{month}-15")
        for year in range(years)
        for month, count in enumerate(SEASONAL_PATTERN, 1)
        for _ in range(count * 2**year)
    ]


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return materialize(sales_enriched(spark, data_dir))


@pytest.fixture(scope="module")
def undisturbed(sample):
    return total_forecast(sample)


def total_forecast(sales, **options):
    total = forecasts.seasonal_forecast(sales, **options).where("scope = 'total'")
    return total.orderBy("forecast_month").toPandas()


def test_trend_forecast_treats_missing_months_as_zero(spark):
    sales = [
        make_sale("2024-01-09"),
        *[make_sale("2024-03-09")] * 5,
        make_sale("2024-04-01", channel="instore"),
    ]
    trend = forecasts.trend_forecast(enriched(spark, sales)).where(
        "forecast_month = '2024-05-01'"
    )
    actual = {
        row.scope_value: (row.history_months, row.forecast_revenue)
        for row in trend.collect()
    }
    assert actual["Online"] == (3, pytest.approx(8 * 3499))
    assert actual["In-Store"] == (1, None)


@pytest.mark.parametrize("freak_day", [None, "2020-03-01", "2022-12-31"])
def test_extrapolates_seasonal_pattern_despite_outlier_month(spark, freak_day):
    sales = [
        *make_doubling_sales(3),
        *[make_sale(freak_day)] * 500,
        make_sale(freak_day, city="Dale"),
    ]
    forecast = forecasts.seasonal_forecast(enriched(spark, sales)).where(
        "scope_value = 'Arden'"
    )
    assert sorted(values(forecast, "forecast_month", "forecast_revenue")) == [
        (date(2023, month, 1), pytest.approx(8 * count * 3499))
        for month, count in enumerate(SEASONAL_PATTERN, 1)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_each_scope_sums_to_total_forecast(spark, request, folder):
    sales = sales_enriched(spark, request.getfixturevalue(folder))
    forecast = forecasts.seasonal_forecast(sales).toPandas()
    totals = forecast.pivot_table("forecast_revenue", "forecast_month", "scope", "sum")
    assert totals.shape == (12, 4)
    assert np.allclose(totals, totals[["total"]])
    assert (
        np.isfinite(forecast.upper_revenue).all()
        and (forecast.lower_revenue >= 0).all()
    )
    assert forecast.forecast_revenue.between(
        forecast.lower_revenue, forecast.upper_revenue
    ).all()


def test_forecasts_from_single_month_of_history(spark):
    forecast = forecasts.seasonal_forecast(
        enriched(spark, [make_sale(), make_sale(sku="SKU9999", city="Dale")])
    )
    assert set(values(forecast, "forecast_revenue")) == {0.0, 3499.0}


def test_prediction_intervals_cover_most_holdout_months(spark, data_dir):
    sales = sales_enriched(spark, data_dir)
    holdout_year = sales.agg(F.max("sale_year")).first()[0]
    forecast = forecasts.seasonal_forecast(sales.where(col("sale_year") < holdout_year))
    actual = sales.groupBy(
        col("city").alias("scope_value"), col("month_start").alias("forecast_month")
    ).agg(F.sum("total_revenue").alias("actual"))
    is_covered = coalesce("actual", lit(0)).between(
        col("lower_revenue"), col("upper_revenue")
    )
    city_forecasts = forecast.where("scope = 'city' AND history_months = 24")
    joined = city_forecasts.join(actual, ["scope_value", "forecast_month"], "left")
    assert 0.9 < joined.agg(avg(is_covered.cast("int"))).first()[0] < 0.995


@pytest.mark.parametrize("stray_day", ["2013-06-15", "2026-01-02", "2052-06-15"])
def test_forecast_is_robust_to_outlier_date(spark, sample, undisturbed, stray_day):
    forecast = total_forecast(
        sample.unionByName(enriched(spark, [make_sale(stray_day)]))
    )
    assert forecast.forecast_month.equals(undisturbed.forecast_month)
    assert "none" not in set(forecast.season)
    for column in ("forecast_revenue", "lower_revenue", "upper_revenue"):
        assert np.allclose(forecast[column], undisturbed[column], rtol=0.01)


def test_partial_month_is_forecast_or_scaled_up(spark):
    days = [date(2024, month, day) for month in (1, 3, 5, 7) for day in range(1, 21)]
    days += [date(2024, month, day) for month in (2, 4, 6) for day in range(5, 25)]
    sales = enriched(
        spark, [make_sale(str(day)) for day in days if day <= date(2024, 7, 8)]
    )
    for origin, first_month in [
        (None, 7),
        (date(2024, 7, 1), 8),
        (date(2024, 3, 31), 4),
    ]:
        forecast = total_forecast(sales, origin=origin)
        assert forecast.forecast_month[0] == date(2024, first_month, 1)
        assert np.allclose(forecast.forecast_revenue, 20 * 3499)


def test_fits_full_history_regardless_of_age(spark):
    sales = [
        make_sale(f"{year}-{month}-15")
        for year in range(2000, 2020)
        for month in range(1, 13)
    ]
    assert set(total_forecast(enriched(spark, sales)).weighted_months) == {240}


@pytest.mark.parametrize("stray_day", [None, "2013-06-15", "2021-06-15"])
def test_backtest_beats_seasonal_naive_and_trend_baselines(spark, sample, stray_day):
    sales = sample.unionByName(enriched(spark, [make_sale(stray_day)]))
    backtest = forecasts.seasonal_backtest(sales).toPandas()
    train_sales = sales.where(col("month_start") < backtest.month_start.min())
    trend = forecasts.trend_forecast(train_sales).where("scope = 'family'").toPandas()
    holdout_keys = list(zip(backtest.product_family, backtest.month_start))
    trend_revenue = trend.set_index(["scope_value", "forecast_month"]).forecast_revenue[
        holdout_keys
    ]

    def sum_absolute_errors(predicted) -> float:
        return np.abs(
            np.array(predicted, float) - backtest.actual_revenue.astype(float)
        ).sum()

    assert sum_absolute_errors(backtest.forecast_revenue) < sum_absolute_errors(
        backtest.naive_revenue
    )
    assert sum_absolute_errors(backtest.forecast_revenue) < sum_absolute_errors(
        trend_revenue
    )


def test_holdout_months_do_not_leak_into_backtest_forecast(spark):
    sales = [
        *make_doubling_sales(3),
        *[make_sale("2022-03-03")] * 50,
        make_sale("2022-12-01", "SKU0003"),
    ]
    backtest = forecasts.seasonal_backtest(enriched(spark, sales)).where(
        "month_start = '2022-03-01'"
    )
    assert sorted(backtest.drop("month_start").collect()) == [
        ("Charger", 54 * 3499, 2 * 3499, pytest.approx(4 * 3499)),
        ("Mouse", 0, 0, 0.0),
    ]


def test_backtest_requires_two_years_of_history(spark):
    backtest = forecasts.seasonal_backtest(
        enriched(spark, [make_sale("2023-06-01"), make_sale("2024-06-01")])
    )
    assert values(backtest.orderBy("month_start"), "naive_revenue") == [None] * 11 + [
        3499
    ]
    assert values(backtest, "forecast_revenue") == [None] * 12
