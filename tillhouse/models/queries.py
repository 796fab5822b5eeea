"""Queries that fit each model directly from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.models import (
    event_effects,
    forecasts,
    payments,
    return_risk,
    segments,
    shrinkage,
)
from tillhouse.operators.queries import (
    sales_cleaned,
    sales_enriched,
    sku_details_cleaned,
)
from tillhouse.plans.warehouse import Warehouse


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of revenue by linear trend: overall, per channel and per family."""
    return forecasts.trend_forecast(sales_enriched(spark, data_dir))


def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of revenue per channel, family and city.

    Forecasts include prediction intervals and are reconciled to the total.
    """
    return forecasts.seasonal_forecast(sales_enriched(spark, data_dir))


def seasonal_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each family's seasonal forecast on the last twelve months."""
    return forecasts.seasonal_backtest(sales_enriched(spark, data_dir))


def event_revenue_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each family's event-day revenue lift with a 95% confidence interval."""
    return event_effects.revenue_lift_interval(sales_enriched(spark, data_dir))


def event_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each family's event sales multiplier, controlling for trend, season and weekday."""
    return event_effects.event_demand_model(sales_enriched(spark, data_dir))


def return_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return rates per city and family, using shrinkage to stabilize small samples."""
    return shrinkage.return_rate_shrinkage(sales_enriched(spark, data_dir))


def city_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four market segments by channel and payment mix."""
    return segments.city_segments(sales_cleaned(spark, data_dir))


def payment_method_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment methods and predict those of the latest year as a holdout set."""
    return payments.impute_payment_methods(sales_cleaned(spark, data_dir))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a return risk model on earlier years, save it and score the latest year's sales."""
    cleaned_df = sales_cleaned(spark, data_dir)
    catalog_df = sku_details_cleaned(spark, data_dir)
    model, latest_year = return_risk.fit_with_holdout_year(cleaned_df, catalog_df)
    model_table = Warehouse.temporary(spark).table("return_risk_model")
    model_table.replace(model)
    holdout_df = cleaned_df.filter(col("sale_year") == latest_year)
    scored_df = return_risk.score_return_risk(
        holdout_df, catalog_df, model_table.read()
    )
    return scored_df.select("_row_id", "is_returned", "return_probability")
