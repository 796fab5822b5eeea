"""Entry points that compute each report directly from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.queries import (
    city_performance,
    daily_sales,
    event_return_analysis,
    sales_cleaned,
    sales_enriched,
    sku_details_cleaned,
    sku_performance,
)
from tillhouse.reports import (
    analyses,
    dashboards,
    disruptions,
    estimates,
    events,
    summaries,
    trends,
)


def channel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales channels by volume, share, revenue and mean list price."""
    return analyses.channel_distribution(sales_enriched(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, revenue and returns by month."""
    return analyses.monthly_trend(sales_enriched(spark, data_dir))


def returns_by_family_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns and refunds by product family and price tier."""
    return analyses.returns_by_family_tier(sales_enriched(spark, data_dir))


def net_negative_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the loss-making product families in each city."""
    return analyses.net_negative_segments(sales_enriched(spark, data_dir))


def event_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event and non-event days on volume, revenue and returns."""
    return analyses.event_day_impact(sales_enriched(spark, data_dir))


def city_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue, with basket value, return rate and most common payment method."""
    return analyses.city_revenue_ranking(sales_enriched(spark, data_dir))


def event_return_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate event days against returns."""
    return analyses.event_return_crosstab(sales_enriched(spark, data_dir))


def payment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sales by city and payment method."""
    return analyses.payment_crosstab(sales_enriched(spark, data_dir))


def annual_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily mart by year and channel."""
    return summaries.annual_channel_summary(daily_sales(spark, data_dir))


def monthly_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily mart by month and channel."""
    return summaries.monthly_channel_summary(daily_sales(spark, data_dir))


def top_skus_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top five product-quarters by revenue."""
    return summaries.top_skus_per_year(sku_performance(spark, data_dir))


def bottom_skus_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's lowest-ranked product-quarters by revenue."""
    return summaries.bottom_skus_per_year(sku_performance(spark, data_dir))


def city_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's city-quarters ordered by revenue rank."""
    return summaries.city_leaderboard(city_performance(spark, data_dir))


def event_uplift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily volume, mean return rate and totals for event and non-event days."""
    return summaries.event_uplift_summary(event_return_analysis(spark, data_dir))


def family_return_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's highest return rate on event and non-event days."""
    return summaries.family_return_uplift(event_return_analysis(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs, with the top family, city and payment method."""
    return dashboards.headline_kpis(sales_enriched(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of family and total revenue."""
    return dashboards.product_revenue_share(sales_enriched(spark, data_dir))


def quarterly_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by quarter and channel."""
    return dashboards.quarterly_channel_revenue(daily_sales(spark, data_dir))


def product_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product family and month."""
    return dashboards.product_month_heatmap(sales_enriched(spark, data_dir))


def city_channel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's sales into in-store and online."""
    return dashboards.city_channel_split(sales_enriched(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share and rank nationally, per city and per channel."""
    return dashboards.payment_mix(sales_enriched(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every combination of year, family, city and channel."""
    return dashboards.sales_cube(sales_enriched(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth."""
    return trends.yearly_growth(daily_sales(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and all-time running revenue per month."""
    return trends.cumulative_revenue(daily_sales(spark, data_dir))


def weekly_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales and week-over-week revenue growth per channel."""
    return trends.weekly_channel_trend(daily_sales(spark, data_dir))


def rolling_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's gap-filled daily revenue series with rolling totals."""
    return trends.rolling_city_revenue(sales_enriched(spark, data_dir))


def yearly_sku_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by annual revenue, with their previous year's rank."""
    return trends.yearly_sku_ranking(sales_enriched(spark, data_dir))


def revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose annual revenue growth per city and family into volume and value effects."""
    return trends.revenue_growth_drivers(sales_enriched(spark, data_dir))


def event_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event and non-event days, overall and per family."""
    return events.event_comparison(sales_enriched(spark, data_dir))


def event_return_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between event days and returns, overall and per family."""
    return events.event_return_association(sales_enriched(spark, data_dir))


def event_period_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event period's revenue lift and post-event dip."""
    return events.event_period_lift(sales_enriched(spark, data_dir))


def city_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city's sales count is far above or below the expected count."""
    return disruptions.city_day_outliers(sales_cleaned(spark, data_dir))


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely stock-outs and estimate the missed sales."""
    catalog = sku_details_cleaned(spark, data_dir)
    return disruptions.product_sales_gaps(sales_cleaned(spark, data_dir), catalog)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 order values per city and channel."""
    return estimates.order_value_quantiles(sales_enriched(spark, data_dir))


def sales_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 1% sample stratified by city and year."""
    return estimates.sales_sample(sales_cleaned(spark, data_dir))
