"""Registry of reports, data quality checks and models, with the warehouse tables each reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.models import (
    event_effects,
    forecasts,
    payments,
    return_risk,
    segments,
    shrinkage,
)
from tillhouse.operators import marts, prices, restatement
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import loads, profiles, reconciliation, spellings, violations
from tillhouse.reports import (
    analyses,
    dashboards,
    disruptions,
    estimates,
    events,
    summaries,
    trends,
)


@dataclass(frozen=True)
class Report:
    """A report's build function, its input tables, and whether it takes the warehouse ``rules``."""

    build: Callable[..., DataFrame]
    tables: Sequence[str]
    needs_rules: bool = False

    def run(
        self, warehouse: Warehouse, date_range: Sequence[date] | None = None
    ) -> DataFrame:
        """Run the report, optionally filtering its first table to a (start, end) date range."""
        main_table, *other_tables = self.tables
        main_df = (
            warehouse.read_days(main_table, *date_range)
            if date_range
            else warehouse.read(main_table)
        )
        options = {"rules": warehouse.rules} if self.needs_rules else {}
        return self.build(main_df, *map(warehouse.read, other_tables), **options)

    def summary(self) -> str:
        """Return a one-line description taken from the build function's docstring."""
        return self.build.__doc__.splitlines()[0].replace("``", "")


_RAW = ["sales_raw"]
_CLEANED = ["sales_cleaned"]
_ENRICHED = ["sales_enriched"]
_DAILY = ["daily_sales"]
_PRODUCTS = ["sku_performance"]
_EVENTS = ["event_return_analysis"]
_SALES_AND_CATALOG = ["sales_cleaned", "sku_details_cleaned"]

ANALYSES = {
    "channel_distribution": Report(analyses.channel_distribution, _ENRICHED),
    "monthly_trend": Report(analyses.monthly_trend, _ENRICHED),
    "returns_by_family_tier": Report(analyses.returns_by_family_tier, _ENRICHED),
    "net_negative_segments": Report(analyses.net_negative_segments, _ENRICHED),
    "event_day_impact": Report(analyses.event_day_impact, _ENRICHED),
    "city_revenue_ranking": Report(analyses.city_revenue_ranking, _ENRICHED),
    "event_return_crosstab": Report(analyses.event_return_crosstab, _ENRICHED),
    "payment_crosstab": Report(analyses.payment_crosstab, _ENRICHED),
}

STANDARD_REPORTS = {
    **ANALYSES,
    "annual_channel_summary": Report(summaries.annual_channel_summary, _DAILY),
    "monthly_channel_summary": Report(summaries.monthly_channel_summary, _DAILY),
    "top_skus_per_year": Report(summaries.top_skus_per_year, _PRODUCTS),
    "bottom_skus_per_year": Report(summaries.bottom_skus_per_year, _PRODUCTS),
    "city_leaderboard": Report(summaries.city_leaderboard, ["city_performance"]),
    "event_uplift_summary": Report(summaries.event_uplift_summary, _EVENTS),
    "family_return_uplift": Report(summaries.family_return_uplift, _EVENTS),
}

CHECKS = {
    "raw_profile": Report(profiles.raw_profile, _RAW),
    "approx_raw_profile": Report(profiles.approx_raw_profile, _RAW),
    "malformed_values": Report(
        profiles.malformed_values, [*_RAW, "sku_details_raw"], True
    ),
    "duplicate_load_check": Report(loads.duplicate_loads, _RAW),
    "late_arrival_profile": Report(loads.late_arrival_profile, _RAW, True),
    "unmapped_codes": Report(spellings.unmapped_codes, _RAW, True),
    "city_spelling_variants": Report(spellings.city_spelling_variants, _CLEANED),
    "anomaly_summary": Report(violations.anomaly_summary, _CLEANED),
    "delivery_charge_leakage": Report(
        violations.delivery_charge_leakage, _CLEANED, True
    ),
    "catalog_key_check": Report(reconciliation.catalog_key_check, _SALES_AND_CATALOG),
    "layer_reconciliation": Report(
        reconciliation.layer_reconciliation,
        [*_RAW, *_CLEANED, *_ENRICHED, *marts.MARTS],
    ),
    "mart_previews": Report(
        reconciliation.mart_previews, [*_DAILY, *_PRODUCTS, "city_performance"]
    ),
    "restatement_bridge": Report(
        restatement.restatement_bridge,
        [*_RAW, "updated_sales", "sku_details_cleaned"],
        True,
    ),
    "event_uplift_check": Report(summaries.event_uplift_check, _EVENTS),
}

DASHBOARDS = {
    "headline_kpis": Report(dashboards.headline_kpis, _ENRICHED),
    "product_revenue_share": Report(dashboards.product_revenue_share, _ENRICHED),
    "quarterly_channel_revenue": Report(dashboards.quarterly_channel_revenue, _DAILY),
    "product_month_heatmap": Report(dashboards.product_month_heatmap, _ENRICHED),
    "city_channel_split": Report(dashboards.city_channel_split, _ENRICHED),
    "city_best_sellers": Report(marts.city_best_sellers, _ENRICHED),
    "payment_mix": Report(dashboards.payment_mix, _ENRICHED),
    "sales_cube": Report(dashboards.sales_cube, _ENRICHED),
    "yearly_growth": Report(trends.yearly_growth, _DAILY),
    "cumulative_revenue": Report(trends.cumulative_revenue, _DAILY),
    "weekly_channel_trend": Report(trends.weekly_channel_trend, _DAILY),
    "rolling_city_revenue": Report(trends.rolling_city_revenue, _ENRICHED),
    "yearly_sku_ranking": Report(trends.yearly_sku_ranking, _ENRICHED),
    "revenue_growth_drivers": Report(trends.revenue_growth_drivers, _ENRICHED),
    "revenue_at_historic_prices": Report(
        prices.revenue_at_historic_prices, [*_CLEANED, "price_history"]
    ),
    "event_comparison": Report(events.event_comparison, _ENRICHED),
    "event_return_association": Report(events.event_return_association, _ENRICHED),
    "event_period_lift": Report(events.event_period_lift, _ENRICHED),
    "city_day_outliers": Report(disruptions.city_day_outliers, _CLEANED),
    "product_sales_gaps": Report(disruptions.product_sales_gaps, _SALES_AND_CATALOG),
    "approx_order_value_quantiles": Report(estimates.order_value_quantiles, _ENRICHED),
    "approx_assortment_reach": Report(
        estimates.assortment_reach, ["assortment_sketches"]
    ),
    "sales_sample_extract": Report(estimates.sales_sample, _CLEANED),
}

MODELS = {
    "revenue_forecast": Report(forecasts.trend_forecast, _ENRICHED),
    "seasonal_revenue_forecast": Report(forecasts.seasonal_forecast, _ENRICHED),
    "seasonal_forecast_backtest": Report(forecasts.seasonal_backtest, _ENRICHED),
    "event_revenue_lift_interval": Report(
        event_effects.revenue_lift_interval, _ENRICHED, True
    ),
    "event_demand_model": Report(event_effects.event_demand_model, _ENRICHED, True),
    "return_rate_shrinkage": Report(shrinkage.return_rate_shrinkage, _ENRICHED),
    "city_segments": Report(segments.city_segments, _CLEANED),
    "payment_method_imputation": Report(payments.impute_payment_methods, _CLEANED),
    "return_risk": Report(
        return_risk.score_return_risk, [*_SALES_AND_CATALOG, "return_risk_model"]
    ),
}

REPORTS = STANDARD_REPORTS | CHECKS | DASHBOARDS | MODELS
