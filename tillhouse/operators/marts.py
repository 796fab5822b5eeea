"""The four business marts.

Each mart first aggregates the enriched sales into additive totals. Partial aggregation within each
task makes this robust to skew. Rates, labels and ranks are then derived from those totals alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions import dates
from tillhouse.functions.measures import (
    flag_count,
    money_sum,
    alias_columns,
    percent,
    ratio,
    sums,
)
from tillhouse.functions.windows import rank_within_group
from tillhouse.operators.enrichment import PRODUCT_COLUMNS
from tillhouse.operators.ranking import most_popular_per_group
from tillhouse.rules import BANK_TRANSFER, CASH, COD, IN_STORE, ONLINE
from tillhouse.sources.scratch import materialize

_CITY_YEAR = ("city", "sale_year")
_EVENT_GROUP = ("is_event_day", "product_family", "channel", "city")


def daily_sales(enriched: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, delivery income, returns and order value by date and channel.

    Only combinations with sales appear. A returned sale's delivery charge still counts as income,
    and its zero revenue lowers the average order value.
    """
    return DAILY.build(enriched)


def sku_performance(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue, returns, channel and event volumes by product and quarter.

    Rows are ranked by revenue within each year.
    """
    return PRODUCTS.build(enriched)


def city_performance(enriched: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Aggregate revenue, basket value, returns, channel and payment mix by city and quarter.

    Rows are ranked by revenue within each year. With ``keep_ties``, a quarter has one row per tied
    best seller of its city and year, so summing the mart can double count. Without it, each city
    and quarter appears once.
    """
    return _finalize_cities(CITIES.totals(enriched), keep_ties)


def event_return_analysis(enriched: DataFrame) -> DataFrame:
    """Aggregate volume, revenue and returns by event-day flag, product family, channel and city.

    ``avg_daily_txns`` divides by the number of distinct days on which the group had sales.
    """
    return EVENTS.build(enriched)


def city_best_sellers(enriched: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Return the best-selling product name for each city and year.

    Returned sales are counted, and a null name can rank first.
    """
    counts = enriched.groupBy(*_CITY_YEAR, "sku_name").agg(
        count("*").alias("transactions")
    )
    return most_popular_per_group(counts, _CITY_YEAR, "sku_name", keep_ties)


@dataclass(frozen=True)
class Mart:
    """A mart definition: grouping ``keys``, aggregate ``measures`` and a final transformation."""

    keys: Sequence[str]
    measures: Callable[[], dict[str, Column]]
    finish: Callable[[DataFrame], DataFrame]

    def build(self, enriched: DataFrame) -> DataFrame:
        """Build the mart from enriched sales."""
        return self.finish(self.totals(enriched))

    def totals(self, enriched: DataFrame) -> DataFrame:
        """Aggregate the mart's measures by its grouping keys."""
        with_day_block = enriched.withColumn(
            "day_block", dates.day_block(col("sale_date"))
        )
        return with_day_block.groupBy(*self.keys).agg(*alias_columns(self.measures()))

    def add(self, totals: DataFrame, other: DataFrame) -> DataFrame:
        """Merge the totals of two sets of sales."""
        aggs = {
            name: (bit_or if name == "days" else F.sum)(name)
            for name in self.measures()
        }
        return totals.unionByName(other).groupBy(*self.keys).agg(*alias_columns(aggs))


def _quarter_label() -> Column:
    return dates.quarter_label(col("sale_year"), col("sale_quarter")).alias(
        "quarter_label"
    )


def _daily_measures() -> dict[str, Column]:
    return {
        "total_transactions": count("*"),
        "total_units": F.sum("units_sold"),
        "total_revenue": money_sum("total_revenue"),
        "total_revenue_rows": count("total_revenue"),
        "gross_revenue": money_sum("gross_revenue"),
        "total_delivery_income": F.sum("delivery_charges"),
        "total_returns": flag_count("is_returned"),
        "total_refunds": money_sum("refund_amount"),
        "event_day_txns": count_if("is_event_day"),
    }


def _finalize_daily(totals: DataFrame) -> DataFrame:
    day = col("sale_date")
    return totals.withColumns(
        dates.calendar_parts(day) | dates.calendar_labels(day)
    ).select(
        "sale_date",
        "sale_year",
        "sale_month",
        "quarter_label",
        "week_start",
        "day_type",
        "channel",
        "total_transactions",
        "total_units",
        "total_revenue",
        "gross_revenue",
        "total_delivery_income",
        "total_returns",
        "total_refunds",
        percent(col("total_returns"), col("total_transactions")).alias(
            "return_rate_pct"
        ),
        "event_day_txns",
        ratio(col("total_revenue"), col("total_revenue_rows")).alias("avg_order_value"),
    )


def _product_measures() -> dict[str, Column]:
    return {
        "total_transactions": count("*"),
        "total_revenue": money_sum("total_revenue"),
        "returns": flag_count("is_returned"),
        "total_refund_cost": money_sum("refund_amount"),
        "online_units": count_if(col("channel") == ONLINE),
        "instore_units": count_if(col("channel") == IN_STORE),
        "event_day_units": count_if("is_event_day"),
        "non_event_units": count_if(~col("is_event_day")),
    }


def _finalize_products(totals: DataFrame) -> DataFrame:
    return totals.select(
        *PRODUCT_COLUMNS,
        "sale_year",
        _quarter_label(),
        "total_transactions",
        "total_revenue",
        "returns",
        percent(col("returns"), col("total_transactions")).alias("return_rate_pct"),
        "total_refund_cost",
        "online_units",
        "instore_units",
        "event_day_units",
        "non_event_units",
        rank_within_group("total_revenue", "sale_year").alias("revenue_rank_in_year"),
    )


def _city_measures() -> dict[str, Column]:
    payment = col("payment_method")
    return {
        "transactions": count("*"),
        "total_revenue": money_sum("total_revenue"),
        "prices": money_sum("sku_price"),
        "priced": count("sku_price"),
        "returns": flag_count("is_returned"),
        "online": count_if(col("channel") == ONLINE),
        "cash": count_if(payment == CASH),
        "cod": count_if(payment == COD),
        "bank_transfer": count_if(payment == BANK_TRANSFER),
    }


def _finalize_cities(totals: DataFrame, keep_ties: bool = True) -> DataFrame:
    # Duplicate each row to aggregate at two grains: by quarter, and by product name and year.
    # A window then attaches the quarterly totals to each best seller, which avoids a second scan
    # and a join.
    is_quarter = col("is_quarter")
    measures = totals.drop(*CITIES.keys).columns
    quarter_and_product_totals = (
        totals.repartition(*_CITY_YEAR)
        .withColumn("is_quarter", explode(lit([True, False])))
        .withColumn("sale_quarter", when(is_quarter, col("sale_quarter")))
        .withColumn("sku_name", when(~is_quarter, col("sku_name")))
        .groupBy(*_CITY_YEAR, is_quarter, "sale_quarter", "sku_name")
        .agg(*sums(*measures))
    )
    top_ranked = most_popular_per_group(
        quarter_and_product_totals, [*_CITY_YEAR, "sale_quarter"], "sku_name", keep_ties
    )
    quarter = when(is_quarter, struct("sale_quarter", *measures))
    quarters = collect_list(quarter).over(Window.partitionBy(*_CITY_YEAR))
    best_sellers = top_ranked.withColumn("quarters", quarters).filter(~is_quarter)

    def percent_of_transactions(count_column: str) -> Column:
        return percent(col(count_column), col("transactions"))

    return best_sellers.select(*_CITY_YEAR, "sku_name", inline("quarters")).select(
        *_CITY_YEAR,
        _quarter_label(),
        "transactions",
        "total_revenue",
        ratio(col("prices"), col("priced"), places=0).alias("avg_basket_pkr"),
        percent_of_transactions("returns").alias("return_rate_pct"),
        percent_of_transactions("online").alias("online_pct"),
        percent_of_transactions("cash").alias("cash_pct"),
        percent_of_transactions("cod").alias("cod_pct"),
        percent_of_transactions("bank_transfer").alias("bank_transfer_pct"),
        col("sku_name").alias("most_popular_sku"),
        rank_within_group("total_revenue", "sale_year").alias("revenue_rank"),
    )


def _event_measures() -> dict[str, Column]:
    return {
        "transactions": count("*"),
        "total_revenue": money_sum("total_revenue"),
        "revenue_rows": count("total_revenue"),
        "returned": flag_count("is_returned"),
        "days": bit_or(dates.day_bit(col("sale_date"))),
    }


def _finalize_events(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_EVENT_GROUP).agg(
        *sums("transactions", "total_revenue", "returned"),
        percent(F.sum("returned"), F.sum("transactions")).alias("return_rate_pct"),
        ratio(F.sum("total_revenue"), F.sum("revenue_rows")).alias("avg_order_value"),
        ratio(F.sum("transactions"), F.sum(bit_count("days"))).alias("avg_daily_txns"),
    )


DAILY = Mart(("sale_date", "week_start", "channel"), _daily_measures, _finalize_daily)
PRODUCTS = Mart(
    (*PRODUCT_COLUMNS, "sale_year", "sale_quarter"),
    _product_measures,
    _finalize_products,
)
CITIES = Mart(
    (*_CITY_YEAR, "sale_quarter", "sku_name"), _city_measures, _finalize_cities
)
EVENTS = Mart((*_EVENT_GROUP, "day_block"), _event_measures, _finalize_events)

MARTS = {
    "daily_sales": DAILY,
    "sku_performance": PRODUCTS,
    "city_performance": CITIES,
    "event_return_analysis": EVENTS,
}


def shared_totals(
    enriched: DataFrame, names: Iterable[str] = tuple(MARTS)
) -> dict[str, DataFrame]:
    """Compute the totals of several marts in a single pass using grouping sets.

    Intended for sales that are not materialized and would otherwise be cleaned once per mart.
    """
    marts = {name: MARTS[name] for name in names}
    keys = sorted({key for mart in marts.values() for key in mart.keys})
    # Measures that share a name have the same definition in every mart.
    measures = {
        name: value
        for mart in marts.values()
        for name, value in mart.measures().items()
    }
    with_day_block = enriched.withColumn("day_block", dates.day_block(col("sale_date")))
    grouped = with_day_block.groupingSets([mart.keys for mart in marts.values()], *keys)
    totals = materialize(
        grouped.agg(grouping_id().alias("unused_keys"), *alias_columns(measures))
    )

    def select_mart_totals(mart: Mart) -> DataFrame:
        bitmask = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in mart.keys
        )
        return totals.filter(col("unused_keys") == bitmask).select(
            *mart.keys, *mart.measures()
        )

    return {name: select_mart_totals(mart) for name, mart in marts.items()}


def finalize_marts(totals: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the final marts from the output of ``shared_totals``."""
    return {
        name: MARTS[name].finish(mart_totals) for name, mart_totals in totals.items()
    }
