"""Reconcile the warehouse layers and report discrepancies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from tillhouse.functions.measures import MONEY_TYPE, money_sum, or_zero
from tillhouse.operators.marts import MARTS
from tillhouse.operators.ranking import preview_top_n


def layer_reconciliation(
    raw: DataFrame, cleaned: DataFrame, enriched: DataFrame, *marts: DataFrame
) -> DataFrame:
    """Compare each table's transaction count and revenue with those of its upstream table.

    Cleaning drops rejected sales, enrichment fans out on duplicate catalog SKUs, and the city mart
    fans out on tied best sellers. Any other difference is an error. Pass the marts in ``MARTS``
    order. Like a mart, any input may be pre-aggregated with a transaction count column.
    """

    def summarize_table(name: str, source: str | None, df: DataFrame) -> DataFrame:
        count_cols = {"transactions", "total_transactions"}.intersection(df.columns)
        if "total_revenue" not in df.columns:
            revenue = lit(None)
        else:
            revenue = (F.sum if count_cols else money_sum)("total_revenue")
        return df.agg(
            lit(name).alias("table_name"),
            lit(source).cast("string").alias("source_table"),
            or_zero(F.sum(*count_cols) if count_cols else count("*")).alias(
                "transactions"
            ),
            revenue.cast(MONEY_TYPE).alias("total_revenue"),
        )

    totals = [
        summarize_table("sales_raw", None, raw),
        summarize_table("sales_cleaned", "sales_raw", cleaned),
        summarize_table("sales_enriched", "sales_cleaned", enriched),
        *(
            summarize_table(name, "sales_enriched", mart)
            for name, mart in zip(MARTS, marts, strict=True)
        ),
    ]
    map_entry = struct("table_name", struct("transactions", "total_revenue"))
    totals_by_table = map_from_entries(
        collect_list(map_entry).over(Window.partitionBy())
    )
    summary = reduce(DataFrame.unionByName, totals)
    return summary.withColumn(
        "source", try_element_at(totals_by_table, "source_table")
    ).select(
        *summary.columns,
        (col("transactions") - col("source.transactions")).alias("transactions_diff"),
        (col("total_revenue") - col("source.total_revenue"))
        .cast(MONEY_TYPE)
        .alias("revenue_diff"),
    )


def catalog_key_check(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a ``status`` per SKU showing whether the catalog join would lose or inflate revenue."""
    catalog_counts = (
        catalog.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct("sku_price").alias("distinct_prices"),
        )
    )
    sales_counts = cleaned.groupBy("sku").agg(count("*").alias("sales_rows"))
    catalog_rows = col("catalog_rows")
    sales_rows = col("sales_rows")
    status = (
        when(catalog_rows == 0, "not_in_catalog")
        .when(catalog_rows > 1, "repeated")
        .when(col("distinct_prices") == 0, "unpriced")
        .when(sales_rows == 0, "never_sold")
        .otherwise("ok")
    )
    extra_rows = sales_rows * greatest(catalog_rows - 1, lit(0))
    sku_counts = catalog_counts.join(sales_counts, "sku", "full").fillna(0)
    return sku_counts.withColumns({"extra_rows": extra_rows, "status": status})


def mart_previews(
    daily: DataFrame, products: DataFrame, cities: DataFrame, n: int = 10
) -> DataFrame:
    """Return the first ``n`` rows of each mart in a common schema, to spot-check a refresh."""

    def preview_mart(
        name: str,
        mart: DataFrame,
        period_col: str,
        subject_col: str,
        rank_col: str | None,
    ) -> DataFrame:
        order_by = (
            ["sale_year", rank_col, subject_col, period_col]
            if rank_col
            else [period_col, subject_col]
        )
        return preview_top_n(mart, order_by, n).select(
            lit(name).alias("mart"),
            row_number().over(Window.orderBy(*order_by)).alias("position"),
            col(period_col).cast("string").alias("period"),
            col(subject_col).alias("subject"),
            "total_revenue",
            (col(rank_col) if rank_col else lit(None).cast("long")).alias(
                "revenue_rank"
            ),
        )

    previews = [
        preview_mart("daily_sales", daily, "sale_date", "channel", None),
        preview_mart(
            "sku_performance", products, "quarter_label", "sku", "revenue_rank_in_year"
        ),
        preview_mart(
            "city_performance", cities, "quarter_label", "city", "revenue_rank"
        ),
    ]
    return reduce(DataFrame.unionByName, previews)
