"""Price revisions: the current catalogue, the price history, and revenue at historic prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    lag,
    last,
    lead,
    lit,
    trunc,
    when,
)

from tillhouse.functions.measures import MONEY_TYPE, or_zero
from tillhouse.operators.cleaning import clean_catalog
from tillhouse.operators.enrichment import recover_cleaned_counts
from tillhouse.operators.ranking import first_per_group
from tillhouse.rules import DEFAULT_RULES, Rules


def _clean_entries(
    raw: DataFrame, origin: str, id_column: str, rules: Rules
) -> DataFrame:
    entries = raw.withColumnsRenamed({"_loaded_at": "loaded_at", id_column: "entry_id"})
    with_sku = entries.filter(col("sku").isNotNull()).withColumn("origin", lit(origin))
    return clean_catalog(with_sku, rules, carry=["loaded_at", "origin", "entry_id"])


def catalog_entries(catalog_raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return cleaned catalogue rows with a non-null SKU, tagged with origin ``catalog``."""
    return _clean_entries(catalog_raw, "catalog", "_row_id", rules)


def revision_entries(revisions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return cleaned price revisions with a non-null SKU, tagged with origin ``revision``."""
    return _clean_entries(revisions, "revision", "revision_id", rules)


def _latest_first_order() -> list[Column]:
    return [desc("loaded_at"), desc(col("origin") == "revision"), desc("entry_id")]


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per SKU, preferring revisions to catalogue rows on timestamp ties."""
    return first_per_group(entries, ["sku"], _latest_first_order())


def price_history(revisions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 price history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Only the last valid revision per SKU and day is used, and only if it changes the price.
    """
    valid = revision_entries(revisions, rules).dropna(subset=["sku_price", "loaded_at"])
    with_valid_from = valid.withColumn("valid_from", col("loaded_at").cast("date"))
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    return (
        first_per_group(with_valid_from, ["sku", "valid_from"], _latest_first_order())
        .withColumn("previous_price", lag("sku_price").over(sku_window))
        .filter(~col("sku_price").eqNullSafe(col("previous_price")))
        .withColumn("valid_to", lead("valid_from").over(sku_window))
        .select(
            "sku", "valid_from", "valid_to", "sku_price", "price_tier", "previous_price"
        )
    )


def revenue_at_historic_prices(cleaned: DataFrame, history: DataFrame) -> DataFrame:
    """Compute revenue by month and SKU, using the price in effect on each sale date.

    Sales are pre-aggregated by SKU and day, then unioned with the price changes so that prices can
    be forward-filled per SKU. This avoids a range join and keeps high-volume SKUs from skewing the
    window partitions.
    """
    is_returned = coalesce("is_returned", lit(False))
    non_returned_charge = when(~is_returned, col("delivery_charges"))
    daily_totals = cleaned.groupBy("sku", "sale_date").agg(
        count_if(is_returned).alias("returned"),
        count_if(~is_returned).alias("kept"),
        count(non_returned_charge).alias("charged"),
        F.sum(non_returned_charge).alias("charges"),
    )
    price_changes = history.select(
        "sku", col("valid_from").alias("sale_date"), "sku_price"
    )
    is_sales_row = col("kept").isNotNull()
    sku_window = Window.partitionBy("sku").orderBy("sale_date", is_sales_row)
    priced = (
        daily_totals.unionByName(price_changes, allowMissingColumns=True)
        .withColumn("price", last("sku_price", ignorenulls=True).over(sku_window))
        .filter(is_sales_row)
    )

    def sum_amount(amount: Column, zero_count_col: str) -> Column:
        """Sum ``amount``, replacing null with 0 if ``zero_count_col`` counts zero-valued sales."""
        return coalesce(F.sum(amount), when(F.sum(zero_count_col) > 0, 0)).cast(
            MONEY_TYPE
        )

    price = col("price")
    sale_count = col("kept") + col("returned")
    return priced.groupBy(trunc("sale_date", "month").alias("month_start"), "sku").agg(
        F.sum(sale_count).alias("transactions"),
        F.sum(when(price.isNull(), sale_count).otherwise(0)).alias("unpriced_sales"),
        sum_amount(price * col("kept"), "returned").alias("gross_revenue"),
        sum_amount(price * col("charged") + col("charges"), "returned").alias(
            "total_revenue"
        ),
        sum_amount(price * col("returned"), "kept").alias("total_refunds"),
    )


def price_list_effects(
    old_catalog: DataFrame,
    old_mart: DataFrame,
    new_catalog: DataFrame,
    new_mart: DataFrame,
) -> DataFrame:
    """Return the ``change`` type and before/after mart totals for each SKU in either catalogue.

    A SKU is ``unchanged`` if each of its name and price pairs occurs equally often in both.
    """
    entry_cols = ("sku", "sku_name", "sku_price")
    is_new = col("is_new")
    combined = old_catalog.select(*entry_cols, lit(False).alias("is_new")).union(
        new_catalog.select(*entry_cols, lit(True))
    )
    grouped = combined.filter("sku IS NOT NULL").groupBy(*entry_cols)
    counts = grouped.agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    change_type = (
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(every(col("old") == col("new")), "unchanged")
        .otherwise("changed")
    )
    effects = counts.groupBy("sku").agg(change_type.alias("change"))
    for mart, suffix in ((old_mart, "before"), (new_mart, "after")):
        sku_totals = mart.groupBy("sku").agg(
            F.sum("total_revenue").alias(f"revenue_{suffix}"),
            F.sum("total_refund_cost").alias(f"refunds_{suffix}"),
        )
        effects = effects.join(sku_totals, "sku", "left")
    money_cols = ("revenue_before", "revenue_after", "refunds_before", "refunds_after")
    return effects.join(
        recover_cleaned_counts(new_mart, new_catalog), "sku", "left"
    ).select(
        "sku",
        "change",
        or_zero("transactions").alias("sales_rows"),
        *(or_zero(name).alias(name) for name in money_cols),
    )
