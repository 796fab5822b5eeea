"""Profile raw data before cleaning. Each profile scans its table once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import parsing
from tillhouse.functions.measures import or_zero
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.windows import group_total
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.schemas import SALES_FIELDS


def _profile_columns(df: DataFrame, metrics: Mapping[str, list[Column]]) -> DataFrame:
    """Compute all metrics in a single pass and return one row per ``column_name``."""
    structs = [
        struct(lit(name).alias("column_name"), *aggs) for name, aggs in metrics.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def raw_profile(raw: DataFrame) -> DataFrame:
    """Return one row with exact row, distinct and null counts, and the date range as strings."""
    # Pre-aggregate by field and value so the comparisons below only process distinct strings.
    projected = raw.select(
        "date", "sku", "city", isnull("payment_method").alias("no_payment")
    )
    value_counts = (
        projected.unpivot("no_payment", ["date", "sku", "city"], "field", "text")
        .groupBy("field", "text")
        .agg(count("*").alias("rows"), count_if("no_payment").alias("no_payment"))
    )

    def when_field(field: str, column: str) -> Column:
        return when(col("field") == field, col(column))

    def count_nulls(field: str) -> Column:
        return or_zero(F.sum(when(isnull("text"), when_field(field, "rows"))))

    return value_counts.agg(
        or_zero(F.sum(when_field("date", "rows"))).alias("total_rows"),
        count(when_field("date", "text")).alias("unique_dates"),
        count(when_field("sku", "text")).alias("unique_skus"),
        count(when_field("city", "text")).alias("unique_cities"),
        count_nulls("date").alias("null_date"),
        count_nulls("sku").alias("null_sku"),
        count_nulls("city").alias("null_city"),
        or_zero(F.sum(when_field("date", "no_payment"))).alias("null_payment"),
        F.min(when_field("date", "text")).alias("earliest_date"),
        F.max(when_field("date", "text")).alias("latest_date"),
    )


def approx_raw_profile(raw: DataFrame) -> DataFrame:
    """Return null, blank and approximate distinct counts per sales field and for ``all_fields``.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    null_flags = {name: isnull(name) for name in SALES_FIELDS}
    blank_flags = {name: parsing.is_blank(col(name)) for name in SALES_FIELDS}
    hashes = {name: when(~null_flags[name], xxhash64(name)) for name in SALES_FIELDS}
    null_flags["all_fields"] = greatest(*null_flags.values())
    blank_flags["all_fields"] = greatest(*blank_flags.values())
    hashes["all_fields"] = xxhash64(*map(or_zero, hashes.values()))

    # Sketch aggregations don't support codegen, so compute their inputs in a projection that does.
    exprs = {"null": null_flags, "blank": blank_flags, "hash": hashes}
    inputs = raw.select(
        *(exprs[k][name].alias(f"{name}_{k}") for k in exprs for name in hashes)
    )
    metrics = {
        name: [
            count("*").alias("total_rows"),
            count_if(f"{name}_null").alias("null_rows"),
            count_if(f"{name}_blank").alias("blank_rows"),
            hll_sketch_estimate(distinct_sketch(f"{name}_hash")).alias(
                "approx_distinct"
            ),
        ]
        for name in hashes
    }
    return _profile_columns(inputs, metrics)


def malformed_values(
    sales_raw: DataFrame, catalog_raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count non-blank values that fail to parse in each flag, charge and price column.

    Rejected sales are excluded. ``load_accepted`` is true only if no column has malformed values.
    """

    def count_malformed(
        df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
    ) -> DataFrame:
        metrics = {}
        for name, parse in parsers.items():
            is_malformed = parse(col(name)).isNull() & ~parsing.is_blank(col(name))
            metrics[name] = [
                count("*").alias("checked_rows"),
                count_if(is_malformed).alias("malformed_rows"),
                F.min(when(is_malformed, col("_row_id"))).alias("first_row_id"),
            ]
        return _profile_columns(df, metrics)

    sales_parsers = {
        "return_flag": parsing.parse_flag,
        "event_flag": parsing.parse_flag,
        "delivery_charges": partial(
            parsing.parse_int, usual=list(rules.proper_charges.values())
        ),
    }
    profile = count_malformed(
        filter_valid_sales(sales_raw, rules), sales_parsers
    ).unionByName(count_malformed(catalog_raw, {"sku_price": parsing.parse_price}))
    return profile.withColumn("load_accepted", group_total("malformed_rows") == 0)
