"""Exact monetary sums, rates and means.

Sums and means ignore nulls and return null if no values remain. Division by zero returns null.
Half-up rounding (ties away from zero) is applied once to the exact value, so results never
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    try_divide,
    try_mod,
    when,
)

from tillhouse.functions.reuse import built_once

AMOUNT_TYPE = "decimal(13,2)"
MONEY_TYPE = "decimal(38,2)"


@built_once
def money_sum(amount: str) -> Column:
    """Return the exact sum of a per-sale amount. Use ``F.sum`` for pre-aggregated totals.

    Whole units and cents are summed separately so that each fits a 64-bit accumulator, which is
    several times faster than the arbitrary-precision one that a plain decimal sum would use.
    """
    units = col(amount).cast("long")
    cents = (col(amount) - units.cast(AMOUNT_TYPE)).cast("decimal(8,2)")
    return (F.sum(units) + F.sum(cents)).cast(MONEY_TYPE)


def or_zero(total: Column | str) -> Column:
    """Coalesce a null total to 0."""
    return coalesce(total, lit(0))


def rounded_quotient(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide two counts or monetary values, returning a decimal with up to five places.

    Spark's decimal division rounds to six places, and double rounding can be off by one in the
    last digit. To avoid this, truncate the quotient exactly to ``places + 1`` before rounding.
    """
    scale_factor = 10 ** (places + 1)
    scaled = dividend.cast(MONEY_TYPE) * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / scale_factor, places)


def ratio(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Return the rounded quotient as a double."""
    return rounded_quotient(dividend, divisor, places).cast("double")


def percent(value: Column, total: Column, places: int = 2) -> Column:
    """Return ``value`` as a rounded percentage of ``total``."""
    return ratio(value.cast(MONEY_TYPE) * 100, total, places)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the rounded percentage change from ``previous`` to ``current``."""
    return percent(current - previous, previous)


def money_mean(amount: str, places: int = 2) -> Column:
    """Return the rounded mean of a per-sale amount."""
    return ratio(money_sum(amount), count(amount), places)


def flag_count(flag_col: str) -> Column:
    """Count rows where the flag is true. Unlike ``count_if``, return null if all flags are null."""
    return F.sum(col(flag_col).cast("int"))


def return_rate() -> Column:
    """Compute returned sales as a percentage of all sales."""
    return percent(flag_count("is_returned"), count("*"))


def known_return_rate() -> Column:
    """Compute returned sales as a percentage of sales with a non-null return flag."""
    return percent(flag_count("is_returned"), count("is_returned"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def sums(*column_names: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(name).alias(name) for name in column_names]


def volume_and_revenue() -> list[Column]:
    """Return the ``transactions`` and ``total_revenue`` aggregates for enriched sales."""
    return [
        count("*").alias("transactions"),
        money_sum("total_revenue").alias("total_revenue"),
    ]


def leader(label_col: str, measure_col: str) -> Column:
    """Return the label with the highest measure, ignoring nulls. Break ties by lowest label."""
    is_valid = col(label_col).isNotNull() & col(measure_col).isNotNull()
    return min_by(label_col, when(is_valid, struct(-col(measure_col), label_col)))
