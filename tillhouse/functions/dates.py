"""Trading calendar expressions, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    dayofweek,
    dayofyear,
    lit,
    lpad,
    make_date,
    month,
    monthname,
    shiftright,
    trunc,
    unix_date,
    when,
)

_SUNDAY, _MONDAY, _SATURDAY = 1, 2, 7


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Extract the year, month, day of year, day of week (Sunday is 1) and quarter."""
    return {
        "sale_year": F.year(date_col),
        "sale_month": month(date_col),
        "day_of_year": dayofyear(date_col),
        "day_of_week": dayofweek(date_col),
        "sale_quarter": F.quarter(date_col),
    }


def period_starts(date_col: Column, iso_weeks: bool = False) -> dict[str, Column]:
    """Return the Monday of the date's week and the first day of its month and quarter.

    Unless ``iso_weeks`` is set, weeks run Sunday to Saturday, so Sunday maps to the next Monday.
    """
    monday = (
        trunc(date_col, "week")
        if iso_weeks
        else date_add(date_col, _MONDAY - dayofweek(date_col))
    )
    return {
        "week_start": monday,
        "month_start": trunc(date_col, "month"),
        "quarter_start": trunc(date_col, "quarter"),
    }


def calendar_labels(date_col: Column) -> dict[str, Column]:
    """Return the quarter label and day type (``Weekday`` or ``Weekend``)."""
    is_weekend = dayofweek(date_col).isin(_SATURDAY, _SUNDAY)
    return {
        "quarter_label": quarter_label(F.year(date_col), F.quarter(date_col)),
        "day_type": when(is_weekend, "Weekend").otherwise("Weekday"),
    }


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a quarter label, such as ``Q1 2023``."""
    return concat(lit("Q"), quarter.cast("string"), lit(" "), year.cast("string"))


def month_label(date_col: Column) -> Column:
    """Format a month label, such as ``Apr 2023``."""
    return concat(
        monthname(date_col), lit(" "), lpad(F.year(date_col).cast("string"), 4, "0")
    )


def month_number(date_col: Column) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return make_date((month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def day_block(date_col: Column) -> Column:
    """Return the index of the 64-day bitmap bucket containing the date.

    Use with ``day_bit`` for an exact distinct day count: group by bucket, merge the bits with
    ``bit_or`` and sum their ``bit_count``. This shuffles one row per bucket, whereas
    ``count_distinct`` shuffles one per day.
    """
    return shiftright(unix_date(date_col), 6)


def day_bit(date_col: Column) -> Column:
    """Return the date's bitmask within its ``day_block``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), unix_date(date_col).bitwiseAND(63)
    )
