"""Parse raw strings into typed values. Strings that do not fully match a format become null.

Spark's casts are too permissive on their own: they accept ``2024-07`` and ``2024-06-11 pending`` as
dates, ``1e3`` as a price and ``yes`` as a flag. The format is therefore validated first, and the
cast only checks that the value is valid and in range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    trim,
    try_to_date,
    when,
)

PRICE_TYPE = "decimal(10,2)"

_YEAR_PATTERN = r"((?!0000)\d{4})"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"

# Supported date formats. Each has three capture groups; groups of unmatched formats stay empty.
_DATE_PATTERNS = (
    rf"{_YEAR_PATTERN}-(\d\d?)-(\d\d?)(?: {_TIME_PATTERN})?",
    rf"{_YEAR_PATTERN}/(\d\d?)/(\d\d?)",
    rf"{_YEAR_PATTERN}(\d\d)(\d\d)",
    rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN}",
)
_DATE_REPLACEMENT = "$1$4$7$12-$2$5$8$10-$3$6$9$11"
_DAY_SUFFIXES = [f"-{day:02d}" for day in range(1, 32)]


def _anchor_with_padding(pattern: str) -> str:
    return rf"^ *(?:{pattern}) *\z"


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or only spaces. Return null for null input."""
    return trim(text) == ""


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse yyyy-M-d (with optional H:m:s), yyyy/M/d, yyyyMMdd, M/d/yyyy or ``extra_formats``."""
    # Fast path: nearly all dates are yyyy-MM-dd, which can be detected without a regex.
    is_iso_date = (
        (text >= "1")
        & (instr(text, "-") == 5)
        & substr(text, lit(8)).isin(_DAY_SUFFIXES)
    )
    date_or_catch_all = f"{_anchor_with_padding('|'.join(_DATE_PATTERNS))}|(?s).+"
    normalized = regexp_replace(text, date_or_catch_all, _DATE_REPLACEMENT)
    fallbacks = (try_to_date(trim(text), pattern) for pattern in extra_formats)
    return coalesce(
        when(is_iso_date, text).otherwise(normalized).try_cast("date"), *fallbacks
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal with optional comma thousands separators, rounded to two places."""
    number = replace(text, lit(","), lit(""))
    return when(
        number.rlike(_anchor_with_padding(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)")),
        number.try_cast(PRICE_TYPE),
    )


def parse_int(text: Column, usual: Sequence[int] = ()) -> Column:
    """Parse a 32-bit integer with an optional sign, trying ``usual`` values as a fast path."""
    number = when(text.rlike(_anchor_with_padding(r"[+-]?\d+")), text.try_cast("int"))
    for value in usual:
        number = when(text == str(value), value).otherwise(number)
    return number


def parse_flag(text: Column) -> Column:
    """Parse a boolean from case-insensitive ``true``/``false`` or an integer (nonzero is true)."""
    normalized = lower(trim(text))
    return (
        when(text == "0", False)
        .when(text == "1", True)
        .when(normalized == "false", False)
        .when(normalized == "true", True)
        .otherwise(parse_int(text) != 0)
    )
