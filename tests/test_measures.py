"""Tests that sums and rounded ratios match exact arithmetic."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from tests.support import values
from tillhouse.functions import dates, measures, windows


def reference_round(value: Fraction, places: int) -> float:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(Fraction(units if value >= 0 else -units, 10**places))


@pytest.mark.parametrize("places", [0, 2, 4])
def test_ratio_and_percent_match_exact_rounding(spark, places):
    rng = random.Random(places)
    pairs = [
        (100_00, 20_001),
        (1_01, 2),
        (-1_01, 2),
        (201_00, 200),
        (1, 200_000_001),
        (5, -2),
    ]
    pairs += [(10**25 + 1, 3), (4_999_999_999_99, 10**12)]
    pairs += [(rng.randint(-(10**6), 10**6), rng.randint(1, 400)) for _ in range(3000)]
    rows = [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs]
    df = spark.createDataFrame(rows, "a decimal(38,2), b long")
    a, b = col("a"), col("b")
    actual = df.select(
        measures.ratio(a, b, places), measures.percent(a, b, places)
    ).collect()
    assert actual == [
        (
            reference_round(Fraction(cents, 100 * divisor), places),
            reference_round(Fraction(cents, divisor), places),
        )
        for cents, divisor in pairs
    ]


def test_percent_is_null_for_zero_divisor_or_null_operand(spark):
    df = spark.createDataFrame([(1, 0), (None, 1), (1, None)], "a long, b long")
    shares = df.select(measures.percent(col("a"), col("b")).alias("share"))
    assert values(shares, "share") == [None] * 3


def test_money_sum_is_exact_and_null_for_all_null_group(spark):
    amounts = [
        Decimal(text) for text in ("99999999999.99", "-0.01", "-17.75", "0.99")
    ] * 500
    rows = [("some", amount) for amount in [*amounts, None]] + [("none", None)]
    df = spark.createDataFrame(rows, f"kind string, amount {measures.AMOUNT_TYPE}")
    totals = df.groupBy("kind").agg(measures.money_sum("amount"))
    assert dict(totals.collect()) == {"some": sum(amounts), "none": None}


def test_ties_share_rank_and_nulls_rank_last(spark):
    df = spark.createDataFrame([(9,), (9,), (-1,), (None,), (None,)], "revenue long")
    ranked = df.select("revenue", windows.rank_within_group("revenue"))
    assert ranked.collect() == [(9, 1), (9, 1), (-1, 3), (None, 4), (None, 4)]


def test_range_lag_is_null_when_previous_period_is_missing(spark):
    df = spark.createDataFrame(
        [(2020, 1), (2022, 2), (2023, 3)], "year int, revenue long"
    )
    lagged = df.select("year", windows.range_lag("revenue", col("year"), 1))
    assert dict(lagged.collect()) == {2020: None, 2022: None, 2023: 2}


def test_day_bitmaps_count_distinct_days_across_unix_epoch(spark):
    days = [date(1969, 10, 1) + timedelta(n) for n in range(200)]
    df = spark.createDataFrame([(day,) for day in days * 2], "day date")
    day = col("day")
    bitmaps = df.groupBy(dates.day_block(day)).agg(
        bit_or(dates.day_bit(day)).alias("bits")
    )
    assert bitmaps.agg(F.sum(bit_count("bits"))).first()[0] == 200
