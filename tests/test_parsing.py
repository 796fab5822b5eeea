"""Tests that parsers accept exactly their documented formats. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tillhouse.functions import parsing

VALID_DATES = {
    "2024-03-09": date(2024, 3, 9),
    " 2024-3-9  ": date(2024, 3, 9),
    "2024-03-09 23:59:59": date(2024, 3, 9),
    "2024-3-9 0:0:0": date(2024, 3, 9),
    "2024/3/09": date(2024, 3, 9),
    "20240229": date(2024, 2, 29),
    "3/9/2024": date(2024, 3, 9),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = [
    "",
    " ",
    "2023-02-29",
    "31/12/2024",
    "2024-07",
    "2024",
    "2024-06-11 pending",
    "45210",
]
INVALID_DATES += [
    "2024-03-09 24:00:00",
    "2024-03-09 1:60:0",
    "2024-03-09 10:00",
    "2024-03-09T10:00:00",
]
INVALID_DATES += [
    "2024-03-9T",
    "2024-03-09\n",
    "\t2024-03-09",
    "0000-01-01",
    "12024-03-09",
    "24-03-09",
]
INVALID_DATES += [
    "+2024-03-09",
    "2024-03/09",
    "2024-3--09",
    "2024-3 -09",
    "2\u066024-03-09",
    None,
]

VALID_PRICES = {
    "12,450": "12450.00",
    " 4,250 ": "4250.00",
    "7,999.995": "8000.00",
    "-0.005": "-0.01",
    "0.00" + "4" + "9" * 60: "0.00",
    "0" * 60 + "7": "7.00",
    "+.5": "0.50",
    "5.": "5.00",
    "99,999,999.99": "99999999.99",
}
INVALID_PRICES = [
    "",
    " ",
    ",",
    ".",
    "1e3",
    "NaN",
    "1 000",
    "5\t",
    "99,999,999.995",
    "9" * 60,
    None,
]

VALID_INTEGERS = {
    "500": 500,
    " +0500 ": 500,
    "-0": 0,
    "-2147483648": -(2**31),
    "0" * 30 + "1": 1,
}
INVALID_INTEGERS = [
    "",
    " ",
    "2147483648",
    "499.5",
    "500.0",
    "1,000",
    "free",
    "5\t",
    "+",
    "+-5",
    None,
]

VALID_FLAGS = {
    "0": False,
    "1": True,
    " TRUE ": True,
    "False": False,
    "-1": True,
    "2": True,
    "+00": False,
}
INVALID_FLAGS = ["", " ", "yes", "t", "1.0", "true\t", "99999999999", None]


def parse_all(spark, parser, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(inputs), pa.string())}))
    return dict(df.repartition(1).select("text", parser(col("text"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "parser, readable, unreadable",
    [
        (parsing.parse_date, VALID_DATES, INVALID_DATES),
        (
            parsing.parse_price,
            {text: Decimal(v) for text, v in VALID_PRICES.items()},
            INVALID_PRICES,
        ),
        (parsing.parse_int, VALID_INTEGERS, INVALID_INTEGERS),
        (
            lambda text: parsing.parse_int(text, usual=[0, 500]),
            VALID_INTEGERS,
            INVALID_INTEGERS,
        ),
        (parsing.parse_flag, VALID_FLAGS, INVALID_FLAGS),
    ],
)
def test_parses_only_supported_formats(
    spark, configure, ansi, parser, readable, unreadable
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = readable | dict.fromkeys(unreadable)
    assert parse_all(spark, parser, expected) == expected


def parse_date_with_strptime(text: str) -> date | None:
    formats = {
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?": "%Y-%m-%d %H:%M:%S",
        r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
        r"\d{8}": "%Y%m%d",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    for pattern, date_format in formats.items():
        if re.fullmatch(pattern, text.strip(" ")):
            try:
                return datetime.strptime(text.strip(" "), date_format).date()
            except ValueError:
                return None
    return None


def test_parse_date_matches_strptime_on_fuzzed_input(spark):
    rng = random.Random(1)
    inputs = set()
    for _ in range(20_000):
        text = rng.choice(list(VALID_DATES))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            typo = rng.choice([*"01239-/: T+\t", ""])
            text = text[:pos] + typo + text[pos + rng.randint(0, 1) :]
        inputs.add(text)
    assert parse_all(spark, parsing.parse_date, inputs) == {
        t: parse_date_with_strptime(t) for t in inputs
    }


def test_built_in_date_formats_take_precedence_over_extra_formats(spark):
    expected = {
        "31/12/2024": date(2024, 12, 31),
        "3/9/2024": date(2024, 3, 9),
        "junk": None,
    }
    assert (
        parse_all(spark, lambda t: parsing.parse_date(t, ["d/M/yyyy"]), expected)
        == expected
    )
