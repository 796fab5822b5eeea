"""Tests for matching city spelling variants to canonical names. All names are synthetic."""

import unicodedata

from tests.builders import make_cleaned_sales, frame, make_sale
from tests.support import values
from tillhouse.operators.cleaning import clean_sales
from tillhouse.quality.spellings import city_spelling_variants
from tillhouse.rules import Rules

CITY_SALES_COUNTS = {"Brookvale": 100, "Brookdale": 30, "Brookvale, East": 9}
LONG_NAME = "Saint Mary by the White Hazel Hollow near the Rapid Whirlpool"
LONG_NAME += " and the Red Cave of the Hill at the Sea"
CITY_SALES_COUNTS |= {"Čerínov": 40, "Ash": 60, "Dale": 20, LONG_NAME: 20, None: 50}
VARIANTS = {
    LONG_NAME.replace("Hazel", "Hasel"): (LONG_NAME, "typo"),
    "Daale": ("Dale", "typo"),
    "BROOKVALE": ("Brookvale", "case"),
    " Brookvale": ("Brookvale", "case"),
    "Cerinov": ("Čerínov", "case"),
    unicodedata.normalize("NFD", "Čerínov"): ("Čerínov", "case"),
    "Brokvale": ("Brookvale", "typo"),
    "Brookvalee": ("Brookvale", "typo"),
    "Brookvael": ("Brookvale", "typo"),
    "Crookdale": ("Brookdale", "typo"),
    "BROOKDALE": ("Brookdale", "case"),
    "brookvale, east": ("Brookvale, East", "case"),
    "Brookdale, " + "past the gate, " * 20 + "ring twice": ("Brookdale", "address"),
}
UNRELATED = ["Asp", "Brookfield", "Unknowm", "Brokvale, West", "", ","]
SALES = [
    make_sale(city=city)
    for city, count in CITY_SALES_COUNTS.items()
    for _ in range(count)
]
SALES += [make_sale(city=name) for name in [*VARIANTS, *UNRELATED]]


def test_detects_variants_without_merging_similar_cities(spark):
    matches = city_spelling_variants(make_cleaned_sales(spark, SALES)).collect()
    assert {row.city: (row.likely_city, row.match) for row in matches} == VARIANTS


def test_detected_variants_can_be_used_as_city_aliases(spark):
    aliases = dict(
        values(
            city_spelling_variants(make_cleaned_sales(spark, SALES)),
            "city",
            "likely_city",
        )
    )
    cleaned_df = clean_sales(
        frame(spark, "sales_raw", SALES), Rules(city_aliases=aliases)
    )
    assert set(values(cleaned_df, "city")) == {
        *CITY_SALES_COUNTS,
        *UNRELATED,
        "Unknown",
    } - {None}


def collect_spelling_matches(
    spark, city_counts: dict[str, int], **options: int
) -> dict[str, tuple[str, str]]:
    sales = [
        make_sale(city=city)
        for city, count in city_counts.items()
        for _ in range(count)
    ]
    matches = city_spelling_variants(
        make_cleaned_sales(spark, sales), **options
    ).collect()
    return {row.city: (row.likely_city, row.match) for row in matches}


def test_variants_are_not_reassigned_to_similar_more_frequent_city(spark):
    city_counts = {
        "Marlowe": 60,
        "Marlow": 30,
        "MARLOW": 1,
        "Marlow, 12 High Street": 1,
        "MARLOWE": 1,
    }
    assert collect_spelling_matches(spark, city_counts) == {
        "MARLOW": ("Marlow", "case"),
        "Marlow, 12 High Street": ("Marlow", "address"),
        "MARLOWE": ("Marlowe", "case"),
    }


def test_variants_of_typo_resolve_to_canonical_city(spark):
    city_counts = {
        "Marlowe": 400,
        "Marlwe": 20,
        "MARLWE": 1,
        "Marlawe": 1,
        "Marlwe, Gate 2": 1,
    }
    assert collect_spelling_matches(spark, city_counts) == {
        **dict.fromkeys(["Marlwe", "MARLWE", "Marlawe"], ("Marlowe", "typo")),
        "Marlwe, Gate 2": ("Marlowe", "address"),
    }


def test_frequency_ties_do_not_create_circular_matches(spark):
    matches = collect_spelling_matches(spark, {"Marlowe": 2, "Marlow": 2}, dominance=1)
    assert matches == {"Marlowe": ("Marlow", "typo")}
