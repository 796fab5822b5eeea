"""Find unmapped codes and spelling variants to add to the business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    overlay,
    rtrim,
    sequence,
    substring_index,
    trim,
    when,
)

from tillhouse.functions.labels import normalize_channel, normalize_payment
from tillhouse.functions.measures import sums
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import first_per_group
from tillhouse.rules import DEFAULT_RULES, OTHER, UNKNOWN, Rules
from tillhouse.sources.scratch import materialize


def unmapped_codes(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return channel and payment codes normalized to ``Unknown`` or ``Other``, most frequent first.

    The first and last sale dates distinguish legacy codes from ones a till only recently began sending.
    """
    fields = ["channel", "payment_method"]
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    code = col("code")
    is_unmapped = when(
        col("field") == "channel", normalize_channel(code, rules) == UNKNOWN
    ).otherwise(normalize_payment(code, rules) == OTHER)
    return (
        filter_valid_sales(raw, rules)
        .withColumns({"first_date": col("sale_date"), "last_date": col("sale_date")})
        .groupBy(*fields)
        .agg(count("*").alias("transactions"), *date_aggs)
        .unpivot(["transactions", "first_date", "last_date"], fields, "field", "code")
        .groupBy("field", lower(rtrim(code)).alias("code"))
        .agg(*sums("transactions"), *date_aggs)
        .filter(is_unmapped)
        .orderBy(desc("transactions"), "field", code)
    )


def city_spelling_variants(
    cleaned: DataFrame, dominance: int = 20, min_common_letters: int = 4
) -> DataFrame:
    """Fuzzy-match city names to higher-volume cities to find variants that split a city's metrics.

    ``match`` is ``case`` if only case, accents or spaces differ, ``typo`` if about one character
    differs, and ``address`` if the name is followed by a comma and more text. The last two require
    ``likely_city`` to have at least ``dominance`` times as many transactions, since distinct towns
    can have similar names. A typo must also leave ``min_common_letters`` intact, because very short
    names are often one edit apart. Names of every length are searched.

    Names are joined on blocking keys, such as the name with one character deleted. Each key keeps
    the highest-volume city matching by full name and the highest-volume one matching by deletion.
    No other city could be a better match, so pairwise comparison is unnecessary. Chains of variants
    are resolved transitively to the canonical city.
    """
    city_counts = cleaned.groupBy("city").agg(count("*").alias("transactions"))
    cities = materialize(city_counts).filter(
        (col("city") != UNKNOWN) & (trim("city") != "")
    )
    num_partitions = cleaned.sparkSession.sparkContext.defaultParallelism
    name_variants = _explode_name_variants(
        cities.repartition(num_partitions, "city"), min_common_letters
    )
    kind = col("kind")
    is_full_name = col("whole_name")
    match_type = col("match")
    targets = name_variants.filter(kind != "address").withColumn(
        "whole_name", kind == "case"
    )
    top_targets = first_per_group(
        targets, ["form", "whole_name"], [desc("transactions"), "city"]
    ).select(
        "form",
        col("city").alias("likely_city"),
        col("transactions").alias("likely_transactions"),
        "whole_name",
    )
    count_diff = col("likely_transactions") - col("transactions")
    target_ranks_higher = (count_diff > 0) | (
        (count_diff == 0) & (col("likely_city") < col("city"))
    )
    meets_volume_ratio = col("likely_transactions") >= dominance * col("transactions")
    candidates = (
        join_lookup(name_variants, materialize(top_targets), ["form"], "inner")
        .withColumn("match", when(is_full_name, kind).when(kind != "address", "typo"))
        .filter(target_ranks_higher)
        .filter((match_type == "case") | (match_type.isNotNull() & meets_volume_ratio))
    )
    match_order = [match_type != "case", ~is_full_name, desc("likely_transactions")]
    best_matches = first_per_group(
        candidates, ["city"], [*match_order, "likely_city", match_type]
    )
    return _resolve_alias_chains(
        best_matches.select(
            "city", "transactions", "likely_city", "likely_transactions", "match"
        )
    )


def _resolve_alias_chains(variants: DataFrame) -> DataFrame:
    """Resolve each ``likely_city`` that is itself a variant, since aliases are applied only once."""
    variants = materialize(variants)
    next_hops = variants.drop("transactions").toDF(
        "likely_city", "next", "next_sales", "next_match"
    )
    joined = variants.join(next_hops, "likely_city", "left")
    if joined.filter("next IS NOT NULL").isEmpty():
        return variants
    weaker_match = expr(
        "CASE WHEN match = 'case' OR next_match = 'address' THEN next_match END"
    )
    updated_cols = {
        "likely_city": coalesce("next", "likely_city"),
        "likely_transactions": coalesce("next_sales", "likely_transactions"),
        "match": coalesce(weaker_match, "match"),
    }
    return _resolve_alias_chains(
        joined.withColumns(updated_cols).select(*variants.columns)
    )


def _explode_name_variants(cities: DataFrame, min_letters: int) -> DataFrame:
    """Explode each city name into case- and accent-insensitive blocking keys.

    The keys are the full name, the prefix before a comma and each single-character deletion.
    """
    name, pos = trim("city"), col("at")
    # A positive position is the character to delete; 0 is the full name, -1 the pre-comma prefix.
    min_pos = when(name.contains(","), -1).otherwise(0)
    max_pos = when(length(name) > min_letters, length(name)).otherwise(0)
    kind = when(pos > 0, "typo").when(pos < 0, "address").otherwise("case")
    variant = (
        when(pos > 0, overlay(name, lit(""), pos, 1))
        .when(pos < 0, substring_index(name, ",", 1))
        .otherwise(name)
    )
    return cities.withColumn("at", explode(sequence(min_pos, max_pos))).select(
        *cities.columns,
        kind.alias("kind"),
        collate(trim(variant), "UNICODE_CI_AI").alias("form"),
    )
