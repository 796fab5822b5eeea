"""Map raw codes to reporting labels and validate sales against business rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    map_from_arrays,
    rtrim,
    upper,
    when,
)

from tillhouse.rules import COD, DEFAULT_RULES, IN_STORE, OTHER, UNKNOWN, Rules


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the first matching value, or ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def _build_label_cases(
    code: Column, labels: Iterable[tuple[str, str]]
) -> list[tuple[Column, str]]:
    # Try exact matches first, since most codes need no trimming or lowercasing.
    variants = (code, lower(rtrim(code)))
    return [
        (variant == key.lower(), label) for variant in variants for key, label in labels
    ]


def normalize_sku(sku: Column) -> Column:
    """Uppercase the SKU and trim trailing spaces to form the sales-to-catalog join key."""
    return upper(rtrim(sku))


def normalize_city(city: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Trim trailing spaces, apply configured aliases and casing, and map null to ``Unknown``."""
    name = rtrim(city)
    if aliases := rules.city_aliases:
        alias_map = map_from_arrays(lit(list(aliases)), lit(list(aliases.values())))
        name = when(name.isin(*aliases), alias_map[name]).otherwise(name)
    return coalesce(initcap(name) if rules.fold_city_case else name, lit(UNKNOWN))


def normalize_channel(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a channel code to its label or ``Unknown``, ignoring case and trailing spaces."""
    return first_match(_build_label_cases(code, rules.channel_codes.items()), UNKNOWN)


def normalize_payment(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a payment code to its label or ``Other``, ignoring case and trailing spaces."""
    cases = _build_label_cases(code, rules.payment_codes.items())
    return first_match([*cases, (code.isNull(), rules.missing_payment)], OTHER)


def product_family(sku: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a normalized SKU to its product family, or ``Unknown`` if unmapped."""
    families = rules.product_families.items()
    return first_match(
        ((sku.isin(*codes), family) for family, codes in families), UNKNOWN
    )


def price_tier(price: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the lowest tier whose upper bound exceeds the price. Nulls map to the top tier."""
    tiers = sorted(rules.tier_ceilings.items(), key=lambda tier: tier[1])
    return first_match(
        ((price < ceiling, tier) for tier, ceiling in tiers), rules.top_tier
    )


def expected_delivery_charge(channel: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the channel's expected delivery charge, or null if none is configured."""
    charges = rules.proper_charges.items()
    return first_match((channel == label, charge) for label, charge in charges)


def delivery_anomaly(
    channel: Column, charge: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return 1 if the actual and expected charges are non-null and differ, otherwise 0."""
    return when(charge != expected_delivery_charge(channel, rules), 1).otherwise(0)


def cod_instore_anomaly(channel: Column, payment: Column) -> Column:
    """Return 1 for an in-store sale paid by cash on delivery, otherwise 0."""
    return when((channel == IN_STORE) & (payment == COD), 1).otherwise(0)
