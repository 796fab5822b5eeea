"""The retailer's business rules: code lists, product families, price tiers and delivery charges."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

# Canonical labels used in the cleaned tables and mart definitions.
ONLINE = "Online"
IN_STORE = "In-Store"
CASH = "Cash"
CARD = "Card"
COD = "COD"
BANK_TRANSFER = "Bank Transfer"
OTHER = "Other"
UNKNOWN = "Unknown"

# Lowercase point-of-sale codes mapped to their labels.
CHANNEL_CODES = {"online": ONLINE, "instore": IN_STORE}
PAYMENT_CODES = {"cash": CASH, "card": CARD, "cod": COD, "bt": BANK_TRANSFER}

# SKUs in each product family.
PRODUCT_FAMILIES = {
    "Charger": ("SKU0001", "SKU0002"),
    "Mouse": ("SKU0003", "SKU0004"),
    "Earbuds": ("SKU0005", "SKU0006"),
    "Speaker": ("SKU0007", "SKU0008"),
    "Power Bank": ("SKU0009", "SKU0010"),
    "Smartwatch": ("SKU0011", "SKU0012", "SKU0013"),
    "Fitness Band": ("SKU0014", "SKU0015"),
    "Headphones": ("SKU0016", "SKU0017"),
    "USB Hub": ("SKU0018", "SKU0019"),
    "Desk Lamp": ("SKU0020",),
}

# Exclusive upper price bound of each tier, and the fallback tier for all other products.
TIER_CEILINGS = {"Budget": 3000, "Mid-Range": 8000}
TOP_TIER = "Premium"

# Expected delivery charge per sale, by channel.
EXPECTED_DELIVERY_CHARGES = {IN_STORE: 0, ONLINE: 500}

# Reasons for flagging a sale as an anomaly.
IN_STORE_CHARGE_REASON = "In-store order has non-zero delivery charge"
ONLINE_CHARGE_REASON = "Online order has unexpected delivery charge"
IN_STORE_COD_REASON = "COD payment used for in-store transaction"


@dataclass(frozen=True, eq=False)
class Rules:
    """Business rules used for data cleaning. Create a new instance rather than mutating one.

    ``missing_payment`` is the label for sales with no payment code. ``extra_date_formats`` are
    Spark datetime patterns tried after the built-in formats. With ``iso_weeks``, weeks start on
    Monday instead of Sunday. ``fold_city_case`` merges city names that differ only in case, and
    ``city_aliases`` maps alternative spellings to canonical names.
    """

    channel_codes: Mapping[str, str] = field(default_factory=CHANNEL_CODES.copy)
    payment_codes: Mapping[str, str] = field(default_factory=PAYMENT_CODES.copy)
    product_families: Mapping[str, Sequence[str]] = field(
        default_factory=PRODUCT_FAMILIES.copy
    )
    tier_ceilings: Mapping[str, float] = field(default_factory=TIER_CEILINGS.copy)
    top_tier: str = TOP_TIER
    proper_charges: Mapping[str, int] = field(
        default_factory=EXPECTED_DELIVERY_CHARGES.copy
    )
    missing_payment: str = OTHER
    extra_date_formats: Sequence[str] = ()
    iso_weeks: bool = False
    fold_city_case: bool = False
    city_aliases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from a JSON object of field overrides."""
        overrides = json.loads(text)
        if unknown := overrides.keys() - {rule.name for rule in fields(cls)}:
            raise ValueError(f"unknown rules: {sorted(unknown)}")
        return cls(**overrides)


DEFAULT_RULES = Rules()
