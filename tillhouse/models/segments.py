"""Market segmentation using weighted k-means on each city's channel and payment mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillhouse.functions.measures import alias_columns
from tillhouse.models.k_means import fit_centres, make_assignment_pass
from tillhouse.rules import BANK_TRANSFER, CARD, CASH, COD, ONLINE
from tillhouse.sources.scratch import materialize

# Maps each city profile feature to the column and label whose share of sales it measures.
SHARE_FEATURES = {
    "online_share": ("channel", ONLINE),
    "cash_share": ("payment_method", CASH),
    "card_share": ("payment_method", CARD),
    "cod_share": ("payment_method", COD),
    "bank_transfer_share": ("payment_method", BANK_TRANSFER),
}


def city_segments(cleaned: DataFrame, k: int = 4) -> DataFrame:
    """Return each city's profile, ``segment`` (1 to ``k``) and ``distance`` to its cluster centre.

    Cities are weighted by transaction count, and every k-means restart uses all cities.
    There are fewer than ``k`` segments only if there are fewer than ``k`` distinct profiles.
    """
    counts = {
        name: count_if(col(column) == label)
        for name, (column, label) in SHARE_FEATURES.items()
    }
    totals = materialize(
        cleaned.groupBy("city").agg(
            count("*").alias("transactions"), *alias_columns(counts)
        )
    )
    shares = {name: col(name) / col("transactions") for name in SHARE_FEATURES}
    cities = totals.withColumn("profile", array(*shares.values()))
    centres = sorted(
        row.profile for row in cities.select("profile").distinct().take(k + 1)
    )
    if len(centres) > k:
        centres = fit_centres(
            make_assignment_pass(totals.drop("city")), k, len(SHARE_FEATURES)
        )[1].tolist()
    return cities.withColumn("nearest", _nearest_centre(centres)).select(
        "city",
        "transactions",
        *alias_columns(shares),
        "nearest.segment",
        "nearest.distance",
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the nearest centre's Euclidean ``distance`` and 1-based ``segment``."""

    def distance_to_centre(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), (index + 1).alias("segment"))

    return array_min(
        transform(lit(centres).cast("array<array<double>>"), distance_to_centre)
    )
