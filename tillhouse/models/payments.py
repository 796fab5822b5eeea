"""Impute a sale's payment method from the payment distribution of its city and channel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest

from tillhouse.functions.labels import first_match
from tillhouse.functions.measures import sums
from tillhouse.operators.joins import join_lookup
from tillhouse.rules import BANK_TRANSFER, CARD, CASH, COD
from tillhouse.sources.scratch import materialize

PAYMENT_METHODS = (BANK_TRANSFER, COD, CARD, CASH)

# Prior strength: a channel's payment distribution counts as this many sales in each of its cities.
_CHANNEL_WEIGHT = 8


def _most_likely_method(scores: Mapping[str, Column]) -> Column:
    max_score = greatest(*scores.values())
    return first_match((score == max_score, method) for method, score in scores.items())


def impute_payment_methods(cleaned: DataFrame) -> DataFrame:
    """Predict the payment method for the latest year's sales and earlier sales where it is unknown.

    Trains on known payments from earlier years and holds out the latest year for evaluation. Cities
    with few sales are smoothed toward their channel's prior, and unseen channels fall back to the
    most frequent method overall.
    """
    method = col("payment_method")
    year = col("sale_year")
    channel = col("channel")
    count_exprs = [count_if(method == name).alias(name) for name in PAYMENT_METHODS]
    counts_df = materialize(cleaned.groupBy(year, "city", channel).agg(*count_exprs))
    latest_year = counts_df.agg(F.max(year)).first()[0]
    training_df = counts_df.filter(
        (year < latest_year) & (greatest(*PAYMENT_METHODS) > 0)
    )

    # One row per channel label, plus a grand total row with a null channel.
    channel_counts = {
        row.channel: row
        for row in training_df.rollup(channel).agg(*sums(*PAYMENT_METHODS)).collect()
    }
    channel_modes = {
        label: max(PAYMENT_METHODS, key=counts.__getitem__)
        for label, counts in channel_counts.items()
    }
    fallback = first_match(
        ((channel == label, channel_modes[label]) for label in channel_counts),
        channel_modes.get(None),
    )

    def score_method(name: str) -> Column:
        prior_cases = (
            (channel == label, counts[name] / sum(counts[1:]))
            for label, counts in channel_counts.items()
        )
        return F.sum(name) + _CHANNEL_WEIGHT * first_match(prior_cases, 0.0)

    predictions_df = training_df.groupBy("city", channel).agg(
        _most_likely_method(
            {name: score_method(name) for name in PAYMENT_METHODS}
        ).alias("habit")
    )
    inference_df = cleaned.filter(
        (year == latest_year) | ~method.isin(*PAYMENT_METHODS)
    )
    return join_lookup(inference_df, predictions_df, ["city", "channel"]).select(
        "_row_id", method, coalesce("habit", fallback).alias("predicted_method")
    )
