"""Predict the probability that a sale is returned from product, location and purchase features.

The model is an additive logistic model fitted one factor at a time. Each level's effect is the log
of the residual odds ratio after the earlier factors, shrunk towards zero. The result is a plain
table that an analyst can read, and scoring takes a few lookups in which unseen levels have no effect.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    to_json,
)

from tillhouse.functions.measures import or_zero, sums
from tillhouse.functions.sketches import row_hash
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.scratch import materialize

# Factors in fitting order, from coarse to fine.
FACTORS = {
    "purchase": ("channel", "payment_method", "is_event_day"),
    "product_kind": ("product_family", "price_tier"),
    "product": ("sku",),
    "city": ("city",),
    "family_in_city": ("city", "product_family"),
}
FEATURES = sorted({column for columns in FACTORS.values() for column in columns})
BASE_FACTOR = "base"

# The return count at which a level's observed data and the zero-effect prior have about equal weight.
_PRIOR_RETURNS = 8.0
_MAX_LOG_ODDS = 20.0


def _with_features(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add product family and price tier, deduplicating the catalogue by SKU to avoid join fan-out."""
    products = catalog.select("sku", *FACTORS["product_kind"])
    return join_lookup(
        cleaned, first_per_group(products, ["sku"], FACTORS["product_kind"]), ["sku"]
    )


def _probability() -> Column:
    clipped = greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), col("log_odds")))
    return 1 / (1 + exp(-clipped))


def _add_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    keyed = df.withColumn("level_hash", row_hash(FACTORS[factor]))
    joined = join_lookup(keyed, effects.select("level_hash", "effect"), ["level_hash"])
    updated = joined.withColumn("log_odds", col("log_odds") + or_zero("effect"))
    return updated.drop("level_hash", "effect")


def fit_with_holdout_year(
    cleaned: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, int | None]:
    """Fit on all years but the latest, and return the model and that holdout year.

    The model has one log-odds ``effect`` per ``factor`` and ``level``. It is empty unless the training
    years have both returned and non-returned sales. The sales are scanned once, to count outcomes.
    """
    is_returned = col("is_returned")
    year = col("sale_year")
    outcome_counts = materialize(
        _with_features(cleaned, catalog)
        .groupBy(year, *FEATURES)
        .agg(
            count_if(is_returned).alias("returned"),
            count_if(~is_returned).alias("kept"),
        )
    )
    holdout_year = outcome_counts.agg(F.max(year)).first()[0]
    return _fit(outcome_counts.filter(year < holdout_year)), holdout_year


def _fit(training: DataFrame) -> DataFrame:
    returned_count, kept_count = training.agg(*sums("returned", "kept")).first()
    is_trainable = bool(returned_count and kept_count)
    intercept = math.log(returned_count / kept_count) if is_trainable else 0.0
    effect_tables = [
        training.sparkSession.range(0, 1, 1, 1).select(
            lit(BASE_FACTOR).alias("factor"),
            lit("{}").alias("level"),
            col("id").alias("level_hash"),
            lit(intercept).alias("effect"),
        )
    ]
    scored = training.withColumn("log_odds", lit(intercept))
    probability = _probability()
    odds_ratio = (F.sum(col("returned") * (1 - probability)) + _PRIOR_RETURNS) / (
        F.sum(col("kept") * probability) + _PRIOR_RETURNS
    )
    for factor, columns in FACTORS.items():
        level_effects = scored.groupBy(*columns).agg(
            lit(factor).alias("factor"),
            to_json(struct(*columns)).alias("level"),
            row_hash(columns).alias("level_hash"),
            F.round(log(odds_ratio), 6).alias("effect"),
        )
        effect_tables.append(
            materialize(level_effects.drop(*columns).filter(col("effect") != 0))
        )
        scored = _add_effect(scored, effect_tables[-1], factor)
    return reduce(DataFrame.unionByName, effect_tables).filter(lit(is_trainable))


def score_return_risk(
    cleaned: DataFrame, catalog: DataFrame, model: DataFrame
) -> DataFrame:
    """Add ``return_probability`` to cleaned sales, batch or streaming; null if the model is empty."""
    intercept_row = model.filter(col("factor") == BASE_FACTOR).first()
    if intercept_row is None:
        return cleaned.withColumn("return_probability", lit(None).cast("double"))
    scored = _with_features(cleaned, catalog).withColumn(
        "log_odds", lit(intercept_row.effect)
    )
    for factor in FACTORS:
        scored = _add_effect(scored, model.filter(col("factor") == factor), factor)
    return scored.select(*cleaned.columns, _probability().alias("return_probability"))
