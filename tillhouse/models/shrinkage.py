"""Stabilise small-sample return rates using empirical Bayes shrinkage with a beta prior."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
from numpy.polynomial.chebyshev import Chebyshev, chebpts1
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    posexplode,
)

from tillhouse.sources.scratch import materialize

MIN_STRENGTH, MAX_STRENGTH = 1.0, 10_000.0

# The likelihood's interpolation error nearly halves with each node, and falls below
# double-precision rounding error at about 60 nodes.
_CHEBYSHEV_NODES = 64


def return_rate_shrinkage(enriched: DataFrame) -> DataFrame:
    """Estimate return rates by city and product family, shrinking small samples towards the prior.

    The prior's mean and strength maximise the beta-binomial likelihood of all segments. They and
    the shrunk rates are null if no sale is returned, all are, or no segment has at least two sales.
    """
    segment_counts = enriched.groupBy("city", "product_family").agg(
        count("is_returned").alias("known_sales"),
        count_if("is_returned").alias("returns"),
    )
    known_sales = col("known_sales")
    returns = col("returns")
    segments = materialize(segment_counts.filter(known_sales > 0))
    prior = fit_prior(
        *likelihood_terms(segments, [returns, known_sales - returns, known_sales])
    )
    rate, strength = (lit(value).cast("double") for value in prior)
    return segments.select(
        "*",
        rate.alias("prior_rate"),
        strength.alias("prior_strength"),
        ((returns + strength * rate) / (known_sales + strength)).alias("shrunk_rate"),
    )


@dataclass(frozen=True)
class LikelihoodTerm:
    """One count column's log-likelihood term over all segments, as a function of a parameter ``x``.

    ``positive`` is the number of nonzero counts, each contributing log(x) for the first factor of its
    rising factorial. ``rest`` is the derivative of the remaining terms with respect to log(1 + x).
    """

    positive: int
    largest: int
    rest: Chebyshev

    def log_rising(self, x: float) -> float:
        """Return the sum over segments of log(gamma(x + count) / gamma(x)), up to a constant."""
        return self.positive * math.log(x) + self.rest.integ()(math.log1p(x))

    def slope(self, x: float) -> float:
        """Return the derivative of ``log_rising`` at ``x``."""
        return self.positive / x + self.rest(math.log1p(x)) / (1 + x)


def likelihood_terms(segments: DataFrame, counts: list[Column]) -> list[LikelihoodTerm]:
    """Sum the exact terms of all segments in one pass, at Chebyshev nodes of the parameter's range.

    The sums are smooth enough to interpolate accurately from these nodes, regardless of the number
    of segments or the size of their counts.
    """
    upper_bound = math.log1p(MAX_STRENGTH)
    nodes = (chebpts1(_CHEBYSHEV_NODES) + 1) * upper_bound / 2
    start = col("start")
    value = col("value")
    frequency = col("count")
    term = (1 + start) * (_digamma(start + value) - _digamma(start + 1))
    node_sums = (
        segments.select(posexplode(array(*counts)).alias("kind", "value"))
        .filter(value > 0)
        .groupBy("kind", "value")
        .count()
        .withColumn("start", explode(lit(np.expm1(nodes))))
        .groupBy("kind", "start")
        .agg(F.sum(frequency * term), F.sum(frequency), F.max(value))
    )
    terms = [LikelihoodTerm(0, 0, Chebyshev(0))] * len(counts)
    for term_index, rows in groupby(sorted(node_sums.collect()), lambda row: row.kind):
        _, _, derivatives, num_positive, max_counts = zip(*rows)
        interpolant = Chebyshev.fit(
            nodes, derivatives, _CHEBYSHEV_NODES - 1, [0, upper_bound]
        )
        terms[term_index] = LikelihoodTerm(num_positive[0], max_counts[0], interpolant)
    return terms


def fit_prior(
    returned: LikelihoodTerm, kept: LikelihoodTerm, total: LikelihoodTerm
) -> tuple[float | None, float | None]:
    """Return the maximum likelihood mean and strength (alpha + beta) of the beta prior."""
    if not (returned.positive and kept.positive and total.largest > 1):
        return None, None

    def fit_rate(strength: float) -> float:
        def rate_gradient(odds: float) -> float:
            beta = strength / (1 + odds)
            return returned.slope(beta * odds) - kept.slope(beta)

        odds = _find_maximum(rate_gradient, 1e-14, 1e14)
        return odds / (1 + odds)

    def strength_gradient(strength: float) -> float:
        rate = fit_rate(strength)
        returned_gradient = rate * returned.slope(strength * rate)
        return (
            returned_gradient
            + (1 - rate) * kept.slope(strength * (1 - rate))
            - total.slope(strength)
        )

    def log_likelihood(strength: float) -> float:
        rate = fit_rate(strength)
        outcome_terms = returned.log_rising(strength * rate) + kept.log_rising(
            strength * (1 - rate)
        )
        return outcome_terms - total.log_rising(strength)

    grid = [
        (point, strength_gradient(point))
        for point in np.geomspace(MIN_STRENGTH, MAX_STRENGTH, 13)
    ]
    local_maxima = [
        _find_maximum(strength_gradient, low, high)
        for (low, gradient_low), (high, gradient_high) in pairwise(grid)
        if gradient_low > 0 >= gradient_high
    ]
    strength = max([*local_maxima, MIN_STRENGTH, MAX_STRENGTH], key=log_likelihood)
    return fit_rate(strength), strength


def _find_maximum(gradient: Callable[[float], float], low: float, high: float) -> float:
    """Find the root of a decreasing ``gradient`` between positive bounds by log-scale bisection."""
    while high > low * (1 + 1e-10):
        midpoint = math.sqrt(low * high)
        low, high = (midpoint, high) if gradient(midpoint) > 0 else (low, midpoint)
    return math.sqrt(low * high)


def _digamma(x: Column) -> Column:
    """Approximate digamma using its asymptotic series at ``x + 10`` and its recurrence relation."""
    shifted = x + 10
    inv_square = 1 / (shifted * shifted)
    tail = inv_square * (
        1 / 12 - inv_square * (1 / 120 - inv_square * (1 / 252 - inv_square / 240))
    )
    return (
        log(shifted) - 0.5 / shifted - tail - sum(1 / (x + step) for step in range(10))
    )
