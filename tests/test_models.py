"""Tests that fitted models match brute-force results or beat a baseline on holdout sales."""

import itertools
import math
import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import make_cleaned_sales, enriched, make_cleaned_catalog, make_sale
from tests.support import to_multiset, connect, values
from tillhouse.expected_sql import expected_sql
from tillhouse.models import (
    event_effects,
    k_means,
    payments,
    queries,
    return_risk,
    segments,
    shrinkage,
)
from tillhouse.operators.queries import sales_cleaned, sku_details_cleaned


def table(data_dir: str, name: str) -> pd.DataFrame:
    return connect(data_dir).sql(expected_sql(name)).df()


def load_daily_measure(data_dir: str, measure: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return a measure summed by date and product family, and a boolean mask of event days."""
    sales = table(data_dir, "sales_enriched")
    event_votes = (
        sales.is_event_day.map({True: 1, False: -1}).groupby(sales.sale_date).sum()
    )
    by_family = sales.pivot_table(measure, "sale_date", "product_family", "sum")
    return by_family.reindex(event_votes.index).fillna(0), event_votes.to_numpy() > 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lift_intervals_match_larger_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    revenue, is_event = load_daily_measure(data_dir, "total_revenue")
    intervals = queries.event_revenue_lift_interval(spark, data_dir).collect()
    assert sorted(row.product_family for row in intervals) == list(revenue.columns)
    resample = np.random.default_rng(99).choice
    for row in intervals:
        event, other = (
            revenue[row.product_family].to_numpy()[mask]
            for mask in (is_event, ~is_event)
        )
        event_means, other_means = (
            resample(days, (20_000, len(days))).mean(axis=1) for days in (event, other)
        )
        assert (row.event_days, row.other_days) == (len(event), len(other))
        if not other.sum():
            assert row[3:] == (None, None, None)
            continue
        bounds = np.percentile(
            event_means[other_means != 0] / other_means[other_means != 0],
            [1, 5, 95, 99],
        )
        assert row.lift_ratio == pytest.approx(event.mean() / other.mean())
        assert (
            bounds[0] <= row.lift_low <= bounds[1]
            and bounds[2] <= row.lift_high <= bounds[3]
        )


def test_event_effects_are_null_without_event_days(spark):
    sales = enriched(
        spark, [make_sale(), make_sale(event_flag="1"), make_sale("2024-03-02")]
    )
    interval = event_effects.revenue_lift_interval(sales)
    assert interval.collect() == [("Charger", 0, 2, None, None, None)]
    assert event_effects.event_demand_model(sales).collect() == [
        ("Charger", 3, 0, None)
    ]


def fit_ipf_multiplier(
    counts, months, weekdays, is_event, exposure=1.0, iterations=3000
) -> float:
    """Estimate the event multiplier by iterative proportional fitting of the marginal totals."""
    fitted = np.ones(len(counts)) * exposure
    multiplier = 1.0
    for _ in range(iterations):
        for groups in (months, weekdays):
            target = np.bincount(groups, counts)
            current = np.bincount(groups, fitted)
            fitted *= np.divide(
                target, current, out=np.zeros(len(current)), where=current > 0
            )[groups]
        scale = counts[is_event].sum() / fitted[is_event].sum()
        fitted[is_event] *= scale
        multiplier *= scale
    return multiplier


def test_event_multipliers_match_proportional_fitting(spark, small_dir):
    counts, is_event = load_daily_measure(small_dir, "units_sold")
    months = pd.factorize(counts.index.to_period("M"))[0]
    weekdays = counts.index.weekday.to_numpy()
    actual = {
        row[0]: row[1:]
        for row in queries.event_demand_model(spark, small_dir).collect()
    }
    assert actual == {
        family: (
            units.sum(),
            units[is_event].sum(),
            pytest.approx(
                fit_ipf_multiplier(units.to_numpy(), months, weekdays, is_event), 1e-8
            ),
        )
        for family, units in counts.items()
    }


@pytest.mark.parametrize(
    "cells, expected",
    [
        ({(0, 0, 0): 4, (0, 0, 1): 12}, 3.0),
        ({(0, 0, 0): 1, (0, 0, 1): 10**9}, 1e9),
        ({(0, 0, 0): 4, (0, 0, 1): 12, (1, 0, 0): 0, (1, 1, 0): 5, (2, 2, 1): 0}, 3.0),
        ({(0, 0, 0): 2, (0, 1, 0): 4, (1, 0, 0): 3, (1, 1, 1): 30}, 5.0),
        ({(0, 0, 0): 4, (0, 0, 1): 0}, None),
        ({(0, 0, 0): 0, (0, 0, 1): 4, (1, 1, 0): 9}, None),
        ({(0, 0, 0): 4, (0, 1, 1): 9, (1, 0, 0): 2, (1, 1, 1): 7}, None),
        ({(0, 0, 0): 2, (0, 1, 0): 0, (1, 0, 0): 3, (1, 1, 1): 30}, None),
    ],
)
def test_event_multiplier_is_none_unless_identifiable(cells, expected):
    sales, days = np.zeros((2, 3, 7, 2))
    for month_weekday_event, units in cells.items():
        sales[month_weekday_event], days[month_weekday_event] = units, 1
    assert event_effects.event_multiplier(sales, days) == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_fitted_prior_maximizes_likelihood(spark, request, folder):
    rows = queries.return_rate_shrinkage(
        spark, request.getfixturevalue(folder)
    ).collect()
    ((rate, strength),) = {(row.prior_rate, row.prior_strength) for row in rows}

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(mean: float, concentration: float) -> float:
        a = mean * concentration
        b = (1 - mean) * concentration
        return sum(
            log_beta(a + row.returns, b + row.known_sales - row.returns)
            - log_beta(a, b)
            for row in rows
        )

    strengths = [1, 10, 1e3, 1e4, strength * 0.99, strength, min(strength * 1.01, 1e4)]
    grid = itertools.product(rate * np.array([0.9, 0.999, 1, 1.001, 1.1]), strengths)
    assert (
        log_likelihood(rate, strength)
        >= max(itertools.starmap(log_likelihood, grid)) - 1e-7
    )
    for row in rows:
        low, high = sorted([rate, row.returns / row.known_sales])
        assert low - 1e-12 <= row.shrunk_rate <= high + 1e-12


def test_prior_fit_is_exact_for_large_counts(spark):
    rng = np.random.default_rng(2)
    known_sales = rng.integers(10_000, 10**7, 5000)
    returned = rng.binomial(known_sales, rng.beta(2, 38, len(known_sales)))
    counts = pd.DataFrame(
        {"returned": returned, "kept": known_sales - returned, "known": known_sales}
    )
    terms = shrinkage.likelihood_terms(
        spark.createDataFrame(counts), list(map(col, counts))
    )
    rate, strength = shrinkage.fit_prior(*terms)
    assert (rate, strength) == pytest.approx((0.05, 40), rel=0.05)
    # These three derivatives, summed here with one term per sale, are equal at maximum likelihood.
    prior_params = {
        "returned": rate * strength,
        "kept": (1 - rate) * strength,
        "known": strength,
    }
    derivatives = [
        np.cumsum(1 / (param + np.arange(10**7)))[counts[name] - 1].sum()
        for name, param in prior_params.items()
    ]
    assert derivatives == pytest.approx([derivatives[0]] * 3, rel=1e-10)


@pytest.mark.parametrize(
    "flags_by_city, prior",
    [
        (["00", "0"], (None, None)),
        (["11", "1"], (None, None)),
        (["1", "0"], (None, None)),
        # With three non-returned sales per return, the beta parameters a and b satisfy 3a = b + 1.
        (["0001", "0001", "0001"], (10_001 / 40_000, 10_000)),
        (["1111", "0000"], (0.5, 1)),
    ],
)
def test_prior_fit_handles_boundary_cases(spark, flags_by_city, prior):
    cities = enumerate(flags_by_city)
    sales = [
        make_sale(city=str(city), return_flag=flag)
        for city, flags in cities
        for flag in flags
    ]
    row = shrinkage.return_rate_shrinkage(enriched(spark, sales)).first()
    assert (row.prior_rate, row.prior_strength) == pytest.approx(prior)


def segment_cost(cities: pd.DataFrame, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return a clustering's weighted squared error and each city's distance to every centroid."""
    points = cities[list(segments.SHARE_FEATURES)].to_numpy()
    weights = cities.transactions.to_numpy()
    member_weights = np.eye(labels.max() + 1)[labels].T * weights
    centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return weights @ distances[np.arange(len(points)), labels] ** 2, distances


def test_segments_match_brute_force_optimum(spark):
    choose = random.Random(4).choice
    sales = [
        make_sale(
            city=str(city),
            channel=choose(["online", "instore"]),
            payment_method=choose(methods),
        )
        for city in range(7)
        for methods in [["cash", "card", "cod", "bt", None]] * choose([1, 3, 20])
    ]
    cities = segments.city_segments(make_cleaned_sales(spark, sales)).toPandas()
    assignments = (
        g for g in itertools.product([0], *[range(4)] * 6) if len(set(g)) == 4
    )
    min_cost = min(segment_cost(cities, np.array(labels))[0] for labels in assignments)
    assert (cities.transactions * cities.distance**2).sum() == pytest.approx(min_cost)


def test_k_means_is_near_optimal_with_skewed_weights():
    rng = np.random.default_rng(0)
    assignments = np.eye(4)[
        [g for g in itertools.product([0], *[range(4)] * 7) if len(set(g)) == 4], :
    ]
    for _ in range(100):
        points = rng.random((8, 5))
        weights = np.round(10 ** rng.uniform(0, 4, 8))
        cluster_weights = np.einsum("gnk,n->gk", assignments, weights)
        moments = np.einsum("gnk,nd->gkd", assignments, weights[:, None] * points)
        costs = weights @ (points**2).sum(axis=1) - (
            (moments**2).sum(axis=2) / cluster_weights
        ).sum(axis=1)
        counts = np.column_stack([weights, weights[:, None] * points])
        aggregate_fn = partial(k_means.tally, np.round(counts * 2**20).astype(int))
        assert k_means.fit_centres(aggregate_fn, 4, 5)[0] / 2**20 <= 1.05 * costs.min()


def test_rare_outlier_cities_get_separate_segment(spark):
    # Three large clusters and three outlier cities, with features given as counts per 60 sales.
    rng = np.random.default_rng(1)
    labels = np.append(rng.integers(3, size=9000), [3, 3, 3])
    centroids = np.array([[5, 40, 5, 5], [30, 5, 40, 5], [55, 5, 5, 40], [57, 3, 3, 3]])
    counts = pd.DataFrame(centroids[labels] + rng.integers(-3, 4, (len(labels), 4)))
    sales = (
        spark.createDataFrame(
            counts.reset_index(), ["city", "online", "cash", "card", "cod"]
        )
        .selectExpr("*", "explode(sequence(0, if(city < 9000, 59, 59999))) AS number")
        .selectExpr(
            "city",
            "if(number % 60 < online, 'Online', 'In-Store') AS channel",
            """CASE WHEN number % 60 < cash THEN 'Cash' WHEN number % 60 < cash + card THEN 'Card'
            WHEN number % 60 < cash + card + cod THEN 'COD'
            ELSE 'Bank Transfer' END payment_method""",
        )
    )
    cities = segments.city_segments(sales).orderBy("city").toPandas()
    assert len(cities.drop_duplicates(list(segments.SHARE_FEATURES))) > 4096
    assert (cities.transactions * cities.distance**2).sum() <= 1.1 * segment_cost(
        cities, labels
    )[0]


def test_assigns_each_city_to_nearest_centroid(spark, data_dir):
    sales = sales_cleaned(spark, data_dir)
    result = segments.city_segments(sales)
    cities = result.toPandas()
    _, distances = segment_cost(cities, cities.segment.to_numpy() - 1)
    assert sorted(set(cities.segment)) == [1, 2, 3, 4]
    assert np.allclose(cities.distance, distances.min(axis=1))
    repartitioned_result = segments.city_segments(sales.repartition(3, "sku"))
    assert to_multiset(repartitioned_result) == to_multiset(result)


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    sales = [
        make_sale(city="A"),
        make_sale(city="B"),
        make_sale(city="B"),
        make_sale(city="C", channel="instore"),
    ]
    cities = segments.city_segments(make_cleaned_sales(spark, sales)).orderBy("city")
    assert values(cities, "segment", "distance") == [(2, 0.0), (2, 0.0), (1, 0.0)]


def test_return_risk_beats_channel_baseline_on_holdout_year(spark, data_dir):
    sales = table(data_dir, "sales_cleaned").set_index("_row_id")
    is_holdout = sales.sale_year == sales.sale_year.max()
    scored = queries.return_risk_model(spark, data_dir).toPandas().set_index("_row_id")
    assert sorted(scored.index) == sorted(sales.index[is_holdout])
    assert scored.return_probability.between(0, 1, inclusive="neither").all()
    labeled = sales[is_holdout].dropna(subset="is_returned")

    def log_loss(probability: pd.Series) -> float:
        return -np.log(
            probability.where(labeled.is_returned.astype(bool), 1 - probability)
        ).mean()

    channel_rates = (
        sales[~is_holdout].groupby("channel").is_returned.mean().astype(float)
    )
    model_loss = log_loss(scored.return_probability[labeled.index])
    assert model_loss < 0.98 * log_loss(labeled.channel.map(channel_rates))


def test_holdout_labels_do_not_leak_into_return_model(spark, odd_dir):
    sales = sales_cleaned(spark, odd_dir)
    catalog = sku_details_cleaned(spark, odd_dir)
    model, holdout_year = return_risk.fit_with_holdout_year(sales, catalog)
    is_holdout = col("sale_year") == holdout_year
    flipped = sales.withColumn("is_returned", col("is_returned") != is_holdout)
    assert to_multiset(
        return_risk.fit_with_holdout_year(flipped, catalog)[0]
    ) == to_multiset(model)
    scored = return_risk.score_return_risk(sales, catalog, model)
    valid_scores = scored.where("return_probability > 0 AND return_probability < 1")
    assert valid_scores.count() == sales.count()


def test_return_risk_is_null_without_returns_in_training_data(spark):
    sales = make_cleaned_sales(
        spark, [make_sale("2023-01-01"), make_sale("2024-01-01", return_flag="1")]
    )
    model, _ = return_risk.fit_with_holdout_year(sales, make_cleaned_catalog(spark))
    scored = return_risk.score_return_risk(sales, make_cleaned_catalog(spark), model)
    assert values(scored, "return_probability") == [None, None]


def test_payment_imputation_is_as_accurate_as_mode_baseline(spark, data_dir):
    sales = table(data_dir, "sales_cleaned").set_index("_row_id")
    is_train = (sales.sale_year < sales.sale_year.max()) & (
        sales.payment_method != "Other"
    )
    predicted = (
        queries.payment_method_imputation(spark, data_dir)
        .toPandas()
        .set_index("_row_id")
    )
    assert sorted(predicted.index) == sorted(sales.index[~is_train])
    assert predicted.predicted_method.isin(payments.PAYMENT_METHODS).all()
    methods = sales[is_train].groupby(["city", "channel"]).payment_method
    modes = methods.agg(lambda group: group.mode()[0])
    holdout = sales[~is_train & (sales.payment_method != "Other")]
    baseline = holdout.join(modes.rename("guess"), on=["city", "channel"]).guess
    accuracy = (
        predicted.predicted_method[holdout.index] == holdout.payment_method
    ).mean()
    assert accuracy >= (baseline == holdout.payment_method).mean() - 0.005


def test_imputation_falls_back_to_channel_then_all_sales(spark):
    sales = [make_sale("2023-01-01", payment_method="cod")] * 2
    sales += [make_sale("2023-01-01", channel="instore", payment_method="cash")] * 3
    sales += [
        make_sale(city="Unseen"),
        make_sale(channel="kiosk"),
        make_sale("2023-01-01", payment_method=None),
    ]
    predicted = payments.impute_payment_methods(make_cleaned_sales(spark, sales))
    assert sorted(predicted.collect()) == [
        (6, "Card", "COD"),
        (7, "Card", "Cash"),
        (8, "Other", "COD"),
    ]
    untrained_result = payments.impute_payment_methods(
        make_cleaned_sales(spark, [make_sale()])
    )
    assert untrained_result.collect() == [(1, "Card", None)]
