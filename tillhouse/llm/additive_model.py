"""A generalised additive model with pairwise interactions for binary classification.

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn, so that contributions are spread across
correlated features (Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013).
Each table can be inspected or plotted independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS, _PAIR_BINS = 256, 16
_TREE_DEPTH = 2
_L2_PENALTY = 1.0


@dataclass
class Term:
    """A lookup ``table`` of log odds for one or two features, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier that sums ``intercept`` and ``terms`` to get the log odds of class 1."""

    intercept: float = 0.0
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 60,
    pairs: int = 8,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects, then the ``pairs`` interactions that best explain the residuals.

    With no training samples, the model always predicts a probability of 0.5.
    """
    if not len(samples):
        return AdditiveModel()
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(samples), intercept)

    def init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return Term(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def build_histogram(term: Term, bin_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the log loss in each bin."""
        probs = _sigmoid(log_odds)
        weights = labels - probs, probs * (1 - probs)
        sums = [np.bincount(bin_indices, weight, term.table.size) for weight in weights]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(terms: list[Term]) -> list[Term]:
        indices_by_term = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, bin_indices in zip(terms, indices_by_term):
                sums = build_histogram(term, bin_indices)
                tree = (
                    _fit_tree(sums, _TREE_DEPTH)
                    if term.table.ndim == 1
                    else _fit_interaction_tree(sums)[1]
                )
                term.table += learning_rate * tree
                log_odds[:] += learning_rate * tree.ravel()[bin_indices]
        return terms

    main_edges, pair_edges = (
        [_compute_bin_edges(column, num_bins) for column in samples.T]
        for num_bins in (_BINS, _PAIR_BINS)
    )
    main_effects = boost(
        [init_term((feature,), main_edges) for feature in range(len(main_edges))]
    )
    candidates = [
        init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    candidates.sort(
        key=lambda term: -_fit_interaction_tree(
            build_histogram(term, term.cells(samples))
        )[0]
    )
    return AdditiveModel(intercept, (*main_effects, *boost(candidates[:pairs])))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for the tails."""
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _newton_step(sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's L2-regularised Newton step from its gradient and Hessian sums."""
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.repeat(_newton_step(total), sums.shape[1])
    left_sums = sums.cumsum(axis=1)[:, :-1]
    gains = _gain(left_sums) + _gain(total - left_sums)
    # Splits across empty bins have equal gain. Choose the middle one to maximise the margin.
    best_splits = np.flatnonzero(gains == gains.max())
    split = 1 + best_splits[len(best_splits) // 2]
    return np.concatenate(
        [_fit_tree(sums[:, :split], depth - 1), _fit_tree(sums[:, split:], depth - 1)]
    )


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits two features once each. Return its gain and per-bin values."""
    upper_left = sums.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    leaves = [
        upper_left,
        upper - upper_left,
        left - upper_left,
        total - upper - left + upper_left,
    ]
    gains = sum(map(_gain, leaves))
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_newton_step(leaf[:, split_row, split_col]) for leaf in leaves]
    )
    row_indices, col_indices = np.indices(gains.shape)
    return (
        gains.max(),
        leaf_values[2 * (row_indices > split_row) + (col_indices > split_col)],
    )
