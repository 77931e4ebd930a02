"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are an intercept plus one lookup table value per feature and per selected feature pair.
The tables are learned by cyclic boosting: for each term in turn, a shallow tree is fitted to the
residuals using only that term's bins, scaled by the learning rate and added to the term's table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 12
LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to limit the update from a leaf of just a few mislabelled samples.
L2_REGULARISATION = 1.0
# Minimum gain per tree, measured as twice the log-likelihood improvement: the AIC penalty for one parameter.
MIN_GAIN = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(X)) for term in self.terms),
            np.full(len(X), self.intercept),
        )

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(X))


# A tree is grown from per-bin gradient and Hessian sums, stacked on the first axis.
TreeGrower = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARISATION)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the best split along the last axis and return its gain and each bin's leaf value."""
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = left[0] * _leaf_value(left) + right[0] * _leaf_value(right)
    split = gains.argmax(axis=-1, keepdims=True)
    left_value, right_value = (
        np.take_along_axis(_leaf_value(side), split, axis=-1) for side in (left, right)
    )
    return gains.max(axis=-1), np.where(
        np.arange(sums.shape[-1]) <= split, left_value, right_value
    )


def _fit_two_level_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best depth-2 tree that splits the root on the first feature and each child on the second."""
    left = sums.cumsum(axis=1)
    (left_gain, left_values), (right_gain, right_values) = _best_splits(
        left
    ), _best_splits(left[:, -1:] - left)
    split = (left_gain + right_gain).argmax()
    is_left = np.arange(sums.shape[1])[:, None] <= split
    return left_gain[split] + right_gain[split], np.where(
        is_left, left_values[split], right_values[split]
    )


def _fit_feature_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a single-feature tree with up to four leaves by pairing the feature with itself."""
    gain, values = _fit_two_level_tree(sums[:, :, None] * np.eye(sums.shape[1]))
    return gain, values.diagonal()


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    (gain, values), (swapped_gain, swapped_values) = _fit_two_level_tree(
        sums
    ), _fit_two_level_tree(sums.swapaxes(1, 2))
    return (gain, values) if gain >= swapped_gain else (swapped_gain, swapped_values.T)


def _build_histograms(
    bin_indices: np.ndarray, shape: tuple[int, ...], grad_hess: Sequence[np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(bin_indices, weights, np.prod(shape)).reshape(shape)
            for weights in grad_hess
        ]
    )


def _gradients_and_hessians(
    y: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = sigmoid(log_odds)
    return y - probabilities, probabilities * (1 - probabilities)


def _boost(
    terms: list[Term],
    fit_tree: TreeGrower,
    X: np.ndarray,
    y: np.ndarray,
    base_log_odds: np.ndarray,
    cycles: int,
) -> None:
    """Update the terms' tables in place for up to ``cycles`` rounds, stopping early if no tree reaches ``MIN_GAIN``."""
    term_bins = [term.cells(X) for term in terms]
    log_odds = base_log_odds.copy()
    grad_hess = _gradients_and_hessians(y, log_odds)
    for _ in range(cycles):
        improved = False
        for term, bin_indices in zip(terms, term_bins):
            gain, values = fit_tree(
                _build_histograms(bin_indices, term.table.shape, grad_hess)
            )
            if gain >= MIN_GAIN:
                term.table[...] += LEARNING_RATE * values
                log_odds += (LEARNING_RATE * values).take(bin_indices)
                grad_hess = _gradients_and_hessians(y, log_odds)
                improved = True
        if not improved:
            return


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _quantile_edges(X: np.ndarray, num_bins: int) -> list[np.ndarray]:
    return list(
        map(np.unique, np.quantile(X, np.arange(1, num_bins) / num_bins, axis=0).T)
    )


def fit_additive_model(
    X: np.ndarray, y: np.ndarray, *, pairs: int = 8, cycles: int = 80
) -> AdditiveModel:
    """Fit the model to feature matrix ``X`` and 0/1 labels ``y``. With no training data, it always predicts 0.5."""
    intercept = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if len(y) == 0:
        return AdditiveModel(intercept, [])
    feature_edges = _quantile_edges(X, FEATURE_BINS)
    pair_edges = _quantile_edges(X, PAIR_BINS)
    main_effects = [
        _empty_term((feature,), feature_edges) for feature in range(X.shape[1])
    ]
    _boost(main_effects, _fit_feature_tree, X, y, np.full(len(X), intercept), cycles)

    log_odds = AdditiveModel(intercept, main_effects).log_odds(X)
    grad_hess = _gradients_and_hessians(y, log_odds)
    bins = list(map(np.searchsorted, pair_edges, X.T))

    def score_interaction(term: Term) -> float:
        bin_indices = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return _fit_interaction_tree(
            _build_histograms(bin_indices, term.table.shape, grad_hess)
        )[0]

    candidates = (
        _empty_term(pair, pair_edges) for pair in combinations(range(X.shape[1]), 2)
    )
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    _boost(interactions, _fit_interaction_tree, X, y, log_odds, cycles)
    return AdditiveModel(intercept, [*main_effects, *interactions])
