"""A generalised additive model with pairwise interactions, for labels in [0, 1].

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013. Features
are binned, and each term is a lookup table over the bins of one or two features. Training uses cyclic gradient
boosting with shallow trees and a low learning rate, so that contributions are spread across correlated features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian to shrink updates for leaves with few rows.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: `rounds` passes over main effects, then `pair_rounds` over the top `pairs` interactions."""

    rounds: int = 60
    pair_rounds: int = 30
    pairs: int = 8
    learning_rate: float = 0.04
    bins: int = 64
    pair_bins: int = 16
    leaves: int = 3


@dataclass(frozen=True)
class Term:
    """A model term: `table` holds the log-odds contribution for each cell of `features` binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(feature_edges, matrix[:, feature])
            for feature, feature_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the model to a feature matrix with one row per label. With no training rows, it always predicts 0.5."""
        intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        if not len(labels):
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)

        def boost(
            terms: list[Term],
            num_rounds: int,
            fit_tree: Callable[[np.ndarray, np.ndarray], np.ndarray],
        ) -> None:
            cells_by_term = [term.cells(matrix) for term in terms]
            for _ in range(num_rounds):
                for term, cells in zip(terms, cells_by_term):
                    step = config.learning_rate * fit_tree(
                        *_histograms(cells, term.table.shape, labels, log_odds)
                    )
                    term.table[...] += step
                    log_odds[...] += step.ravel()[cells]

        edges = [_bin_edges(column, config.bins) for column in matrix.T]
        main_effects = [
            Term.empty((feature,), edges) for feature in range(matrix.shape[1])
        ]
        boost(
            main_effects,
            config.rounds,
            lambda slope, curvature: _fit_single_feature_tree(
                slope, curvature, config.leaves
            ),
        )
        interactions = _select_interaction_terms(matrix, labels, log_odds, config)
        boost(interactions, config.pair_rounds, _fit_interaction_tree)
        return cls(intercept, (*main_effects, *interactions))

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions as an array of shape (rows, terms)."""
        term_scores = np.zeros((len(matrix), len(self.terms)))
        for term_index, term in enumerate(self.terms):
            term_scores[:, term_index] = term.table.ravel()[term.cells(matrix)]
        return term_scores

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return _logistic(self.intercept + self.contributions(matrix).sum(axis=1))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _histograms(
    cells: np.ndarray, shape: tuple, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient (slope) and Hessian (curvature) of the log-likelihood, summed per cell."""
    probability = _logistic(log_odds)
    num_cells = int(np.prod(shape))
    return [
        np.bincount(cells, weights, num_cells).reshape(shape)
        for weights in (labels - probability, probability * (1 - probability))
    ]


def _gain(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope**2 / (curvature + _L2_PENALTY)


def _split_gains(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the total gain of both leaves for a split after each bin on the last axis. The last entry is unsplit."""
    slope = slope.cumsum(-1)
    curvature = curvature.cumsum(-1)
    return _gain(slope, curvature) + _gain(
        slope[..., -1:] - slope, curvature[..., -1:] - curvature
    )


def _newton_steps(
    slope: np.ndarray, curvature: np.ndarray, leaves: Sequence
) -> np.ndarray:
    """Compute each leaf's Newton step and assign it to every cell in that leaf."""
    steps = np.zeros(slope.shape)
    for leaf in leaves:
        steps[leaf] = slope[leaf].sum() / (curvature[leaf].sum() + _L2_PENALTY)
    return steps


def _fit_single_feature_tree(
    slope: np.ndarray, curvature: np.ndarray, max_leaves: int
) -> np.ndarray:
    """Fit a tree over one feature's bins, greedily choosing the best split at each step."""

    def find_best_split(start: int, end: int) -> tuple[float, int]:
        gains = _split_gains(slope[start:end], curvature[start:end])
        return gains.max() - gains[-1], start + int(gains.argmax()) + 1

    splits = [0, len(slope)]
    for _ in range(max_leaves - 1):
        splits = sorted({*splits, max(map(find_best_split, splits, splits[1:]))[1]})
    return _newton_steps(slope, curvature, list(map(slice, splits, splits[1:])))


def _fit_interaction_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best depth-2 tree that splits on one of two features, then splits each child on the other."""

    def fit_rows_first(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        prefix_sums = slope.cumsum(0), curvature.cumsum(0)
        upper_gains = _split_gains(*prefix_sums)
        lower_gains = _split_gains(*(sums[-1] - sums for sums in prefix_sums))
        row = int((upper_gains.max(1) + lower_gains.max(1)).argmax())
        children = [
            (slice(row + 1), int(upper_gains[row].argmax()) + 1),
            (slice(row + 1, None), int(lower_gains[row].argmax()) + 1),
        ]
        leaves = [
            (rows, columns)
            for rows, split in children
            for columns in (slice(split), slice(split, None))
        ]
        return _newton_steps(slope, curvature, leaves)

    trees = fit_rows_first(slope, curvature), fit_rows_first(slope.T, curvature.T).T
    return max(trees, key=lambda steps: (steps * slope).sum())


def _select_interaction_terms(
    matrix: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return empty terms for the feature pairs where a single tree best explains the main-effect residuals."""
    edges = [_bin_edges(column, config.pair_bins) for column in matrix.T]
    bin_indices = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, matrix.T)
    ]

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bin_indices[feature] for feature in term.features], term.table.shape
        )
        slope, curvature = _histograms(cells, term.table.shape, labels, log_odds)
        return (_fit_interaction_tree(slope, curvature) * slope).sum()

    candidates = [
        Term.empty(pair, edges) for pair in combinations(range(matrix.shape[1]), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: config.pairs]
