"""A generalised additive model with pairwise interactions (GA2M), following Lou, Caruana, Gehrke and Hooker.

Features are binned, and the log-odds are a sum of lookup tables: one per feature, and one per
selected feature pair. The tables are trained by cyclic gradient boosting of shallow trees. Each tree
uses only one table's features, so the contribution is shared among correlated features.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class AdditiveSettings:
    """Hyperparameters. Each cycle adds one depth-two tree per term; ``l2`` shrinks leaves with few samples."""

    bins: int = 128
    pair_bins: int = 16
    cycles: int = 80
    pairs: int = 6
    pair_cycles: int = 20
    learning_rate: float = 0.03
    l2: float = 3.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds, with one axis for each of its ``features``, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialised term. ``edges`` holds the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            tuple(features),
            term_edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. ``examples`` is the number of training examples."""

    intercept: float
    terms: tuple[Term, ...]
    examples: int

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the interactions that best explain the residuals. Labels must be in [0, 1]."""
    intercept = math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    if not len(labels):
        return AdditiveModel(intercept, (), 0)
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_edges(column, bins) for column in values.T]
        for bins in (settings.bins, settings.pair_bins)
    )

    main_terms = [
        Term.blank([feature], main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_terms, values, labels, log_odds, settings.cycles, settings)

    def estimate_gain(term: Term) -> float:
        return _fit_depth_two_tree(
            _build_histogram(term, term.cells(values), labels, log_odds), settings.l2
        )[0]

    pair_terms = [
        Term.blank(pair, pair_edges)
        for pair in itertools.combinations(range(len(pair_edges)), 2)
    ]
    pair_terms = sorted(pair_terms, key=estimate_gain, reverse=True)[: settings.pairs]
    _boost(pair_terms, values, labels, log_odds, settings.pair_cycles, settings)
    return AdditiveModel(intercept, (*main_terms, *pair_terms), len(labels))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(column)
    lower_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(num_bins) / num_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    settings: AdditiveSettings,
) -> None:
    """Boost the terms round-robin, updating their tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(values)) for term in terms]
    for term, cells in term_cells * cycles:
        step = (
            settings.learning_rate
            * _fit_depth_two_tree(
                _build_histogram(term, cells, labels, log_odds), settings.l2
            )[1]
        )
        term.table[...] += step
        log_odds += step.take(cells)


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log loss residuals and Hessians per table cell, stacked along a new last axis."""
    probabilities = _sigmoid(log_odds)
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_depth_two_tree(histogram: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree to a histogram and return its gain and the Newton step for each cell."""
    if histogram.ndim == 2:
        split_index = int(_compute_split_gains(histogram, l2).argmax()) + 1
        gains, steps = zip(
            *(
                _fit_stump(child, l2)
                for child in np.split(histogram, [split_index])
                if len(child)
            )
        )
        return sum(gains), np.concatenate(steps)
    (gain, step), (transposed_gain, transposed_step) = _fit_interaction_tree(
        histogram, l2
    ), _fit_interaction_tree(histogram.swapaxes(0, 1), l2)
    return (
        (gain, step)
        if gain >= transposed_gain
        else (transposed_gain, transposed_step.T)
    )


def _fit_interaction_tree(histogram: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on the first axis, then splits each child on the second.

    The splits are chosen jointly, since a pure interaction shows no gain from the first split alone.
    """
    cumulative = histogram.cumsum(axis=0)
    split_index = int(
        (
            _compute_split_gains(cumulative, l2).max(axis=1)
            + _compute_split_gains(cumulative[-1] - cumulative, l2).max(axis=1)
        ).argmax()
    )
    gains, steps = zip(
        _fit_stump(cumulative[split_index], l2),
        _fit_stump(cumulative[-1] - cumulative[split_index], l2),
    )
    return sum(gains), np.repeat(
        steps, [split_index + 1, len(histogram) - split_index - 1], axis=0
    )


def _compute_split_gains(histogram: np.ndarray, l2: float) -> np.ndarray:
    """Compute the gain of splitting after each bin of the last binned axis. The last entry means no split."""
    left = histogram.cumsum(axis=-2)
    return sum(
        side[..., 0] ** 2 / (side[..., 1] + l2)
        for side in (left, left[..., -1:, :] - left)
    )


def _fit_stump(histogram: np.ndarray, l2: float) -> tuple[float, np.ndarray]:
    gains = _compute_split_gains(histogram, l2)
    split_index = int(gains.argmax()) + 1
    leaf_values = [
        side[:, 0].sum() / (side[:, 1].sum() + l2)
        for side in (histogram[:split_index], histogram[split_index:])
    ]
    return float(gains.max()), np.repeat(
        leaf_values, [split_index, len(histogram) - split_index]
    )
