"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of terms, each a lookup table over the bins of one or two features. The tables are fitted by
cyclic gradient boosting: each in turn is updated with a shallow tree fitted to the residuals and scaled by the
learning rate.
"""

from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1
_L2_PENALTY = 5.0


class AdditiveModel(NamedTuple):
    """Bin ``edges`` per feature and a log-odds table per term (a tuple of zero, one or two feature indices)."""

    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(num_features, num_samples)``."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``features``."""
        bin_indices = self.bins(features)
        contributions = (
            table[tuple(bin_indices[list(term)])] for term, table in self.tables.items()
        )
        return _logistic(sum(contributions, np.zeros(len(features))))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_bins: int = 48,
    num_rounds: int = 60,
    pairs: int = 6,
) -> AdditiveModel:
    """Fit a main effect per feature, then the top ``pairs`` pairwise interactions ranked by gain on the residuals.

    Labels range from 0 to 1. With no training samples, the model predicts 0.5.
    """
    quantiles = np.linspace(0, 1, num_bins + 1)[1:-1]
    edges = [
        np.unique(np.quantile(values, quantiles)) if len(values) else values
        for values in features.T
    ]
    model = AdditiveModel(
        edges, {(): np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))}
    )
    bin_indices = model.bins(features)
    logits = np.full(len(labels), model.tables[()])

    def get_cell_indices(term: tuple[int, ...]) -> np.ndarray:
        return np.ravel_multi_index(bin_indices[list(term)], (num_bins,) * len(term))

    def build_histograms(term: tuple[int, ...], cell_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradients and Hessians of the loss in each cell of the term's table."""
        probs = _logistic(logits)
        shape = (num_bins,) * len(term)
        sums = [
            np.bincount(cell_indices, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[tuple[int, ...]], rounds: int) -> None:
        cell_indices_by_term = {term: get_cell_indices(term) for term in terms}
        for term in terms * rounds:
            fit_tree = _fit_univariate_tree if len(term) == 1 else _fit_interaction_tree
            update = _LEARNING_RATE * fit_tree(
                build_histograms(term, cell_indices_by_term[term])
            )
            model.tables[term] = model.tables.get(term, 0) + update
            logits[:] += update.ravel()[cell_indices_by_term[term]]

    boost([(feature,) for feature in range(len(edges))], num_rounds)
    all_pairs = combinations(range(len(edges)), 2)
    pair_gains = {
        pair: _quadrant_gains(build_histograms(pair, get_cell_indices(pair))).max()
        for pair in all_pairs
    }
    boost(sorted(pair_gains, key=pair_gains.get, reverse=True)[:pairs], num_rounds // 3)
    return model


def _fit_univariate_tree(sums: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    boundaries = [0, sums.shape[1]]
    for _ in range(leaves - 1):
        gains = np.zeros(sums.shape[1])
        for start, end in pairwise(boundaries):
            left_sums = sums[:, start:end].cumsum(axis=1)
            gains[start:end] = (
                _gain(left_sums)
                + _gain(left_sums[:, -1:] - left_sums)
                - _gain(left_sums[:, -1])
            )
        boundaries = sorted({*boundaries, gains.argmax() + 1})
    neg_gradient, hessian = np.add.reduceat(sums, boundaries[:-1], axis=1)
    return np.repeat(neg_gradient / (hessian + _L2_PENALTY), np.diff(boundaries))


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Split on the first feature, then split each branch on the second, and return the leaf value for each cell."""
    split_index = _quadrant_gains(sums).max(axis=1).argmax() + 1
    nodes = np.split(sums, [split_index], axis=1)
    return np.vstack(
        [
            np.tile(
                _fit_univariate_tree(node.sum(axis=1), leaves=2), (node.shape[1], 1)
            )
            for node in nodes
        ]
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain of a four-quadrant split at each candidate pair of split points."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
