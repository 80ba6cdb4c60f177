"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays.

Every tree is complete, with node n's children at 2n + 1 and 2n + 2. A node that does not split has an
infinite threshold, so scoring takes the same ``depth`` vectorised steps for all rows and all trees.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    min_gain: float = 1.0


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class TreeEnsemble:
    """Concatenated node arrays of all trees. A row goes right if its ``feature`` value exceeds ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        roots = np.arange(0, len(self.feature), 2 ** (self.depth + 1) - 1)
        nodes = np.tile(roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = 2 * nodes - roots + 1 + goes_right
        return _logistic(self.prior + self.value[nodes].sum(axis=1))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return thresholds midway between adjacent distinct values: half at quantiles, half in the widest gaps."""
    values = np.unique(column)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    quantiles = np.quantile(column, np.linspace(0, 1, _BINS // 2), method="lower")
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: _BINS // 2 - 1]
    edges = midpoints[np.union1d(np.searchsorted(values, quantiles), widest_gaps)]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``[low, high]`` and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), low, high)
    return value, -value * (gradient + 0.5 * (hessian + _L2_PENALTY) * value)


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    derivatives: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit one tree and return its split features, thresholds, leaf values and predictions for the training rows."""
    n_nodes = 2 ** (config.depth + 1) - 1
    feature = np.zeros(n_nodes, np.int64)
    threshold = np.full(n_nodes, np.inf)
    value = np.zeros(n_nodes)
    predictions = np.empty(bins.shape[1])
    stack = [(0, np.arange(bins.shape[1]), -np.inf, np.inf)]
    while stack:
        node, rows, low, high = stack.pop()
        gradient, hessian = derivatives[:, rows]
        step, unsplit_gain = _newton_step(gradient.sum(), hessian.sum(), low, high)
        if node < n_nodes // 2:
            node_bins = bins[:, rows]
            histograms = [
                [np.bincount(column, weights, _BINS) for column in node_bins]
                for weights in (gradient, hessian, None)
            ]
            left = np.cumsum(histograms, axis=2)
            right = left[:, :, -1:] - left
            left_step, left_gain = _newton_step(left[0], left[1], low, high)
            right_step, right_gain = _newton_step(right[0], right[1], low, high)
            is_valid_split = np.minimum(left[2], right[2]) >= config.min_leaf_rows
            is_valid_split &= constraints[:, None] * (right_step - left_step) >= 0
            gain = np.where(
                is_valid_split, left_gain + right_gain - unsplit_gain, -np.inf
            )
            best_split = column, split_bin = np.unravel_index(gain.argmax(), gain.shape)
            if gain[best_split] > config.min_gain:
                feature[node], threshold[node] = column, edges[best_split]
                # To enforce a monotonic constraint, the midpoint bounds one subtree from above and the other from below.
                midpoint = (left_step[best_split] + right_step[best_split]) / 2
                lower = (low, midpoint)
                upper = (midpoint, high)
                inherited = (low, high)
                bounds = {
                    1: (lower, upper),
                    -1: (upper, lower),
                    0: (inherited, inherited),
                }[constraints[column]]
                goes_right = node_bins[column] > split_bin
                stack += [
                    (2 * node + 1, rows[~goes_right], *bounds[0]),
                    (2 * node + 2, rows[goes_right], *bounds[1]),
                ]
                continue
        while node < n_nodes // 2:
            node = 2 * node + 1
        value[node] = predictions[rows] = config.learning_rate * step
    return feature, threshold, value, predictions


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig,
) -> TreeEnsemble:
    """Fit an ensemble with logistic loss and per-feature monotonic ``constraints`` (1: non-decreasing, -1: non-increasing).

    Empty training data produces an ensemble with no trees that always predicts 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    trees = [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if len(labels):
        edges = np.array([_bin_edges(column) for column in features.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)],
            np.uint8,
        )
        margins = np.full(len(labels), prior)
        for _ in range(config.n_trees):
            probabilities = _logistic(margins)
            derivatives = np.array(
                [probabilities - labels, probabilities * (1 - probabilities)]
            )
            *tree, tree_predictions = _grow_tree(
                bins, edges, derivatives, constraints, config
            )
            trees.append(tree)
            margins += tree_predictions
    return TreeEnsemble(
        *map(np.concatenate, zip(*trees, strict=True)), config.depth, prior
    )
