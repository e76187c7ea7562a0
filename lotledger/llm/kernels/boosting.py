"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from lotledger.llm.kernels.logistic import sigmoid

BINS = 64
LEAF_L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Attributes:
        features: Split feature index of each internal node.
        thresholds: Split thresholds. Larger values go to the right child. Infinity marks a node that does not split.
        leaves: Each leaf's contribution to the log-odds.
        base: Initial log-odds, before any tree is applied.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorised over rows and trees, one level at a time."""
        tree_ids = np.arange(len(self.features))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.base + self.leaves[tree_ids, nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using feature quantiles as the candidate splits."""
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    trees = trees if len(rows) else 0
    num_internal = (1 << depth) - 1
    shape = (trees, num_internal)
    model = BoostedTrees(
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((trees, num_internal + 1)),
        base,
    )
    if not trees:
        return model
    bin_edges = np.array([_bin_edges(column) for column in rows.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)],
        np.uint8,
    )

    log_odds = np.full(len(rows), base)
    row_indices = np.arange(len(rows))
    for tree in range(trees):
        probs = sigmoid(log_odds)
        residuals, hessians, node = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(len(rows), np.intp),
        )
        for num_nodes in (1 << level for level in range(depth)):
            feature, split_bin = _best_splits(
                binned, node, num_nodes, residuals, hessians
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], row_indices] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, values, num_internal + 1)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = rate * residual_sum / (hessian_sum + LEAF_L2_PENALTY)
        log_odds += model.leaves[tree, node]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next larger value. The last edge is infinite."""
    values = np.append(np.sort(column), np.inf)
    quantiles = values[np.arange(1, BINS + 1) * (len(column) - 1) // BINS]
    return (quantiles + values[np.searchsorted(values, quantiles, "right")]) / 2


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
):
    """Return the best feature and last left-child bin per node in a level, or the final bin if no gain is positive."""
    hist_indices = binned + node * BINS
    left_residual, left_hessian = (
        np.array([np.bincount(idx, values, num_nodes * BINS) for idx in hist_indices])
        .reshape(-1, num_nodes, BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (
        left_hessian + LEAF_L2_PENALTY
    ) + right_residual**2 / (right_hessian + LEAF_L2_PENALTY)
    gains = np.where(
        np.minimum(left_hessian, right_hessian) >= MIN_LEAF_HESSIAN,
        gains - gains[..., -1:],
        0,
    )
    gains = gains.transpose(1, 0, 2).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, BINS - 1)
