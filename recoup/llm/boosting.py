"""Gradient-boosted trees for binary classification (Friedman, 2001), and isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored in heap order. A node without a split routes all rows to its left child."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), int)
        row_indices = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (rows[row_indices, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> "BoostedTrees":
        """Fit the ensemble with histogram-based split finding. Each tree takes a Newton step on the log loss."""
        bin_edges = np.array([_compute_split_thresholds(column) for column in rows.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, rows.T, strict=True)
            ]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins, trees = np.full(len(rows), prior), []
        for _ in range(rounds):
            probs = 1 / (1 + np.exp(-margins))
            trees.append(
                _grow_tree(
                    bins,
                    bin_edges,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += trees[-1].predict(rows)
        return cls(prior, tuple(trees))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing least-squares mapping from margins to probabilities, linearly interpolated between steps."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit the curve with the pool adjacent violators algorithm. Empty input gives a constant 0."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for upper, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts, strict=True
        ):
            lower = upper
            while pools and pools[-1][2] / pools[-1][3] >= positives / count:
                lower, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((lower, upper, positives, count))
        points = {
            margin: positives / count
            for *bounds, positives, count in pools
            for margin in bounds
        } or {0.0: 0.0}
        return cls(np.array(list(points)), np.array(list(points.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, sampled more densely at the low end and padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if (num_excess := len(midpoints) - _NUM_BINS + 1) > 0:
        midpoints = midpoints[
            (np.linspace(0, 1, _NUM_BINS - 1) ** 2 * num_excess).astype(int)
            + range(_NUM_BINS - 1)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level by level, splitting all nodes of a level at once."""
    nodes = np.zeros(len(residuals), int)
    features = []
    thresholds = []
    for level in range(depth):
        node_bins = nodes * _NUM_BINS + bins
        histograms = [
            [
                np.bincount(indices, weights, 2**level * _NUM_BINS)
                for indices in node_bins
            ]
            for weights in (residuals, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), 2**level, _NUM_BINS))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        total = left[..., -1:]
        gains = _leaf_score(left) + _leaf_score(total - left) - _leaf_score(total)
        gains = np.where(
            np.minimum(left[2], total[2] - left[2]) >= _MIN_LEAF_ROWS, gains, 0
        ).reshape(2**level, -1)
        split_feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
        split_bin[gains.max(axis=1) < _MIN_GAIN] = _NUM_BINS - 1
        features.append(split_feature)
        thresholds.append(bin_edges[split_feature, split_bin])
        nodes = 2 * nodes + (
            bins[split_feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
    leaf_values = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _L2_REGULARIZATION
    )
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        learning_rate * leaf_values,
    )


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)
