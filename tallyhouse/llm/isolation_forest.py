"""Isolation forest (Liu, Ting and Zhou, 2008): detect outliers by how few random splits isolate them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row. The root is node 1, and node `i` has children `2i` and `2i + 1`.

    Unsplit nodes route every point left, so all traversals take the same number of steps. The leaf they reach
    stores the actual path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on a random subsample of `max_samples` points, or on all points if there are fewer."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = (n_trees, 2**max_depth)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            max(_average_path_length(sample_size), 1),
        )

        def split_node(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
            varying_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(varying_features):
                forest.path_lengths[
                    tree, (node << max_depth - depth) - 2**max_depth
                ] = depth + _average_path_length(len(samples))
                return
            feature = forest.features[tree, node] = varying_features[
                rng.integers(len(varying_features))
            ]
            threshold = forest.cuts[tree, node] = rng.uniform(
                samples[:, feature].min(), samples[:, feature].max()
            )
            split_node(
                tree, 2 * node, depth + 1, samples[samples[:, feature] <= threshold]
            )
            split_node(
                tree, 2 * node + 1, depth + 1, samples[samples[:, feature] > threshold]
            )

        for tree in range(n_trees):
            split_node(
                tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: near 1 for outliers, and 0.5 or less for inliers."""
        n_trees, n_leaves = self.cuts.shape
        tree_indices = np.arange(n_trees)
        nodes = np.ones((len(points), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(
                points, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.cuts[tree_indices, nodes])
        return 2 ** -(
            self.path_lengths[tree_indices, nodes - n_leaves].mean(axis=1)
            / self.usual_length
        )


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of additional random splits needed to isolate one of `n_samples` points."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (np.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )
