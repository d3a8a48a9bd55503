"""Gradient-boosted decision trees, trained with DataFrame aggregations and scored as a column expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import store

# L2 regularization added to each leaf's Hessian sum, so that leaves with few rows cannot take large values.
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: number of trees, maximum depth, learning rate and number of bins per feature."""

    trees: int = 10
    depth: int = 3
    rate: float = 0.5
    bins: int = 32


@dataclass
class Node:
    """A tree node: either a leaf with a `value`, or a split that routes rows with `feature` <= `cut` to `left`."""

    value: float = 0.0
    feature: str | None = None
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def sql(self, leaf_ids: dict[int, int] | None = None) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf ID if given `leaf_ids` keyed by `id(node)`."""
        if self.feature is None:
            return (
                f"{self.value!r}D"
                if leaf_ids is None
                else str(leaf_ids.get(id(self), -1))
            )
        return f"IF(`{self.feature}` <= {self.cut!r}D, {self.left.sql(leaf_ids)}, {self.right.sql(leaf_ids)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log-odds of label 1."""

    trees: list[Node]

    def probability(self) -> Column:
        """Predict the probability of label 1 from the feature columns."""
        return 1 / (1 + F.exp(-F.expr(" + ".join(tree.sql() for tree in self.trees))))


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a binary classifier on a 0/1 `label` by minimizing logistic loss with Newton steps.

    Features must be numeric and non-null. Each tree level runs one aggregation that sums gradients and
    Hessians by leaf, feature and bin, and only those sums are collected to the driver. If either class
    is missing from the training data, the model is a constant.
    """
    quantiles = [step / config.bins for step in range(1, config.bins)]
    percentile_exprs = (
        F.percentile(F.col(name).cast("double"), quantiles) for name in features
    )
    num_rows, num_positives, *percentiles = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1), *percentile_exprs
    ).first()
    model = BoostedTrees(
        [Node(math.log((num_positives + 1) / (num_rows - num_positives + 1)))]
    )
    if num_positives in (0, num_rows):
        return model
    bin_edges = {
        name: sorted(set(values)) for name, values in zip(features, percentiles)
    }
    bins = F.array(*(_bin_index(name, bin_edges[name]) for name in features))
    binned_df = store(train_df.select("label", *features, bins.alias("bins"))).coalesce(
        math.ceil(num_rows / _ROWS_PER_TASK)
    )
    for _ in range(config.trees):
        model.trees.append(
            _grow_tree(
                binned_df.withColumn("probability", model.probability()),
                bin_edges,
                config,
            )
        )
    return model


def _bin_index(feature: str, bin_edges: list[float]) -> Column:
    return F.size(F.filter(F.lit(bin_edges), lambda edge: edge < F.col(feature)))


def _grow_tree(
    scored_df: DataFrame, bin_edges: dict[str, list[float]], config: BoostingConfig
) -> Node:
    root = Node()
    leaves = [root]
    for _ in range(config.depth):
        histograms = _build_histograms(
            scored_df,
            root.sql({id(leaf): i for i, leaf in enumerate(leaves)}),
            bin_edges,
        )
        for i, leaf in enumerate(leaves):
            _split_leaf(leaf, histograms[i], bin_edges, config.rate)
        if not (
            leaves := [
                child
                for leaf in leaves
                if leaf.feature
                for child in (leaf.left, leaf.right)
            ]
        ):
            break
    return root


def _build_histograms(
    scored_df: DataFrame, leaf_expr: str, bin_edges: dict[str, list[float]]
) -> dict[int, dict[str, list[tuple]]]:
    """Return the sorted non-empty bins, with their gradient and Hessian sums, for each active leaf and feature."""
    feature_names = list(bin_edges)
    probability = F.col("probability")
    sums_df = (
        scored_df.select(
            F.expr(leaf_expr).alias("leaf"),
            (probability - F.col("label")).alias("gradient"),
            (probability * (1 - probability)).alias("curvature"),
            "bins",
        )
        .select(
            "leaf",
            "gradient",
            "curvature",
            F.posexplode("bins").alias("feature", "bin"),
        )
        .groupBy("leaf", "feature", "bin")
        # Round so that floating-point summation order cannot affect tie-breaking between splits.
        .agg(F.round(F.sum("gradient"), 7), F.round(F.sum("curvature"), 7))
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for leaf_id, feature_index, *bin_stats in sorted(sums_df.collect()):
        histograms[leaf_id][feature_names[feature_index]].append(bin_stats)
    return histograms


def _split_leaf(
    leaf: Node,
    histogram: dict[str, list[tuple]],
    bin_edges: dict[str, list[float]],
    learning_rate: float,
) -> None:
    """Apply the highest-gain split to the leaf in place, if any gain exceeds `_MIN_SPLIT_GAIN`."""

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + _L2_PENALTY)

    best_gain = _MIN_SPLIT_GAIN
    for feature, bins in histogram.items():
        parent, left = [sum(bin_stats[i] for bin_stats in bins) for i in (1, 2)], (
            0.0,
            0.0,
        )
        for bin_index, gradient, hessian in bins[:-1]:
            left = (left[0] + gradient, left[1] + hessian)
            right = (parent[0] - left[0], parent[1] - left[1])
            if (
                gain := score_leaf(*left) + score_leaf(*right) - score_leaf(*parent)
            ) > best_gain:
                best_gain, leaf.feature, leaf.cut = (
                    gain,
                    feature,
                    bin_edges[feature][bin_index],
                )
                leaf.left, leaf.right = (
                    Node(-learning_rate * sums[0] / (sums[1] + _L2_PENALTY))
                    for sums in (left, right)
                )
