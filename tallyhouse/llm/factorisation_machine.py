"""Factorisation machine (Rendle, 2010): a linear model with low-rank pairwise feature interactions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.features import (
    AdaGrad,
    SparseVectors,
    iter_shuffled_indices,
    sigmoid,
)

_LEARNING_RATE = 0.3
_DAMPING = 0.1
_L2_PENALTY = 1e-4
_INIT_SCALE = 0.02


@dataclass(frozen=True)
class FactorisationMachine:
    """Second-order model in which features `i` and `j` have the interaction weight `factors[i] @ factors[j]`."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray
    factor_squares: np.ndarray

    @classmethod
    def of(
        cls, bias: float, linear: np.ndarray, factors: np.ndarray
    ) -> FactorisationMachine:
        """Build a model from the given weights, precomputing the squared factor norms."""
        return cls(bias, linear, factors, (factors**2).sum(axis=1))

    @classmethod
    def fit(
        cls,
        vectors: SparseVectors,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> FactorisationMachine:
        """Minimise logistic loss on 0/1 labels with per-example AdaGrad updates. Unseen features get zero weight."""
        rng = np.random.default_rng(seed)
        seen_features = np.flatnonzero(
            np.bincount(vectors.features, minlength=n_features)
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        linear = AdaGrad(
            np.zeros((n_features, 1), np.float32), _LEARNING_RATE, _DAMPING
        )
        factors = AdaGrad(
            np.zeros((n_features, rank), np.float32), _LEARNING_RATE, _DAMPING
        )
        factors.weights[seen_features] = rng.normal(
            0, _INIT_SCALE, (len(seen_features), rank)
        )
        for row_index in iter_shuffled_indices(np.arange(len(vectors)), epochs, rng):
            features, values = vectors.row(row_index)
            values = values[:, None]
            active_linear = linear.weights[features]
            active_factors = factors.weights[features]
            scaled_factors = values * active_factors
            factor_sum = scaled_factors.sum(axis=0)
            margin = (
                bias
                + np.vdot(values, active_linear)
                + 0.5
                * (factor_sum @ factor_sum - np.vdot(scaled_factors, scaled_factors))
            )
            gradients = float(sigmoid(margin) - labels[row_index]) * values
            linear.step(features, gradients + _L2_PENALTY * active_linear)
            factors.step(
                features,
                gradients * (factor_sum - scaled_factors)
                + _L2_PENALTY * active_factors,
            )
        return cls.of(bias, linear.weights[:, 0], factors.weights)

    def margins(self, vectors: SparseVectors) -> np.ndarray:
        """Return the log-odds of each row, in time linear in its number of features.

        The pairwise interaction term is computed as `0.5 * (square_of_sum - sum_of_squares)`.
        """
        square_of_sum = (vectors.times(self.factors) ** 2).sum(axis=1)
        sum_of_squares = vectors.with_values(vectors.values**2).times(
            self.factor_squares
        )
        return (
            self.bias
            + vectors.times(self.linear)
            + 0.5 * (square_of_sum - sum_of_squares)
        )
