"""Sparse feature vectors and numerical utilities shared by the trained models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    from_list_array,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
    value_counts,
    to_list_array,
)
from tallyhouse.llm.tasks import with_computed_columns

# Multiply long rows in batches so that memory use does not grow with row length.
_FEATURES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SparseVectors:
    """Sparse matrix in CSR format: row `i` is the slice `bounds[i]:bounds[i + 1]` of `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counted(
        cls, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> SparseVectors:
        """Build count vectors from (row, feature) occurrences."""
        keys, counts = value_counts(
            row_indices << 32 | features.astype(np.int64, copy=False)
        )
        return cls(
            keys.astype(np.int32),
            counts.astype(np.float32),
            np.searchsorted(keys, np.arange(n_rows + 1) << 32),
        )

    @classmethod
    def dense(cls, features: np.ndarray, values: np.ndarray) -> SparseVectors:
        """Build equal-length rows from a matrix of feature indices and a matrix of values."""
        bounds = np.arange(len(features) + 1) * features.shape[1]
        return cls(
            features.astype(np.int32).ravel(), values.astype(np.float32).ravel(), bounds
        )

    @classmethod
    def joined(cls, *parts: SparseVectors) -> SparseVectors:
        """Concatenate each row's features and values across all `parts`."""
        bounds = sum(part.bounds for part in parts)
        features = np.empty(bounds[-1], np.int32)
        values = np.empty(bounds[-1], np.float32)
        starts = bounds[:-1]
        for part in parts:
            positions = concat_ranges(starts, np.diff(part.bounds))
            features[positions], values[positions], starts = (
                part.features,
                part.values,
                starts + np.diff(part.bounds),
            )
        return cls(features, values, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the features and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.features[row_slice], self.values[row_slice]

    def with_values(self, values: np.ndarray) -> SparseVectors:
        """Return vectors with the same sparsity pattern and the given values."""
        return SparseVectors(self.features, values, self.bounds)

    def shares(self) -> np.ndarray:
        """Return each value divided by its row sum."""
        return (
            self.values
            / row_sums(self.values, self.bounds)[bounds_to_row_indices(self.bounds)]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix with one row per feature."""
        if weights.ndim == 1:
            return row_sums(self.values * weights[self.features], self.bounds)
        product = np.zeros((len(self), weights.shape[1]))
        for row, (start, end) in enumerate(pairwise(self.bounds.tolist())):
            for batch_start in range(start, end, _FEATURES_PER_BATCH):
                batch = slice(batch_start, min(batch_start + _FEATURES_PER_BATCH, end))
                product[row] += self.values[batch] @ weights.take(
                    self.features[batch], axis=0
                )
        return product

    def feature_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of each feature's values, weighted by `row_weights`."""
        return np.bincount(
            self.features,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            n_features,
        )


def collect_vectors(
    sample: DataFrame, vectorise: Callable[..., SparseVectors], *input_cols: str
) -> tuple[SparseVectors, pa.Table]:
    """Vectorise a bounded sample's texts on the executors, then collect the vectors and remaining columns.

    Rows are sorted by the remaining columns so that the training order is deterministic.
    """

    def vectorise_batch(*columns):
        vectors = vectorise(*columns)
        return to_list_array(vectors.features, vectors.bounds), to_list_array(
            vectors.values, vectors.bounds
        )

    vectorised = with_computed_columns(
        sample, "features array<int>, values array<float>", vectorise_batch, *input_cols
    ).drop("text", *input_cols)
    table = sort_table(vectorised.toArrow(), *vectorised.columns[:-2])
    (features, bounds), (values, _) = from_list_array(
        table["features"]
    ), from_list_array(table["values"])
    return SparseVectors(features, values, bounds), table.drop_columns(
        ["features", "values"]
    )


def sort_table(table: pa.Table, *sort_cols: str) -> pa.Table:
    """Sort the table by the given columns in ascending order."""
    return table.sort_by([(name, "ascending") for name in sort_cols])


def iter_shuffled_indices(
    indices: np.ndarray, epochs: int, rng: np.random.Generator
) -> Iterator[int]:
    """Yield each index once per epoch, reshuffling for every epoch."""
    for _ in range(epochs):
        yield from rng.permutation(indices).tolist()


class AdaGrad:
    """Row-wise AdaGrad optimiser: each row's learning rate decays with its accumulated squared gradients."""

    def __init__(self, weights: np.ndarray, learning_rate: float, damping: float):
        self.weights, self._rate = weights, learning_rate
        self._squares = np.full(len(weights), damping, np.float32)

    def step(self, rows: np.ndarray | slice, gradients: np.ndarray) -> None:
        """Apply one gradient descent update to `rows`, which must not contain duplicates."""
        self._squares[rows] += np.einsum("ij,ij->i", gradients, gradients)
        self.weights[rows] -= (
            gradients * (self._rate / np.sqrt(self._squares[rows]))[:, None]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
