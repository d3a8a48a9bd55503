"""Score document quality with a factorisation machine over hashed words, structural statistics and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, to_column
from tallyhouse.llm.arrays import from_list_array, bounds_to_row_indices
from tallyhouse.llm.factorisation_machine import FactorisationMachine
from tallyhouse.llm.features import SparseVectors, collect_vectors, sigmoid
from tallyhouse.llm.samples import binary_labels, sample_documents
from tallyhouse.llm.statistics import measure
from tallyhouse.llm.tasks import with_computed_columns
from tallyhouse.llm.texts import Texts

# Feature indices span three ranges: hashed words, hashed metadata, then each statistic's interpolation knots.
_WORD_BUCKETS = 2**17
_METADATA_BUCKETS = 2**12
_STRUCTURE_FEATURES = 2**8
_KNOTS = 12


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses as features alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[ColumnOrName]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[ColumnOrName] = (),
    max_examples: int = 8_000,
    rank: int = 8,
    epochs: int = 2,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a random sample of at most `max_examples` labelled documents (1 = good, 0 = bad).

    Each `metadata` expression is categorical, with null as its own category, so bucket numeric values first.
    Null labels and labels with no matching document are ignored, and examples are deduplicated by `doc_id`.
    With no training data, every score is 0.5.
    """
    input_df = docs.select(
        "doc_id", "text", _metadata_features(metadata).alias("metadata")
    )
    sample_df = sample_documents(
        input_df, binary_labels(labels, label_col), max_examples
    )
    vectors, table = collect_vectors(sample_df, quality_features, "metadata")
    dim = _WORD_BUCKETS + _METADATA_BUCKETS + _STRUCTURE_FEATURES
    return QualityModel(
        FactorisationMachine.fit(
            vectors, table["label"].to_numpy(), dim, rank, epochs, seed
        ),
        metadata,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that the full text is good, and `predicted`, 1 if `score >= threshold`.

    Existing columns with those names are overwritten. Rows are scored independently without a shuffle, so ids may
    be null or duplicated. Null text is scored as an empty string, and empty input gives empty output.
    """
    machine = model.machine

    def score_batch(texts: Texts, metadata: pa.Array) -> tuple:
        scores = sigmoid(machine.margins(quality_features(texts, metadata)))
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(
        docs,
        "score double, predicted int",
        score_batch,
        _metadata_features(model.metadata),
    )


def quality_features(texts: Texts, metadata: pa.Array) -> SparseVectors:
    """Build features: an L2-normalised bag of words, one-hot metadata, and statistics interpolated between knots."""
    words, stats = texts.words(), measure(texts)
    word_counts = SparseVectors.counted(
        words.owners, words.hashes % np.uint64(_WORD_BUCKETS), len(texts)
    )
    categories, bounds = from_list_array(metadata)

    # The square root transform gives finer resolution at small ratios, where most texts fall.
    log_length = np.minimum(np.log2(1 + stats.n_words) / 16, 1)
    positions = np.column_stack(
        (np.sqrt(np.minimum(stats.shares(), 1)), log_length)
    ) * (_KNOTS - 1)
    lower = np.minimum(positions.astype(np.int64), _KNOTS - 2)
    knots = (
        _WORD_BUCKETS
        + _METADATA_BUCKETS
        + np.arange(positions.shape[1]) * _KNOTS
        + lower
    )
    return SparseVectors.joined(
        word_counts.with_values(np.sqrt(word_counts.shares())),
        SparseVectors.counted(
            bounds_to_row_indices(bounds), _WORD_BUCKETS + categories, len(texts)
        ),
        SparseVectors.dense(
            np.hstack((knots, knots + 1)),
            np.hstack((lower + 1 - positions, positions - lower)),
        ),
    )


def _metadata_features(metadata: Sequence[ColumnOrName]) -> Column:
    hashes = (
        F.xxhash64(F.lit(index), to_column(value).cast("string"))
        for index, value in enumerate(metadata)
    )
    return F.array(*(F.pmod(value, F.lit(_METADATA_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )
