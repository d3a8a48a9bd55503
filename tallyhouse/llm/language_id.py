"""fastText-style language identification using averaged hashed subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import bounds_to_row_indices
from tallyhouse.llm.features import (
    AdaGrad,
    SparseVectors,
    collect_vectors,
    iter_shuffled_indices,
    softmax,
)
from tallyhouse.llm.samples import sample_documents
from tallyhouse.llm.tasks import with_computed_columns
from tallyhouse.llm.texts import Texts

UNDETERMINED = "und"

_BUCKET_BITS = 16
_SUBWORD_BYTES = (2, 3, 4)
# Translation table that lowercases A-Z and maps ASCII non-letters to spaces. Non-ASCII bytes are unchanged.
_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
# Multiplier for 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_LEARNING_RATE = 0.5
_DAMPING = 1e-3
_EXCERPT_WORDS = 12
_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 49)


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, per-language softmax weights, and the confidence threshold for accepting a prediction."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    min_confidence: float


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_examples: int = 4_000,
    target_accuracy: float = 0.99,
    embedding_dim: int = 16,
    epochs: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Train on up to `max_examples` random documents that have a `doc_id`, a label and at least one letter.

    Each document is used in full and as a short excerpt, so the model also learns short texts. Every fifth
    document per language is held out to calibrate probabilities by temperature scaling, and to find the lowest
    confidence threshold at which full documents reach `target_accuracy`. Documents are deduplicated by
    `doc_id`. Without training data, the model has no languages.
    """
    labels = docs.select("doc_id", F.col(label_col).cast("string").alias("label"))
    sample = sample_documents(docs.select("doc_id", "text"), labels, max_examples)
    excerpt_length = F.pmod(F.hash("text"), F.lit(_EXCERPT_WORDS)) + 1
    views = F.array(
        "text",
        F.call_function("substring_index", F.col("text"), F.lit(" "), -excerpt_length),
    )
    examples = sample.select(
        "doc_id", "label", F.posexplode(views).alias("view", "text")
    ).filter(_has_letter())
    vectors, metadata = collect_vectors(examples, _subword_frequencies)

    languages, targets = np.unique(
        np.array(metadata["label"].to_pylist(), object), return_inverse=True
    )
    doc_ids = metadata["doc_id"].to_numpy()
    is_holdout = np.zeros(len(vectors), bool)
    for language in range(len(languages)):
        doc_ranks = np.unique(doc_ids[targets == language], return_inverse=True)[1]
        is_holdout[targets == language] = (doc_ranks + 1) % _CALIBRATION_SHARE == 0

    rng = np.random.default_rng(seed)
    embeddings = AdaGrad(
        np.zeros((2**_BUCKET_BITS, embedding_dim), np.float32), _LEARNING_RATE, _DAMPING
    )
    output = AdaGrad(
        rng.normal(size=(embedding_dim, len(languages))).astype(np.float32),
        _LEARNING_RATE,
        _DAMPING,
    )
    for row_index in iter_shuffled_indices(np.flatnonzero(~is_holdout), epochs, rng):
        subwords, frequencies = vectors.row(row_index)
        mean_embedding = frequencies @ embeddings.weights[subwords]
        errors = softmax(mean_embedding @ output.weights)
        errors[targets[row_index]] -= 1
        embeddings.step(subwords, np.outer(frequencies, output.weights @ errors))
        output.step(slice(None), np.outer(mean_embedding, errors))

    logits = vectors.times(embeddings.weights) @ output.weights
    temperature = fit_temperature(logits[is_holdout], targets[is_holdout])
    is_full_holdout = is_holdout & (metadata["view"].to_numpy() == 0)
    min_confidence = find_confidence_threshold(
        logits[is_full_holdout] / temperature, targets[is_full_holdout], target_accuracy
    )
    return LanguageModel(
        languages.tolist(),
        embeddings.weights,
        output.weights / temperature,
        min_confidence,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the most likely language of the full text), `score` (its probability) and `rejected`.

    `rejected` flags predictions below the model's confidence threshold. Existing columns with these names are
    overwritten. Text that is null or has no letters is labelled `und` with score 0 and rejected, as is all text
    if the model has no languages. Ties are broken by language name. Rows are scored independently without a
    shuffle, so ids may be null or duplicated. Empty input returns an empty result.
    """
    class_names = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: Texts, has_letter: pa.Array) -> tuple:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if model.languages:
            is_scorable = has_letter.to_numpy(zero_copy_only=False)
            subwords = extract_subwords(texts)
            mean_embeddings = (
                subwords.times(model.embeddings)
                / np.maximum(np.diff(subwords.bounds), 1)[:, None]
            )
            probabilities = softmax(
                np.einsum("ij,jk->ik", mean_embeddings[is_scorable], model.output)
            )
            predictions[is_scorable], scores[is_scorable] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return (
            class_names[predictions],
            scores,
            (predictions < 0) | (scores < model.min_confidence),
        )

    return with_computed_columns(
        docs,
        "lang_pred string, score double, rejected boolean",
        predict_batch,
        _has_letter(),
    )


def extract_subwords(texts: Texts) -> SparseVectors:
    """Hash the 2- to 4-byte n-grams of each space-padded word into buckets, keeping duplicates."""
    normalised = b" " + texts.buffer.translate(_LETTERS)
    n_bytes = int(texts.bounds[-1])
    windows = np.ndarray(n_bytes, "<u4", normalised, strides=(1,)).copy()
    is_letter = np.frombuffer(normalised, np.uint8) != ord(" ")
    parts = []
    for length in _SUBWORD_BYTES:
        in_word = is_letter[:n_bytes] | is_letter[1 : n_bytes + 1]
        for offset in range(1, length - 1):
            in_word &= is_letter[offset : n_bytes + offset]
        starts = np.flatnonzero(in_word)
        buckets = (
            windows[starts] & np.uint32(256**length - 1)
        ) * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)
        parts.append(
            SparseVectors(
                buckets,
                np.ones(len(starts), np.float32),
                np.searchsorted(starts, texts.bounds),
            )
        )
    return SparseVectors.joined(*parts)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the softmax temperature that maximises the likelihood of `targets`, or 1 if there are no examples."""

    def log_likelihood(temperature: float) -> float:
        return np.log(
            softmax(logits / temperature)[np.arange(len(targets)), targets] + 1e-12
        ).sum()

    return float(max(_TEMPERATURES, key=log_likelihood)) if len(targets) else 1.0


def find_confidence_threshold(
    logits: np.ndarray, targets: np.ndarray, target_accuracy: float
) -> float:
    """Return the lowest confidence threshold that meets `target_accuracy`: infinity if none does, 0 for empty input."""
    if not len(targets):
        return 0.0
    confidence = softmax(logits).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    cumulative_correct = np.cumsum(logits.argmax(axis=1)[order] == targets[order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= target_accuracy * np.arange(1, len(targets) + 1)
    )
    return float(confidence[order[valid_cutoffs[-1]]]) if len(valid_cutoffs) else np.inf


def _subword_frequencies(texts: Texts) -> SparseVectors:
    subwords = extract_subwords(texts)
    counts = SparseVectors.counted(
        bounds_to_row_indices(subwords.bounds), subwords.features, len(texts)
    )
    return counts.with_values(counts.shares())


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
