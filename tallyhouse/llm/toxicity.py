"""Weakly supervised toxicity scoring: labelling functions (voters), a label model and a classifier on its soft labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import HashIndex, row_sums, to_list_array
from tallyhouse.llm.features import (
    AdaGrad,
    SparseVectors,
    collect_vectors,
    sort_table,
    sigmoid,
)
from tallyhouse.llm.label_model import LabelModel
from tallyhouse.llm.lexicons import (
    count_longest_terms,
    learn_lexicon,
    select_significant_terms,
    word_terms,
)
from tallyhouse.llm.samples import binary_labels, sample_documents
from tallyhouse.llm.superminhash import band_keys, shingle_sets
from tallyhouse.llm.tasks import store, with_computed_columns
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.voters import LEXICONS, PATTERNS, Voters

# A few short bands catch almost all near-duplicates in a sample, and false positives are harmless.
_LSH_BANDS = 6
_LSH_ROWS_PER_BAND = 2
_SHINGLE_WORDS = 5

_NUM_SUMMARY_FEATURES = 2
_PASSAGE_WORDS = 100
_LEARNING_RATE = 2.0
_TRAINING_STEPS = 1000
_REG_PARAM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms, with the voters and label model used to train it."""

    terms: HashIndex
    weights: np.ndarray
    bias: float
    voters: Voters
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    lexicons: Mapping[str, Iterable[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    num_learned_voters: int = 8,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Fit the model in three steps. `labels` marks some documents as toxic (1) or not (0), and may be empty.

    1. Learn predictive terms from at most `max_examples` labelled documents and distribute them round-robin
       across `num_learned_voters` additional lexicons.
    2. Apply all voters to all documents. The label model estimates their accuracies and correlations from
       the frequency of each vote combination, anchored by any known labels.
    3. Train logistic regression on at most `max_examples` random documents, using the known label if present
       and the label model's posterior otherwise. This lets it learn terms that no voter covers.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
    Null text is treated as empty. A model fitted on no documents always scores 0.5.
    """
    texts_df = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known_labels_df = (
        binary_labels(labels, label_col)
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("mark"))
    )

    learned_terms = learn_lexicon(
        store(
            _deduplicate_sample(
                sample_documents(texts_df, known_labels_df, max_examples)
            )
        )
    )
    learned_lexicons = {
        f"learned_{i}": learned_terms[i::num_learned_voters]
        for i in range(num_learned_voters)
    }
    voters = Voters(
        {name: word_terms(words) for name, words in lexicons.items()}
        | learned_lexicons,
        patterns,
    )

    votes_df = with_computed_columns(
        texts_df, "ballot long", lambda batch: [voters.ballots(batch)]
    ).drop("text")
    vote_counts = (
        votes_df.join(known_labels_df, "doc_id", "left")
        .groupBy("ballot", "mark")
        .count()
        .toArrow()
    )
    vote_masks, known_labels, counts = (
        column.to_numpy()
        for column in sort_table(vote_counts, "ballot", "mark").columns
    )
    label_model = LabelModel.fit(voters.votes(vote_masks), counts, known_labels)

    def predict_posteriors(batch: Texts) -> list:
        return [label_model.posteriors(voters.votes(voters.ballots(batch)))]

    sample_df = _deduplicate_sample(
        sample_documents(texts_df, texts_df.select("doc_id"), max_examples)
    )
    train_df = with_computed_columns(
        sample_df, "belief double", predict_posteriors
    ).join(known_labels_df, "doc_id", "left")
    train_df = store(
        train_df.select("doc_id", "text", F.coalesce("mark", "belief").alias("mark"))
    )
    terms = HashIndex(
        np.concatenate((voters.terms.hashes, select_significant_terms(train_df)))
    )
    features, soft_labels = collect_vectors(train_df, partial(_extract_features, terms))
    weights, bias = _fit_logistic(
        features, soft_labels["mark"].to_numpy(), len(terms) + _NUM_SUMMARY_FEATURES
    )
    return ToxicityModel(terms, weights, bias, voters, label_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the document is toxic, and `predicted`, 1 if `score >= threshold` else 0.

    Existing columns with those names are replaced. Terms contribute regardless of document length. Rows are
    scored independently with no shuffle, so ids may be null or duplicated. Null or empty text scores the
    same as text with no known terms, and empty input gives empty output.
    """
    terms = model.terms
    weights = model.weights
    bias = model.bias

    def score_batch(texts: Texts) -> tuple:
        scores = sigmoid(bias + _extract_features(terms, texts).times(weights))
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(docs, "score double, predicted int", score_batch)


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Remove near-duplicates from a bounded sample; otherwise every word in a repeated text would look significant."""

    def compute_band_keys(texts: Texts) -> list:
        keys = band_keys(
            *shingle_sets(texts, _SHINGLE_WORDS), _LSH_BANDS, _LSH_ROWS_PER_BAND
        )
        return [
            to_list_array(
                keys.view(np.int64).ravel(), np.arange(len(texts) + 1) * _LSH_BANDS
            )
        ]

    keyed_df = store(
        with_computed_columns(sample_df, "keys array<long>", compute_band_keys)
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("key"))
    buckets_df = keyed_df.select("doc_id", F.explode("keys").alias("key")).withColumn(
        "first", min_doc_id
    )
    return keyed_df.drop("keys").join(
        F.broadcast(buckets_df.filter(F.col("doc_id") != F.col("first"))),
        "doc_id",
        "anti",
    )


def _extract_features(terms: HashIndex, texts: Texts) -> SparseVectors:
    """Return saturated term counts followed by two summary features: their sum and the log-scaled term density.

    Counts saturate at 2 so that repeating a harmless term cannot make a long text look toxic. The sum gives all
    terms a shared weight, which serves as the fallback for terms unseen in training.
    """
    words = texts.plain_words()
    counts = count_longest_terms(terms, words)
    saturated_counts = counts.with_values(2 - 1 / counts.values)
    density = row_sums(counts.values, counts.bounds) / (
        1 + words.counts / _PASSAGE_WORDS
    )
    summary_values = np.column_stack(
        (row_sums(saturated_counts.values, saturated_counts.bounds), np.log1p(density))
    )
    summary_indices = np.tile(
        len(terms) + np.arange(_NUM_SUMMARY_FEATURES), (len(texts), 1)
    )
    return SparseVectors.joined(
        saturated_counts, SparseVectors.dense(summary_indices, summary_values)
    )


def _fit_logistic(
    features: SparseVectors, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression on soft labels and return the weights and bias."""
    optimizer = AdaGrad(np.zeros((num_features + 1, 1)), _LEARNING_RATE, _REG_PARAM)
    weights = optimizer.weights[:num_features, 0]
    bias = optimizer.weights[num_features]
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(bias + features.times(weights)) - targets
        optimizer.step(
            slice(None),
            np.append(
                features.feature_sums(errors, num_features) + _REG_PARAM * weights,
                errors.sum(),
            )[:, None],
        )
    return weights, float(bias[0])
