"""Filter documents with two fixed rules and isolation forest anomaly detection on their text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.samples import binary_labels, sample_documents
from tallyhouse.llm.statistics import Statistics, measure
from tallyhouse.llm.tasks import store, with_computed_columns
from tallyhouse.llm.texts import Texts

_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in Statistics._fields)
# Number of equal steps from 0 to 1 in the threshold grid search.
_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Fixed rule thresholds and isolation forest hyperparameters.

    A text fails outright if it has fewer than `min_words` words, or more than `max_repeat_percent` of them are in
    repeated n-grams. `shares` names the ratios used as forest features. The defaults describe word composition,
    since digit and line ratios vary widely in good prose. Each tree is fitted on `tree_documents` documents, as the
    algorithm prescribes: small subsamples reduce masking by clusters of anomalies. `rejection_cost` is the cost
    of rejecting a good document relative to that of keeping a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    shares: tuple[str, ...] = (
        "short_words",
        "top_word",
        "word_ends",
        "symbols",
        "capitals",
        "marks",
    )
    trees: int = 200
    tree_documents: int = 64
    rejection_cost: float = 2.0
    seed: int = 0

    def failed(self, stats: Statistics) -> np.ndarray:
        """Return a boolean mask of the texts that violate a fixed rule."""
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | is_repetitive


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    label_col: str = "quality",
) -> DataFrame:
    """Return `doc_id`, the `Statistics` counts, `base_failed`, `anomaly_score` and `kept` for each row of `docs`.

    The forest is unsupervised. The labels (1 = good, 0 = bad) are used only to calibrate the maximum anomaly
    score to keep, and calibration uses all labelled documents.

    Null or empty text has no words, so it fails. Rows with a null or duplicate `doc_id` are evaluated normally,
    and a document counts once per label. Null labels and labels with no matching document are ignored; with no
    bad labels, the forest rejects nothing. Other columns are ignored, and empty input gives empty output.
    """
    text_df = docs.select("doc_id", "text")
    scored_df = store(
        score_anomalies(text_df, fit_isolation_forest(text_df, rules), rules).drop(
            "text"
        )
    )
    threshold = calibrate_threshold(
        scored_df.filter(~F.col("base_failed")), binary_labels(labels, label_col), rules
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def fit_isolation_forest(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> IsolationForest:
    """Sample up to `trees * tree_documents` documents and fit the forest on those that pass the fixed rules."""
    sample = sample_documents(
        docs.select("doc_id", "text"),
        docs.select("doc_id"),
        rules.trees * rules.tree_documents,
    )
    table = (
        with_computed_columns(sample, _COUNTS_SCHEMA, measure)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    stats = Statistics(*(table[name].to_numpy() for name in Statistics._fields))
    features = stats.shares(rules.shares)[~rules.failed(stats)]
    return IsolationForest.grow(features, rules.trees, rules.tree_documents, rules.seed)


def score_anomalies(
    docs: DataFrame, forest: IsolationForest, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `Statistics` counts, `base_failed` and `anomaly_score`, overwriting columns with the same names."""

    def score_batch(texts: Texts) -> tuple:
        stats = measure(texts)
        return *stats, rules.failed(stats), forest.scores(stats.shares(rules.shares))

    return with_computed_columns(
        docs,
        f"{_COUNTS_SCHEMA}, base_failed boolean, anomaly_score double",
        score_batch,
    )


def calibrate_threshold(
    scored_df: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> float:
    """Return the maximum score to keep: the median of the thresholds that minimise misclassification cost."""
    bucket = F.ceil(F.col("anomaly_score") * _STEPS).alias("step")
    histogram = np.zeros((2, _STEPS + 1))
    for row in (
        scored_df.select("doc_id", bucket)
        .join(labels, "doc_id")
        .groupBy("label", "step")
        .count()
        .collect()
    ):
        histogram[row["label"], row["step"]] = row["count"]
    false_positives, true_positives = histogram.cumsum(axis=1)
    costs = false_positives + rules.rejection_cost * (
        true_positives[-1] - true_positives
    )
    best_steps = np.flatnonzero(costs == costs.min())
    return (
        float(best_steps[len(best_steps) // 2] / _STEPS) if false_positives[-1] else 1.0
    )
