"""Suggests the expense account of a posting from its payee.

Historical postings are grouped by book and payee, by payee across all books, and by the last word of the
payee name. Each grouping votes for its most frequent account, and the highest-confidence vote wins. The
fallback is the most frequent account overall, so a new or misspelled payee still gets a sensible account.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.columns import stable_max_by
from tallyhouse.functions.text import plain_payee
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import null_safe_join

# Grouping keys and smoothing pseudocount for each vote. Smoothing lowers the confidence of small groups.
_VOTE_GROUPINGS = {
    "by_book": (("book_id", "payee"), 0.5),
    "by_payee": (("payee",), 1.0),
    "by_trade": (("trade",), 5.0),
}


def suggest_expense_accounts(enriched: DataFrame, cutoff_date: date) -> DataFrame:
    """Add a `suggested` account and its `confidence` to expense postings dated on or after `cutoff_date`.

    `enriched` must include the `note` column. Only postings before the cutoff are used for training.
    """
    expenses = (
        with_values(enriched, "xtn_date", "amount")
        .filter((F.col("note") != "") & F.col("account").startswith("Expenses:"))
        .select("book_id", "xtn_date", "note", "amount", "account")
    )
    is_training = F.col("xtn_date") < cutoff_date
    notes = checkpoint(
        expenses.groupBy(
            "book_id", "note", F.when(is_training, F.col("account")).alias("label")
        )
        .agg(F.count("*").alias("postings"))
        .withColumn("payee", plain_payee("note"))
        .withColumn("trade", F.substring_index("payee", " ", -1))
    )
    labeled = with_values(notes, "label")
    unlabeled = notes.filter(F.col("label").isNull())
    for name, (keys, smoothing) in _VOTE_GROUPINGS.items():
        unlabeled = null_safe_join(
            unlabeled,
            _majority_votes(labeled, keys, smoothing).withColumnRenamed("vote", name),
            keys,
            "left",
        )

    fallback_vote = _majority_votes(labeled, (), 0.0).first().vote
    best_vote = F.greatest(*_VOTE_GROUPINGS)
    prediction_cols = (
        F.coalesce(best_vote[name], F.lit(fallback_vote[name])).alias(name)
        for name in ("suggested", "confidence")
    )
    return null_safe_join(
        expenses.filter(~is_training),
        unlabeled.select("book_id", "note", *prediction_cols),
        ["book_id", "note"],
    )


def _majority_votes(
    examples: DataFrame, keys: Sequence[str], smoothing: float
) -> DataFrame:
    """Return the most frequent label per key, with its smoothed share of postings as the confidence."""
    label_counts = examples.groupBy(*keys, "label").agg(
        F.sum("postings").alias("postings")
    )
    confidence = F.max("postings") / (F.sum("postings") + smoothing)
    vote = F.struct(
        confidence.alias("confidence"),
        stable_max_by("label", "postings").alias("suggested"),
    )
    return label_counts.groupBy(*keys).agg(vote.alias("vote"))
