"""Payee analysis: fuzzy name matching, monthly bill detection and charge amount distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, get_shuffle_partitions
from tallyhouse.config import EXPENSES
from tallyhouse.functions.columns import ColumnOrName, stable_max_by
from tallyhouse.functions.money import rounded_ratio, total
from tallyhouse.functions.text import plain_payee, remove_char_at
from tallyhouse.operators.filters import (
    exclude_virtual,
    filter_commodity,
    select_accounts,
    with_values,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import MONEY_TYPE

_CHARGE_KEYS = ("book_id", "note", "account")

# Chunk length for generating deletion variants of long notes. The text around each chunk is hashed.
_PIECE = 256


def cluster_payee_spellings(postings: DataFrame, min_length: int = 6) -> DataFrame:
    """Cluster payee spellings within each book, and label each cluster with its most frequent spelling.

    Two notes are linked if their normalized forms are equal, or are at least `min_length` long and at
    edit distance 1. Clusters are connected components, so matches are transitive.
    """
    notes = checkpoint(
        with_values(postings, "note")
        .groupBy("book_id", "note")
        .agg(F.count("*").alias("postings"))
        .withColumn("form", plain_payee("note"))
    ).filter(F.col("form") != "")
    normalized_names = checkpoint(
        notes.repartition(
            get_shuffle_partitions(postings.sparkSession), "book_id", "form"
        )
        .select("book_id", "form")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(
        _build_typo_edges(normalized_names.filter(F.length("form") >= min_length))
    )
    clusters = normalized_names.join(components, "node", "left").select(
        "book_id", "form", F.coalesce("component", "node").alias("group")
    )
    clustered_notes = checkpoint(null_safe_join(notes, clusters, ["book_id", "form"]))
    canonical_names = clustered_notes.groupBy("group").agg(
        stable_max_by("note", "postings").alias("payee"),
        F.count("*").alias("spellings"),
        F.sum("postings").alias("group_postings"),
    )
    return null_safe_join(clustered_notes, canonical_names, ["group"]).select(
        "book_id", "note", "payee", "spellings", "group_postings"
    )


def _build_typo_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting a book's normalized names at edit distance 1, without enumerating all pairs.

    Each name is keyed by itself and by each of its single-character deletions. Within a key, names
    with the same deletion position differ by a substitution, and all of them differ by an insertion
    from the name equal to the key. Each name is linked to only one member per key.
    """
    start = F.col("start")
    position = F.col("position")
    chunks = normalized_names.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("form"), F.lit(_PIECE)))
    ).select(
        "node",
        _digest("book_id", F.left("form", start)).alias("before"),
        # Take one extra character, which shifts into the chunk after a deletion.
        F.substr("form", start + 1, F.lit(_PIECE + 1)).alias("piece"),
        _digest(F.substr("form", start + _PIECE + 1)).alias("after"),
        _digest(F.substr("form", start + _PIECE + 2)).alias("after_drop"),
    )
    original_hash = _digest("before", F.left("piece", F.lit(_PIECE)), "after")
    deletion_hash = _digest("before", remove_char_at("piece", position), "after_drop")
    positions = F.sequence(F.lit(0), F.least(F.length("piece"), F.lit(_PIECE)))
    variants = (
        chunks.withColumn("position", F.explode(positions))
        .withColumn(
            "text", F.when(position == 0, original_hash).otherwise(deletion_hash)
        )
        .select("node", "position", "text.*")
    )
    # Both windows are bounded by the number of possible single-character insertions into a string.
    hash_window = Window.partitionBy("high_bits", "low_bits").orderBy(
        "position", "node"
    )
    insertion_match = F.when(
        F.first("position").over(hash_window) == 0, F.first("node").over(hash_window)
    )
    substitution_match = F.when(
        F.lag("position").over(hash_window) == F.col("position"),
        F.lag("node").over(hash_window),
    )
    return variants.select(
        F.col("node").alias("left"),
        F.coalesce(insertion_match, substitution_match, "node").alias("right"),
    )


def _digest(*cols: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns, to avoid shuffling the text itself."""
    return F.struct(
        F.xxhash64(*cols).alias("high_bits"),
        F.xxhash64(F.lit(1), *cols).alias("low_bits"),
    )


def detect_monthly_bills(postings: DataFrame, min_charges: int = 6) -> DataFrame:
    """Find payees that charge an account roughly monthly, with their usual billing day and first and last amounts.

    Only the largest amount per day counts as a charge. At least 75% of the gaps between charges must be 25 to 35 days.
    """
    gap_days = F.datediff(
        "xtn_date",
        F.lag("xtn_date").over(Window.partitionBy(*_CHARGE_KEYS).orderBy("xtn_date")),
    )
    return (
        exclude_virtual(with_values(_filter_charges(postings), "xtn_date"))
        .groupBy(*_CHARGE_KEYS, "xtn_date")
        .agg(F.max("amount").alias("amount"))
        .withColumn("gap", gap_days)
        .groupBy(*_CHARGE_KEYS)
        .agg(
            F.count("*").alias("charges"),
            F.mode(F.dayofmonth("xtn_date"), deterministic=True).alias("usual_day"),
            F.min("xtn_date").alias("first_date"),
            F.min_by("amount", "xtn_date").alias("first_amount"),
            F.max("xtn_date").alias("last_date"),
            F.max_by("amount", "xtn_date").alias("last_amount"),
            F.count_if(F.col("gap").between(25, 35)).alias("monthly_gaps"),
        )
        .filter(
            (F.col("charges") >= min_charges)
            & (4 * F.col("monthly_gaps") >= 3 * (F.col("charges") - 1))
        )
        .drop("monthly_gaps")
    )


def fit_amount_ranges(postings: DataFrame, min_postings: int = 8) -> DataFrame:
    """Fit a triangular distribution (`low`, `high`, `peak`) to each payee's charges by matching the observed mean."""
    count = F.col("posting_count")
    low = F.col("low")
    high = F.col("high")
    peak = rounded_ratio(3 * F.col("charged") - count * (low + high), count, 2)
    return (
        _filter_charges(postings)
        .groupBy(*_CHARGE_KEYS)
        .agg(
            F.count("*").alias("posting_count"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            total().alias("charged"),
        )
        .filter(count >= min_postings)
        .withColumn("peak", F.greatest(low, F.least(high, peak)).cast(MONEY_TYPE))
        .drop("charged")
    )


def _filter_charges(postings: DataFrame) -> DataFrame:
    return select_accounts(filter_commodity(postings), EXPENSES).filter(
        (F.col("amount") > 0) & (F.col("note") != "")
    )
