"""Clusters books by their spending share per category, using k-means.

Shares and centroids are stored in long format keyed by category, so the number of categories is not
limited. Initial centroids are sampled from all books, and iteration continues until assignments converge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.cluster import IterationCheckpointer, checkpoint
from tallyhouse.config import SEED
from tallyhouse.functions.columns import stable_max_by
from tallyhouse.functions.draws import uniform
from tallyhouse.functions.money import total
from tallyhouse.operators.filters import filter_commodity
from tallyhouse.operators.joins import null_safe_join

# Number of candidate books sampled per initial centroid; the best one is selected.
_CANDIDATES = 6
# Round squared distances to this many decimal places so floating-point summation order does not affect them.
_DECIMALS = 12
# Stop iterating once at most this fraction of books is closer to another segment's centroid.
_CONVERGENCE_TOLERANCE = 0.02


def segment_books(
    enriched: DataFrame, segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each book's `segment` and the `distance` of its spending shares from that segment's centroid."""
    shares = checkpoint(_spending_shares(enriched))
    seed_book_ids = _select_seed_books(shares, segments, seed)
    assigned_shares = _initialize_segments(shares, seed_book_ids)
    sizes = [1] * max(len(seed_book_ids), 1)
    checkpointer = IterationCheckpointer()
    while True:
        books = checkpointer.store(_compute_centroid_distances(assigned_shares, sizes))
        # Safe to collect: at most one row per pair of segments.
        transitions = books.groupBy("segment", "nearest").count().collect()
        frozen_segments, next_sizes = _resolve_reassignments(transitions, len(sizes))
        num_reassigned = sum(
            count
            for segment, nearest, count in transitions
            if segment != nearest and segment not in frozen_segments
        )
        if num_reassigned <= _CONVERGENCE_TOLERANCE * sum(sizes) and all(
            row.segment >= 0 for row in transitions
        ):
            break
        next_segment = F.when(
            F.col("segment").isin(frozen_segments), F.col("segment")
        ).otherwise(F.col("nearest"))
        sizes = next_sizes
        assigned_shares = null_safe_join(
            shares, books.select("book_id", next_segment.alias("segment")), ["book_id"]
        )
    distance = F.sqrt(F.greatest(F.get("distances", F.col("segment")), F.lit(0.0)))
    return books.select(
        "book_id", "spent", "top_category", "segment", distance.alias("distance")
    )


def _spending_shares(enriched: DataFrame) -> DataFrame:
    """Return the spending `share` per book and category, with the book's total `spent` and `top_category`."""
    categories = (
        filter_commodity(enriched)
        .filter((F.col("amount") > 0) & F.col("account").startswith("Expenses:"))
        .groupBy(
            "book_id", F.split_part("account", F.lit(":"), F.lit(2)).alias("category")
        )
        .agg(total().alias("amount"))
    )
    books = categories.groupBy("book_id").agg(
        total().alias("spent"),
        stable_max_by("category", "amount").alias("top_category"),
    )
    share = F.col("amount").cast("double") / F.col("spent").cast("double")
    return (
        null_safe_join(categories, books, ["book_id"])
        .withColumn("share", share)
        .drop("amount")
    )


def _select_seed_books(shares: DataFrame, segments: int, seed: int) -> list[int]:
    """Select one seed book per segment with greedy k-means++, or fewer if there are too few distinct profiles.

    Candidates are sampled in proportion to `gap`, their squared distance from the nearest selected seed.
    The candidate that minimizes the sum of squared distances over all books becomes the next seed.
    """
    profile_hash = F.bit_xor(F.xxhash64("category", "share")).alias("profile")
    min_distances = shares.groupBy("book_id").agg(profile_hash, F.lit(2.0).alias("gap"))
    seed_book_ids = []
    checkpointer = IterationCheckpointer()
    while len(seed_book_ids) < segments:
        # Weighted sampling without replacement: take the smallest exponentially distributed keys.
        sampling_key = -F.log1p(
            -uniform(seed, f"founder {len(seed_book_ids)}", "book_id")
        ) / (F.col("gap") + 10**-_DECIMALS)
        if not (
            candidates := min_distances.orderBy(sampling_key, "book_id").take(
                _CANDIDATES
            )
        ):
            break
        candidate_distances = _compute_centroid_distances(
            _initialize_segments(shares, [row.book_id for row in candidates]),
            [1] * len(candidates),
        )
        candidate_distances = checkpointer.store(
            min_distances.join(candidate_distances, "book_id")
        )
        updated_distances = [
            F.least("gap", _round_distance(F.col("distances")[index]))
            for index in range(len(candidates))
        ]
        costs = candidate_distances.agg(
            *(
                F.sum(distance.cast(f"decimal(18,{_DECIMALS})"))
                for distance in updated_distances
            )
        ).first()
        best_index = costs.index(min(costs))
        seed_book_ids.append(candidates[best_index].book_id)
        remaining_books = candidate_distances.filter(
            F.col("profile") != candidates[best_index].profile
        )
        min_distances = remaining_books.select(
            "book_id", "profile", updated_distances[best_index].alias("gap")
        )
    return seed_book_ids


def _initialize_segments(shares: DataFrame, seed_book_ids: Sequence[int]) -> DataFrame:
    """Assign each seed book its own `segment`, and mark all other books as unassigned (-1)."""
    position = F.array_position(
        F.lit(list(seed_book_ids)).cast("array<bigint>"), F.col("book_id")
    )
    return shares.withColumn("segment", (position - 1).cast("int"))


def _round_distance(distance: Column) -> Column:
    return F.round(F.abs(distance), _DECIMALS)


def _compute_centroid_distances(
    assigned_shares: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per book with its squared `distances` to the centroids and its `nearest` segment.

    Ties keep the current segment, so every reassignment lowers the cost and the iteration terminates.
    """
    current_distance = F.get("distances", F.col("segment"))
    min_distance = F.array_min("distances")
    nearest_segment = (F.array_position("distances", min_distance) - 1).cast("int")
    share = F.col("share")
    mean_exprs = (
        F.sum(F.when(F.col("segment") == index, share / size).otherwise(0.0))
        for index, size in enumerate(sizes)
    )
    centroids = checkpoint(
        assigned_shares.groupBy("category").agg(F.array(*mean_exprs).alias("means"))
    )
    means = [F.col("means")[index] for index in range(len(sizes))]
    squared_norms = centroids.agg(
        *(F.zeroifnull(F.sum(mean * mean)) for mean in means)
    ).first()
    distances = (
        squared_norm + F.sum(share * (share - 2 * mean))
        for mean, squared_norm in zip(means, squared_norms)
    )
    return (
        null_safe_join(assigned_shares, centroids, ["category"])
        .groupBy("book_id", "spent", "top_category", "segment")
        .agg(F.array(*distances).alias("distances"))
        .withColumn(
            "nearest",
            F.when(
                current_distance <= min_distance + 10**-_DECIMALS, F.col("segment")
            ).otherwise(nearest_segment),
        )
    )


def _resolve_reassignments(
    transitions: Sequence[Row], segments: int
) -> tuple[list[int], list[int]]:
    """Return the segments that must keep their books to avoid becoming empty, and every segment's next size."""
    frozen_segments: list[int] = []
    while True:
        sizes = [0] * segments
        for segment, nearest, count in transitions:
            sizes[segment if segment in frozen_segments else nearest] += count
        if all(sizes) or not transitions:
            return frozen_segments, sizes
        frozen_segments.append(sizes.index(0))
