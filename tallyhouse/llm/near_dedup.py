"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluated_once
from tallyhouse.llm.arrays import (
    run_start_mask,
    from_list_array,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
)
from tallyhouse.llm.superminhash import band_keys, set_fingerprints, shingle_sets
from tallyhouse.llm.tasks import store, with_computed_columns
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.union_find import EDGE_SCHEMA, connected_components
from tallyhouse.operators.joins import null_safe_join

# Minimum weight of a document, in shingles, when sizing blocks. This also bounds the documents per block.
_MIN_DOC_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent` percent. The default
    bands miss about one in a million pairs at exactly 75%, and far fewer at higher similarity. `block_shingles`
    only controls how much data a task holds at once.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 51
    band_rows: int = 5
    block_shingles: int = 500_000

    def holds(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates and return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest `doc_id` in the connected component, and that document is the one kept. Text
    is tokenized on ASCII whitespace, with A-Z lowercased.

    Documents with identical shingle sets are deduplicated first. The rest are hashed into one LSH bucket per
    band. Buckets are never expanded into all pairs: each document is verified against one bucket leader, which
    resolves most of a duplicate group. Candidates that remain unconnected are then compared exactly, in
    bounded-size blocks that emit only the edges that merge components. Bucket size therefore needs no cap.

    Null, empty or blank text has no shingles and forms a singleton group. Rows that share a `doc_id` are treated
    as one document, represented by their largest shingle set. Rows with a null `doc_id` are dropped, other
    columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    schema = "n_shingles long, set_key binary, buckets array<long>"
    signatures = store(
        with_computed_columns(
            texts, schema, partial(_compute_signatures, similarity)
        ).drop("text")
    )
    documents = signatures.groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", "set_key")).alias("set")
    )
    documents = documents.select("doc_id", "set.*")
    representatives = store(
        documents.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    doc_leaders = store(
        _find_bucket_leaders(
            signatures.join(representatives, ["doc_id", "set_key"], "semi")
        )
    )
    doc_shingles = store(
        _build_shingle_sets(
            texts, representatives.join(doc_leaders, "doc_id", "semi"), similarity
        )
    )
    stars = _build_stars(
        store(_verify_leader_edges(doc_leaders, doc_shingles, similarity))
    )
    pools = _prune_candidate_pools(
        store(_build_candidate_pools(doc_leaders, stars, doc_shingles)),
        doc_shingles,
        similarity,
    )
    components = connected_components(
        stars.union(store(_find_pool_edges(pools, doc_shingles, similarity)))
    )

    doc_nodes = null_safe_join(
        documents,
        representatives.withColumnRenamed("doc_id", "node"),
        ["set_key"],
        "left",
    )
    component_id = F.coalesce("root", "node", "doc_id")
    return null_safe_join(doc_nodes, components, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows of documents kept by `find_near_duplicate_groups`, plus rows with a null `doc_id`."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "anti")


def _compute_signatures(similarity: SimilarityConfig, texts: Texts) -> tuple:
    shingles, bounds = shingle_sets(texts, similarity.shingle_words)
    keys = band_keys(shingles, bounds, similarity.bands, similarity.band_rows)
    buckets = to_list_array(
        keys.view(np.int64).ravel(), np.arange(len(bounds)) * similarity.bands
    )
    return np.diff(bounds), set_fingerprints(shingles, bounds), buckets


def _find_bucket_leaders(signatures: DataFrame) -> DataFrame:
    """Pair each document with the `leader` of each bucket it shares, counting the `buckets` per pair.

    A bucket's leader is the member with the most bucket collisions overall, making it central to its group.
    """
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = store(null_safe_join(doc_buckets, shared_buckets, ["bucket"]))
    centrality = members.groupBy("doc_id").agg(F.sum("size").alias("mates"))
    leaders = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("mates", "doc_id")).alias("top"))
    )
    return (
        null_safe_join(members, leaders, ["bucket"])
        .groupBy("doc_id", F.col("top.doc_id").alias("leader"))
        .agg(F.count("*").alias("buckets"), F.max("top.mates").alias("mates"))
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute shingle sets for the candidate documents only, so other documents' shingles are never materialized."""

    def shingle_batch(batch: Texts) -> tuple:
        shingles, bounds = shingle_sets(batch, similarity.shingle_words)
        return (
            np.diff(bounds),
            set_fingerprints(shingles, bounds),
            to_list_array(shingles.view(np.int64), bounds),
        )

    doc_shingles = with_computed_columns(
        texts.join(candidates, "doc_id"),
        "n_shingles long, own_key binary, shingles array<long>",
        shingle_batch,
    )
    return doc_shingles.filter(F.col("own_key") == F.col("set_key")).select(
        "doc_id", "n_shingles", "shingles"
    )


def _verify_leader_edges(
    doc_leaders: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each document with the leader it shares the most buckets with, and return the matching pairs."""
    pairs = (
        doc_leaders.filter(F.col("doc_id") != F.col("leader"))
        .groupBy("doc_id")
        .agg(F.max(F.struct("buckets", "mates", "leader"))["leader"].alias("leader"))
    )
    pair_shingles = null_safe_join(
        pairs.join(doc_shingles, "doc_id"),
        doc_shingles.toDF("leader", "leader_size", "leader_set"),
        ["leader"],
    )
    overlap = F.size(F.array_intersect("shingles", "leader_set")).cast("long")
    pair_overlaps = pair_shingles.select(
        "doc_id",
        "leader",
        "n_shingles",
        "leader_size",
        evaluated_once(overlap).alias("overlap"),
    )
    is_match = similarity.holds(
        F.col("overlap"), F.col("n_shingles"), F.col("leader_size")
    )
    return pair_overlaps.filter(is_match).select("doc_id", "leader")


def _build_stars(edges: DataFrame) -> DataFrame:
    """Map each matched document to its leader, or its leader's leader if any. Each `star` is guaranteed to be connected."""
    two_hop_paths = null_safe_join(
        edges, edges.toDF("leader", "star"), ["leader"], "left"
    )
    return two_hop_paths.select("doc_id", F.coalesce("star", "leader").alias("star"))


def _build_candidate_pools(
    doc_leaders: DataFrame, stars: DataFrame, doc_shingles: DataFrame
) -> DataFrame:
    """Merge buckets whose leaders belong to the same star into a candidate `pool`, keyed by that star.

    Any two documents that share a bucket also share a pool, and each document belongs to only a few pools.
    """

    def with_star(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        return null_safe_join(
            df, stars.toDF(key_col, output_col), [key_col], "left"
        ).withColumn(output_col, F.coalesce(output_col, key_col))

    members = (
        with_star(doc_leaders, "leader", "pool").select("pool", "doc_id").distinct()
    )
    return with_star(members, "doc_id", "star").join(
        doc_shingles.select("doc_id", "n_shingles"), "doc_id"
    )


def _doc_weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_DOC_WEIGHT))


def _is_outside_pool_star() -> Column:
    return F.col("star") != F.col("pool")


def _prune_candidate_pools(
    pools: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of multi-block pools that cannot match any other member.

    A member's overlap with any other is at most the number of its shingles that occur elsewhere in the pool.
    This upper bound prunes large pools caused by boilerplate, and dissimilar documents near a duplicate group.
    """
    large_pools = (
        pools.groupBy("pool")
        .agg(
            F.sum(_doc_weight()).alias("weight"),
            F.min("n_shingles").alias("least"),
            F.max(_is_outside_pool_star()).alias("open"),
        )
        .filter(F.col("open") & (F.col("weight") > similarity.block_shingles))
    )
    if large_pools.isEmpty():
        return pools
    members = null_safe_join(pools, large_pools, ["pool"])
    unshared_counts = (
        members.join(doc_shingles.select("doc_id", "shingles"), "doc_id")
        .select("pool", "doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("pool", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter(F.col("doc_id") == F.col("last"))
        .groupBy("pool", "doc_id")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.col("private")
    can_match = similarity.holds(
        max_overlap, F.col("n_shingles"), F.greatest("least", max_overlap)
    )
    return store(
        pools.join(
            members.join(unshared_counts, ["pool", "doc_id"]).filter(~can_match),
            ["pool", "doc_id"],
            "anti",
        )
    )


def _find_pool_edges(
    pools: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between stars by comparing the members outside each pool's star with all members of the pool.

    Members outside the pool's star go in the first (outer) blocks, and the rest in the inner blocks. Each task
    pairs one outer block with one later block, so members of the pool's star are never compared with each other.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _doc_weight()).otherwise(0))
            / similarity.block_shingles
        )

    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block = F.col("block")
    other_block = F.col("other")
    block_counts = pools.groupBy("pool").agg(
        count_blocks(_is_outside_pool_star()).alias("outer"),
        F.greatest(count_blocks(~_is_outside_pool_star()), F.lit(1)).alias("inner"),
    )
    doc_hash = F.xxhash64("doc_id")
    block_assignments = (
        null_safe_join(pools, block_counts.filter(n_outer > 0), ["pool"])
        .join(doc_shingles.select("doc_id", "shingles"), "doc_id")
        .withColumn(
            "block",
            F.when(_is_outside_pool_star(), F.pmod(doc_hash, n_outer)).otherwise(
                n_outer + F.pmod(doc_hash, n_inner)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_outer + F.when(_is_outside_pool_star(), n_inner).otherwise(0) - 1,
                )
            ),
        )
        .filter(block != other_block)
    )
    block_pair = F.array(
        F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")

    def compare_blocks(members: pa.Table) -> pa.Table:
        return _find_spanning_edges(members, similarity)

    return (
        block_assignments.select("pool", block_pair, "star", "shingles")
        .groupBy("pool", "tile")
        .applyInArrow(compare_blocks, EDGE_SCHEMA)
    )


def _find_spanning_edges(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Match members outside the pool's star using an inverted index, returning only edges that merge two stars."""
    shingles, bounds = from_list_array(members["shingles"])
    sizes = np.diff(bounds)
    labels = members["star"].to_numpy().copy()
    order = np.argsort(shingles)
    postings = bounds_to_row_indices(bounds)[order]
    posting_starts = np.flatnonzero(run_start_mask(shingles[order]))
    posting_lengths = np.diff(posting_starts, append=len(order))
    shingle_ids = np.empty(len(order), np.int64)
    shingle_ids[order] = np.repeat(np.arange(len(posting_starts)), posting_lengths)
    max_overlaps = row_sums(posting_lengths[shingle_ids] > 1, bounds)
    nodes, roots = [], []
    for query_row in np.flatnonzero(labels != members["pool"][0].as_py()):
        label, size = labels[query_row], sizes[query_row]
        can_match = (labels != label) & similarity.holds(
            np.minimum(max_overlaps, max_overlaps[query_row]), sizes, size
        )
        if can_match.any():
            query_shingles = shingle_ids[bounds[query_row] : bounds[query_row + 1]]
            overlaps = np.bincount(
                postings[
                    concat_ranges(
                        posting_starts[query_shingles], posting_lengths[query_shingles]
                    )
                ],
                minlength=len(sizes),
            )
            matched_labels = np.unique(
                labels[can_match & similarity.holds(overlaps, sizes, size)]
            )
            labels[np.isin(labels, matched_labels)] = label
            nodes += matched_labels.tolist()
            roots += [label] * len(matched_labels)
    return pa.table(
        {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
    )
