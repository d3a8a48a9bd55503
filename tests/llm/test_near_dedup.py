from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.arrays import sizes_to_bounds, mix64
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.superminhash import band_keys, compute_signatures
from tallyhouse.llm.union_find import connected_components
from tests.helpers import assert_same_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    apply_random_edits,
    lowercase_ascii,
    split,
    table,
    with_conflicting_columns,
    words,
)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def cluster_duplicates_brute_force(texts):
    split_texts = [split(lowercase_ascii(text)) for text in texts]
    shingle_sets = [
        {tuple(doc[start : start + 5]) for start in range(max(len(doc) - 4, 1)) if doc}
        for doc in split_texts
    ]
    edges = (
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    )
    roots = find_component_roots(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_overlapping_sets(n_pairs, size, overlap):
    """Build pairs of adjacent sets with `size` elements each, where each pair shares `overlap` elements."""
    starts = np.arange(n_pairs)[:, None] * 2 * size + [0, size - overlap]
    elements = (starts.reshape(-1, 1) + np.arange(size)).ravel().astype(np.uint64)
    return mix64(elements), sizes_to_bounds(np.full(2 * n_pairs, size))


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    signatures = compute_signatures(*make_overlapping_sets(1000, 30, 20), 128)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_early_stopping_does_not_change_signatures():
    elements = mix64(np.arange(700, dtype=np.uint64))
    singleton_sigs = compute_signatures(elements, np.arange(701), 64)
    assert all(
        sorted(row >> np.uint64(48)) == list(range(64)) for row in singleton_sigs
    )
    set_sigs = compute_signatures(elements, np.array([0, 0, 3, 700]), 64)
    assert (set_sigs[1] == singleton_sigs[:3].min(axis=0)).all() and (
        set_sigs[2] == singleton_sigs[3:].min(axis=0)
    ).all()


@pytest.mark.parametrize("size", [7, 70, 700])
def test_lsh_bands_match_pairs_at_similarity_threshold(size):
    keys = band_keys(
        *make_overlapping_sets(1000, size, size * 6 // 7),
        SimilarityConfig.bands,
        SimilarityConfig.band_rows,
    )
    assert (keys[0::2] == keys[1::2]).any(axis=1).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(500, 900)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    with settings(spark, MULTI_PARTITION_CONF):
        result_df = connected_components(
            spark.createDataFrame(rng.sample(edges, len(edges)), "a long, b long")
        )
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    "block_shingles", [500_000, 1_000], ids=["one block", "many blocks"]
)
def test_duplicate_groups_match_brute_force(spark, block_shingles):
    rng = Random(block_shingles)
    original, passage, revision, long_doc = (
        words(rng, 120),
        words(rng, 60),
        words(rng, 80),
        words(rng, 30_000),
    )
    variants = [original] * 40 + [
        apply_random_edits(rng, original, rng.randrange(9)) for _ in range(90)
    ]
    variants += [passage + words(rng, rng.randrange(50)) for _ in range(70)]
    variants += [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    threshold_doc = words(rng, 44)
    variants += [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        apply_random_edits(rng, long_doc, 1500),
        threshold_doc,
        threshold_doc[:34],
        threshold_doc[11:],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE  word",
        "é É\0é",
        *map(" ".join, variants),
    ]
    rng.shuffle(texts)
    with settings(spark, MULTI_PARTITION_CONF):
        result_df = find_near_duplicate_groups(
            make_documents_df(spark, texts),
            SimilarityConfig(block_shingles=block_shingles),
        )
        assert_same_rows(result_df, cluster_duplicates_brute_force(texts))


def test_handles_edge_case_ids_and_extra_columns(spark):
    expected_rows = [
        (-1, "a b"),
        (-1, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
        (5, None),
    ]
    docs_df = table(
        spark, "documents", [*expected_rows, (2, "A B"), (2, "A B"), (6, "c")]
    )
    result_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "kept", "set_key", "n_shingles")
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in expected_rows],
    )
