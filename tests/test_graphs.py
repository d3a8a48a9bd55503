"""Tests comparing the graph algorithms, and the jobs built on them, against brute-force implementations."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.cluster import materialize
from tallyhouse.operators import graphs, payees
from tests.helpers import assert_same_rows, make_df, make_posting, collect_tuples


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components


def test_find_roots_computes_depths_and_totals_in_deep_graph_with_cycles(spark, capsys):
    rng = Random(1)
    parents = {node: node - 1 if node else None for node in range(129)}
    parents |= {node: rng.randrange(400) for node in range(129, 400)}
    parents |= {200: 200, 201: 202, 202: 201, 203: None}

    def get_path(node):
        visited = [node]
        while parents[visited[-1]] is not None and parents[visited[-1]] not in visited:
            visited.append(parents[visited[-1]])
        return visited if parents[visited[-1]] is None else []

    subtree_sizes = Counter(ancestor for node in parents for ancestor in get_path(node))
    nodes = spark.createDataFrame(
        [(*edge, 1) for edge in parents.items()], "node int, parent int, size bigint"
    )
    actual = graphs.find_roots(nodes, totals=["size"])
    rooted = [
        (node, get_path(node)[-1], len(get_path(node)) - 1, subtree_sizes[node])
        for node in parents
        if get_path(node)
    ]
    unrooted = [(node, None, None, None) for node in parents if not get_path(node)]
    size = F.when(F.col("root").isNotNull(), F.col("size"))
    assert_same_rows(actual.select("node", "root", "depth", size), rooted + unrooted)
    actual.explain("cost")
    assert (
        "KiB" in capsys.readouterr().out
    ), "size estimates that compound would stall a deeper search"


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = Random(2)
    edges = [(node, node + 1) for node in range(500)] + [
        (600, node) for node in range(601, 700)
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    members = actual.groupBy("component").agg(F.collect_list("node"))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(sorted(nodes) for _, nodes in collect_tuples(members)) == sorted(
        map(sorted, set(expected.values()))
    )


def test_shortest_paths_traverses_deep_graph_with_bounded_size_estimates(spark, capsys):
    chain = [(1, step, step + 1) for step in range(26)]
    edges = materialize(
        spark.createDataFrame(
            [*chain, (1, 26, 0), (2, 0, 5)], "book int, via int, node int"
        )
    )
    actual = graphs.shortest_paths(edges, F.col("via") == 0, ["book"])
    expected = [(book_id, node, node, via) for book_id, via, node in chain]
    assert_same_rows(
        actual.select("book", "node", "hops", "via"), [*expected, (2, 5, 1, 0)]
    )
    actual.explain("cost")
    assert all(
        int(exponent) < 200
        for exponent in re.findall(r"E\+(\d+) B", capsys.readouterr().out)
    )


@pytest.mark.parametrize("piece", [3, payees._PIECE])
def test_payee_clusters_match_pairwise_comparison(spark, monkeypatch, piece):
    monkeypatch.setattr(payees, "_PIECE", piece)

    def is_edit_distance_one(shorter, longer):
        if len(shorter) == len(longer):
            return sum(left != right for left, right in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = Random(3)
    notes = ["".join(rng.choices("ab😀", k=rng.randint(5, 8))) for _ in range(400)]
    long_note = "".join(rng.choices("abcdef", k=700))
    notes += [
        long_note,
        long_note[1:],
        long_note[:350] + "x" + long_note[350:],
        long_note[:-1] + "x",
        "x" + long_note[1:-1] + "y",
    ]
    counts = Counter(notes)
    candidates = sorted((note for note in counts if len(note) >= 6), key=len)
    clusters = find_connected_components(
        counts,
        [pair for pair in combinations(candidates, 2) if is_edit_distance_one(*pair)],
    )
    expected = [
        (
            1,
            note,
            min(cluster, key=lambda name: (-counts[name], name)),
            len(cluster),
            sum(counts[name] for name in cluster),
        )
        for note, cluster in clusters.items()
    ]
    postings = make_df(
        spark, "postings", [make_posting(None, None, None, note=note) for note in notes]
    )
    assert_same_rows(payees.cluster_payee_spellings(postings), expected)
