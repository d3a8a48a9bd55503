"""Graph algorithms implemented as iterative joins. Each runs to convergence and checkpoints every iteration."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import IterationCheckpointer, checkpoint, materialize
from tallyhouse.operators.joins import null_safe_join

# Prune finished sources at this interval, so that a few deep searches stay cheap.
_PRUNE_INTERVAL_HOPS = 8


def find_roots(
    nodes: DataFrame, scope: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Follow `parent` pointers to find the `root` and `depth` of each `node`.

    A root has a null parent; every other parent must be a node with the same `scope` columns. Root
    and depth are null for nodes in or below a cycle. Each column in `totals` becomes the sum over the
    node and its descendants. Other columns pass through.

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes
    log2(n) iterations and no ancestor list is ever built.
    """
    is_root = F.col("parent").isNull()
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(
        nodes.withColumns(
            {"root": F.when(is_root, F.col("node")), "depth": F.when(is_root, 0)}
        )
    )
    jump_size = 1
    # All depths less than `jump_size` are resolved. Deeper nodes can exist only if one has depth `jump_size - 1`.
    while not state.filter(F.col("depth") == jump_size - 1).isEmpty():
        state = checkpointer.store(
            _pointer_jumping_step(state, scope, totals, jump_size)
        )
        jump_size *= 2
    return state.drop("parent")


def _pointer_jumping_step(
    state: DataFrame, scope: Sequence[str], totals: Sequence[str], jump_size: int
) -> DataFrame:
    """Run one iteration of `find_roots`, where `parent` is the ancestor `jump_size` levels up, if any."""
    # A node without such an ancestor is already resolved. It joins to itself, which is a no-op.
    has_parent = F.col("parent").isNotNull()
    ancestors = state.select(
        *scope,
        F.col("node").alias("next"),
        F.struct("parent", "root", "depth").alias("above"),
    )
    depth = F.col("above.depth") + F.when(has_parent, jump_size).otherwise(0)
    next_state = (
        null_safe_join(
            state.withColumn("next", F.coalesce("parent", "node")),
            ancestors,
            [*scope, "next"],
        )
        .withColumns(
            {
                "parent": F.col("above.parent"),
                "root": F.col("above.root"),
                "depth": depth,
            }
        )
        .drop("next", "above")
    )
    if not totals:
        return next_state
    sums = F.struct(*(F.sum(name).alias(name) for name in totals))
    descendant_totals = (
        state.filter(has_parent)
        .groupBy(*scope, F.col("parent").alias("node"))
        .agg(sums.alias("below"))
    )
    dtypes = dict(state.dtypes)
    updated_totals = {
        name: F.coalesce(F.col(name) + F.col("below")[name], name).cast(dtypes[name])
        for name in totals
    }
    return (
        next_state.join(descendant_totals, [*scope, "node"], "left")
        .withColumns(updated_totals)
        .drop("below")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`left`, `right`) to another node with its `component`, a member's id.

    Each iteration contracts every node into the neighbour ranked first in a new pseudo-random order.
    This shrinks every component by a constant factor, so even a long chain takes a logarithmic number
    of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    checkpointer = IterationCheckpointer()
    remaining = checkpointer.store(_distinct_non_loop_edges(edges))
    while not remaining.isEmpty():
        endpoints = remaining.select(
            F.explode(F.array("left", "right")).alias("node"), "left", "right"
        )
        left_hash, right_hash = (
            F.xxhash64(endpoint_col, F.lit(len(mappings)))
            for endpoint_col in ("left", "right")
        )
        representative = F.when(left_hash <= right_hash, F.col("left")).otherwise(
            F.col("right")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min_by(representative, F.least(left_hash, right_hash)).alias(
                    "component"
                )
            )
        )
        mappings.append(mapping)
        remaining = checkpointer.store(
            _distinct_non_loop_edges(
                _relabel(_relabel(remaining, "left", mapping), "right", mapping)
            )
        )
    if not mappings:
        return remaining.select(
            F.col("left").alias("node"), F.col("right").alias("component")
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("later")
        )
        components = null_safe_join(
            mapping, final_labels, ["component"], "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return components


def _distinct_non_loop_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return normalized.filter(F.col("left") != F.col("right")).distinct()


def _relabel(edges: DataFrame, endpoint_col: str, mapping: DataFrame) -> DataFrame:
    joined = null_safe_join(
        edges, mapping.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )
    return joined.withColumn(endpoint_col, F.col("component")).drop("component")


def shortest_paths(
    edges: DataFrame, is_source_edge: Column, scope: Sequence[str]
) -> DataFrame:
    """Find every other `node` reachable from each `source`, given distinct directed edges from `via` to `node`.

    `is_source_edge` selects the outgoing edges of the sources. In the result, `hops` is the shortest path
    length and `via` is the smallest predecessor on such a path. A breadth-first search runs from all sources
    at once, expanding only newly reached nodes. Edges never cross a `scope` boundary.
    """
    path_keys = [*scope, "source", "node"]
    is_not_source = F.col("node") != F.col("source")
    first_hops = edges.filter(is_source_edge).withColumns(
        {"source": F.col("via"), "hops": F.lit(1)}
    )
    paths = visited = frontier = first_hops.filter(is_not_source)
    for hops in count(2):
        expanded = null_safe_join(
            frontier.select(*scope, "source", F.col("node").alias("via")),
            edges,
            [*scope, "via"],
        )
        candidates = (
            expanded.filter(is_not_source)
            .groupBy(*path_keys)
            .agg(F.lit(hops).alias("hops"), F.min("via").alias("via"))
        )
        frontier = checkpoint(candidates.join(visited, path_keys, "anti"))
        if frontier.isEmpty():
            return paths
        paths = paths.unionByName(frontier)
        visited = visited.unionByName(frontier)
        if hops % _PRUNE_INTERVAL_HOPS == 0:
            edges = _prune_to_frontier(edges, frontier, scope)
            visited = _prune_to_frontier(visited, frontier, [*scope, "source"])


def _prune_to_frontier(
    df: DataFrame, frontier: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are still in the frontier, materialized so later iterations get accurate size statistics."""
    return materialize(
        null_safe_join(df, frontier.select(*keys).distinct(), keys).hint("rebalance")
    )
