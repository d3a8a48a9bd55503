"""Connected components of an edge list, using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import IterationCheckpointer
from tallyhouse.operators.joins import null_safe_join

EDGE_SCHEMA = "node long, root long"

# Approximate limit on the number of edges a task passes to union-find at once.
_EDGES_PER_BATCH = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with the smallest node in its component as `root`.

    `edges_df` has two integer columns. Each iteration contracts every partition's edges into star graphs, then
    points each edge at its root's root, shortening all paths by a factor. A task emits at most one edge per
    node, so no task receives more edges for a node than there are tasks, regardless of component size.
    """
    edges_df = _contract_partitions(edges_df.toDF("node", "root"))
    checkpointer = IterationCheckpointer()
    while True:
        stars_df = checkpointer.store(
            _contract_partitions(edges_df.repartition("node"))
        )
        if _has_converged(stars_df):
            return stars_df
        parents_df = (
            stars_df.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        edges_df = null_safe_join(stars_df, parents_df, ["root"], "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised union-find and return the non-root nodes and their roots, the smallest node per component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def _contract_partitions(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, sorting first so that task retries are deterministic."""
    return edges_df.sortWithinPartitions("node", "root").mapInArrow(
        _contract_batches, EDGE_SCHEMA
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered_batches = [first_batch]
        num_rows = len(first_batch)
        while (
            num_rows < _EDGES_PER_BATCH and (batch := next(batches, None)) is not None
        ):
            buffered_batches.append(batch)
            num_rows += len(batch)
        columns = pa.Table.from_batches(buffered_batches).columns
        yield pa.record_batch(
            list(find_local_components(*(column.to_numpy() for column in columns))),
            names=["node", "root"],
        )


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself the root of another node."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()
