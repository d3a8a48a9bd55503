"""Common steps shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.cluster import materialize
from tallyhouse.sources.warehouse import Table, Warehouse


def require_arguments(**arguments: object) -> None:
    """Raise ValueError if any required job argument is missing or empty."""
    missing = [name for name, value in arguments.items() if not value]
    if missing:
        raise ValueError(f"missing {' and '.join(missing)}")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def add_to_table(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    **combine: Column,
) -> DataFrame:
    """Merge `changes` (one row per key) into the table on `keys` and return the affected keys.

    `combine` maps each non-key column to its aggregate expression. Only the affected partitions are read.
    """
    if not warehouse.has(table.name):
        return warehouse.upsert(table, changes, keys).select(*keys)
    changes = materialize(changes)
    warehouse.merge(table, changes, keys, combine)
    return changes.select(*keys)
