"""Streaming job that applies edits to typed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.entry_store import BALANCES, apply_edits, store_entries
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import start_stream


def start_edited_balances_stream(
    edits_df: DataFrame,
    entries_df: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates account balances by retracting an edited entry's old legs and adding its new ones.

    The first run initializes state from `entries_df`; later runs resume from the stored state.
    """
    if not Warehouse(entries_df.sparkSession, target).has(BALANCES.name):
        store_entries(entries_df, target, with_balances=True)
    return start_stream(
        edits_df, target, "edited_balances", apply_edits, trigger_interval
    )
