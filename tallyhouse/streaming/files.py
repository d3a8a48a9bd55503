"""Streaming jobs that ingest whole files, one per row with its text in `body`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.export_reloads import apply_exports
from tallyhouse.plans.journal_loads import add_journal_versions
from tallyhouse.sources.files import CSV_EXPORTS, JOURNALS, TextFiles
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sink import start_stream


def start_journal_upsert_stream(
    journal_files_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each file's postings from its latest valid version. Versions may arrive out of order."""

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        add_journal_versions(warehouse, TextFiles.of(batch_df, JOURNALS))

    return start_stream(
        journal_files_df, target, "journal_loads", apply_batch, trigger_interval
    )


def start_export_upsert_stream(
    csv_exports_df: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each book's postings and derived rows from its latest valid export. Exports may arrive out of order."""

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        apply_exports(warehouse, TextFiles.of(batch_df, CSV_EXPORTS))

    return start_stream(
        csv_exports_df, target, "export_reloads", apply_batch, trigger_interval
    )
