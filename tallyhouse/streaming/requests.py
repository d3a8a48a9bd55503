"""Streaming job that answers report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.config import BOOK
from tallyhouse.operators.requests import answer_requests, build_metrics_history
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.sink import start_stream

HEADLINES = Table("headlines", "book_id")
ANSWERS = Table("answers", "book_id")


def start_request_answer_stream(
    requests_df: DataFrame,
    derived_df: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that stores one answer per request, deduplicating redeliveries however late they arrive.

    `derived_df` can be either derived table. It is aggregated once at startup rather than per micro-batch.
    """
    metrics_warehouse = Warehouse(derived_df.sparkSession, target)
    metrics_warehouse.replace(HEADLINES, build_metrics_history(derived_df))
    metrics_warehouse.commit()

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        metrics_df = warehouse.lookup(HEADLINES, batch_df.select(*BOOK))
        if warehouse.has(ANSWERS.name):
            answered_df = warehouse.lookup(
                ANSWERS, batch_df.select(*BOOK, "request_id")
            )
            batch_df = batch_df.distinct().join(answered_df, "request_id", "anti")
        warehouse.append(ANSWERS, answer_requests(batch_df, metrics_df))

    return start_stream(
        requests_df, target, "report_requests", apply_batch, trigger_interval
    )
