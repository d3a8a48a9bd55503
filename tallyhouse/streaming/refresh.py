"""End-to-end report refresh: full load, incremental batch, streaming ingestion and republishing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.dates import Month, first_day
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.derived_tables import (
    merge_postings_batch,
    replace_all_postings,
    read_stored_totals,
)
from tallyhouse.plans.publishing import publish_reports, report_lines, write_reports
from tallyhouse.plans.steps import require_arguments
from tallyhouse.sources.tables import read_parquet, stream_parquet
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.postings import keep_monthly_totals

FIRST_PUBLISHED_LINES = Table("first_published_lines")

_REPORT_LINE_KEYS = ("report_month", "book_id", "report", "line")


def refresh_reports(
    spark: SparkSession,
    source: str,
    target: str,
    months: Sequence[Month],
    batch_from: date,
    stream_from: date,
) -> DataFrame:
    """Publish reports for `months` from an initial load, ingest later postings, republish, and return the line diff.

    Parquet postings at `source` received before `batch_from` form the initial load, those received before
    `stream_from` are merged as one batch, and the rest are streamed. Each step commits a progress marker,
    so an interrupted run can resume and later runs ingest only new files.
    """
    require_arguments(source=source, target=target, months=months)
    if stream_from < batch_from:
        raise ValueError("the stream cannot start before the batch")
    warehouse = Warehouse(spark, target)
    postings_df = read_parquet(spark, source, "postings")
    months = sorted(set(map(first_day, months)))
    if not warehouse.has(FIRST_PUBLISHED_LINES.name):
        replace_all_postings(
            warehouse,
            postings_df.filter(~_is_received_on_or_after(batch_from)),
            is_cheap=True,
        )
        for month in months:
            write_reports(warehouse, read_stored_totals(warehouse), month)
        warehouse.replace(FIRST_PUBLISHED_LINES, report_lines(warehouse, months))
        warehouse.commit()

    batch_df = postings_df.filter(
        _is_received_on_or_after(batch_from) & ~_is_received_on_or_after(stream_from)
    )
    merge_postings_batch(batch_df, int(f"{batch_from:%Y%m%d}"), target)
    stream_df = stream_parquet(spark, source, "postings").filter(
        _is_received_on_or_after(stream_from)
    )
    keep_monthly_totals(stream_df, target).awaitTermination()
    publish_reports(spark, target, target, *months)

    warehouse = Warehouse(spark, target)
    return diff_report_lines(
        warehouse.read(FIRST_PUBLISHED_LINES.name), report_lines(warehouse, months)
    )


def diff_report_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each report line with its before and after values and a status: added, removed, changed or same."""
    sides = {"before": before, "after": after}
    paired_df = (
        union_by_name(
            *(
                df.select(*_REPORT_LINE_KEYS, F.struct("value").alias(side))
                for side, df in sides.items()
            )
        )
        .groupBy(*_REPORT_LINE_KEYS)
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    old, new = F.col("before"), F.col("after")
    status = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull(), "same": old == new},
        otherwise="changed",
    )
    value_cols = (F.col(f"{side}.value").alias(f"value_{side}") for side in sides)
    return paired_df.select(*_REPORT_LINE_KEYS, *value_cols, status.alias("status"))


def _is_received_on_or_after(day: date) -> Column:
    return F.col("received_at") >= F.lit(day).cast("timestamp_ntz")
