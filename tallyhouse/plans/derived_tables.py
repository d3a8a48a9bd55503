"""Maintain postings, enriched postings and monthly totals by full refresh, per-book refresh or incremental batch.

Each table has a single layout, so loads, merges and streams can write to the same warehouse in turn.
`source` is a warehouse or a Parquet table of postings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import materialize
from tallyhouse.config import BOOK
from tallyhouse.functions.money import total
from tallyhouse.operators.derived import enrich_postings, monthly_account_totals
from tallyhouse.plans.steps import add_to_table, require_arguments, run_concurrently
from tallyhouse.schemas import POSTING_FIELDS, TABLE_SCHEMAS, TOTAL_TYPE
from tallyhouse.sources.files import CSV_EXPORTS
from tallyhouse.sources.postings_csv import write_postings_csv
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.warehouse import Table, Warehouse

# Lineage columns identifying a posting's source. Columns that belong to other feeds are null.
_LINEAGE_SCHEMA = "file_id bigint, file_name string, entry_no int, posting_idx int, inferred boolean, export_id bigint"
_TOTAL_KEYS = ("book_id", "xtn_month", "account", "commodity")
_TOTALS_SCHEMA = f"book_id bigint, xtn_month date, account string, commodity string, amount {TOTAL_TYPE}, posting_count bigint"

POSTINGS = Table(
    "postings", "book_id", columns=f"{TABLE_SCHEMAS['postings']}, {_LINEAGE_SCHEMA}"
)
ENRICHED = Table("enriched", "book_id", by_month=True)
MONTHLY = Table(
    "monthly", "book_id", by_month=True, columns=f"{_TOTALS_SCHEMA}, last_batch int"
)

# File loader state for the stored postings. It becomes stale when another job overwrites them.
JOURNAL_VERSIONS = Table("journal_versions", "book_id")
ACTIVE_EXPORTS = Table("exports_in_force", "book_id")


def replace_postings(postings: DataFrame, target: str) -> DataFrame:
    """Overwrite the postings at `target`, rebuild the derived tables, and return the stored postings."""
    require_arguments(target=target)
    warehouse = Warehouse(postings.sparkSession, target)
    replace_all_postings(warehouse, postings)
    warehouse.commit()
    return read_postings(postings.sparkSession, target)


def rebuild_derived_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rebuild both derived tables at `target` from the postings at `source` and return the monthly totals."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    materialize_derived(warehouse, read_postings(spark, source))
    warehouse.commit()
    return read_stored_totals(warehouse)


def export_postings(spark: SparkSession, source: str, target: str) -> str:
    """Export the postings at `source` as CSV, overwriting any previous export, and return the output directory."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    warehouse.replace_files(
        CSV_EXPORTS.table, partial(write_postings_csv, read_postings(spark, source))
    )
    warehouse.commit()
    return warehouse.folders(CSV_EXPORTS.table)[0]


def merge_postings_batch(postings: DataFrame, batch_id: int, target: str) -> None:
    """Merge a batch of postings, including late-arriving ones, into the stored tables.

    The batch id is committed together with the data, so a batch that is redelivered or retried
    after a failure is applied exactly once. `last_batch` holds the highest batch id that updated a total.
    """
    require_arguments(target=target)
    warehouse = Warehouse(postings.sparkSession, target)
    merged_batch_ids = warehouse.mark("merged_batches", [])
    if batch_id not in merged_batch_ids:
        add_postings(warehouse, postings, batch_id)
        warehouse.commit({"merged_batches": [*merged_batch_ids, batch_id]})


def replace_all_postings(
    warehouse: Warehouse,
    postings: DataFrame,
    *concurrent_writes: Callable[[], object],
    is_cheap: bool = False,
) -> None:
    """Overwrite the stored postings and then their derived tables, without committing.

    `concurrent_writes` run alongside the postings write. `is_cheap` means the postings may be read twice.
    """
    warehouse.forget(JOURNAL_VERSIONS, ACTIVE_EXPORTS)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, POSTINGS, postings, is_cheap),
        *concurrent_writes,
    )
    materialize_derived(warehouse, warehouse.read(POSTINGS.name))


def materialize_derived(warehouse: Warehouse, postings: DataFrame) -> None:
    """Overwrite the derived tables from `postings`, without committing."""
    _write_derived(
        warehouse,
        postings,
        lambda table, df: warehouse.replace(table, df, is_cheap=table is ENRICHED),
    )


def refresh_books(warehouse: Warehouse, postings: DataFrame) -> None:
    """Upsert derived rows by book, without committing. `postings` must hold all postings of the affected books."""
    _write_derived(warehouse, postings, partial(warehouse.upsert, keys=BOOK))


def add_postings(
    warehouse: Warehouse, postings: DataFrame, batch_id: int | None = None
) -> None:
    """Add new postings to both derived tables, and to the postings table if it exists, without committing."""
    enriched = enrich_postings(postings)
    deltas = monthly_account_totals(enriched).withColumn(
        "last_batch", F.lit(batch_id).cast("int")
    )
    aggregations = {
        "amount": total(),
        "posting_count": F.sum("posting_count"),
        "last_batch": F.max("last_batch"),
    }
    steps = [
        partial(warehouse.append, ENRICHED, enriched, is_cheap=True),
        partial(add_to_table, warehouse, MONTHLY, deltas, _TOTAL_KEYS, **aggregations),
    ]
    if warehouse.has(POSTINGS.name):
        steps.append(partial(warehouse.append, POSTINGS, postings))
    run_concurrently(warehouse.spark, *steps)


def read_stored_totals(warehouse: Warehouse) -> DataFrame:
    """Read the monthly totals without the `last_batch` column."""
    return warehouse.read(MONTHLY.name).drop("last_batch")


def read_postings(spark: SparkSession, source: str) -> DataFrame:
    """Read the postings from the warehouse or Parquet table at `source`."""
    warehouse = Warehouse(spark, source)
    postings = (
        warehouse.read(POSTINGS.name)
        if warehouse.exists()
        else read_parquet(spark, source, "postings")
    )
    return postings.select(*BOOK, *POSTING_FIELDS, "received_at")


def read_derived(spark: SparkSession, source: str) -> DataFrame:
    """Return the cheapest input for a single report: stored monthly totals if present, otherwise enriched postings."""
    warehouse = Warehouse(spark, source)
    return (
        read_stored_totals(warehouse)
        if warehouse.has(MONTHLY.name)
        else enrich_postings(read_postings(spark, source))
    )


def read_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly totals for reuse across reports, computing and materializing them if they are not stored."""
    df = read_derived(spark, source)
    return (
        df if "posting_count" in df.columns else materialize(monthly_account_totals(df))
    )


def _write_derived(
    warehouse: Warehouse,
    postings: DataFrame,
    write: Callable[[Table, DataFrame], object],
) -> None:
    enriched = enrich_postings(postings)
    monthly = monthly_account_totals(enriched)
    run_concurrently(
        warehouse.spark,
        partial(write, ENRICHED, enriched),
        partial(write, MONTHLY, monthly),
    )
