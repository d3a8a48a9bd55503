"""Refresh each book from its latest valid CSV export, so that a failed export never empties a book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.config import BOOK
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import get_latest_per_group
from tallyhouse.plans.derived_tables import (
    ACTIVE_EXPORTS,
    MONTHLY,
    POSTINGS,
    refresh_books,
)
from tallyhouse.plans.steps import require_arguments, run_concurrently
from tallyhouse.schemas import CENT_DECIMALS, POSTING_FIELDS
from tallyhouse.sources.csv_exports import (
    check_exports,
    read_records,
    parse_postings_strict,
)
from tallyhouse.sources.files import CSV_EXPORTS, TextFiles, read_files
from tallyhouse.sources.warehouse import Table, Warehouse

REJECTED = Table("rejected_exports", "book_id")

_EXPORT_COLUMNS = ("book_id", "exported_at", "export_id")


def reload_csv_exports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the exports at `source` into the warehouse at `target` in one commit and return its postings."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    apply_exports(warehouse, read_files(spark, source, CSV_EXPORTS))
    warehouse.commit()
    return warehouse.read(POSTINGS.name).select("book_id", "export_id", *POSTING_FIELDS)


def apply_exports(warehouse: Warehouse, files: TextFiles) -> None:
    """Replace the postings and derived rows of books that have a newer valid export, without committing.

    Invalid exports are quarantined with their rejection reason. All exports are parsed for validation, and
    only those that become active are read again to extract their postings.
    """
    exports = validate_exports(files)
    valid = exports.filter("valid").select(*_EXPORT_COLUMNS)
    latest = get_latest_per_group(valid, BOOK, _EXPORT_COLUMNS)
    if warehouse.has(ACTIVE_EXPORTS.name):
        current = warehouse.lookup(ACTIVE_EXPORTS, valid.select(*BOOK))
        latest = get_latest_per_group(
            valid.unionByName(current), BOOK, _EXPORT_COLUMNS
        ).join(current, "export_id", "anti")
    postings = parse_postings_strict(read_records(files.only(latest)))
    run_concurrently(
        warehouse.spark,
        lambda: refresh_books(warehouse, warehouse.upsert(POSTINGS, postings, BOOK)),
        lambda: warehouse.upsert(ACTIVE_EXPORTS, latest, BOOK),
        lambda: warehouse.upsert(
            REJECTED, rejected_exports(exports), ("book_id", "export_id")
        ),
    )


def read_latest_export_postings(files: TextFiles) -> DataFrame:
    """Return the postings from each book's latest valid export without storing them."""
    return parse_postings_strict(
        read_records(
            files.only(
                get_latest_per_group(
                    validate_exports(files).filter("valid"), BOOK, _EXPORT_COLUMNS
                )
            )
        )
    )


def validate_exports(files: TextFiles, decimals: int = CENT_DECIMALS) -> DataFrame:
    """Return the export catalog with validation results, checkpointed to avoid recomputation."""
    return checkpoint(
        files.catalog.join(
            check_exports(read_records(files, decimals)), ["export_id", "book_id"]
        )
    )


def rejected_exports(exports: DataFrame) -> DataFrame:
    """Filter the output of `validate_exports` to invalid exports and their rejection reasons."""
    return exports.filter(~F.col("valid")).select(*_EXPORT_COLUMNS, "fault")


def monthly_by_export(warehouse: Warehouse) -> DataFrame:
    """Return the stored monthly totals with the ID of their source export."""
    return null_safe_join(
        warehouse.read(MONTHLY.name), warehouse.read(ACTIVE_EXPORTS.name), BOOK
    ).select(
        "book_id",
        "xtn_month",
        "account",
        "commodity",
        "export_id",
        "amount",
        "posting_count",
    )
