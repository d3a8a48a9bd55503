"""Load journal files into a warehouse.

The latest valid version of each file in a book is the active one. Invalid or empty versions are
quarantined and never replace a valid version. All versions are parsed for validation, and only
those that become active are read again to extract their postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordered import get_latest_per_group
from tallyhouse.plans.derived_tables import (
    JOURNAL_VERSIONS,
    MONTHLY,
    POSTINGS,
    refresh_books,
    replace_all_postings,
    read_stored_totals,
)
from tallyhouse.plans.steps import require_arguments, run_concurrently
from tallyhouse.sources.files import JOURNALS, TextFiles, read_files
from tallyhouse.sources.journals import (
    entry_postings,
    get_invalid_entries,
    read_entries,
)
from tallyhouse.sources.warehouse import Table, Warehouse

_FILE_KEYS = ("book_id", "file_name")
_VERSION_KEYS = ("book_id", "file_id")
_VERSION_ORDER = ("saved_at", "file_id")

REJECTED = Table("rejected_journal_entries", "book_id")


def load_journals(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the stored postings with those from the journals at `source` and rebuild the derived tables.

    Files that are no longer in the source have their postings deleted. Files with only invalid versions in the
    source keep their existing postings. All tables are updated in one commit. Returns the stored monthly totals.
    """
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    replace_journals(warehouse, read_files(spark, source, JOURNALS))
    warehouse.commit()
    return read_stored_totals(warehouse)


def replace_journals(warehouse: Warehouse, files: TextFiles) -> None:
    """Perform the writes for `load_journals` without committing."""
    invalid_entries, incoming = _validate_files(files)
    versions, has_previous_load = incoming, warehouse.has(JOURNAL_VERSIONS.name)
    if has_previous_load:
        if incoming.isEmpty():
            raise ValueError(
                "the source lists no journals; refusing to unload all of them"
            )
        versions = incoming.unionByName(
            _stored_versions(warehouse, incoming).join(incoming, "file_id", "anti")
        )
    active_versions = _get_latest_valid_versions(versions)
    postings = _postings(files, active_versions)
    if has_previous_load:
        retained_keys = active_versions.join(incoming, "file_id", "anti").select(
            *_VERSION_KEYS
        )
        postings = union_by_name(
            postings, warehouse.lookup(POSTINGS, checkpoint(retained_keys))
        )
    replace_all_postings(
        warehouse,
        postings,
        lambda: warehouse.replace(JOURNAL_VERSIONS, versions),
        lambda: warehouse.replace(REJECTED, invalid_entries),
    )


def add_journal_versions(warehouse: Warehouse, files: TextFiles) -> None:
    """Upsert new journal versions without committing. Only the affected books' buckets are read and written.

    If the warehouse has derived tables, they are refreshed for books with a new active version.
    """
    invalid_entries, incoming = _validate_files(files)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(JOURNAL_VERSIONS, incoming, _VERSION_KEYS),
        lambda: warehouse.upsert(REJECTED, invalid_entries, _VERSION_KEYS),
    )
    active_versions = checkpoint(
        _get_latest_valid_versions(_stored_versions(warehouse, incoming))
    )
    upserted = warehouse.upsert(POSTINGS, _postings(files, active_versions), _FILE_KEYS)
    if warehouse.has(MONTHLY.name):
        refresh_books(warehouse, warehouse.lookup(POSTINGS, upserted.select("book_id")))


def journal_status(warehouse: Warehouse) -> DataFrame:
    """Return the version counts, active version and stored posting totals for each book and file name."""
    version_stats = (
        warehouse.read(JOURNAL_VERSIONS.name)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.max(F.when(F.col("valid"), F.struct(*_VERSION_ORDER)))["file_id"].alias(
                "file_id"
            ),
            F.count("*").alias("versions_seen"),
            F.count_if(~F.col("valid")).alias("versions_rejected"),
        )
    )
    posting_stats = (
        warehouse.read(POSTINGS.name)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.count("*").alias("posting_count"),
            sum_or_zero(where=F.col("amount") > 0).alias("debit_total"),
        )
    )
    return version_stats.join(posting_stats, list(_FILE_KEYS), "left").fillna(
        0, ["posting_count", "debit_total"]
    )


def _validate_files(files: TextFiles) -> tuple[DataFrame, DataFrame]:
    """Return the invalid entries and the file catalog with a `valid` flag."""
    invalid_entries = checkpoint(get_invalid_entries(read_entries(files), "file_name"))
    invalid_files = invalid_entries.select(
        "file_id", F.lit(False).alias("valid")
    ).distinct()
    return invalid_entries, checkpoint(
        files.catalog.join(invalid_files, "file_id", "left").fillna({"valid": True})
    )


def _stored_versions(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Look up all stored versions that match `files` on book and file name."""
    return warehouse.lookup(JOURNAL_VERSIONS, files.select(*_FILE_KEYS))


def _get_latest_valid_versions(versions: DataFrame) -> DataFrame:
    return get_latest_per_group(versions.filter("valid"), _FILE_KEYS, _VERSION_ORDER)


def _postings(files: TextFiles, active_versions: DataFrame) -> DataFrame:
    return entry_postings(read_entries(files.only(active_versions)), "file_name")
