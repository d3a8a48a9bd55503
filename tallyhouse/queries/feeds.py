"""Queries that validate incoming files and store, export, reconcile and archive postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import new_shared_path
from tallyhouse.config import REPORT_MONTH
from tallyhouse.operators import matching
from tallyhouse.plans import archiving, derived_tables, export_reloads
from tallyhouse.queries.inputs import postings
from tallyhouse.sources import csv_exports, journals, postings_csv, rule_files
from tallyhouse.sources.files import (
    CSV_EXPORTS,
    JOURNALS,
    RULE_FILES,
    FileKind,
    TextFiles,
    read_files,
)
from tallyhouse.sources.tables import table_path


def validate_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid journal entry with its file, line and rejection reason."""
    return journals.get_invalid_entries(
        journals.read_entries(_files(spark, data_dir, JOURNALS))
    )


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each CSV export is valid to replace stored postings, with the rejection reason if not."""
    return csv_exports.check_exports(
        csv_exports.read_records(_files(spark, data_dir, CSV_EXPORTS))
    )


def validate_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error and invalid rules, if any, for each JSON rule file."""
    return rule_files.check_rule_files(
        rule_files.read_elements(_files(spark, data_dir, RULE_FILES))
    )


def diff_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that each valid export added to or removed from its book."""
    return csv_exports.diff_exports(_files(spark, data_dir, CSV_EXPORTS))


def diff_journal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added or removed by each valid version of a journal file."""
    return journals.diff_journals(_files(spark, data_dir, JOURNALS))


def replace_postings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite all postings and their derived tables, and return the stored postings."""
    return derived_tables.replace_postings(
        postings(spark, data_dir), target or new_shared_path(spark, "warehouse")
    )


def rebuild_derived_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the enriched postings and their monthly totals, and return the totals."""
    target = target or new_shared_path(spark, "warehouse")
    return derived_tables.rebuild_derived_tables(
        spark, table_path(data_dir, "postings"), target
    )


def export_postings_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export all postings to CSV files and read them back."""
    target = target or new_shared_path(spark, "export")
    export_dir = derived_tables.export_postings(
        spark, table_path(data_dir, "postings"), target
    )
    return postings_csv.read_postings_csv(spark, export_dir)


def match_exports_to_postings(
    spark: SparkSession, data_dir: str, within_days: int = 5
) -> DataFrame:
    """Reconcile each book's latest valid export with its postings, including unmatched rows from both sides."""
    records = export_reloads.read_latest_export_postings(
        _files(spark, data_dir, CSV_EXPORTS)
    )
    return matching.match_records(records, postings(spark, data_dir), within_days)


def archive_closed_years(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(REPORT_MONTH.year - 1, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Archive postings dated before `cutoff` and return the remaining postings with their opening entries."""
    source = table_path(data_dir, "postings")
    target = target or new_shared_path(spark, "warehouse")
    return archiving.archive_closed_years(spark, source, target, cutoff).drop(
        "received_at"
    )


def _files(spark: SparkSession, data_dir: str, kind: FileKind) -> TextFiles:
    return read_files(spark, table_path(data_dir, kind.table), kind)
