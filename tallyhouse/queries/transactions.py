"""Queries on whole transactions and their edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import new_shared_path
from tallyhouse.config import SEED
from tallyhouse.operators import entries, flows
from tallyhouse.plans import entry_store, generation
from tallyhouse.sources.tables import read_table, table_path


def infer_elided_amounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the postings of valid entries with elided amounts inferred. Invalid entries are quarantined."""
    return entry_store.balance_entries(
        _read_entries(spark, data_dir), target or new_shared_path(spark, "entries")
    )


def write_journals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each book's entries as a journal and return their numbers and text."""
    target = target or new_shared_path(spark, "journals")
    return generation.write_journals(
        spark, table_path(data_dir, "journal_entries"), target
    )


def merge_entry_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the entries, merge the change feed into them and return the resulting table."""
    target = target or new_shared_path(spark, "entries")
    entry_store.store_entries(_read_entries(spark, data_dir), target)
    return entry_store.merge_entry_edits(
        read_table(spark, data_dir, "entry_edits"), target
    )


def keep_entry_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return every version of each entry with its validity interval (SCD Type 2)."""
    target = target or new_shared_path(spark, "entries")
    entry_store.initialize_history(_read_entries(spark, data_dir), target)
    return entry_store.record_edits(read_table(spark, data_dir, "entry_edits"), target)


def recover_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded posting with its transaction number and whether that transaction balances."""
    return entries.recover_transactions(read_table(spark, data_dir, "postings"))


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate entries."""
    return entries.find_suspected_duplicates(_read_entries(spark, data_dir))


def sample_entries_for_audit(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of five entries per book and year."""
    return entries.sample_entries(_read_entries(spark, data_dir), seed=seed)


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount transferred per book, source account and destination account."""
    return flows.account_flows(
        entries.infer_elided_amounts(_read_entries(spark, data_dir))
    )


def trace_income_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that receive funds from each income account, directly or transitively."""
    return flows.trace_income_flows(account_flows(spark, data_dir))


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_entries")
