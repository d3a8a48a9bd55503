"""Store typed entries, convert them to balanced postings, apply a change feed of edits, and maintain their history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.money import total
from tallyhouse.operators.entries import (
    ENTRY_COLUMNS,
    validate_entries,
    infer_elided_amounts,
    get_latest_edits,
)
from tallyhouse.operators.entry_history import (
    build_initial_history,
    merge_edits_into_history,
)
from tallyhouse.operators.filters import with_values
from tallyhouse.plans.steps import add_to_table, require_arguments, run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse

# A deleted entry is kept as a tombstone so that an older, late-arriving put cannot restore it.
ENTRIES = Table("entries", "txn_id")
BALANCES = Table("balances", "book_id")
HISTORY = Table("entry_history", "txn_id")
ENTRY_POSTINGS = Table("entry_postings")
INVALID_ENTRIES = Table("unsound_entries")

_BALANCE_KEYS = ("book_id", "account", "commodity")


def balance_entries(entries: DataFrame, target: str) -> DataFrame:
    """Write and return the postings of valid entries, and quarantine invalid entries with their failure reason."""
    require_arguments(target=target)
    warehouse = Warehouse(entries.sparkSession, target)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(ENTRY_POSTINGS, infer_elided_amounts(entries)),
        lambda: warehouse.replace(
            INVALID_ENTRIES, with_values(validate_entries(entries), "fault")
        ),
    )
    warehouse.commit()
    return warehouse.read(ENTRY_POSTINGS.name)


def store_entries(entries: DataFrame, target: str, with_balances: bool = False) -> None:
    """Overwrite the stored entries. `with_balances` also stores account balances, which edits update incrementally."""
    require_arguments(target=target)
    warehouse = Warehouse(entries.sparkSession, target)
    edit_defaults = {
        "edited_at": F.lit(None).cast("timestamp_ntz"),
        "edit_id": F.lit(None).cast("bigint"),
        "op": F.lit("put"),
    }
    warehouse.replace(
        ENTRIES, entries.select(*ENTRY_COLUMNS).withColumns(edit_defaults)
    )
    if with_balances or warehouse.has(BALANCES.name):
        warehouse.replace(
            BALANCES, _balance_changes(added=entries, withdrawn=entries.limit(0))
        )
    warehouse.commit()


def merge_entry_edits(edits: DataFrame, target: str) -> DataFrame:
    """Apply puts and deletes to the entries at `target` in a single commit and return the non-deleted entries."""
    require_arguments(target=target)
    warehouse = Warehouse(edits.sparkSession, target)
    apply_edits(warehouse, edits)
    warehouse.commit()
    return current_entries(warehouse)


def apply_edits(warehouse: Warehouse, edits: DataFrame) -> None:
    """Upsert the entries whose latest edit is newer than the stored version, without committing."""
    stored_entries = warehouse.lookup(ENTRIES, edits.select("txn_id"))
    edit_version = F.struct("edited_at", "edit_id")
    stored_version = F.struct("before.edited_at", "before.edit_id")
    changed_entries = checkpoint(
        get_latest_edits(edits)
        .join(
            stored_entries.select("txn_id", F.struct("*").alias("before")),
            "txn_id",
            "left",
        )
        .filter(F.col("before.edit_id").isNull() | (edit_version > stored_version))
    )
    warehouse.upsert(
        ENTRIES, changed_entries.select(*stored_entries.columns), ["txn_id"]
    )
    if warehouse.has(BALANCES.name):
        deltas = _balance_changes(
            added=_exclude_deleted(changed_entries),
            withdrawn=_exclude_deleted(changed_entries.select("before.*")),
        )
        add_to_table(
            warehouse,
            BALANCES,
            deltas,
            _BALANCE_KEYS,
            balance=total("balance"),
            leg_count=F.sum("leg_count"),
        )


def current_entries(warehouse: Warehouse) -> DataFrame:
    """Return the non-deleted entries, each with the id of the edit that last modified it."""
    return _exclude_deleted(warehouse.read(ENTRIES.name)).select(
        *ENTRY_COLUMNS, F.col("edit_id").alias("last_edit_id")
    )


def current_balances(warehouse: Warehouse) -> DataFrame:
    """Return the stored balances of accounts that still have at least one leg."""
    return warehouse.read(BALANCES.name).filter(F.col("leg_count") > 0)


def initialize_history(entries: DataFrame, target: str) -> None:
    """Store the entries as the initial versions of an audit trail, unless `target` already has one."""
    require_arguments(target=target)
    warehouse = Warehouse(entries.sparkSession, target)
    if not warehouse.has(HISTORY.name):
        warehouse.replace(HISTORY, build_initial_history(entries))
        warehouse.commit()


def record_edits(edits: DataFrame, target: str) -> DataFrame:
    """Merge edits into the audit trail at `target`, handling late and duplicate delivery, and return the full trail."""
    require_arguments(target=target)
    warehouse = Warehouse(edits.sparkSession, target)
    warehouse.upsert(
        HISTORY,
        merge_edits_into_history(
            warehouse.lookup(HISTORY, edits.select("txn_id")), edits
        ),
        ["txn_id"],
    )
    warehouse.commit()
    return warehouse.read(HISTORY.name)


def _exclude_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("op") == "put")


def _balance_changes(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    legs = infer_elided_amounts(added).withColumn("sign", F.lit(1))
    legs = legs.unionByName(
        infer_elided_amounts(withdrawn).withColumn("sign", F.lit(-1))
    )
    return legs.groupBy(*_BALANCE_KEYS).agg(
        total(F.col("sign") * F.col("amount")).alias("balance"),
        F.sum("sign").alias("leg_count"),
    )
