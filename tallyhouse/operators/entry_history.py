"""Entry history (SCD Type 2): every version of an entry, with its validity interval."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.columns import is_true
from tallyhouse.operators.entries import ENTRY_COLUMNS
from tallyhouse.operators.ordered import rank_rows

_CONTENT_COLUMNS = ("xtn_date", "payee", "legs")
_VERSION_COLUMNS = (
    "txn_id",
    "op",
    "edit_id",
    "valid_from",
    "book_id",
    *_CONTENT_COLUMNS,
)
_HISTORY_COLUMNS = (
    "txn_id",
    "version_no",
    "op",
    "edit_id",
    "valid_from",
    "valid_to",
    "book_id",
    *_CONTENT_COLUMNS,
)


def build_initial_history(entries: DataFrame) -> DataFrame:
    """Build the history of unedited entries, with one open-ended version per entry."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    initial_version = {
        "version_no": F.lit(1),
        "op": F.lit("original"),
        "edit_id": F.lit(None).cast("bigint"),
    }
    return entries.withColumns(
        initial_version | {"valid_from": null_timestamp, "valid_to": null_timestamp}
    ).select(*_HISTORY_COLUMNS)


def merge_edits_into_history(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge puts and deletes into the history, deduplicating edits and ordering versions by timestamp and edit id."""
    content_cols = {
        name: F.when(F.col("op") == "put", F.col(name)) for name in _CONTENT_COLUMNS
    }
    new_versions = edits.filter(F.col("op").isin("put", "delete")).withColumns(
        content_cols | {"valid_from": F.col("edited_at")}
    )
    versions = (
        history.select(*_VERSION_COLUMNS)
        .union(new_versions.select(*_VERSION_COLUMNS))
        .dropDuplicates(["txn_id", "edit_id"])
    )
    ranked = checkpoint(
        rank_rows(
            checkpoint(versions), ["txn_id"], ["valid_from", "edit_id"], "version_no"
        )
    )
    end_times = ranked.select("txn_id", F.col("version_no") - 1, "valid_from").toDF(
        "txn_id", "version_no", "valid_to"
    )
    merged = ranked.join(end_times, ["txn_id", "version_no"], "left")
    return merged.withColumn("version_no", F.col("version_no").cast("int")).select(
        *_HISTORY_COLUMNS
    )


def entries_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the entries as of a UTC timestamp, including edits made at exactly that time."""
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    is_effective = ~is_true(F.col("valid_from") > as_of) & ~is_true(
        F.col("valid_to") <= as_of
    )
    return history.filter(is_effective & (F.col("op") != "delete")).select(
        *ENTRY_COLUMNS
    )
