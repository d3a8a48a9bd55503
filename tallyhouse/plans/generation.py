"""Jobs that generate journals and postings from structured entries and recurring rules.

Journals are written to `journal_files` in the warehouse at `target`, where `load_journals` can
read them. Invalid inputs are quarantined in separate tables with their rejection reason.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, get_shuffle_partitions, ensure_parallelism
from tallyhouse.config import BOOK, HORIZON, SEED, Horizon
from tallyhouse.functions.columns import all_of, first_matching_label
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.schedules import (
    validate_rules,
    project_entries,
    project_postings,
)
from tallyhouse.plans.steps import require_arguments, run_concurrently
from tallyhouse.sources.files import JOURNALS, RULE_FILES, read_files
from tallyhouse.sources.journals import (
    validate_entries_for_write,
    is_writable_account,
    is_writable_amount,
    is_writable_payee,
    journal_text,
    number_entries,
    write_journal,
)
from tallyhouse.sources.rule_files import (
    RULE_KEYS,
    check_rule_files,
    read_elements,
    schedule_rules,
)
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.warehouse import Table, Warehouse

JOURNAL_TEXT = Table("journal_text")
PROJECTED = Table("projected_postings")
UNWRITABLE_ENTRIES = Table("unwritable_entries")
INVALID_RULES = Table("unusable_rules")
REJECTED = Table("rejected_rule_files")


def write_journals(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the Parquet entries at `source` as one journal per book and return each entry's number and text."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    entries = validate_entries_for_write(read_parquet(spark, source, "journal_entries"))
    entry_texts = journal_text(
        entries.filter(F.col("fault").isNull()), BOOK, tie_break="txn_id"
    )
    run_concurrently(
        spark,
        *_build_journal_write_steps(
            warehouse, entry_texts, BOOK, ("txn_id", "book_id")
        ),
        lambda: warehouse.replace(UNWRITABLE_ENTRIES, with_values(entries, "fault")),
    )
    warehouse.commit()
    return warehouse.read(JOURNAL_TEXT.name)


def project_schedule(
    spark: SparkSession,
    source: str,
    target: str,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Expand the Parquet rules at `source` into balanced postings, then store and return them."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    rules = read_parquet(spark, source, "schedule_rules")
    run_concurrently(
        spark,
        lambda: warehouse.replace(
            PROJECTED, project_postings(ensure_parallelism(rules), horizon, seed)
        ),
        lambda: warehouse.replace(
            INVALID_RULES, with_values(validate_rules(rules), "fault")
        ),
    )
    warehouse.commit()
    return warehouse.read(PROJECTED.name)


def generate_journals(
    spark: SparkSession,
    source: str,
    target: str,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Write one journal per JSON rule file at `source` and return each entry's number and text.

    A rule that would prevent its journal from loading (e.g. a payee with a line break or an amount with too
    many digits) is quarantined with the invalid rules. The other rules in its file are still processed.
    """
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    elements = checkpoint(read_elements(read_files(spark, source, RULE_FILES)))
    amount_checks = (
        F.forall(f"legs.{field}", is_writable_amount)
        for field in ("amount", "low", "high")
    )
    error_conditions = {
        "payee": ~F.forall("payees", is_writable_payee),
        "account": ~F.forall("legs.account", is_writable_account),
        "amount": ~all_of(amount_checks),
    }
    rules = validate_rules(schedule_rules(elements)).withColumn(
        "fault", F.coalesce("fault", first_matching_label(error_conditions))
    )
    # Repartition by rule to avoid skew: otherwise a single task would expand all the rules of a large file.
    rules = checkpoint(rules.repartition(get_shuffle_partitions(spark), *RULE_KEYS))

    journal_keys = ("book_id", "rule_file_id")
    entries = project_entries(
        rules.filter(F.col("fault").isNull()), horizon, seed, RULE_KEYS
    )
    entry_texts = journal_text(entries, journal_keys, tie_break="rule_idx")
    run_concurrently(
        spark,
        *_build_journal_write_steps(
            warehouse, entry_texts, journal_keys, (*RULE_KEYS, "xtn_date", "book_id")
        ),
        lambda: warehouse.replace(
            REJECTED, with_values(check_rule_files(elements), "fault")
        ),
        lambda: warehouse.replace(INVALID_RULES, with_values(rules, "fault")),
    )
    warehouse.commit()
    return warehouse.read(JOURNAL_TEXT.name)


def _build_journal_write_steps(
    warehouse: Warehouse,
    entry_texts: DataFrame,
    journal_keys: Sequence[str],
    keys: Sequence[str],
) -> list[Callable[[], None]]:
    """Return the steps that write the table of numbered entries and the journal files."""
    return [
        lambda: warehouse.replace(
            JOURNAL_TEXT,
            number_entries(entry_texts, journal_keys).select(
                *keys, "entry_no", "entry_text"
            ),
        ),
        lambda: warehouse.replace_files(
            JOURNALS.table,
            lambda folder: write_journal(entry_texts, folder, journal_keys),
        ),
    ]
