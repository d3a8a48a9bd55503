"""Run a what-if scenario end to end: generate journals from rule files, load them and publish reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import HORIZON, SEED, Horizon
from tallyhouse.functions.dates import Month
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.closing import close_month
from tallyhouse.plans.generation import (
    JOURNAL_TEXT,
    REJECTED,
    INVALID_RULES,
    generate_journals,
)
from tallyhouse.sources.files import RULE_FILES, read_files
from tallyhouse.sources.warehouse import Warehouse


def run_what_if(
    spark: SparkSession,
    source: str,
    target: str,
    month: Month = None,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Expand the rule files at `source` into journals, load them and publish the reports for `month`.

    `month` defaults to the last month of the horizon. Returns one row per book with counts of rule files,
    rejected files, quarantined rules and generated entries, plus the scenario's key metrics. Nothing is
    published if any journal fails to load.
    """
    generate_journals(spark, source, target, horizon, seed)
    metrics = close_month(
        spark, target, target, month or horizon.end, resume=False, strict=True
    ).drop("files_loaded")
    warehouse = Warehouse(spark, target)
    dfs_to_count = {
        "rule_files": read_files(spark, source, RULE_FILES).catalog,
        "files_rejected": warehouse.read(REJECTED.name),
        "rules_set_aside": warehouse.read(INVALID_RULES.name),
        "entry_count": warehouse.read(JOURNAL_TEXT.name),
    }
    counts = (
        union_by_name(
            *(
                df.select("book_id", F.lit(1).alias(name))
                for name, df in dfs_to_count.items()
            )
        )
        .groupBy("book_id")
        .agg(*(F.count(name).alias(name) for name in dfs_to_count))
    )
    return counts.join(metrics, "book_id", "left").fillna(
        0, ["posting_count", "income_total", "balance_total"]
    )
