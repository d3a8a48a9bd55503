"""Close prior years by archiving their postings and carrying their balances forward as opening entries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import BALANCE_SHEET, CLEARED
from tallyhouse.functions.columns import is_true
from tallyhouse.functions.money import total
from tallyhouse.operators.filters import match_accounts
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.derived_tables import read_postings
from tallyhouse.plans.steps import require_arguments, run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse

LIVE = Table("live_postings")
ARCHIVED = Table("archived_postings")

OPENING_NOTE = "Opening Balances"
OPENING_ACCOUNT = "Equity:Opening Balances"


def archive_closed_years(
    spark: SparkSession, source: str, target: str, cutoff: date
) -> DataFrame:
    """Archive postings dated before `cutoff`, and write and return the remaining postings plus opening entries.

    If `source` is also the target and has been archived before, this reads its live postings and appends to
    its archive. Otherwise both tables are overwritten. Either way they are updated in a single commit, and
    rerunning with the same cutoff is idempotent.
    """
    require_arguments(source=source, target=target, cutoff=cutoff)
    warehouse = Warehouse(spark, target)
    if Warehouse(spark, source).root == warehouse.root and warehouse.has(LIVE.name):
        postings, write_archive = warehouse.read(LIVE.name), warehouse.append
    else:
        postings, write_archive = (
            read_postings(spark, source).withColumn("opening", F.lit(False)),
            warehouse.replace,
        )
    is_closed = F.col("xtn_date") < cutoff
    closed_postings = postings.filter(is_closed)
    run_concurrently(
        spark,
        lambda: write_archive(
            ARCHIVED, closed_postings.filter(~F.col("opening")).drop("opening")
        ),
        lambda: warehouse.replace(
            LIVE,
            union_by_name(
                postings.filter(~is_true(is_closed)),
                build_opening_postings(closed_postings, cutoff),
            ),
        ),
    )
    warehouse.commit()
    return warehouse.read(LIVE.name)


def build_opening_postings(closed_postings: DataFrame, cutoff: date) -> DataFrame:
    """Build a posting per asset and liability balance, plus offsetting equity legs, dated the day before `cutoff`."""
    group_keys = ["book_id", "commodity"]
    balances = (
        match_accounts(closed_postings, BALANCE_SHEET.includes, ignore_case=True)
        .groupingSets([[*group_keys, "account"], group_keys], *group_keys, "account")
        .agg(total().alias("amount"), (F.grouping("account") == 1).alias("is_equity"))
    )
    is_equity = F.col("is_equity")
    amount = F.col("amount")
    return balances.filter(amount != 0).select(
        *group_keys,
        F.when(is_equity, OPENING_ACCOUNT).otherwise(F.col("account")).alias("account"),
        F.when(is_equity, -amount).otherwise(amount).alias("amount"),
        F.lit(cutoff - timedelta(days=1)).alias("xtn_date"),
        F.lit(OPENING_NOTE).alias("note"),
        F.lit(CLEARED).alias("cleared"),
        F.lit(True).alias("opening"),
    )
