"""Queries for account names, balances, spending and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import HORIZON, REPORT_MONTH
from tallyhouse.functions.dates import Month
from tallyhouse.operators import audits, balances, rewrites, selections, spending
from tallyhouse.queries.inputs import enriched, postings
from tallyhouse.sources.tables import read_table


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its month, pay period and rewritten account."""
    return enriched(spark, data_dir)


def audit_account_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's rewritten name and the reports that include it."""
    return rewrites.audit_account_rewrites(postings(spark, data_dir))


def rewrite_accounts_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each book's own rewrite rules to its accounts."""
    return rewrites.rewrite_accounts_by_book(
        postings(spark, data_dir), read_table(spark, data_dir, "account_rewrites")
    )


def resolve_rewrite_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's final name by repeatedly applying its book's rewrite rules."""
    return rewrites.resolve_rewrite_chains(
        postings(spark, data_dir), read_table(spark, data_dir, "account_rewrites")
    )


def account_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its account's running balance."""
    return balances.account_register(postings(spark, data_dir))


def trial_balance(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each account's debits, credits and balance, and whether its book balances."""
    return balances.trial_balance(postings(spark, data_dir), month)


def account_tree_rollup(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Roll up balances to every level of the account hierarchy."""
    return balances.account_tree_rollup(postings(spark, data_dir), month)


def month_end_balances(
    spark: SparkSession,
    data_dir: str,
    first: Month = HORIZON.start,
    last: Month = REPORT_MONTH,
) -> DataFrame:
    """Return the monthly change and closing balance of each balance sheet account."""
    return balances.month_end_balances(enriched(spark, data_dir), first, last)


def overdraft_spells(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Find periods of consecutive days when an asset account had a negative balance."""
    return balances.find_overdraft_periods(postings(spark, data_dir), month)


def envelope_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each budget envelope with the actual spending on its account."""
    return balances.envelope_budgets(postings(spark, data_dir))


def pay_period_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's spending by month and pay period."""
    return spending.pay_period_spending(
        enriched(spark, data_dir), read_table(spark, data_dir, "books")
    )


def selection_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's monthly totals for each saved account filter."""
    account_selections = read_table(spark, data_dir, "account_selections")
    return selections.selection_monthly_totals(
        postings(spark, data_dir), account_selections
    )


def top_payees(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's top five payees by spending over a year."""
    return spending.top_payees(postings(spark, data_dir), month)


def savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's annual savings rate, ranked among books of the same kind."""
    return spending.savings_rate(
        enriched(spark, data_dir), read_table(spark, data_dir, "books")
    )


def unbalanced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a book's debits and credits do not balance."""
    return audits.unbalanced_days(postings(spark, data_dir))


def uncleared_aging(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Report uncleared asset and liability postings by age."""
    return audits.uncleared_aging(postings(spark, data_dir), month)


def check_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and reused check numbers."""
    return audits.find_check_number_gaps(postings(spark, data_dir))


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed months that were changed by late-arriving postings."""
    return audits.find_restated_months(postings(spark, data_dir))


def flag_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag expense postings whose amounts are outliers for their account."""
    return audits.flag_unusual_amounts(postings(spark, data_dir))
