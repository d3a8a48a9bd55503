"""Queries for approximate aggregates, pattern detection and machine learning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import REPORT_MONTH
from tallyhouse.functions.dates import Month
from tallyhouse.models import (
    expense_accounts,
    overdraft_risk,
    rewrite_suggestions,
    rule_learning,
    segments,
    spend_forecast,
)
from tallyhouse.operators import estimates, payees
from tallyhouse.queries.inputs import enriched, postings
from tallyhouse.queries.reports import runway_history
from tallyhouse.sources.tables import read_table


def approx_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct book and payee counts for each account, per month and over the trailing year."""
    return estimates.estimate_account_usage(enriched(spark, data_dir, "note"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount quantiles for each expense account across all books."""
    return estimates.amount_quantiles(enriched(spark, data_dir))


def approx_burn_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the burn rate distribution and median runway by book kind and month."""
    return estimates.burn_benchmarks(
        runway_history(spark, data_dir), read_table(spark, data_dir, "books")
    )


def approx_frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent payees per year across all books."""
    return estimates.frequent_payees(postings(spark, data_dir))


def cluster_payee_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each payee's spelling variants within a book under a canonical name."""
    return payees.cluster_payee_spellings(postings(spark, data_dir))


def detect_monthly_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bills and subscriptions that recur monthly."""
    return payees.detect_monthly_bills(postings(spark, data_dir))


def fit_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the amount range that a recurring rule would need to match each payee's postings."""
    return payees.fit_amount_ranges(postings(spark, data_dir))


def suggest_expense_accounts(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(REPORT_MONTH.year, 1, 1),
) -> DataFrame:
    """Suggest an account for each recent expense posting, training on postings before `learn_before`."""
    return expense_accounts.suggest_expense_accounts(
        enriched(spark, data_dir, "note"), learn_before
    )


def forecast_monthly_spend(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Forecast each book's spending over a three-month horizon."""
    return spend_forecast.forecast_monthly_spend(enriched(spark, data_dir), month)


def predict_overdrafts(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Predict next quarter's overdraft risk for each asset account that is not already overdrawn."""
    return overdraft_risk.predict_overdrafts(postings(spark, data_dir), month)


def segment_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books into five segments by spending mix."""
    return segments.segment_books(enriched(spark, data_dir))


def learn_schedule_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer recurring rules from each book's postings."""
    return rule_learning.learn_schedule_rules(postings(spark, data_dir))


def suggest_account_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rewrite rules that map each book's account name variants to their canonical names."""
    existing_rules = read_table(spark, data_dir, "account_rewrites")
    return rewrite_suggestions.suggest_account_rewrites(
        postings(spark, data_dir), existing_rules
    )
