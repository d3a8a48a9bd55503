"""Queries on recurring rules: projections, forecasts and planned-versus-actual comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import new_shared_path
from tallyhouse.config import HORIZON, REPORT_MONTH, SEED, Horizon
from tallyhouse.functions.dates import Month, first_day, last_day
from tallyhouse.operators import budgets, plan_risk, schedules
from tallyhouse.plans import generation, what_if
from tallyhouse.queries.inputs import enriched, postings, rules
from tallyhouse.sources.tables import read_table, table_path


def validate_schedule_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each rule can produce a balanced entry, with the validation error if it cannot."""
    validated_rules = schedules.validate_rules(
        read_table(spark, data_dir, "schedule_rules")
    )
    return validated_rules.select(
        "rule_id", "book_id", F.col("fault").isNull().alias("usable"), "fault"
    )


def schedule_due_dates(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return each rule's due dates, before sampling by probability."""
    due_dates = schedules.due_dates(rules(spark, data_dir), horizon)
    return due_dates.select(
        "rule_id", F.col("xtn_date").alias("due_date"), "book_id", "reason"
    )


def sample_rule_occurrences(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON, seed: int = SEED
) -> DataFrame:
    """Sample each rule's occurrences and return their dates and payees."""
    occurrences = schedules.sample_occurrences(rules(spark, data_dir), horizon, seed)
    return occurrences.select("rule_id", "xtn_date", "book_id", "payee")


def project_postings(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
    target: str | None = None,
) -> DataFrame:
    """Write and return the balanced postings projected from the rules over a horizon."""
    target = target or new_shared_path(spark, "projection")
    return generation.project_schedule(
        spark, table_path(data_dir, "schedule_rules"), target, horizon, seed
    )


def expected_schedule_totals(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return the monthly budget per account implied by the rules."""
    return budgets.expected_totals(rules(spark, data_dir), horizon)


def schedule_variance(
    spark: SparkSession,
    data_dir: str,
    first: Month = HORIZON.start,
    before: Month = REPORT_MONTH,
) -> DataFrame:
    """Compare planned and actual spending for the months from `first` (inclusive) to `before` (exclusive)."""
    return budgets.schedule_variance(
        rules(spark, data_dir), postings(spark, data_dir), first, first_day(before, -1)
    )


def missed_scheduled_payments(
    spark: SparkSession, data_dir: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Return scheduled payments that were certain to occur but were never posted."""
    return budgets.find_missed_payments(
        rules(spark, data_dir), postings(spark, data_dir), horizon
    )


def forecast_net_worth(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Forecast each book's net worth for the twelve months after the report month."""
    return budgets.forecast_net_worth(
        enriched(spark, data_dir), rules(spark, data_dir), month
    )


def estimate_plan_risk(
    spark: SparkSession,
    data_dir: str,
    month: Month = REPORT_MONTH,
    trials: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each asset account's minimum balance and shortfall probability in the twelve months after `month`."""
    horizon = Horizon(first_day(month, 1), last_day(first_day(month, 12)))
    return plan_risk.estimate_plan_risk(
        rules(spark, data_dir), postings(spark, data_dir), horizon, trials, seed
    )


def rules_to_reports(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
    target: str | None = None,
) -> DataFrame:
    """Run the pipeline from rule files to published reports and return each book's summary metrics."""
    target = target or new_shared_path(spark, "what-if")
    return what_if.run_what_if(
        spark, table_path(data_dir, "rule_files"), target, horizon=horizon, seed=seed
    )
