"""Intermediate steps of the reports and schedule expansion, for tracing a value back to its source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    NET_WORTH,
    PERIODS,
    REPORT_MONTH,
    SAVINGS,
    SPENDING,
)
from tallyhouse.functions import accounts, dates, money
from tallyhouse.functions.dates import Month
from tallyhouse.operators import (
    burn,
    derived,
    entries,
    filters,
    schedules,
    series,
    statements,
)
from tallyhouse.queries.inputs import enriched, postings, rules
from tallyhouse.sources.tables import read_table


def normalize_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's distinct accounts with the normalized names used in reports."""
    distinct_accounts = (
        postings(spark, data_dir).select("book_id", "account").distinct()
    )
    return distinct_accounts.withColumn(
        "normalized", accounts.normalize_account("account")
    )


def monthly_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per account without materializing them."""
    return derived.monthly_account_totals(enriched(spark, data_dir))


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting date with its report month."""
    return _posting_days(spark, data_dir, xtn_month=dates.month_start("xtn_date"))


def pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting date with its pay period under the default calendar."""
    return _posting_days(spark, data_dir, pay_period=dates.pay_period("xtn_date"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting date with the day of month and weekday used for rule matching."""
    day, weekday = dates.date_parts("xtn_date")
    return _posting_days(spark, data_dir, day=day, weekday=weekday)


def journal_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each posting date as journal text and parse it back."""
    date_text = dates.format_journal_date("xtn_date")
    return _posting_days(
        spark,
        data_dir,
        date_text=date_text,
        read_back=dates.parse_journal_date(date_text),
    )


def this_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the report month for each request."""
    month = dates.this_month("month_text", today="requested_at").alias("report_month")
    return (
        read_table(spark, data_dir, "report_requests")
        .select("request_id", "book_id", month)
        .distinct()
    )


def shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five statement comparison months for each request."""
    months = {
        name: dates.shift_months("report_month", -months_back)
        for name, months_back in PERIODS.items()
    }
    return this_month(spark, data_dir).withColumns(
        {name: dates.within_calendar(month) for name, month in months.items()}
    )


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each amount in the base commodity as journal text."""
    base_postings = filters.filter_commodity(postings(spark, data_dir))
    return base_postings.select(
        "book_id", "amount", money.format_money("amount").alias("amount_text")
    )


def match_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter enriched postings to the account classes included in net worth."""
    return filters.match_accounts(enriched(spark, data_dir), NET_WORTH.includes)


def match_accounts_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter enriched postings to the balance sheet account classes, matching case-insensitively."""
    return filters.match_accounts(
        enriched(spark, data_dir), BALANCE_SHEET.includes, ignore_case=True
    )


def exclude_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out enriched postings to the investment accounts excluded from the balance sheet."""
    return filters.exclude_accounts(enriched(spark, data_dir), BALANCE_SHEET.excludes)


def exclude_virtual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out enriched postings to virtual accounts (budget envelopes)."""
    return filters.exclude_virtual(enriched(spark, data_dir))


def filter_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter enriched postings to the base commodity."""
    return filters.filter_commodity(enriched(spark, data_dir))


def filter_as_of(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return enriched postings dated on or before the end of the report month."""
    return filters.filter_as_of(enriched(spark, data_dir), month)


def filter_burn_window(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Filter enriched postings to the burn rate's lookback window."""
    return filters.filter_burn_window(enriched(spark, data_dir), month)


def period_activity(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the income statement's account rows, before adding totals and dropping zero rows."""
    return statements.period_activity(
        filters.select_accounts(enriched(spark, data_dir), INCOME_STATEMENT), month
    )


def period_balances(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the balance sheet's account rows, before adding totals and dropping zero rows."""
    return statements.period_balances(
        filters.select_accounts(enriched(spark, data_dir), BALANCE_SHEET), month
    )


def grand_total(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return only the total row of each income statement."""
    return statements.grand_total(period_activity(spark, data_dir, month))


def append_total(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the balance sheet with its total row, including zero-balance accounts."""
    return statements.append_total(period_balances(spark, data_dir, month))


def drop_zero_rows(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return balance sheet accounts with a nonzero balance in at least one comparison month."""
    return filters.drop_zero_rows(period_balances(spark, data_dir, month), PERIODS)


def order_by_account(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the income statement's account rows in display order."""
    return statements.order_by_account(period_activity(spark, data_dir, month))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's monthly spending, which is averaged to compute the burn rate."""
    return series.monthly_totals(
        filters.select_accounts(enriched(spark, data_dir), SPENDING)
    )


def order_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's monthly spending, sorted by month."""
    return series.order_by_month(monthly_totals(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's cumulative savings by month."""
    savings_postings = filters.select_accounts(
        filters.with_values(enriched(spark, data_dir), "xtn_date"), SAVINGS
    )
    return series.running_total(series.monthly_totals(savings_postings))


def savings_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's savings balance."""
    return burn.savings_balance(enriched(spark, data_dir))


def current_burn(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's burn rate."""
    return burn.current_burn(enriched(spark, data_dir), month)


def format_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each book's monthly spending using the burn table's number format."""
    return monthly_totals(spark, data_dir).withColumn(
        "amount_text", money.format_fixed("amount", burn.BURN_MASK)
    )


def runway_months(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's burn rate, savings and runway, using only non-virtual postings through the report month."""
    return burn.burn_report(enriched(spark, data_dir), month, as_of=True).drop(
        "drop_dead"
    )


def add_fractional_months(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's runway end date, based on `runway_months`."""
    depletion_date = dates.add_fractional_months(
        F.lit(dates.first_day(month, 1)), "months"
    )
    return runway_months(spark, data_dir, month).select(
        "book_id", "months", depletion_date.alias("drop_dead")
    )


def expand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date on which each rule is in effect."""
    return _rule_days(spark, data_dir, F.lit(True))


def fire_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due date of each one-off rule."""
    return _rule_days(spark, data_dir, schedules.match_one_off())


def match_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's due dates matched by day of month."""
    return _rule_days(spark, data_dir, schedules.match_day_of_month())


def match_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's due dates matched by weekday."""
    return _rule_days(spark, data_dir, schedules.match_weekday())


def pick_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sampled occurrences per rule and payee."""
    occurrences = schedules.sample_occurrences(rules(spark, data_dir))
    return occurrences.groupBy("rule_id", "book_id", "payee").agg(
        F.count("*").alias("firings")
    )


def resolve_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one entry per occurrence, with amounts sampled from their ranges and any elided amount left null."""
    return schedules.project_entries(rules(spark, data_dir))


def explode_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each occurrence into one posting per leg, flagging the balancing leg as `inferred`."""
    return entries.explode_postings(resolve_amount(spark, data_dir))


def _posting_days(spark: SparkSession, data_dir: str, **facts: Column) -> DataFrame:
    return (
        postings(spark, data_dir)
        .select("book_id", "xtn_date")
        .distinct()
        .withColumns(facts)
    )


def _rule_days(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    return (
        schedules.expand_calendar(rules(spark, data_dir))
        .filter(condition)
        .select("rule_id", "xtn_date", "book_id")
    )
