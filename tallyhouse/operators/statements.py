"""Comparative income statements and balance sheets.

`rows` is either of the derived tables: enriched postings or monthly account totals. Signs are never
flipped, so income and liabilities are negative.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import get_shuffle_partitions
from tallyhouse.config import (
    BALANCE_SHEET,
    BOOK,
    INCOME_STATEMENT,
    PERIODS,
    TOTAL_LABEL,
    Selection,
)
from tallyhouse.functions.accounts import is_selected
from tallyhouse.functions.dates import Month, first_day, month_number, shift_months
from tallyhouse.functions.money import or_zero, sum_or_zero
from tallyhouse.operators.balances import month_end_balances
from tallyhouse.operators.filters import (
    drop_zero_rows,
    filter_as_of,
    filter_months,
    select_accounts,
    with_values,
)

# Maps each period's column name to its offset in months before the report month.
Periods = Mapping[str, int]


def income_statement(
    rows: DataFrame,
    month: Month,
    by: Sequence[str] = BOOK,
    selection: Selection = INCOME_STATEMENT,
    periods: Periods = PERIODS,
    ordered: bool = True,
) -> DataFrame:
    """Return each account's activity in the comparison months, plus a total row. All-zero rows are dropped."""
    detail = period_activity(select_accounts(rows, selection), month, by, periods)
    statement = drop_zero_rows(append_total(detail, by, periods), periods)
    return order_by_account(statement, by) if ordered else statement


def balance_sheet(
    rows: DataFrame,
    month: Month,
    by: Sequence[str] = BOOK,
    selection: Selection = BALANCE_SHEET,
    periods: Periods = PERIODS,
    ordered: bool = True,
) -> DataFrame:
    """Return each account's closing balance in the comparison months, plus a total row. All-zero rows are dropped."""
    detail = period_balances(select_accounts(rows, selection), month, by, periods)
    statement = drop_zero_rows(append_total(detail, by, periods), periods)
    return order_by_account(statement, by) if ordered else statement


def period_activity(
    rows: DataFrame, month: Month, by: Sequence[str] = BOOK, periods: Periods = PERIODS
) -> DataFrame:
    """Sum amounts per account within each comparison month. Only those months are read."""
    months = {name: first_day(month, -offset) for name, offset in periods.items()}
    period_rows = filter_months(
        with_values(rows, "amount"),
        *((period_month, period_month) for period_month in months.values()),
    )
    return period_rows.groupBy(*by, "account").agg(
        *(
            sum_or_zero(where=F.col("xtn_month") == period_month).alias(name)
            for name, period_month in months.items()
        )
    )


def period_balances(
    rows: DataFrame, month: Month, by: Sequence[str] = BOOK, periods: Periods = PERIODS
) -> DataFrame:
    """Sum amounts per account up to the end of each comparison month."""
    months = {name: first_day(month, -offset) for name, offset in periods.items()}
    as_of_rows = filter_as_of(with_values(rows, "amount"), max(months.values()))
    return as_of_rows.groupBy(*by, "account").agg(
        *(
            sum_or_zero(where=F.col("xtn_month") <= period_month).alias(name)
            for name, period_month in months.items()
        )
    )


def grand_total(
    detail: DataFrame, by: Sequence[str] = BOOK, periods: Collection[str] = PERIODS
) -> DataFrame:
    """Return only the total row, summing the period columns across all accounts."""
    return detail.groupBy(*by).agg(
        F.lit(TOTAL_LABEL).alias("account"), *_period_sums(periods)
    )


def append_total(
    detail: DataFrame, by: Sequence[str] = BOOK, periods: Collection[str] = PERIODS
) -> DataFrame:
    """Sum the period columns by account and add the total row, in a single pass over `detail`."""
    aggregated = detail.groupingSets([[*by, "account"], [*by]], *by, "account").agg(
        F.grouping("account").alias("is_total"), *_period_sums(periods)
    )
    label = F.when(F.col("is_total") == 1, TOTAL_LABEL).otherwise(F.col("account"))
    return aggregated.select(*by, label.alias("account"), *periods)


def order_by_account(statement: DataFrame, by: Sequence[str] = BOOK) -> DataFrame:
    """Sort each statement by account name in code point order. The total sorts like any other row."""
    return statement.orderBy(*by, "account")


def consolidated_statements(rows: DataFrame, month: Month) -> DataFrame:
    """Consolidate both statements across all books in a single scan, counting the books contributing to each row."""
    months = {name: first_day(month, -offset) for name, offset in PERIODS.items()}
    xtn_month = F.col("xtn_month")
    statements = F.array(
        F.when(
            is_selected(INCOME_STATEMENT) & xtn_month.isin(*months.values()),
            "income_statement",
        ),
        F.when(is_selected(BALANCE_SHEET), "balance_sheet"),
    )
    is_cumulative = F.col("statement") == "balance_sheet"
    period_conditions = {
        name: (xtn_month == period_month) | (is_cumulative & (xtn_month < period_month))
        for name, period_month in months.items()
    }
    detail = (
        with_values(
            filter_as_of(rows, month).withColumn("statement", F.explode(statements)),
            "amount",
            "statement",
        )
        .groupBy("statement", "book_id", "account")
        .agg(
            *(
                sum_or_zero(where=condition).alias(name)
                for name, condition in period_conditions.items()
            )
        )
    )
    consolidated = (
        append_total(detail, by=("statement", "book_id"))
        .groupBy("statement", "account")
        .agg(*_period_sums(PERIODS), F.count("*").alias("book_count"))
    )
    return drop_zero_rows(consolidated, PERIODS)


def income_statement_history(rows: DataFrame, first: Month, last: Month) -> DataFrame:
    """Build the income statement for every report month from `first` to `last` in a single scan."""
    period_rows = filter_months(rows, (first_day(first, -max(PERIODS.values())), last))
    return _build_statement_history(
        select_accounts(with_values(period_rows, "amount"), INCOME_STATEMENT),
        first,
        last,
    )


def balance_sheet_history(rows: DataFrame, first: Month, last: Month) -> DataFrame:
    """Build the balance sheet for every report month from `first` to `last` in a single scan."""
    balances = month_end_balances(rows, first_day(first, -max(PERIODS.values())), last)
    return _build_statement_history(
        balances.withColumnRenamed("balance", "amount"), first, last
    )


def _build_statement_history(rows: DataFrame, first: Month, last: Month) -> DataFrame:
    """Map each account's monthly `amount` to the five statements that use that month as a comparison period.

    Each account's amounts are collected into one map, bounded in size by the number of months. Statement rows
    are generated from that map one at a time, so no task has to hold them all in memory.
    """
    start = F.lit(first_day(first))
    end = F.lit(first_day(last))
    # Month indexes are relative to the first report month.
    month_index, last_index = (
        month_number(month_col) - month_number(start)
        for month_col in ("xtn_month", end)
    )
    account_amounts = (
        append_total(rows, by=("book_id", "xtn_month"), periods=["amount"])
        .repartition(get_shuffle_partitions(rows.sparkSession), "book_id", "account")
        .groupBy("book_id", "account")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month_index, "amount"))).alias(
                "amounts"
            )
        )
    )
    report_indexes = F.transform(
        F.map_keys("amounts"),
        lambda index: F.array(*(index + offset for offset in PERIODS.values())),
    )
    period_cols = (
        or_zero(F.col("amounts")[F.col("month") - offset]).alias(name)
        for name, offset in PERIODS.items()
    )
    statements = (
        account_amounts.withColumn(
            "months", F.array_distinct(F.flatten(report_indexes))
        )
        .withColumn("month", F.explode_outer("months"))
        .filter(F.col("month").between(0, last_index))
        .select(
            shift_months(start, "month").alias("report_month"),
            "book_id",
            "account",
            *period_cols,
        )
    )
    return drop_zero_rows(statements, PERIODS)


def _period_sums(periods: Collection[str]) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in periods]
