"""Burn rate (mean monthly spending) and runway (the months that savings would last at that rate).

`rows` is either of the derived tables: enriched postings or monthly account totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import BOOK, BURN_MONTHS, SAVINGS, SPENDING, Selection
from tallyhouse.functions.accounts import is_selected
from tallyhouse.functions.dates import (
    Month,
    add_fractional_months,
    first_day,
    month_number,
    month_start,
    shift_months,
)
from tallyhouse.functions.money import format_fixed, rounded_ratio, total
from tallyhouse.operators.filters import (
    filter_as_of,
    filter_burn_window,
    in_burn_window,
    select_accounts,
    with_values,
)
from tallyhouse.operators.series import by_month, explode_months, monthly_totals
from tallyhouse.schemas import TOTAL_TYPE

# Number format masks for the printed burn report.
BURN_MASK = "99999.99"
MONTHS_MASK = "9.9"


def current_burn(
    rows: DataFrame,
    month: Month,
    by: Sequence[str] = BOOK,
    spending: Selection = SPENDING,
) -> DataFrame:
    """Compute mean monthly spending over the burn window, excluding months without spending."""
    spending_df = select_accounts(
        filter_burn_window(with_values(rows, "amount"), month), spending
    )
    return (
        monthly_totals(spending_df, by)
        .groupBy(*by)
        .agg(rounded_ratio(total(), F.count("*"), 2).alias("burn"))
    )


def savings_balance(
    rows: DataFrame, by: Sequence[str] = BOOK, savings: Selection = SAVINGS
) -> DataFrame:
    """Sum the savings accounts across all dates."""
    return select_accounts(rows, savings).groupBy(*by).agg(total().alias("savings"))


def burn_report(
    rows: DataFrame,
    month: Month,
    by: Sequence[str] = BOOK,
    as_of: bool = False,
    spending: Selection = SPENDING,
    savings: Selection = SAVINGS,
) -> DataFrame:
    """Compute each book's `burn`, `savings`, `months` of runway and the `drop_dead` date when savings run out.

    By default, the figures use all available data, including later months, budget envelopes and other commodities.
    With `as_of`, they use only real money dated up to the end of the report month.
    """
    if as_of:
        spending = spending.real_money()
        savings = savings.real_money()
    is_spending = in_burn_window(month, as_of) & is_selected(spending)
    is_savings = is_selected(savings) & (
        F.col("xtn_month") <= first_day(month) if as_of else F.lit(True)
    )
    monthly_spending = F.when(F.col("spent_in").isNotNull(), F.col("amount"))
    totals = (
        rows.groupBy(*by, F.when(is_spending, F.col("xtn_month")).alias("spent_in"))
        .agg(total().alias("amount"), total(where=is_savings).alias("saved"))
        .groupBy(*by)
        .agg(
            total(monthly_spending).alias("spent"),
            F.count(monthly_spending).alias("active_months"),
            total("saved").alias("savings"),
        )
    )
    return _with_runway(totals, F.lit(first_day(month))).select(
        *by, "burn", "savings", "months", "drop_dead"
    )


def format_burn_report(report: DataFrame, by: Sequence[str] = BOOK) -> DataFrame:
    """Format a burn report as text using the fixed number masks."""
    return report.select(
        *by,
        format_fixed("burn", BURN_MASK).alias("burn_text"),
        format_fixed("months", MONTHS_MASK).alias("months_text"),
        F.col("drop_dead").cast("string").alias("drop_dead_text"),
    )


def runway_history(rows: DataFrame, start_month: Month, end_month: Month) -> DataFrame:
    """Compute the as-of burn report for every month from `start_month` to `end_month` in a single scan.

    Each book gets one row per report month that has spending in the preceding twelve months.
    """
    is_spending = is_selected(SPENDING.real_money())
    is_savings = is_selected(SAVINGS.real_money())
    monthly = (
        filter_as_of(with_values(rows, "amount"), end_month)
        .filter(is_spending | is_savings)
        .groupBy("book_id", "xtn_month")
        .agg(
            total(where=is_spending).alias("spent"),
            total(where=is_savings).alias("saved"),
        )
    )
    # Forward-fill months without postings for as long as the last active month still affects the burn rate.
    fill_until = F.least(
        shift_months(F.lead("xtn_month").over(by_month("book_id")), -1),
        shift_months("xtn_month", BURN_MONTHS),
        F.lit(first_day(end_month)),
    )
    monthly = monthly.withColumns(
        {
            "savings": F.sum("saved").over(by_month("book_id")).cast(TOTAL_TYPE),
            "until": fill_until,
        }
    )
    report_months = explode_months(
        monthly, F.col("xtn_month"), F.col("until"), "report_month"
    )
    monthly_spending = F.when(
        F.col("report_month") == F.col("xtn_month"), F.col("spent")
    )
    totals = _add_trailing_year_spending(
        report_months, "report_month", monthly_spending
    ).filter(
        (F.col("active_months") > 0) & (F.col("report_month") >= first_day(start_month))
    )
    return _with_runway(totals, F.col("report_month")).select(
        "book_id",
        "report_month",
        "active_months",
        "burn",
        "savings",
        "months",
        "drop_dead",
    )


def daily_spending(enriched: DataFrame) -> DataFrame:
    """Sum real-money spending by book and day."""
    spending_df = select_accounts(
        with_values(enriched, "xtn_date", "amount"), SPENDING.real_money()
    )
    return spending_df.groupBy("book_id", "xtn_date").agg(total().alias("amount"))


def detect_overspending(
    daily: DataFrame, factor: Decimal = Decimal("1.5"), min_months: int = 3
) -> DataFrame:
    """Find months whose total spending exceeds `factor` times the burn rate, and the day it first crossed that limit.

    `daily` is the output of `daily_spending`. The burn rate must be positive and based on at least `min_months` months.
    """
    month_to_date_window = Window.partitionBy("book_id", "xtn_month").orderBy(
        "xtn_date"
    )
    monthly = (
        daily.repartition("book_id")
        .withColumn("xtn_month", month_start("xtn_date"))
        .withColumn("so_far", F.sum("amount").over(month_to_date_window))
        .groupBy("book_id", "xtn_month")
        .agg(
            total().alias("amount"),
            F.collect_list(F.struct("xtn_date", "so_far")).alias("days"),
        )
    )

    def exceeds_limit(amount: Column) -> Column:
        return amount * F.col("active_months") > F.col("spent") * F.lit(factor)

    return (
        _add_trailing_year_spending(monthly, "xtn_month", F.col("amount"))
        .filter(
            (F.col("active_months") >= min_months)
            & (F.col("spent") > 0)
            & exceeds_limit(F.col("amount"))
        )
        .withColumn("burn", rounded_ratio("spent", "active_months", 2))
        .withColumn(
            "crossed_on",
            F.array_min(
                F.filter("days", lambda day: exceeds_limit(day["so_far"]))["xtn_date"]
            ),
        )
        .select(
            "book_id", "xtn_month", F.col("amount").alias("spent"), "burn", "crossed_on"
        )
    )


def runway_months(savings: Column, spent: Column, active_months: Column) -> Column:
    """Divide savings by the unrounded burn rate and round to one decimal. Return null if nothing was spent."""
    return rounded_ratio(savings * active_months, spent, 1)


def _add_trailing_year_spending(
    monthly: DataFrame, month: str, spending: Column
) -> DataFrame:
    """Compute `spent` and `active_months` over the twelve months preceding each row's month."""
    trailing_year_window = (
        Window.partitionBy("book_id").orderBy("_month").rangeBetween(-BURN_MONTHS, -1)
    )
    return (
        monthly.withColumns({"_month": month_number(month), "_spending": spending})
        .withColumns(
            {
                "spent": F.sum("_spending").over(trailing_year_window).cast(TOTAL_TYPE),
                "active_months": F.count("_spending")
                .over(trailing_year_window)
                .cast("int"),
            }
        )
        .drop("_month", "_spending")
    )


def _with_runway(totals: DataFrame, report_month: Column) -> DataFrame:
    """Add `burn`, `months` and `drop_dead`. The runway starts at the end of the report month."""
    return totals.withColumns(
        {
            "burn": rounded_ratio("spent", "active_months", 2),
            "months": runway_months(
                F.col("savings"), F.col("spent"), F.col("active_months")
            ),
        }
    ).withColumn(
        "drop_dead", add_fractional_months(shift_months(report_month, 1), "months")
    )
