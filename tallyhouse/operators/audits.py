"""Data quality checks for unbalanced, uncleared, late-arriving and anomalous postings."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.config import (
    BALANCE_SHEET,
    CLEARED,
    EXPENSES,
    INCOME_STATEMENT,
    Selection,
)
from tallyhouse.functions.accounts import account_in
from tallyhouse.functions.columns import ColumnOrName, evaluated_once
from tallyhouse.functions.dates import Month, last_day, shift_months
from tallyhouse.functions.money import total, sum_or_zero
from tallyhouse.operators.derived import enrich_postings
from tallyhouse.operators.filters import (
    drop_zero_rows,
    filter_as_of,
    match_accounts,
    select_accounts,
    with_values,
)
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import add_previous_key, split_hot_groups
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.schemas import MONEY_TYPE


def unbalanced_days(postings: DataFrame) -> DataFrame:
    """Find days on which a book's postings do not sum to zero, or have a null amount or account.

    Postings have no transaction id, so a day is the finest granularity an imbalance can be traced to.
    """
    daily_totals = postings.groupBy("book_id", "xtn_date", "commodity").agg(
        sum_or_zero().alias("imbalance"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
        F.count_if(F.col("account").isNull()).alias("missing_accounts"),
        F.count("*").alias("posting_count"),
    )
    return drop_zero_rows(
        daily_totals, ["imbalance", "missing_amounts", "missing_accounts"]
    )


def uncleared_aging(postings: DataFrame, month: Month) -> DataFrame:
    """Bucket uncleared asset and liability postings by age at month end, alongside the cleared balance."""
    accounts = Selection(BALANCE_SHEET.includes, ignore_case=True, drop_virtual=True)
    is_open = ~F.col("cleared").eqNullSafe(CLEARED)
    age = F.datediff(F.lit(last_day(month)), "xtn_date")
    return (
        select_accounts(filter_as_of(with_values(postings, "amount"), month), accounts)
        .groupBy("book_id", "account", "commodity")
        .agg(
            sum_or_zero(where=~is_open).alias("cleared_balance"),
            sum_or_zero(where=is_open & (age <= 30)).alias("open_0_30"),
            sum_or_zero(where=is_open & age.between(31, 90)).alias("open_31_90"),
            sum_or_zero(where=is_open & (age > 90)).alias("open_over_90"),
            F.count_if(is_open).alias("open_count"),
            F.min(F.when(is_open, F.col("xtn_date"))).alias("oldest_open"),
        )
        .filter(F.col("open_count") > 0)
    )


def find_check_number_gaps(postings: DataFrame) -> DataFrame:
    """Find gaps and duplicates in the check number sequence of each paying account."""
    account_keys = ["book_id", "account"]
    check_counts = checkpoint(
        match_accounts(with_values(postings, "checknum"), ["Assets"])
        .filter((F.col("amount") < 0) & F.col("checknum").rlike(r"\A[0-9]{1,15}\z"))
        .groupBy(*account_keys, F.col("checknum").cast("bigint").alias("number"))
        .agg(F.count("*").alias("uses"))
    )
    number = F.col("number")
    previous_number = F.col("before.number")

    def build_finding(
        name: str, first: Column, last: Column, use_count: Column
    ) -> Column:
        return F.struct(
            first.alias("first_number"),
            last.alias("last_number"),
            F.lit(name).alias("finding"),
            use_count.alias("uses"),
        )

    findings = F.array(
        F.when(
            number - previous_number > 1,
            build_finding("gap", previous_number + 1, number - 1, F.lit(0)),
        ),
        F.when(
            F.col("uses") > 1, build_finding("reused", number, number, F.col("uses"))
        ),
    )
    with_previous = add_previous_key(check_counts, account_keys, ["number"], "before")
    return with_values(
        with_previous.select(*account_keys, F.inline(findings)), "finding"
    )


def find_restated_months(postings: DataFrame) -> DataFrame:
    """Find months whose income statement total includes postings received after month end."""
    enriched = enrich_postings(
        with_values(postings, "xtn_date", "amount"), keep=("book_id", "received_at")
    )
    received_on = F.col("received_at").cast("date")
    is_late = received_on >= shift_months("xtn_month", 1)
    return (
        select_accounts(enriched, INCOME_STATEMENT)
        .groupBy("book_id", "xtn_month")
        .agg(
            sum_or_zero(where=~is_late).alias("total_at_close"),
            total().alias("total_now"),
            F.count_if(is_late).alias("late_postings"),
            F.max(received_on).alias("last_received"),
        )
        .filter(F.col("late_postings") > 0)
    )


def flag_unusual_amounts(
    postings: DataFrame,
    min_postings: int = 12,
    threshold: int = 10,
    min_spread: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Return expense postings that deviate from their account's median by more than `threshold` times `spread`.

    `typical` is the exact median and `spread` is the median absolute deviation (MAD). Unlike the mean and
    standard deviation, both are robust to the decimal point errors this check is meant to detect.
    """
    account_keys = ["book_id", "account", "commodity"]
    expenses = postings.filter((F.col("amount") > 0) & account_in("account", EXPENSES))
    regular_groups, hot_groups = split_hot_groups(
        expenses.select(*account_keys, "amount"), account_keys
    )
    account_stats = _medians_by_sorting(regular_groups, account_keys, min_postings)
    if hot_groups is not None:
        account_stats = account_stats.unionByName(
            _medians_by_counting(hot_groups, account_keys, min_postings)
        )
    return (
        null_safe_join(expenses, account_stats, account_keys)
        .filter(
            _absolute_deviation(F.col("amount"))
            > threshold * F.greatest("spread", F.lit(min_spread))
        )
        .select(*account_keys, "xtn_date", "note", "amount", "typical", "spread")
    )


def _absolute_deviation(amount: Column) -> Column:
    return F.abs(amount - F.col("typical")).cast(MONEY_TYPE)


def _medians_by_sorting(
    amounts: DataFrame, group_keys: Sequence[str], min_size: int
) -> DataFrame:
    """Compute the median (`typical`) and MAD (`spread`) in one shuffle. Each group must fit in a single task."""

    def median(values: ColumnOrName) -> Column:
        return F.get(F.sort_array(values), F.shiftright(F.size("amounts") - 1, 1))

    return (
        amounts.groupBy(*group_keys)
        .agg(F.collect_list("amount").alias("amounts"))
        .filter(F.size("amounts") >= min_size)
        .withColumn("typical", evaluated_once(median("amounts")))
        .select(
            *group_keys,
            "typical",
            median(F.transform("amounts", _absolute_deviation)).alias("spread"),
        )
    )


def _medians_by_counting(
    amounts: DataFrame, group_keys: Sequence[str], min_size: int
) -> DataFrame:
    """Compute the median (`typical`) and MAD (`spread`) from value counts, which scales to groups of any size."""
    counts = checkpoint(amounts.groupBy(*group_keys, "amount").count())
    eligible_groups = (
        counts.groupBy(*group_keys)
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    medians = null_safe_join(
        exact_quantiles(counts, group_keys, "amount", {"typical": 0.5}, "count"),
        eligible_groups,
        group_keys,
    )
    deviations = null_safe_join(counts, medians, group_keys).withColumn(
        "distance", _absolute_deviation(F.col("amount"))
    )
    return exact_quantiles(
        deviations, [*group_keys, "typical"], "distance", {"spread": 0.5}, "count"
    )
