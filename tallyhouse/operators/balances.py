"""Account balances by posting, day, month and level of the account tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import ASSETS, BALANCE_SHEET
from tallyhouse.functions.dates import (
    Month,
    first_day,
    last_day,
    month_start,
    shift_months,
)
from tallyhouse.functions.money import or_zero, total, sum_or_zero
from tallyhouse.functions.text import count_occurrences
from tallyhouse.operators.filters import (
    exclude_virtual,
    filter_as_of,
    filter_commodity,
    select_accounts,
    with_values,
)
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import running_sum
from tallyhouse.operators.series import (
    by_month,
    explode_months,
    monthly_totals,
    running_total,
)
from tallyhouse.schemas import TOTAL_TYPE

ACCOUNT_KEYS = ("book_id", "account")


def account_register(postings: DataFrame) -> DataFrame:
    """Return every dated posting with its account's running `balance`, accumulated by date and then arrival time.

    Postings tied on both get the same balance, so the result does not depend on row order.
    """
    partition_keys = [*ACCOUNT_KEYS, "commodity"]
    order_keys = ["xtn_date", "received_at"]
    entries = with_values(postings, "xtn_date", "account").select(
        *partition_keys, *order_keys, "note", "amount"
    )
    return running_sum(
        entries, partition_keys, order_keys, "amount", "balance"
    ).withColumn("balance", or_zero("balance"))


def trial_balance(postings: DataFrame, month: Month) -> DataFrame:
    """Return each account's debits, credits and balance, along with its book's total imbalance."""
    book_keys = ["book_id", "commodity"]
    balance = (F.col("debits") + F.col("credits")).cast(TOTAL_TYPE)
    accounts = (
        filter_as_of(with_values(postings, "amount"), month)
        .groupBy(*book_keys, "account")
        .agg(
            sum_or_zero(where=F.col("amount") > 0).alias("debits"),
            sum_or_zero(where=F.col("amount") < 0).alias("credits"),
        )
    )
    imbalances = accounts.groupBy(*book_keys).agg(
        total(balance).alias("book_imbalance")
    )
    return null_safe_join(
        accounts.withColumn("balance", balance), imbalances, book_keys
    )


def account_tree_rollup(postings: DataFrame, month: Month) -> DataFrame:
    """Return the balance of each node in the colon-separated account tree, with and without its descendants."""
    accounts = (
        exclude_virtual(filter_as_of(with_values(postings, "amount"), month))
        .groupBy("book_id", "commodity", "account")
        .agg(total().alias("amount"), F.count("*").alias("posting_count"))
        .withColumn("levels", count_occurrences("account", ":") + 1)
    )
    return (
        accounts.withColumn("depth", F.explode(F.sequence(F.lit(1), "levels")))
        .withColumn("node", F.expr("substring_index(account, ':', depth)"))
        .groupBy("book_id", "commodity", "node", "depth")
        .agg(
            sum_or_zero(where=F.col("depth") == F.col("levels")).alias("own_amount"),
            total().alias("total_amount"),
            F.sum("posting_count").alias("posting_count"),
        )
    )


def month_end_balances(
    df: DataFrame, start_month: Month, end_month: Month
) -> DataFrame:
    """Return each balance sheet account's monthly net change and balance, including months with no activity.

    `df` is either of the derived tables. Postings before `start_month` count towards the balances.
    """
    selected = select_accounts(
        filter_as_of(with_values(df, "amount"), end_month), BALANCE_SHEET
    )
    fill_until = shift_months(F.lead("xtn_month").over(by_month(*ACCOUNT_KEYS)), -1)
    active_months = running_total(
        monthly_totals(selected, ACCOUNT_KEYS), ACCOUNT_KEYS, name="balance"
    ).withColumn("until", F.coalesce(fill_until, F.lit(first_day(end_month))))
    months = explode_months(
        active_months,
        F.greatest("xtn_month", F.lit(first_day(start_month))),
        F.col("until"),
        "month",
    )
    return months.select(
        *ACCOUNT_KEYS,
        F.col("month").alias("xtn_month"),
        or_zero(F.when(F.col("month") == F.col("xtn_month"), F.col("amount"))).alias(
            "net_change"
        ),
        "balance",
    )


def daily_asset_balances(postings: DataFrame) -> DataFrame:
    """Return each real asset account's net `amount` and closing `balance` for each day with postings."""
    return (
        select_accounts(
            with_values(postings, "xtn_date", "amount"), ASSETS.real_money()
        )
        .groupBy(*ACCOUNT_KEYS, "xtn_date")
        .agg(total().alias("amount"))
        .withColumn(
            "balance",
            F.sum("amount")
            .over(Window.partitionBy(*ACCOUNT_KEYS).orderBy("xtn_date"))
            .cast(TOTAL_TYPE),
        )
    )


def find_overdraft_periods(postings: DataFrame, month: Month) -> DataFrame:
    """Find periods of consecutive days, up to month end, on which an asset account's closing balance was negative."""
    by_day = Window.partitionBy(*ACCOUNT_KEYS).orderBy("xtn_date")
    periods = (
        daily_asset_balances(filter_as_of(postings, month))
        .withColumns(
            {
                # Gaps and islands: days in one overdraft period share a running count of non-negative balances.
                "spell": F.count_if(F.col("balance") >= 0).over(by_day),
                "next_change": F.lead("xtn_date").over(by_day),
            }
        )
        .filter(F.col("balance") < 0)
        .groupBy(*ACCOUNT_KEYS, "spell")
        .agg(
            F.min("xtn_date").alias("start_date"),
            F.max(F.coalesce("next_change", F.lit(first_day(month, 1)))).alias(
                "day_after"
            ),
            F.min("balance").alias("lowest_balance"),
        )
    )
    return periods.select(
        *ACCOUNT_KEYS,
        "start_date",
        F.when(F.col("day_after") <= last_day(month), F.col("day_after")).alias(
            "recovered_on"
        ),
        F.datediff("day_after", "start_date").alias("days_overdrawn"),
        "lowest_balance",
    )


def envelope_budgets(postings: DataFrame) -> DataFrame:
    """Compare each [Expenses...] budget envelope with the monthly spending on its real account.

    `remaining` carries unspent budget forward, starting from the envelope's first month.
    """
    account = F.col("account")
    is_envelope = account.startswith("[Expenses") & account.endswith("]")
    real_account = F.when(
        is_envelope, F.substring(account, 2, F.length(account) - 2)
    ).otherwise(account)
    months = (
        filter_commodity(with_values(postings, "xtn_date", "amount"))
        .filter(is_envelope | account.startswith("Expenses"))
        .withColumns(
            {
                "is_envelope": is_envelope,
                "account": real_account,
                "xtn_month": month_start("xtn_date"),
            }
        )
        .groupBy(*ACCOUNT_KEYS, "xtn_month")
        .agg(
            total(where=F.col("is_envelope")).alias("budgeted"),
            total(where=~F.col("is_envelope")).alias("spent"),
        )
        .withColumn("budgets_so_far", F.count("budgeted").over(by_month(*ACCOUNT_KEYS)))
        .filter(F.col("budgets_so_far") > 0)
        .select(
            *ACCOUNT_KEYS,
            "xtn_month",
            or_zero("budgeted").alias("budgeted"),
            or_zero("spent").alias("spent"),
        )
        .withColumn("remaining", F.col("budgeted") - F.col("spent"))
    )
    return running_total(months, ACCOUNT_KEYS, amount="remaining", name="remaining")
