"""Spending aggregations by pay period, payee and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.config import EXPENSES, INCOME, Selection
from tallyhouse.functions.accounts import account_in
from tallyhouse.functions.dates import Month, first_day, month_start, pay_period
from tallyhouse.functions.money import rounded_ratio, total, sum_or_zero
from tallyhouse.functions.text import ascii_lower, normalize_text
from tallyhouse.operators.filters import filter_months, select_accounts, with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import rank_rows


def pay_period_spending(enriched: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate each book's real-money spending by month and pay period, using the book's `pay_cutover`."""
    daily_totals = (
        select_accounts(
            with_values(enriched, "xtn_date", "amount"), EXPENSES.real_money()
        )
        .groupBy("book_id", "xtn_date")
        .agg(total().alias("amount"), F.count("*").alias("posting_count"))
    )
    return (
        daily_totals.join(books.select("book_id", "pay_cutover"), "book_id", "left")
        .groupBy(
            "book_id",
            month_start("xtn_date").alias("xtn_month"),
            pay_period("xtn_date", cutover="pay_cutover").alias("pay_period"),
        )
        .agg(total().alias("amount"), F.sum("posting_count").alias("posting_count"))
    )


def top_payees(postings: DataFrame, month: Month, top_n: int = 5) -> DataFrame:
    """Return each book's `top_n` payees by spending over the twelve months ending with `month`."""
    trailing_year = filter_months(
        with_values(postings, "amount", "note"), (first_day(month, -11), month)
    )
    payee_totals = checkpoint(
        select_accounts(trailing_year, EXPENSES.real_money())
        .groupBy("book_id", normalize_text("note").alias("payee"))
        .agg(total().alias("spent"), F.count("*").alias("posting_count"))
        .filter((F.col("spent") > 0) & (F.col("payee") != ""))
    )
    # Spark applies the top-N limit within each partition before this window's shuffle.
    rank = F.row_number().over(
        Window.partitionBy("book_id").orderBy(F.desc("spent"), "payee")
    )
    top_ranked = payee_totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    return top_ranked.join(
        payee_totals.groupBy("book_id").agg(total("spent").alias("all_spent")),
        "book_id",
    ).select(
        "book_id",
        "place",
        "payee",
        "spent",
        "posting_count",
        (F.col("spent").cast("double") / F.col("all_spent").cast("double")).alias(
            "share"
        ),
    )


def with_book_kind(df: DataFrame, books: DataFrame) -> DataFrame:
    """Add each book's lowercased `kind`, defaulting to 'unknown'."""
    kinds = books.select("book_id", ascii_lower("kind").alias("kind"))
    return df.join(kinds, "book_id", "left").fillna({"kind": "unknown"})


def savings_rate(df: DataFrame, books: DataFrame) -> DataFrame:
    """Compute each book's yearly income, spending and savings rate, ranked among books of the same kind.

    `df` is either enriched postings or monthly account totals. Years without positive income are excluded.
    """
    selection = Selection(INCOME.includes + EXPENSES.includes).real_money()
    is_income = account_in("account", INCOME)
    yearly_totals = (
        select_accounts(with_values(df, "xtn_month", "amount"), selection)
        .groupBy("book_id", F.year("xtn_month").alias("xtn_year"))
        .agg(
            (-total(where=is_income)).alias("income"),
            sum_or_zero(where=~is_income).alias("spending"),
        )
        .filter(F.col("income") > 0)
        .withColumn(
            "rate", rounded_ratio(F.col("income") - F.col("spending"), "income", 4)
        )
    )
    peer_keys = ["kind", "xtn_year"]
    rates = checkpoint(
        with_book_kind(yearly_totals, books).withColumn("best_first", -F.col("rate"))
    )
    peer_counts = rates.groupBy(*peer_keys).agg(F.count("*").alias("peer_count"))
    return null_safe_join(
        rank_rows(rates, peer_keys, ["best_first"], "peer_rank"), peer_counts, peer_keys
    ).select(
        "book_id",
        "xtn_year",
        "kind",
        "income",
        "spending",
        "rate",
        "peer_rank",
        "peer_count",
    )
