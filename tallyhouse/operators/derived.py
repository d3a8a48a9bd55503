"""The two tables derived from postings, which all reports read.

Reports only sum amounts, so they produce the same result from either table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import ACCOUNT_REWRITES, BOOK, PAY_CALENDAR, PayCalendar, Rewrite
from tallyhouse.functions.accounts import normalize_account
from tallyhouse.functions.columns import evaluated_once
from tallyhouse.functions.dates import month_start, pay_period
from tallyhouse.functions.money import total


def enrich_postings(
    postings: DataFrame,
    keep: Sequence[str] = BOOK,
    rewrites: Sequence[Rewrite] = ACCOUNT_REWRITES,
    calendar: PayCalendar = PAY_CALENDAR,
) -> DataFrame:
    """Add the month and pay period to each posting and normalize its account. The `keep` columns pass through."""
    return postings.select(
        *keep,
        "xtn_date",
        month_start("xtn_date").alias("xtn_month"),
        pay_period("xtn_date", calendar).alias("pay_period"),
        evaluated_once(normalize_account("account", rewrites)).alias("account"),
        "amount",
        "commodity",
    )


def monthly_account_totals(enriched: DataFrame, by: Sequence[str] = BOOK) -> DataFrame:
    """Sum and count enriched postings by month, account and commodity. Null keys form their own group."""
    return enriched.groupBy(*by, "xtn_month", "account", "commodity").agg(
        total().alias("amount"), F.count("*").alias("posting_count")
    )
