"""Approximate statistics across all books, computed from mergeable sketches.

The grouping keys are inherently skewed: a single account or year covers a large share of all rows.
Each task pre-aggregates its rows into fixed-size sketches, and only the sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import EXPENSES
from tallyhouse.functions.dates import shift_months
from tallyhouse.operators.filters import select_accounts, with_values
from tallyhouse.operators.quantiles import sketched_quantiles
from tallyhouse.operators.spending import with_book_kind

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14


def estimate_account_usage(enriched: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct books and payees per account, for each month and for the trailing `months` ending with it.

    `enriched` must include the `note` column. Trailing counts are computed by merging the monthly sketches.
    """
    sketches = (
        with_values(enriched, "xtn_date", "account")
        .groupBy("account", "xtn_month")
        .agg(
            F.count("*").alias("posting_count"),
            F.hll_sketch_agg("book_id", _REGISTER_BITS).alias("books"),
            F.hll_sketch_agg(F.nullif("note", F.lit("")), _REGISTER_BITS).alias(
                "payees"
            ),
        )
        .withColumns(
            {
                "book_count": _estimate_distinct_count(F.col("books")),
                "payee_count": _estimate_distinct_count(F.col("payees")),
            }
        )
    )
    monthly_cols = ("posting_count", "book_count", "payee_count")
    merged = (
        sketches.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .groupBy("account", shift_months("xtn_month", "later").alias("xtn_month"))
        .agg(
            *(
                F.max(F.when(F.col("later") == 0, F.col(name))).alias(name)
                for name in monthly_cols
            ),
            F.hll_union_agg("books").alias("books"),
            F.hll_union_agg("payees").alias("payees"),
        )
    )
    return with_values(merged, "posting_count").select(
        "account",
        "xtn_month",
        *monthly_cols,
        _estimate_distinct_count(F.col("books")).alias(f"book_count_{months}m"),
        _estimate_distinct_count(F.col("payees")).alias(f"payee_count_{months}m"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union removes an unmerged sketch's dependence on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def amount_quantiles(enriched: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 and the exact min and max of positive amounts per expense account."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    account_stats = sketched_quantiles(
        select_accounts(enriched.filter(F.col("amount") > 0), EXPENSES),
        ["account", "commodity"],
        {"amount": quantiles},
        F.count("*").alias("posting_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return account_stats.select(
        "account", "commodity", "posting_count", "min_amount", *quantiles, "max_amount"
    )


def burn_benchmarks(history: DataFrame, books: DataFrame) -> DataFrame:
    """Estimate burn rate quartiles and median runway by book kind and report month from `runway_history` output."""
    return sketched_quantiles(
        with_book_kind(history, books),
        ["kind", "report_month"],
        {
            "burn": {"burn_p25": 0.25, "burn_p50": 0.5, "burn_p75": 0.75},
            "months": {"months_p50": 0.5},
        },
        F.count("*").alias("book_count"),
        F.count("months").alias("runway_count"),
    )


def frequent_payees(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the notes that appear on at least `min_share` of a year's postings, in a single pass.

    The count error is at most a quarter of that share, and notes below half of that share are never returned.
    """
    max_error = min_share / 4
    # The sketch's error is less than 2.7 / max_items_tracked of the total row count.
    max_items_tracked = math.ceil(4 / max_error)
    top_k = math.ceil(2 / min_share)
    yearly = (
        with_values(postings, "xtn_date")
        .filter(F.col("note") != "")
        .groupBy(F.year("xtn_date").alias("xtn_year"))
        .agg(
            F.count("*").alias("year_postings"),
            F.call_function(
                "approx_top_k", F.col("note"), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("leaders"),
        )
    )
    return yearly.select(
        "xtn_year",
        F.inline("leaders").alias("note", "estimated_postings"),
        "year_postings",
    ).filter(
        F.col("estimated_postings") >= (min_share - max_error) * F.col("year_postings")
    )
