"""Infers recurring rules from postings: the inverse of schedule expansion.

Postings have no transaction id, so they are grouped into transactions by book, date and note.
The lead account identifies a transaction's purpose; the funding account is the money's source or destination.

A payee that recurs on fixed days of the month yields a monthly rule, plus a new one whenever those days change.
A lead account's remaining transactions yield weekly rules: regular payees with the same weekdays share
a rule, and any other sufficiently frequent payee gets its own. Collected arrays stay bounded because
dates are deduplicated and a rule's payees and legs must each meet a minimum share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, materialize, get_shuffle_partitions
from tallyhouse.functions.accounts import contains_any
from tallyhouse.functions.columns import evaluated_once
from tallyhouse.functions.text import plain_payee
from tallyhouse.models.recurrence import (
    due_day_hit_rate,
    split_on_schedule_change,
    with_month_days,
    with_weekdays,
)
from tallyhouse.operators.filters import filter_commodity, with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import get_first_per_group
from tallyhouse.schemas import RULE_LEGS_TYPE, RULE_NUMBER_LIMIT

_SERIES_KEYS = ("payee", "book_id", "lead")
_RULE_KEYS = ("rule_id", "book_id")
# Partitioning by note and year co-locates similar rows, so stored and shuffled data compresses well.
_NOTE_YEAR_KEYS = ("book_id", "note", "xtn_year")
_TRANSACTION_KEYS = (*_NOTE_YEAR_KEYS, "xtn_date")

_MIN_WEEKLY_HITS = 12
# Minimum share of a lead account's non-monthly transactions for a regular payee. Caps a rule at 20 payees.
_REGULAR_SHARE = 0.05
# Due-date hit rate thresholds: rules below the first are dropped as noise; at or above the second they are certain.
_MIN_PROBABILITY, _CERTAIN = 0.05, 0.85
# A rule has ended once it is inactive for this multiple of its average interval.
_GAPS_TO_END = 3
# An amount is fixed if one value makes up this share. Otherwise its range comes from these quantiles.
_FIXED_SHARE = 0.25
_RANGE_QUANTILES = {"low": 0.04, "median": 0.5, "high": 0.98}


def learn_schedule_rules(postings: DataFrame) -> DataFrame:
    """Infer each book's recurring rules in the `schedule_rules` schema, ready for expansion.

    `pattern` is 'monthly' or 'weekly', and `occurrences` counts the transaction days supporting the rule.
    `end_date` is null for rules that are still active at the end of their book's postings.
    """
    legs = materialize(_funded_legs(_deduplicate_legs(postings)))
    series = checkpoint(_payee_series(legs.filter(F.col("account") == F.col("lead"))))
    rules = checkpoint(_infer_rule_timing(_with_rule_ids(series)))
    rule_payees = rules.withColumn("payee", F.explode("plain_payees")).select(
        "rule_id", *_SERIES_KEYS, "start_date", "end_date", "occurrences"
    )
    matched_legs = null_safe_join(legs, rule_payees.hint("merge"), _SERIES_KEYS).filter(
        "xtn_date BETWEEN start_date AND end_date"
    )
    templates = _leg_templates(matched_legs)
    books = series.groupBy("book_id").agg(F.max(F.array_max("dates")).alias("book_end"))
    avg_interval = F.datediff("end_date", "start_date") / F.col("occurrences")
    has_ended = F.datediff("book_end", "end_date") > F.greatest(
        _GAPS_TO_END * avg_interval, F.lit(31)
    )
    return null_safe_join(
        rules.join(templates, list(_RULE_KEYS)), books, ["book_id"]
    ).select(
        *_RULE_KEYS,
        "payees",
        "start_date",
        F.when(has_ended, F.col("end_date")).alias("end_date"),
        F.lit(False).alias("once"),
        "month_days",
        F.col("month_days").isNotNull().alias("day_is_list"),
        "dows",
        "probability",
        "legs",
        F.when(F.col("month_days").isNull(), "weekly")
        .otherwise("monthly")
        .alias("pattern"),
        "occurrences",
    )


def _deduplicate_legs(postings: DataFrame) -> DataFrame:
    """Keep the largest `amount` by magnitude per transaction and account, so duplicate entries count once."""
    abs_amount = F.abs("amount")
    valid_postings = (
        filter_commodity(with_values(postings, "xtn_date", "account"))
        .filter(
            (F.col("note") != "") & (abs_amount > 0) & (abs_amount < RULE_NUMBER_LIMIT)
        )
        .withColumn("xtn_year", F.year("xtn_date"))
        .select(*_TRANSACTION_KEYS, "account", "amount")
        .repartition(get_shuffle_partitions(postings.sparkSession), *_NOTE_YEAR_KEYS)
    )
    return get_first_per_group(
        valid_postings,
        [*_TRANSACTION_KEYS, "account"],
        [abs_amount.desc(), F.desc("amount")],
    )


def _funded_legs(legs: DataFrame) -> DataFrame:
    """Return the non-funding legs with their transaction's `payee` and its `lead` and `funding` accounts."""
    # Prefer income and expense accounts as the lead; between balance sheet accounts, prefer the receiving one.
    lead_priority = (
        F.when(
            contains_any("account", ["Assets", "Liabilities"], ignore_case=True),
            (F.col("amount") > 0).cast("int"),
        )
        .when(F.col("account").startswith("Income"), 3)
        .otherwise(2)
    )
    sort_key = F.struct(lead_priority, F.abs("amount"), "account")
    transaction_window = Window.partitionBy(*_TRANSACTION_KEYS)
    funding, lead = (
        agg_func(sort_key).over(transaction_window)["account"]
        for agg_func in (F.min, F.max)
    )
    return (
        legs.withColumns({"funding": funding, "lead": lead})
        .filter(F.col("account") != F.col("funding"))
        .withColumn("payee", plain_payee("note"))
        .drop("xtn_year")
    )


def _payee_series(transactions: DataFrame) -> DataFrame:
    """Collect `dates` per book, payee and lead account, and infer the recurring `month_days` or `dows`."""
    series = (
        transactions.groupBy(*_SERIES_KEYS)
        .agg(
            F.collect_set("xtn_date").alias("dates"),
            F.mode("note", deterministic=True).alias("note"),
        )
        .filter(F.size("dates") > 2)
    )
    return with_weekdays(with_month_days(split_on_schedule_change(series))).drop("hits")


def _with_rule_ids(series: DataFrame) -> DataFrame:
    """Add `rule_id`, shared by a lead account's regular payees when they have the same weekdays."""
    non_monthly_count = F.when(F.col("month_days").isNull(), F.size("dates"))
    lead_totals = series.groupBy("book_id", "lead").agg(
        F.sum(non_monthly_count).alias("unscheduled")
    )
    shared_id = F.xxhash64("book_id", "lead", "dows")
    series_id = F.xxhash64(*_SERIES_KEYS, F.array_min("dates"))
    rule_id = F.when(
        non_monthly_count >= _REGULAR_SHARE * F.col("unscheduled"), shared_id
    ).otherwise(series_id)
    return null_safe_join(series, lead_totals, ["book_id", "lead"]).withColumn(
        "rule_id", rule_id
    )


def _infer_rule_timing(series: DataFrame) -> DataFrame:
    """Return one row per rule with its payees, date range, days of the month or week, and probability."""
    is_weekly = F.col("month_days").isNull()
    rules = (
        series.groupBy(*_RULE_KEYS, "lead", "month_days")
        .agg(
            F.sort_array(F.collect_list("note")).alias("payees"),
            F.collect_list("payee").alias("plain_payees"),
            F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"),
            F.sum(F.size("dates")).alias("occurrences"),
        )
        .filter(~is_weekly | (F.col("occurrences") >= _MIN_WEEKLY_HITS))
        .withColumns(
            {"start_date": F.array_min("dates"), "end_date": F.array_max("dates")}
        )
    )
    return (
        with_weekdays(rules)
        .withColumn("kept", evaluated_once(due_day_hit_rate()))
        .filter(F.col("kept") >= _MIN_PROBABILITY)
        .withColumn("probability", F.when(F.col("kept") < _CERTAIN, F.round("kept", 4)))
        .drop("dates", "hits")
    )


def _leg_templates(legs: DataFrame) -> DataFrame:
    """Build each rule's `legs`: accounts in most of its transactions, then its usual funding account with no amount.

    A frequently repeated amount is fixed at the latest repeated value. Other amounts get a triangular
    distribution fitted to quantiles, so outliers such as refunds or decimal point errors do not widen the range.
    """
    amount = F.col("amount")
    frequency = F.col("times")
    latest_price = F.max(F.when(frequency > 1, F.struct("last_seen", amount)))["amount"]
    accounts = (
        legs.groupBy(*_RULE_KEYS, "occurrences", "lead", "account", "funding", "amount")
        .agg(F.count("*").alias("times"), F.max("xtn_date").alias("last_seen"))
        .groupBy(*_RULE_KEYS, "occurrences", "lead", "account")
        .agg(
            F.sum(frequency).alias("uses"),
            F.mode("funding", deterministic=True).alias("funding"),
            F.percentile(amount, list(_RANGE_QUANTILES.values()), frequency).alias(
                "quantiles"
            ),
            F.when(
                F.max(frequency) >= _FIXED_SHARE * F.sum(frequency), latest_price
            ).alias("amount"),
        )
        .filter(2 * F.col("uses") > F.col("occurrences"))
        .withColumns(
            {
                name: F.when(amount.isNull(), F.round(F.col("quantiles")[index], 2))
                for index, name in enumerate(_RANGE_QUANTILES)
            }
        )
    )
    is_lead = F.col("account") == F.col("lead")
    leg = F.struct(
        "account",
        "amount",
        "low",
        "high",
        _estimate_peak(F.col("low"), F.col("median"), F.col("high")),
    )
    explicit_legs = F.sort_array(F.collect_list(F.struct(~is_lead, leg.alias("leg"))))[
        "leg"
    ]
    funding_leg = F.array(
        F.struct(F.max(F.when(is_lead, F.col("funding"))), *[F.lit(None)] * 4)
    )
    return accounts.groupBy(*_RULE_KEYS).agg(
        F.concat(
            explicit_legs.cast(RULE_LEGS_TYPE), funding_leg.cast(RULE_LEGS_TYPE)
        ).alias("legs")
    )


def _estimate_peak(low: Column, median: Column, high: Column) -> Column:
    """Estimate the mode of the triangular distribution on [low, high] that best matches `median`."""
    offset = F.try_divide(2 * F.greatest(median - low, high - median) ** 2, high - low)
    peak = F.when(median - low >= high - median, low + offset).otherwise(high - offset)
    return F.greatest(low, F.least(high, F.round(peak, 2)))
