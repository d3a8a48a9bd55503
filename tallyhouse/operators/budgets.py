"""Budgets and forecasts derived from recurring rules, and their variance from actual postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import EXPENSES, HORIZON, NET_WORTH, Horizon
from tallyhouse.functions.accounts import account_in, normalize_account
from tallyhouse.functions.columns import evaluated_once, first_matching_label, is_true
from tallyhouse.functions.dates import Month, first_day, last_day, month_start
from tallyhouse.functions.draws import triangular_mean
from tallyhouse.functions.money import sum_amounts, total, sum_or_zero
from tallyhouse.operators.filters import (
    filter_commodity,
    filter_months,
    select_accounts,
    with_values,
)
from tallyhouse.operators.joins import null_safe_join, union_by_name
from tallyhouse.operators.net_worth import closing_net_worth
from tallyhouse.operators.schedules import (
    firing_probability,
    due_dates,
    is_ranged,
    filter_valid_rules,
)
from tallyhouse.operators.series import by_month, explode_months

_HALF_CENT = 0.005


def expected_totals(rules: DataFrame, horizon: Horizon = HORIZON) -> DataFrame:
    """Return the monthly budget implied by the rules: each account's expected postings, debits and credits.

    No sampling is done. Each leg contributes its mean, weighted by the rule's probability. One-off rules are excluded.
    """
    legs = _due_legs(_expected_legs(rules), horizon)
    return legs.groupBy("book_id", "xtn_month", "account").agg(
        F.sum("weight").alias("expected_postings"),
        F.sum("debit").alias("expected_debits"),
        F.sum("credit").alias("expected_credits"),
    )


def schedule_variance(
    rules: DataFrame, postings: DataFrame, start_month: Month, end_month: Month
) -> DataFrame:
    """Compare planned and actual spending by book, month and expense account."""
    planned_legs = select_accounts(_expected_legs(rules), EXPENSES)
    plan = _due_legs(
        planned_legs, Horizon(first_day(start_month), last_day(end_month))
    ).select(
        "book_id",
        "xtn_month",
        "account",
        (F.col("debit") + F.col("credit")).alias("planned"),
    )
    posted = filter_commodity(
        filter_months(with_values(postings, "amount"), (start_month, end_month))
    )
    actuals = select_accounts(posted, EXPENSES).select(
        "book_id", month_start("xtn_date").alias("xtn_month"), "account", "amount"
    )
    planned = F.col("planned")
    actual = F.col("actual")
    return (
        union_by_name(plan, actuals)
        .groupBy("book_id", "xtn_month", "account")
        .agg(F.sum("planned").alias("planned"), total().alias("actual"))
        .withColumn(
            "ratio",
            F.when(F.abs(planned) >= _HALF_CENT, actual.cast("double") / planned),
        )
        .withColumn(
            "status",
            first_matching_label(
                {"unplanned": planned.isNull(), "unspent": actual.isNull()}, "both"
            ),
        )
    )


def find_missed_payments(
    rules: DataFrame,
    postings: DataFrame,
    horizon: Horizon = HORIZON,
    grace_days: int = 5,
) -> DataFrame:
    """Find due dates of rules with probability 1 that have no posting within `grace_days`, and the last match date.

    A posting matches a rule on book, first account and any of its payees. Due dates and posting
    dates are unioned into one timeline per rule, which avoids a range join between them.
    """
    certain_rules = (
        filter_valid_rules(rules)
        .filter(firing_probability() >= 1)
        .withColumn("account", F.get("legs", 0)["account"])
    )
    rule_keys = ["rule_id", "book_id", "account"]
    join_keys = ["book_id", "account", "note"]
    payees = certain_rules.select(
        *rule_keys, F.explode(F.array_distinct("payees")).alias("note")
    )
    matched_postings = null_safe_join(
        with_values(postings, "xtn_date", *join_keys), payees, join_keys, "semi"
    )
    posting_days = matched_postings.select(
        *join_keys, F.col("xtn_date").alias("seen_on")
    ).distinct()
    posting_events = null_safe_join(payees, posting_days, join_keys).select(
        "rule_id", "seen_on"
    )
    due_events = due_dates(certain_rules, horizon).select(
        *rule_keys, F.col("xtn_date").alias("due_date")
    )

    # Evaluate each due date at the end of its grace period. It is missed if the latest posting by then predates it.
    timeline_window = Window.partitionBy("rule_id").orderBy(
        F.coalesce("seen_on", F.date_add("due_date", grace_days))
    )
    return (
        union_by_name(due_events, posting_events)
        .withColumn("last_seen", F.max("seen_on").over(timeline_window))
        .filter(
            F.col("due_date").isNotNull()
            & ~is_true(F.col("last_seen") >= F.col("due_date"))
        )
        .select("rule_id", "due_date", "book_id", "account", "last_seen")
    )


def forecast_net_worth(
    df: DataFrame, rules: DataFrame, month: Month, months_ahead: int = 12
) -> DataFrame:
    """Project each book's net worth from the report month using the expected cash flows of its rules.

    `df` is either of the derived tables. `inflow` and `outflow` are cumulative over the forecast horizon.
    """
    horizon = Horizon(first_day(month, 1), last_day(month, months_ahead))
    legs = _expected_legs(rules).withColumn(
        "account", evaluated_once(normalize_account("account"))
    )
    flows = _due_legs(legs.filter(account_in("account", NET_WORTH)), horizon).drop(
        "account", "weight"
    )
    books = union_by_name(closing_net_worth(df, month), rules.select("book_id"))
    opening_balances = books.groupBy("book_id").agg(
        sum_or_zero("net_worth").alias("opening")
    )
    months = explode_months(
        opening_balances, F.lit(horizon.start), F.lit(horizon.end), "xtn_month"
    )
    return (
        union_by_name(
            months.withColumns({"debit": F.lit(0.0), "credit": F.lit(0.0)}), flows
        )
        .groupBy("book_id", "xtn_month")
        .agg(
            F.max("opening").alias("opening"),
            F.sum("debit").alias("inflow"),
            F.sum("credit").alias("outflow"),
        )
        .withColumns(
            {
                name: F.sum(name).over(by_month("book_id"))
                for name in ("inflow", "outflow")
            }
        )
        .withColumn(
            "forecast",
            F.col("opening").cast("double") + F.col("inflow") + F.col("outflow"),
        )
    )


def _expected_legs(rules: DataFrame) -> DataFrame:
    """Explode recurring rules into one row per leg, with its `account` and `expected` amount per due date."""

    def range_mean(leg: Column) -> Column:
        return F.when(
            is_ranged(leg), triangular_mean(leg["low"], leg["high"], leg["peak"])
        )

    ranged_total = F.aggregate(
        "legs", F.lit(0.0), lambda acc, leg: F.coalesce(acc + range_mean(leg), acc)
    )
    mean = F.coalesce(
        F.col("leg.amount").cast("double"), range_mean(F.col("leg")), -F.col("others")
    )
    return (
        filter_valid_rules(rules)
        .filter(~is_true("once") & (firing_probability() > 0))
        .withColumn("others", sum_amounts("legs.amount").cast("double") + ranged_total)
        .withColumn("leg", F.explode("legs"))
        .withColumns(
            {"account": F.col("leg.account"), "expected": firing_probability() * mean}
        )
    )


def _due_legs(legs: DataFrame, horizon: Horizon) -> DataFrame:
    return due_dates(legs, horizon).select(
        "book_id",
        month_start("xtn_date").alias("xtn_month"),
        "account",
        firing_probability().alias("weight"),
        F.greatest("expected", F.lit(0.0)).alias("debit"),
        F.least("expected", F.lit(0.0)).alias("credit"),
    )
