"""Expand recurring rules (rent, payroll, subscriptions) into dates, entries and postings.

Every step is a narrow transformation, so the whole expansion runs without a shuffle. `keys` are
the columns that identify a rule; they also seed its random sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import HORIZON, SEED, Horizon
from tallyhouse.functions.columns import (
    ColumnOrName,
    evaluated_once,
    first_matching_label,
    is_true,
)
from tallyhouse.functions.dates import date_parts, month_start
from tallyhouse.functions.draws import (
    sample_element,
    triangular_params,
    sample_triangular,
    uniform,
)
from tallyhouse.functions.money import sum_amounts
from tallyhouse.operators.entries import explode_postings
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.series import explode_months
from tallyhouse.schemas import MONEY_TYPE, RULE_NUMBER_LIMIT

RULE_ID = ("rule_id",)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add `fault`, the reason a rule cannot produce a balanced entry, or null for a valid rule."""
    blank_count = F.size(F.filter("legs", is_blank))
    fault = first_matching_label(
        {
            "no_payee": ~is_true(
                (F.size("payees") > 0)
                & F.forall("payees", lambda payee: payee.isNotNull())
            ),
            "no_amount": ~is_true(F.exists("legs", lambda leg: ~is_blank(leg))),
            "no_account": F.exists("legs", lambda leg: leg["account"].isNull()),
            "bad_number": F.isnan("probability")
            | F.exists("legs", lambda leg: is_ranged(leg) & ~_is_valid_range(leg)),
            "many_blanks": blank_count > 1,
            "unbalanced": (blank_count == 0)
            & (F.exists("legs", is_ranged) | (sum_amounts("legs.amount") != 0)),
        }
    )
    return rules.withColumn("fault", evaluated_once(fault))


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that pass validation."""
    return validate_rules(rules).filter(F.col("fault").isNull()).drop("fault")


def is_ranged(leg: Column) -> Column:
    """Return whether a leg's amount is sampled from a range."""
    return (
        leg["amount"].isNull()
        & F.coalesce(leg["low"], leg["high"], leg["peak"]).isNotNull()
    )


def is_blank(leg: Column) -> Column:
    """Return whether a leg has neither an amount nor a range, so its amount is inferred to balance the entry."""
    return leg["amount"].isNull() & ~is_ranged(leg)


def _is_valid_range(leg: Column) -> Column:
    low = leg["low"]
    high = leg["high"]
    peak = leg["peak"]
    within_limit = (F.abs(low) < RULE_NUMBER_LIMIT) & (F.abs(high) < RULE_NUMBER_LIMIT)
    return is_true(
        within_limit
        & (peak.isNull() | peak.between(F.least(low, high), F.greatest(low, high)))
    )


def firing_probability() -> Column:
    """Return the probability that a rule fires on a due date, capped at 1 and defaulting to 1 when null."""
    return F.least("probability", F.lit(1.0))


def expand_calendar(
    rules: DataFrame, horizon: Horizon = HORIZON, days_of_month: Column | None = None
) -> DataFrame:
    """Explode each rule into one row per day (`xtn_date`) within both the horizon and the rule's date range.

    Where `days_of_month` is non-null, only those days of each month are generated. The returned
    `start_date` and `end_date` are clipped to the horizon.
    """
    days = F.sequence(F.lit(1), F.lit(31))
    if days_of_month is not None:
        days = F.coalesce(F.array_intersect(days, days_of_month), days)
    start = F.col("start_date")
    end = F.col("end_date")
    rule_days = (
        _clip_to_horizon(rules, horizon)
        .filter(start <= end)
        .withColumn("_day", F.explode(days))
    )
    return (
        explode_months(rule_days, month_start(start), end, "_month")
        .withColumn("xtn_date", evaluated_once(F.date_add("_month", F.col("_day") - 1)))
        .filter(
            F.col("xtn_date").between(start, end)
            & (F.dayofmonth("xtn_date") == F.col("_day"))
        )
        .drop("_day", "_month")
    )


def _clip_to_horizon(rules: DataFrame, horizon: Horizon) -> DataFrame:
    return rules.withColumns(
        {
            "start_date": F.greatest("start_date", F.lit(horizon.start)),
            "end_date": F.least("end_date", F.lit(horizon.end)),
        }
    )


def match_one_off(date_col: ColumnOrName = "xtn_date") -> Column:
    """Return whether the rule is a one-off and the date is its start date."""
    return F.col("once") & (F.datediff(date_col, "start_date") == 0)


def match_day_of_month(date_col: ColumnOrName = "xtn_date") -> Column:
    """Return whether the day of the month is in the rule's `month_days`. Day 31 skips shorter months."""
    day_of_month, _ = date_parts(date_col)
    return F.array_contains("month_days", day_of_month)


def match_weekday(date_col: ColumnOrName = "xtn_date") -> Column:
    """Return whether the weekday is in the rule's `dows`. Weekdays are ignored when `day_is_list` is true."""
    _, weekday = date_parts(date_col)
    return ~is_true("day_is_list") & F.array_contains("dows", weekday)


def due_dates(rules: DataFrame, horizon: Horizon = HORIZON) -> DataFrame:
    """Explode each rule into one row per due date, with its `reason`. The firing probability is not applied."""
    reason = first_matching_label(
        {"once": match_one_off(), "day": match_day_of_month(), "dow": match_weekday()}
    )
    # A rule without weekdays can be due on only a few days of the month, so avoid generating the others.
    one_off_day = F.when(F.col("once"), F.dayofmonth("start_date"))
    has_weekdays = ~is_true("day_is_list") & is_true(F.size("dows") > 0)
    candidate_days = F.when(
        ~has_weekdays, F.array_append(F.coalesce("month_days", F.array()), one_off_day)
    )
    return with_values(
        expand_calendar(rules, horizon, candidate_days).withColumn("reason", reason),
        "reason",
    )


def sample_occurrences(
    rules: DataFrame,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
    keys: Sequence[str] = RULE_ID,
) -> DataFrame:
    """Explode each valid rule into one row per date on which it fires, and sample a `payee` for each.

    Each day is an independent Bernoulli trial with the rule's probability, and a one-off fires on the first
    success. The waiting time is geometrically distributed, so it is sampled directly and added to `start_date`.
    """
    failed_trials = F.try_divide(
        F.log1p(-uniform(seed, "wait", *keys)), F.log1p(-firing_probability())
    )
    days_left = F.datediff("end_date", "start_date") + 1
    wait_days = F.when(
        (failed_trials > 0) & (days_left > 0),
        F.least(failed_trials, days_left).cast("int"),
    ).otherwise(0)
    eligible_rules = _clip_to_horizon(filter_valid_rules(rules), horizon).filter(
        firing_probability() > 0
    )
    shifted_rules = eligible_rules.withColumn(
        "start_date", F.date_add("start_date", wait_days)
    )
    should_fire = (F.col("xtn_date") == F.col("start_date")) | (
        uniform(seed, "gate", *keys, "xtn_date") < firing_probability()
    )
    payee = sample_element("payees", uniform(seed, "payee", *keys, "xtn_date"))
    return (
        due_dates(shifted_rules, horizon).filter(should_fire).withColumn("payee", payee)
    )


def project_entries(
    rules: DataFrame,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
    keys: Sequence[str] = RULE_ID,
) -> DataFrame:
    """Generate one entry per occurrence of each valid rule, sampling ranged amounts. Blank legs keep a null amount.

    The output is deterministic for a given seed.
    """
    distributions = F.transform(
        "legs",
        lambda leg: F.when(
            is_ranged(leg), triangular_params(leg["low"], leg["high"], leg["peak"])
        ),
    )
    prepared_rules = rules.withColumn(
        "shapes", evaluated_once(F.when(F.exists("legs", is_ranged), distributions))
    )

    def resolve_amount(fixed_amount: Column, leg_index: Column) -> Column:
        distribution = F.get("shapes", leg_index)
        uniform_samples = (
            uniform(seed, salt, "firing", leg_index)
            for salt in ("amount", "amount again")
        )
        return F.coalesce(
            fixed_amount,
            sample_triangular(distribution, *uniform_samples).cast(MONEY_TYPE),
        )

    sampled_amounts = F.when(
        F.col("shapes").isNotNull(), F.transform("legs.amount", resolve_amount)
    )
    amounts = F.coalesce(sampled_amounts, "legs.amount")
    legs = F.arrays_zip(F.col("legs.account").alias("account"), amounts.alias("amount"))
    return (
        sample_occurrences(prepared_rules, horizon, seed, keys)
        .withColumn("firing", F.xxhash64(*keys, "xtn_date"))
        .select(*keys, "book_id", "xtn_date", "payee", legs.alias("legs"))
    )


def project_postings(
    rules: DataFrame,
    horizon: Horizon = HORIZON,
    seed: int = SEED,
    keys: Sequence[str] = RULE_ID,
) -> DataFrame:
    """Explode the output of `project_entries` into balanced postings."""
    return explode_postings(project_entries(rules, horizon, seed, keys)).select(
        *keys,
        "xtn_date",
        "posting_idx",
        "book_id",
        "note",
        "account",
        "commodity",
        "amount",
        "cleared",
    )
