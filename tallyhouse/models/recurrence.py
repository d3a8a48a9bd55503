"""Detects monthly and weekly recurrence patterns in an array column of distinct `dates`."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluated_once
from tallyhouse.functions.dates import month_number, month_start, shift_months

_WEEK = range(7)

# A recurring day of the month must occur at least this many times, and in this share of the months that have it.
_MIN_MONTHLY_HITS, _USUAL_DAY_SHARE = 4, 0.4
# A monthly pattern may include off-schedule dates, up to this ratio of total dates to due days.
_MAX_DATES_PER_DUE_DAY = 1.25
# Maximum gap, in months, allowed within a monthly run.
_RUN_GAP_MONTHS = 4
# Minimum log-likelihood ratio of a monthly run against randomly distributed dates.
_MIN_RUN_LOG_LIKELIHOOD_RATIO = 9.0
# Minimum log-likelihood ratio of a subset of weekdays against a uniform distribution over all seven.
_MIN_WEEKDAY_LOG_LIKELIHOOD_RATIO = 8.0
# Inactive weekdays may have at most this fraction of the dates expected under a uniform distribution.
_QUIET_WEEKDAY_SHARE = 1 / 3


def split_on_schedule_change(df: DataFrame) -> DataFrame:
    """Split `dates` into separate rows wherever a monthly run starts after another has ended.

    A run is a period in which the same day of the month recurs significantly more often than the overall
    date density would predict.
    """

    def is_run_boundary(day: Column, direction: int) -> Column:
        neighbours = F.array(
            *(
                shift_months(day, direction * months)
                for months in range(1, _RUN_GAP_MONTHS + 1)
            )
        )
        return ~F.arrays_overlap("recurring", neighbours)

    def build_run(start: Column) -> Column:
        def filter_same_day_from_start(dates_col: str) -> Column:
            return F.filter(
                dates_col,
                lambda day: (day >= start) & (F.dayofmonth(day) == F.dayofmonth(start)),
            )

        end = F.array_min(filter_same_day_from_start("ends"))
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            filter_same_day_from_start("recurring").alias("on"),
        )

    def is_significant(run: Column) -> Column:
        num_months = month_number(run["end"]) - month_number(run["start"]) + 1
        density = F.size("dates") / F.col("days")
        hit_rate = F.array_position(run["on"], run["end"]) / num_months
        return (hit_rate > density) & (
            _log_likelihood_ratio(num_months, hit_rate, density)
            >= _MIN_RUN_LOG_LIKELIHOOD_RATIO
        )

    def find_next_start(end: Column) -> Column:
        return F.array_min(F.filter("runs.start", lambda start: start > end))

    def get_segment(index: Column) -> Column:
        return F.filter(
            "dates",
            lambda day: F.size(F.filter("cuts", lambda boundary: boundary <= day))
            == index,
        )

    recurring = F.sort_array(
        F.array_intersect(
            "dates", F.transform("dates", lambda day: shift_months(day, -1))
        )
    )
    starts = F.filter("recurring", lambda day: is_run_boundary(day, -1))
    return (
        df.withColumn("recurring", evaluated_once(recurring))
        .withColumn("days", evaluated_once(_days_of_months_spanned()))
        .withColumn(
            "ends",
            evaluated_once(F.filter("recurring", lambda day: is_run_boundary(day, 1))),
        )
        .withColumn(
            "runs",
            evaluated_once(F.filter(F.transform(starts, build_run), is_significant)),
        )
        .withColumn(
            "cuts",
            evaluated_once(
                F.array_compact(
                    F.array_distinct(F.transform("runs.end", find_next_start))
                )
            ),
        )
        .withColumn(
            "dates",
            F.explode(F.transform(F.sequence(F.lit(0), F.size("cuts")), get_segment)),
        )
        .select(*df.columns)
    )


def with_month_days(df: DataFrame) -> DataFrame:
    """Add the recurring days of the month as `month_days`; null unless they fit better than weekdays or chance.

    Each selected day incurs a complexity penalty of log(31), so the number of days needs no fixed limit.
    """

    def is_recurring(day: Column) -> Column:
        return _array_count("days", day) >= F.greatest(
            _USUAL_DAY_SHARE * _count_months_with_day(day), F.lit(_MIN_MONTHLY_HITS)
        )

    num_dates = F.size("dates")
    due_days = F.col("due_days")
    num_on_schedule = _array_sum(
        F.transform("month_days", lambda day: _array_count("days", day))
    )
    monthly_gain = _log_likelihood_ratio(
        num_dates, num_on_schedule / num_dates, due_days / _days_of_months_spanned()
    )
    is_best_fit = monthly_gain - math.log(31) * F.size("month_days") > F.zeroifnull(
        "weekly.gain"
    )
    is_monthly = (num_dates <= _MAX_DATES_PER_DUE_DAY * due_days) & is_best_fit
    return (
        _with_weekly_fit(df)
        .withColumn("days", evaluated_once(F.transform("dates", F.dayofmonth)))
        .withColumn(
            "month_days",
            evaluated_once(
                F.sort_array(F.filter(F.array_distinct("days"), is_recurring))
            ),
        )
        .withColumn("due_days", _count_due_days())
        .select(
            *df.columns, F.when(is_monthly, F.col("month_days")).alias("month_days")
        )
    )


def with_weekdays(df: DataFrame) -> DataFrame:
    """Add the date count per weekday as `hits` and, where `month_days` is null, the active weekdays as `dows`.

    If there is no significant weekly pattern, all seven weekdays are active.
    """
    dows = F.filter(
        F.lit(list(_WEEK)),
        lambda day: F.get("hits", day) >= F.zeroifnull("weekly.least"),
    )
    return (
        _with_weekly_fit(df)
        .withColumn("dows", F.when(F.col("month_days").isNull(), dows))
        .drop("weekly")
    )


def due_day_hit_rate() -> Column:
    """Estimate the share of due days with an occurrence between the first and last date. Requires `with_weekdays`."""
    num_weeks = (F.datediff(F.array_max("dates"), F.array_min("dates")) + 7) / 7
    weekly_rate = _array_sum(F.transform("dows", lambda day: F.get("hits", day))) / (
        num_weeks * F.size("dows")
    )
    monthly_rate = F.size("dates") / _count_due_days()
    return F.when(F.col("month_days").isNull(), weekly_rate).otherwise(monthly_rate)


def _with_weekly_fit(df: DataFrame) -> DataFrame:
    """Add the date count per weekday as `hits`, and the best weekly pattern as `weekly` (null if none is significant).

    Each distinct count is tried as the threshold for an active weekday. `weekly` holds the highest
    log-likelihood ratio (`gain`) and the threshold that produced it (`least`).
    """

    def build_candidate(min_hits: Column) -> Column:
        active_hits = F.filter("hits", lambda hits: hits >= min_hits)
        observed_rate = _array_sum(active_hits) / F.size("dates")
        return F.struct(
            observed_rate.alias("share"),
            (F.size(active_hits) / 7).alias("by_chance"),
            min_hits.alias("least"),
        )

    def score_candidate(candidate: Column) -> Column:
        observed_rate = candidate["share"]
        expected_rate = candidate["by_chance"]
        gain = _log_likelihood_ratio(F.size("dates"), observed_rate, expected_rate)
        is_significant = (gain >= _MIN_WEEKDAY_LOG_LIKELIHOOD_RATIO) & (
            1 - observed_rate <= _QUIET_WEEKDAY_SHARE * (1 - expected_rate)
        )
        return F.when(
            is_significant,
            F.struct(gain.alias("gain"), candidate["least"].alias("least")),
        )

    best_fit = F.array_max(
        F.transform(
            F.transform(F.array_distinct("hits"), build_candidate), score_candidate
        )
    )
    return (
        df.withColumn("weekdays", F.transform("dates", F.weekday))
        .withColumn(
            "hits", F.array(*(_array_count("weekdays", F.lit(day)) for day in _WEEK))
        )
        .withColumn("weekly", evaluated_once(best_fit))
        .drop("weekdays")
    )


def _log_likelihood_ratio(
    trials: Column, observed_rate: Column, expected_rate: Column
) -> Column:
    """Return the binomial log-likelihood ratio of the observed success rate against the expected rate."""

    def kl_term(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))

    return trials * (
        kl_term(observed_rate, expected_rate)
        + kl_term(1 - observed_rate, 1 - expected_rate)
    )


def _days_of_months_spanned() -> Column:
    return (
        F.datediff(F.last_day(F.array_max("dates")), month_start(F.array_min("dates")))
        + 1
    )


def _count_months_with_day(day: Column) -> Column:
    """Count the months from the first date to the last that have at least `day` days."""
    first_date = F.array_min("dates")
    num_months = month_number(F.array_max("dates")) - month_number(first_date) + 1
    month_ends = F.transform(
        F.array_repeat(first_date, num_months),
        lambda start, offset: F.last_day(F.add_months(start, offset)),
    )
    return F.when(day <= 28, num_months).otherwise(
        F.size(F.filter(month_ends, lambda end: F.dayofmonth(end) >= day))
    )


def _count_due_days() -> Column:
    return _array_sum(F.transform("month_days", _count_months_with_day))


def _array_count(array_col: str, value: Column) -> Column:
    return F.size(array_col) - F.size(F.array_remove(array_col, value))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)
