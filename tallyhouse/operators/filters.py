"""Row filters by account, commodity and month.

The filters accept postings, enriched postings and monthly totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import BURN_MONTHS, HOME_COMMODITY, AccountPattern, Selection
from tallyhouse.functions.accounts import contains_any, is_virtual
from tallyhouse.functions.columns import all_of, any_of
from tallyhouse.functions.dates import Month, first_day, last_day


def match_accounts(
    df: DataFrame, patterns: Sequence[AccountPattern], ignore_case: bool = False
) -> DataFrame:
    """Keep rows whose account contains any of the patterns."""
    return df.filter(contains_any("account", patterns, ignore_case))


def exclude_accounts(df: DataFrame, patterns: Sequence[AccountPattern]) -> DataFrame:
    """Keep rows whose account contains none of the patterns."""
    return df.filter(~contains_any("account", patterns))


def exclude_virtual(df: DataFrame) -> DataFrame:
    """Keep rows whose account is neither null nor virtual (a bracketed budget envelope)."""
    return df.filter(~is_virtual("account"))


def filter_commodity(df: DataFrame, commodity: str = HOME_COMMODITY) -> DataFrame:
    """Keep rows in the given commodity."""
    return df.filter(F.col("commodity") == commodity)


def select_accounts(df: DataFrame, selection: Selection) -> DataFrame:
    """Keep rows that match the selection."""
    if selection.commodity is not None:
        df = filter_commodity(df, selection.commodity)
    df = exclude_accounts(
        match_accounts(df, selection.includes, selection.ignore_case),
        selection.excludes,
    )
    return exclude_virtual(df) if selection.drop_virtual else df


def with_values(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(all_of(F.col(name).isNotNull() for name in columns))


def assert_no_faults(df: DataFrame, *context_cols: str) -> DataFrame:
    """Assert that `fault` is null and drop it. Any other value fails the job, with `context_cols` in the error."""
    error_message = F.concat_ws(
        " ", F.lit("fault"), "fault", F.lit("at"), F.to_json(F.struct(*context_cols))
    )
    return df.filter(
        F.assert_true(F.col("fault").isNull(), error_message).isNull()
    ).drop("fault")


def filter_months(df: DataFrame, *month_ranges: tuple[Month, Month]) -> DataFrame:
    """Keep rows dated within any of the inclusive (start, end) month ranges."""
    date_ranges = [(first_day(start), last_day(end)) for start, end in month_ranges]
    return df.filter(
        all_of(
            any_of(date_col.between(*bounds) for bounds in date_ranges)
            for date_col in _date_columns(df)
        )
    )


def filter_as_of(df: DataFrame, month: Month) -> DataFrame:
    """Keep rows dated on or before the last day of the month."""
    return df.filter(
        all_of(date_col <= last_day(month) for date_col in _date_columns(df))
    )


def in_burn_window(month: Month, as_of: bool = False) -> Column:
    """Return whether `xtn_month` falls in the burn window of a report month.

    The window starts a year earlier and excludes the report month, which may be incomplete. Later
    months are included unless `as_of` is set.
    """
    is_recent = F.col("xtn_month") >= first_day(month, -BURN_MONTHS)
    return is_recent & (
        F.col("xtn_month") < first_day(month)
        if as_of
        else F.col("xtn_month") != first_day(month)
    )


def filter_burn_window(df: DataFrame, month: Month, as_of: bool = False) -> DataFrame:
    """Keep rows whose month falls in the burn window."""
    # Repeat the bounds on `xtn_date`, because predicate pushdown only works on stored columns.
    recent_df = df.filter(
        all_of(
            date_col >= first_day(month, -BURN_MONTHS) for date_col in _date_columns(df)
        )
    )
    return (filter_as_of(recent_df, month) if as_of else recent_df).filter(
        in_burn_window(month, as_of)
    )


def drop_zero_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where all given columns are zero."""
    return df.filter(any_of(F.col(name) != 0 for name in columns))


def _date_columns(df: DataFrame) -> list[Column]:
    """Return the available date columns to filter on: `xtn_month` prunes partitions, `xtn_date` prunes row groups."""
    names = [name for name in ("xtn_date", "xtn_month") if name in df.columns]
    if not names:
        raise ValueError("the rows have neither xtn_date nor xtn_month")
    return [F.col(name) for name in names]
