"""Date utilities: report months, pay periods, fractional months and strict date parsing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import PAY_CALENDAR, PayCalendar
from tallyhouse.functions.columns import ColumnOrName, any_of, to_column

# Any day in the month (a date or YYYY-MM-DD string), a YYYY-MM string, or None for the current month.
Month = date | str | None

_DAYS_PER_MONTH = 30
_FIRST_YEAR, _LAST_YEAR = 1, 9999


def first_day(month: Month, shift: int = 0) -> date:
    """Return the first day of the month that is `shift` months after `month`."""
    if isinstance(month, str):
        month = date.fromisoformat(f"{month}-01" if month.count("-") == 1 else month)
    day = month or date.today()
    year, month_index = divmod(day.year * 12 + day.month - 1 + shift, 12)
    return date(year, month_index + 1, 1)


def last_day(month: Month, shift: int = 0) -> date:
    """Return the last day of the month that is `shift` months after `month`."""
    return first_day(month, shift + 1) - timedelta(days=1)


def month_range(start: Month, end: Month) -> list[date]:
    """Return the first day of each month from `start` to `end`, inclusive."""
    start, end = first_day(start), first_day(end)
    return [
        first_day(start, shift)
        for shift in range((end.year - start.year) * 12 + end.month - start.month + 1)
    ]


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def shift_months(day: ColumnOrName, months: ColumnOrName | int) -> Column:
    """Add whole months to a date, clamping to the end of a shorter month."""
    return F.add_months(day, months)


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index for use in month differences and window frames."""
    return F.year(day) * 12 + F.month(day)


def date_parts(day: ColumnOrName) -> tuple[Column, Column]:
    """Return the day of the month and the weekday (Monday is 0)."""
    return F.dayofmonth(day), F.weekday(day)


def parse_strict_date(text: ColumnOrName, separator: str = "-") -> Column:
    """Parse a YYYY-MM-DD date with the given separator, returning null for any other input."""
    text = to_column(text)
    pattern = rf"\A(?!0000)\d{{4}}{separator}\d\d{separator}\d\d\z"
    return F.when(
        text.rlike(pattern),
        F.replace(text, F.lit(separator), F.lit("-")).try_cast("date"),
    )


def parse_journal_date(text: ColumnOrName) -> Column:
    """Parse a YYYY/MM/DD date, returning null if it is invalid."""
    return parse_strict_date(text, "/")


def format_journal_date(day: ColumnOrName) -> Column:
    """Format a date as YYYY/MM/DD."""
    return F.replace(to_column(day).cast("string"), F.lit("-"), F.lit("/"))


def this_month(
    text: ColumnOrName | None = None, today: ColumnOrName | None = None
) -> Column:
    """Return the report month for a YYYY-MM-DD string, or null if it is not a valid date.

    If `text` is omitted or null, use the month of `today`, which defaults to the current date.
    """
    current_date = F.current_date() if today is None else to_column(today).cast("date")
    if text is None:
        return month_start(current_date)
    return month_start(
        F.when(to_column(text).isNull(), current_date).otherwise(
            parse_strict_date(text)
        )
    )


def pay_period(
    day: ColumnOrName,
    calendar: PayCalendar = PAY_CALENDAR,
    cutover: ColumnOrName | None = None,
) -> Column:
    """Return the pay period (1 or 2) of a date. Null dates fall in period 2.

    A non-null value in the `cutover` column overrides the calendar's cutover date.
    """

    def in_ranges(ranges: Sequence[tuple[int, int]]) -> Column:
        return any_of(F.dayofmonth(day).between(start, end) for start, end in ranges)

    cutover_date = (
        F.lit(calendar.cutover)
        if cutover is None
        else F.coalesce(cutover, F.lit(calendar.cutover))
    )
    is_first = F.when(
        to_column(day) >= cutover_date, in_ranges(calendar.days_after)
    ).otherwise(in_ranges(calendar.days_before))
    return F.when(is_first, 1).otherwise(2)


def add_fractional_months(day: ColumnOrName, months: ColumnOrName) -> Column:
    """Add the whole months to a date, then the fractional part at 30 days per month.

    The result is null if it falls outside the years 1 to 9999.
    """
    months = to_column(months)
    whole_months = months.cast("int")
    days = ((months % 1) * _DAYS_PER_MONTH).cast("int")
    return within_calendar(
        F.when(
            F.abs(months) <= 12 * _LAST_YEAR,
            F.date_add(shift_months(day, whole_months), days),
        )
    )


def within_calendar(day: Column) -> Column:
    """Return the date if its year is between 1 and 9999, otherwise null."""
    return F.when(F.year(day).between(_FIRST_YEAR, _LAST_YEAR), day)
