"""Reporting configuration: account rewrites and filters, the pay calendar and comparison periods.

Every operator takes these values as arguments and uses the constants here as defaults.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date

# A string matches as a literal substring of an account name, a compiled pattern as a regular expression.
AccountPattern = str | re.Pattern


@dataclass(frozen=True)
class Rewrite:
    """Rule that replaces an entire account name containing `match`, unless it also contains `unless`."""

    match: AccountPattern
    becomes: str
    unless: AccountPattern | None = None


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the postings included in a report.

    An account must contain one of `includes` and none of `excludes`. `ignore_case` applies to the
    ASCII letters of `includes` only. A `commodity` of None accepts every commodity.
    """

    includes: tuple[AccountPattern, ...]
    excludes: tuple[AccountPattern, ...] = ()
    ignore_case: bool = False
    drop_virtual: bool = False
    commodity: str | None = None

    def real_money(self) -> Selection:
        """Return a copy that excludes virtual (budget envelope) accounts and foreign commodities."""
        return replace(self, drop_virtual=True, commodity=HOME_COMMODITY)


@dataclass(frozen=True)
class PayCalendar:
    """Inclusive day-of-month ranges for pay period 1, before `cutover` and from `cutover` onward."""

    cutover: date
    days_before: tuple[tuple[int, int], ...]
    days_after: tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Horizon:
    """Inclusive date range over which recurring rules are expanded."""

    start: date
    end: date


HOME_COMMODITY = "$"
CLEARED = "*"
TOTAL_LABEL = "Total"

# Key columns that identify a set of books. Pass `by=()` to treat all rows as one book.
BOOK = ("book_id",)

# Rules that consolidate account names for reporting. The first matching rule wins.
ACCOUNT_REWRITES = (
    Rewrite("Expenses:Insurance", becomes="Expenses:Insurance"),
    Rewrite("Expenses:Taxes", becomes="Expenses:Taxes"),
    Rewrite("Expenses:Hous", becomes="Expenses:Housing"),
    Rewrite("Income", unless="Salary", becomes="Income:Other"),
    Rewrite("Expenses:Food", unless="Groceries", becomes="Expenses:Food:Out"),
)

# Account filters for each report, applied after the rewrites.
INCOME_STATEMENT = Selection(
    includes=("Income", "Expenses", "Liabilities"),
    excludes=("401K", "Depreciation", "Amex"),
    ignore_case=True,
).real_money()
BALANCE_SHEET = Selection(
    includes=("Assets", "Liabilities"),
    excludes=("401K", "WePay", "Schwab", "Vanguard"),
    ignore_case=True,
).real_money()
NET_WORTH = replace(BALANCE_SHEET, ignore_case=False)
SPENDING = Selection(
    includes=("Expenses",), excludes=("Depreciation", "Taxes", "Interest", "Travel")
)
SAVINGS = Selection(includes=("Assets:Savings",))

# Filters for entire account classes.
ASSETS = Selection(includes=("Assets",))
EXPENSES = Selection(includes=("Expenses",))
INCOME = Selection(includes=("Income",))

# Paydays moved from the 7th and 22nd to the 1st and 15th.
PAY_CALENDAR = PayCalendar(
    cutover=date(2010, 12, 5), days_before=((1, 6), (22, 31)), days_after=((1, 14),)
)

# Statement columns, mapped to their offset in months before the report month.
PERIODS = {
    "years_ago_3": 36,
    "years_ago_2": 24,
    "years_ago_1": 12,
    "months_ago_1": 1,
    "this_month": 0,
}

# Lookback window for the burn rate, in months before the report month.
BURN_MONTHS = 12

# Default date range and random seed for expanding recurring rules.
HORIZON = Horizon(start=date(2008, 1, 1), end=date(2011, 7, 7))
SEED = 42

# Default report month for the predefined queries.
REPORT_MONTH = date(2011, 7, 1)
