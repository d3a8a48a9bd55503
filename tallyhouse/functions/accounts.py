"""Account name predicates, and normalization that consolidates related accounts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import ACCOUNT_REWRITES, AccountPattern, Rewrite, Selection
from tallyhouse.functions.columns import ColumnOrName, any_of, to_column


def contains_any(
    account: ColumnOrName, patterns: Sequence[AccountPattern], ignore_case: bool = False
) -> Column:
    """Check whether the account name contains any pattern. `ignore_case` applies to ASCII letters only."""
    account = to_column(account)
    if ignore_case and patterns:
        alternatives = (
            re.escape(p) if isinstance(p, str) else f"(?:{p.pattern})" for p in patterns
        )
        return account.rlike("(?i)" + "|".join(alternatives))
    return any_of(
        account.contains(p) if isinstance(p, str) else account.rlike(p.pattern)
        for p in patterns
    )


def is_virtual(account: ColumnOrName) -> Column:
    """Check whether the name has a '[' and a later ']', which marks a virtual (budget envelope) account."""
    account = to_column(account)
    return account.contains("[") & account.like("%[%]%")


def account_in(account: ColumnOrName, selection: Selection) -> Column:
    """Check whether the account name matches the selection's account filters."""
    matches = contains_any(account, selection.includes, selection.ignore_case)
    matches &= ~contains_any(account, selection.excludes)
    return matches & ~is_virtual(account) if selection.drop_virtual else matches


def is_selected(selection: Selection) -> Column:
    """Check whether a row's `account` and `commodity` match all of the selection's filters."""
    matches = account_in("account", selection)
    return (
        matches
        if selection.commodity is None
        else (F.col("commodity") == selection.commodity) & matches
    )


def normalize_account(
    account: ColumnOrName, rewrites: Sequence[Rewrite] = ACCOUNT_REWRITES
) -> Column:
    """Apply the first matching rewrite rule, leaving the account name unchanged if none matches."""
    replacements = []
    for rule in rewrites:
        matches = contains_any(account, [rule.match])
        if rule.unless:
            matches &= ~contains_any(account, [rule.unless])
        replacements.append(F.when(matches, rule.becomes))
    return F.coalesce(*replacements, account)
