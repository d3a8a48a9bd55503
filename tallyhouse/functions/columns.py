"""Small helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false so that it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise`. Later conditions are not evaluated."""
    (label, condition), *remaining_cases = cases.items()
    result = F.when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def stable_max_by(value_col: str, weight_col: str) -> Column:
    """Aggregate to the value with the greatest weight. Unlike `max_by`, ties resolve to the smallest value."""
    return F.min(F.struct(-F.col(weight_col), value_col))[value_col]


def evaluated_once(expression: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown through it.

    Catalyst inlines a projected expression into every predicate that references it, so an expensive one
    is evaluated many times per row. Generator output is never inlined. Filters on other columns
    are still pushed down to the scan.
    """
    return F.explode(F.array(expression))
