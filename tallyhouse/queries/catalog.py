"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect

from tallyhouse.queries import (
    accounts,
    feeds,
    insights,
    planning,
    reports,
    steps,
    streams,
    transactions,
)

QUERIES = {
    name: function
    for module in (
        reports,
        accounts,
        transactions,
        feeds,
        planning,
        insights,
        streams,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
