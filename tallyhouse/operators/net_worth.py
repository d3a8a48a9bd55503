"""Net worth: monthly series, balance sheet reconciliation, and rollup over the book hierarchy.

`rows` is either of the derived tables: enriched postings or monthly account totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import BALANCE_SHEET, BOOK, NET_WORTH, Selection
from tallyhouse.functions.accounts import contains_any, is_selected, is_virtual
from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.dates import Month, first_day
from tallyhouse.functions.money import or_zero, total, sum_or_zero
from tallyhouse.operators.filters import filter_as_of, select_accounts, with_values
from tallyhouse.operators.graphs import find_roots
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.series import monthly_totals, order_by_month, running_total


def net_worth(
    rows: DataFrame,
    month: Month,
    by: Sequence[str] = BOOK,
    selection: Selection = NET_WORTH,
    ordered: bool = True,
) -> DataFrame:
    """Return the running total of assets and liabilities up to the report month, omitting months with no activity."""
    monthly_changes = monthly_totals(
        select_accounts(filter_as_of(rows, month), selection), by
    )
    series = running_total(monthly_changes, by).select(*by, "xtn_month", "total")
    return order_by_month(series, by) if ordered else series


def closing_net_worth(rows: DataFrame, month: Month) -> DataFrame:
    """Return every book in `rows` with its `net_worth` as of the report month, or null if it has none."""
    is_included = (F.col("xtn_month") <= first_day(month)) & is_selected(NET_WORTH)
    return rows.groupBy("book_id").agg(total(where=is_included).alias("net_worth"))


def reconcile_net_worth(rows: DataFrame, month: Month) -> DataFrame:
    """Reconcile net worth with the balance sheet total and the total of all assets and liabilities.

    Net worth misses accounts whose names differ in letter case (`case_gap`). Both reports exclude
    investment accounts (`excluded_total`) and budget envelopes (`virtual_total`).
    """
    full_selection = replace(BALANCE_SHEET, excludes=(), drop_virtual=False)
    balances = (
        select_accounts(
            filter_as_of(with_values(rows, "amount"), month), full_selection
        )
        .groupBy("book_id", "account")
        .agg(total().alias("amount"))
    )
    category = first_matching_label(
        {
            "virtual": is_virtual("account"),
            "excluded": contains_any("account", BALANCE_SHEET.excludes),
            "net_worth": contains_any("account", NET_WORTH.includes),
        },
        otherwise="case_gap",
    )
    subtotals = {
        "net_worth": ["net_worth"],
        "case_gap": ["case_gap"],
        "balance_total": ["net_worth", "case_gap"],
        "excluded_total": ["excluded"],
        "virtual_total": ["virtual"],
    }
    return (
        balances.withColumn("share", category)
        .groupBy("book_id")
        .agg(
            *(
                sum_or_zero(where=F.col("share").isin(categories)).alias(name)
                for name, categories in subtotals.items()
            ),
            sum_or_zero().alias("grand_total"),
        )
    )


def consolidate_book_tree(books: DataFrame, rows: DataFrame, month: Month) -> DataFrame:
    """Return each book's root and depth, plus the book count and net worth of its subtree, including itself.

    A book whose parent is not in `books` is a root. Books in or below a cycle are `looped` and have null group totals.
    """
    parents = books.select(
        F.col("book_id").alias("parent_book_id"), F.col("book_id").alias("parent")
    )
    nodes = (
        null_safe_join(books, parents, ["parent_book_id"], "left")
        .join(closing_net_worth(rows, month), "book_id", "left")
        .select(
            F.col("book_id").alias("node"),
            "parent",
            or_zero("net_worth").alias("own_net_worth"),
            F.lit(1).cast("bigint").alias("group_books"),
            or_zero("net_worth").alias("group_net_worth"),
        )
    )
    has_root = F.col("root").isNotNull()
    return find_roots(nodes, totals=("group_books", "group_net_worth")).select(
        F.col("node").alias("book_id"),
        F.col("root").alias("root_book_id"),
        "depth",
        (~has_root).alias("looped"),
        "own_net_worth",
        F.when(has_root, F.col("group_books")).alias("group_books"),
        F.when(has_root, F.col("group_net_worth")).alias("group_net_worth"),
    )
