"""Apply per-book account rewrite rules stored as data, and audit the built-in rewrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.config import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    NET_WORTH,
    SAVINGS,
    SPENDING,
)
from tallyhouse.functions.accounts import account_in, normalize_account
from tallyhouse.functions.columns import is_true
from tallyhouse.functions.money import total
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.graphs import find_roots
from tallyhouse.operators.joins import join_on_substring, null_safe_join
from tallyhouse.operators.ordered import get_first_per_group

NAME = ("book_id", "account")

_REPORT_SELECTIONS = {
    "income_statement": INCOME_STATEMENT,
    "balance_sheet": BALANCE_SHEET,
    "net_worth": NET_WORTH,
    "burn": SPENDING,
    "savings": SAVINGS,
}


def join_matching_rules(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each (`book_id`, `account`) to the matching rules of its book."""
    valid_rules = with_values(rules, "becomes").filter(F.col("match_text") != "")
    is_excluded = is_true(F.contains("account", F.nullif("unless_text", F.lit(""))))
    return join_on_substring(
        accounts, valid_rules, ["book_id"], "account", "match_text"
    ).filter(~is_excluded)


def get_first_matching_rules(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `rewrite_id` and `becomes` of each account's first matching rule, omitting unmatched accounts."""
    order_by = [F.asc_nulls_last("rule_order"), "rewrite_id"]
    # Deduplicate rules with identical conditions, since only the first can ever be selected.
    deduped_rules = get_first_per_group(
        with_values(rules, "becomes"),
        ["book_id", "match_text", "unless_text"],
        order_by,
    )
    matches = join_matching_rules(accounts.select(*NAME), deduped_rules)
    return get_first_per_group(matches, NAME, order_by).select(
        *NAME, "rewrite_id", "becomes"
    )


def rewrite_accounts_by_book(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply each book's rules to its accounts, returning the rewritten name, posting count and total amount."""
    accounts = checkpoint(
        postings.groupBy(*NAME, "commodity").agg(
            F.count("*").alias("posting_count"), total().alias("amount")
        )
    )
    return null_safe_join(
        accounts, get_first_matching_rules(accounts, rules), NAME, "left"
    ).select(
        *NAME,
        "commodity",
        F.coalesce("becomes", "account").alias("rewritten"),
        "rewrite_id",
        "posting_count",
        "amount",
    )


def resolve_rewrite_chains(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Rewrite each account repeatedly until its name reaches a fixed point or a cycle is detected (`looped`).

    After one rewrite, a name is always some rule's target (`becomes`), so only targets need further traversal.
    """
    accounts = checkpoint(with_values(postings, "account").select(*NAME).distinct())
    targets = (
        with_values(rules, "becomes")
        .select("book_id", F.col("becomes").alias("account"))
        .distinct()
    )
    rewrites = checkpoint(
        get_first_matching_rules(accounts.union(targets), rules).filter(
            F.col("becomes") != F.col("account")
        )
    )
    edges = targets.join(rewrites, list(NAME), "left").select(
        "book_id", F.col("account").alias("node"), F.col("becomes").alias("parent")
    )
    roots = find_roots(edges, scope=["book_id"]).withColumnRenamed("node", "becomes")
    is_unchanged = F.col("becomes").isNull()
    return null_safe_join(
        accounts.join(rewrites, list(NAME), "left"),
        roots,
        ["book_id", "becomes"],
        "left",
    ).select(
        *NAME,
        F.when(is_unchanged, F.col("account"))
        .otherwise(F.col("root"))
        .alias("final_account"),
        F.when(is_unchanged, 0).otherwise(F.col("depth") + 1).alias("changes"),
        (~is_unchanged & F.col("root").isNull()).alias("looped"),
    )


def audit_account_rewrites(postings: DataFrame) -> DataFrame:
    """Return each account's name after the built-in rewrite, and the reports that then include it.

    An account is flagged as `moved` if the rewrite takes it into or out of a report, for example by
    stripping the brackets from a budget envelope.
    """

    def get_matching_reports(account_col: str) -> Column:
        reports = (
            F.when(account_in(account_col, selection), name)
            for name, selection in _REPORT_SELECTIONS.items()
        )
        return F.array_compact(F.array(*reports))

    return (
        with_values(postings, "account")
        .groupBy("account")
        .agg(
            F.count_distinct("book_id").alias("book_count"),
            F.count("*").alias("posting_count"),
        )
        .withColumn("rewritten", normalize_account("account"))
        .withColumn("counted_in", get_matching_reports("rewritten"))
        .withColumn("moved", F.col("counted_in") != get_matching_reports("account"))
        .select(
            "account", "rewritten", "counted_in", "moved", "book_count", "posting_count"
        )
    )
