"""Apply the saved account filters (selections) in the `account_selections` table to every book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.cluster import materialize
from tallyhouse.config import Selection
from tallyhouse.functions.accounts import is_selected, is_virtual
from tallyhouse.functions.columns import is_true
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import total
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.derived import monthly_account_totals
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import join_on_substring, null_safe_join
from tallyhouse.operators.series import running_total

# Up to this many selections are inlined as predicates to avoid a join.
_MAX_INLINE_SELECTIONS = 64


def selection_monthly_totals(
    postings: DataFrame, selections: DataFrame, max_inline: int = _MAX_INLINE_SELECTIONS
) -> DataFrame:
    """Compute monthly and running totals per book and selection. Account names are matched as written."""
    dated_postings = with_values(postings, "xtn_date", "account", "amount").withColumn(
        "xtn_month", month_start("xtn_date")
    )
    monthly = monthly_account_totals(dated_postings)
    selection_rows = selections.take(max_inline + 1)
    matched = (
        _filter_by_predicates(monthly, selection_rows)
        if len(selection_rows) <= max_inline
        else _filter_by_join(monthly, selections)
    )
    series_keys = ["selection_name", "book_id"]
    selection_totals = matched.groupBy(*series_keys, "xtn_month").agg(
        total().alias("amount"), F.sum("posting_count").alias("posting_count")
    )
    return running_total(selection_totals, series_keys, name="running_total")


def _filter_by_predicates(df: DataFrame, selection_rows: Sequence[Row]) -> DataFrame:
    """Return each row once per matching selection, tagged with `selection_name`, using inline predicates."""
    matched_names = F.array(
        *(
            F.when(is_selected(_parse_selection(row)), row.selection_name)
            for row in selection_rows
        )
    )
    return with_values(
        df.withColumn("selection_name", F.explode(matched_names.cast("array<string>"))),
        "selection_name",
    )


def _parse_selection(row: Row) -> Selection:
    includes, excludes = (
        tuple(pattern for pattern in patterns or () if pattern is not None)
        for patterns in (row.includes, row.excludes)
    )
    return Selection(
        includes, excludes, bool(row.ignore_case), bool(row.drop_virtual), row.commodity
    )


def _filter_by_join(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Match rows to any number of selections by joining distinct accounts to the patterns they contain."""
    df, selections = materialize(df), selections.withColumnRenamed(
        "commodity", "only_commodity"
    )
    selection_cols = ["selection_name", "drop_virtual", "only_commodity"]

    def normalize_case(column: str) -> Column:
        return F.when(F.col("lowered"), ascii_lower(column)).otherwise(F.col(column))

    def explode_patterns(column: str, ignore_case: Column) -> DataFrame:
        exploded = selections.select(
            *selection_cols,
            ignore_case.alias("lowered"),
            F.explode(column).alias("item"),
        )
        return exploded.withColumns(
            {"item": normalize_case("item"), "is_include": F.lit(column == "includes")}
        )

    patterns = explode_patterns("includes", is_true("ignore_case")).union(
        explode_patterns("excludes", F.lit(False))
    )
    account_names = (
        df.select("account")
        .distinct()
        .withColumn("lowered", F.explode(F.lit([False, True])))
    )
    matches = join_on_substring(
        account_names.withColumn("name", normalize_case("account")),
        patterns,
        ["lowered"],
        "name",
        "item",
    )
    selected_accounts = (
        matches.groupBy("account", *selection_cols)
        .agg(F.bool_and("is_include").alias("only_includes"))
        .filter(
            F.col("only_includes") & ~(is_true("drop_virtual") & is_virtual("account"))
        )
    )
    matches_commodity = F.col("only_commodity").isNull() | (
        F.col("commodity") == F.col("only_commodity")
    )
    return null_safe_join(df, selected_accounts, ["account"]).filter(matches_commodity)
