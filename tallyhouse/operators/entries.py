"""Operators on entries: one row per transaction, with a `txn_id` and an array of `legs`.

All legs of an entry are in the same row, so balancing requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, get_shuffle_partitions
from tallyhouse.config import CLEARED, HOME_COMMODITY, SEED
from tallyhouse.functions.columns import evaluated_once, first_matching_label
from tallyhouse.functions.draws import uniform
from tallyhouse.functions.money import sum_amounts
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import (
    get_latest_per_group,
    add_previous_key,
    rank_rows,
    split_hot_groups,
)
from tallyhouse.schemas import MONEY_TYPE, TOTAL_TYPE

ENTRY_COLUMNS = ("txn_id", "book_id", "xtn_date", "payee", "legs")

# Keys for grouping a transaction's postings by arrival time, and for sorting a book's transactions.
_TRANSACTION_MATCH_COLUMNS = ("xtn_date", "note", "checknum")
_ARRIVAL_GROUP_KEYS = ("book_id", *_TRANSACTION_MATCH_COLUMNS, "received_at")
_SORT_COLUMNS = (*_TRANSACTION_MATCH_COLUMNS, "stands_alone", "arrival")


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add a `fault` column with the reason an entry cannot be balanced, or null if it is valid.

    A valid entry either sums to zero in every commodity, or has one commodity and one leg with a null amount.
    """
    null_count = F.col("_blanks")
    commodities = F.col("_units")

    def is_unbalanced(commodity: Column) -> Column:
        return (
            sum_amounts(
                F.filter("legs", lambda leg: leg["commodity"].eqNullSafe(commodity))[
                    "amount"
                ]
            )
            != 0
        )

    fault = first_matching_label(
        {
            "no_amount": commodities.isNull() | (F.size(commodities) == 0),
            "many_blanks": null_count > 1,
            "mixed_commodities": (null_count == 1) & (F.size(commodities) > 1),
            "unbalanced": (null_count == 0) & F.exists(commodities, is_unbalanced),
        }
    )
    return (
        entries.withColumn("_given", _legs_with_amounts())
        .withColumns(
            {
                "_blanks": F.size("legs") - F.size("_given"),
                "_units": F.array_distinct("_given.commodity"),
            }
        )
        .select(*entries.columns, evaluated_once(fault).alias("fault"))
    )


def infer_elided_amounts(entries: DataFrame) -> DataFrame:
    """Explode valid entries into one posting per leg, inferring the balancing amount and commodity where elided."""
    leg = F.col("leg")
    is_inferred = leg["amount"].isNull()
    return (
        validate_entries(entries)
        .filter(F.col("fault").isNull())
        .withColumns(
            {
                "missing": -sum_amounts("legs.amount"),
                "unit": _legs_with_amounts()[0]["commodity"],
            }
        )
        .select("*", F.posexplode("legs").alias("posting_idx", "leg"))
        .select(
            "txn_id",
            "posting_idx",
            "book_id",
            "xtn_date",
            F.col("payee").alias("note"),
            leg["account"].alias("account"),
            F.when(is_inferred, F.col("unit"))
            .otherwise(leg["commodity"])
            .alias("commodity"),
            F.coalesce(leg["amount"], "missing").cast(TOTAL_TYPE).alias("amount"),
            is_inferred.alias("inferred"),
        )
    )


def explode_postings(entries: DataFrame) -> DataFrame:
    """Explode home-commodity entries into one cleared posting per leg. Null amounts are filled and marked `inferred`."""
    return (
        entries.withColumn("_missing", -sum_amounts("legs.amount"))
        # `legs` is never empty. Plain `posexplode` would make Catalyst evaluate it again just to check that.
        .select("*", F.posexplode_outer("legs").alias("posting_idx", "_leg"))
        .withColumnRenamed("payee", "note")
        .withColumns(
            {
                "account": F.col("_leg.account"),
                "commodity": F.lit(HOME_COMMODITY),
                "amount": F.coalesce("_leg.amount", F.col("_missing").cast(MONEY_TYPE)),
                "cleared": F.lit(CLEARED),
                "inferred": F.col("_leg.amount").isNull(),
            }
        )
        .drop("legs", "_leg", "_missing")
    )


def recover_transactions(postings: DataFrame) -> DataFrame:
    """Group postings, which have no transaction id, into transactions numbered by `txn_no` within each book.

    Postings with the same date, note and check number form a transaction if they arrived together and balance.
    Groups that do not balance on their own, such as a late-arriving leg, are merged into one additional transaction.
    Transactions are numbered by date, note and check number, then by arrival. A transaction is `balanced` if it
    has no null amounts and sums to zero in every commodity.

    Postings of regular books are shuffled once. Hot books need extra shuffles to distribute them across tasks.
    """
    regular_postings, hot_postings = split_hot_groups(postings, ["book_id"])
    recovered = _recover_by_book(regular_postings)
    return (
        recovered
        if hot_postings is None
        else recovered.unionByName(_recover_across_tasks(hot_postings))
    )


def _recover_by_book(postings: DataFrame) -> DataFrame:
    """Recover transactions with window functions, processing each book in a single task."""

    def add_balanced_flag(
        df: DataFrame, group_keys: tuple[str, ...], output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys, "commodity")
        sums_to_zero = ~F.bool_or(F.col("amount").isNull()).over(window) & (
            F.sum("amount").over(window) == 0
        )
        return df.withColumn(output_col, sums_to_zero).withColumn(
            output_col, F.bool_and(output_col).over(Window.partitionBy(*group_keys))
        )

    partitioned = postings.repartition(
        get_shuffle_partitions(postings.sparkSession), "book_id"
    )
    arrival = F.when(F.col("stands_alone"), F.col("received_at"))
    flagged = add_balanced_flag(
        partitioned, _ARRIVAL_GROUP_KEYS, "stands_alone"
    ).withColumn("arrival", arrival)
    txn_no = (
        F.dense_rank()
        .over(Window.partitionBy("book_id").orderBy(*_SORT_COLUMNS))
        .cast("bigint")
        .alias("txn_no")
    )
    return add_balanced_flag(flagged, ("book_id", *_SORT_COLUMNS), "balanced").select(
        *postings.columns, "balanced", txn_no
    )


def _recover_across_tasks(postings: DataFrame) -> DataFrame:
    """Recover transactions when a book, or even a single transaction, is too large for one task."""
    arrival_keys = list(_ARRIVAL_GROUP_KEYS)
    sort_cols = list(_SORT_COLUMNS)

    def compute_balanced_flag(
        totals: DataFrame, group_keys: list[str], output_col: str
    ) -> DataFrame:
        sums_to_zero = ~F.bool_or("has_blank") & (F.sum("amount") == 0)
        by_commodity = totals.groupBy(*group_keys, "commodity").agg(
            sums_to_zero.alias(output_col)
        )
        return by_commodity.groupBy(*group_keys).agg(
            F.bool_and(output_col).alias(output_col)
        )

    has_null_amount = F.bool_or(F.col("amount").isNull()).alias("has_blank")
    totals = checkpoint(
        postings.groupBy(*arrival_keys, "commodity").agg(
            F.sum("amount").alias("amount"), has_null_amount
        )
    )
    arrival = F.when(F.col("stands_alone"), F.col("received_at"))
    arrival_groups = checkpoint(
        compute_balanced_flag(totals, arrival_keys, "stands_alone").withColumn(
            "arrival", arrival
        )
    )
    transactions = checkpoint(
        compute_balanced_flag(
            null_safe_join(totals, arrival_groups.hint("merge"), arrival_keys),
            ["book_id", *sort_cols],
            "balanced",
        )
    )
    ranked = rank_rows(transactions, ["book_id"], sort_cols, "txn_no").hint("merge")
    ranked_groups = null_safe_join(
        arrival_groups, ranked, ["book_id", *sort_cols]
    ).select(*arrival_keys, "balanced", "txn_no")
    return null_safe_join(postings, ranked_groups.hint("merge"), arrival_keys)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest put or delete for each entry, regardless of duplicate or out-of-order delivery."""
    return get_latest_per_group(
        edits.filter(F.col("op").isin("put", "delete")),
        ["txn_id"],
        ["edited_at", "edit_id"],
    )


def find_suspected_duplicates(entries: DataFrame, within_days: int = 3) -> DataFrame:
    """Find entries that repeat the payee and first non-elided leg of one dated at most `within_days` earlier.

    Each entry is compared only with its predecessor, so consecutive duplicates yield a chain rather than all pairs.
    """
    match_keys = ["book_id", "payee", "account", "commodity", "amount"]
    first_legs = with_values(entries, "xtn_date", "payee").select(
        "txn_id",
        "book_id",
        "xtn_date",
        ascii_lower(F.trim("payee")).alias("payee"),
        F.inline(F.slice(_legs_with_amounts(), 1, 1)),
    )
    return (
        add_previous_key(first_legs, match_keys, ["xtn_date", "txn_id"], "earlier")
        .select(
            "txn_id",
            "book_id",
            F.col("earlier.txn_id").alias("earlier_txn_id"),
            F.datediff("xtn_date", "earlier.xtn_date").alias("days_apart"),
            "amount",
        )
        .filter(F.col("days_apart") <= within_days)
    )


def sample_entries(
    entries: DataFrame, per_group: int = 5, seed: int = SEED
) -> DataFrame:
    """Take a reproducible uniform sample stratified by book and year, with weights that sum to each group's size."""
    group_keys = ["book_id", "xtn_year"]
    population = entries.select(
        "txn_id", "book_id", F.year("xtn_date").alias("xtn_year")
    )
    # Spark applies the top-N limit within each partition before this window's shuffle.
    sample_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(
            uniform(seed, "audit", "txn_id"), "txn_id"
        )
    )
    sampled = (
        population.withColumn("place", sample_rank)
        .filter(F.col("place") <= per_group)
        .drop("place")
    )
    group_sizes = population.groupBy(*group_keys).agg(F.count("*").alias("group_size"))
    return null_safe_join(sampled, group_sizes, group_keys).withColumn(
        "weight", F.col("group_size") / F.least("group_size", F.lit(per_group))
    )


def _legs_with_amounts() -> Column:
    return F.filter("legs", lambda leg: leg["amount"].isNotNull())
