"""Money flows between the accounts of a book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.money import total
from tallyhouse.operators.filters import filter_commodity, with_values
from tallyhouse.operators.graphs import shortest_paths


def account_flows(postings: DataFrame) -> DataFrame:
    """Compute the amount transferred between each pair of accounts, given balanced postings with a `txn_id`.

    Within an entry, each credit is allocated to the debited accounts in proportion to their debits. Legs are
    pre-aggregated by account, so an entry never generates more pairs than the result rows it contributes to.
    """
    entry_keys = ["txn_id", "book_id", "commodity"]
    leg = F.struct("account", F.abs("amount").cast("double").alias("size"))
    is_debit = F.col("amount") > 0
    entries = (
        postings.filter(F.col("amount") != 0)
        .repartition("txn_id")
        .groupBy(*entry_keys, "account", is_debit)
        .agg(total().alias("amount"))
        .groupBy(*entry_keys)
        .agg(
            F.collect_list(F.when(~is_debit, leg)).alias("senders"),
            F.collect_list(F.when(is_debit, leg)).alias("receivers"),
            total(where=is_debit).cast("double").alias("moved"),
        )
    )
    return (
        entries.withColumn("sender", F.explode("senders"))
        .withColumn("receiver", F.explode("receivers"))
        .groupBy(
            "book_id",
            "commodity",
            F.col("sender.account").alias("from_account"),
            F.col("receiver.account").alias("to_account"),
        )
        .agg(
            F.sum(
                F.col("sender.size") * (F.col("receiver.size") / F.col("moved"))
            ).alias("amount"),
            F.count("*").alias("entry_count"),
        )
    )


def trace_income_flows(flows: DataFrame) -> DataFrame:
    """Find the accounts reachable from each income account, with the minimum `hops` and the predecessor (`via`)."""
    edges = checkpoint(
        with_values(filter_commodity(flows), "from_account", "to_account").select(
            "book_id",
            F.col("from_account").alias("via"),
            F.col("to_account").alias("node"),
        )
    )
    return shortest_paths(
        edges, F.col("via").startswith("Income"), scope=["book_id"]
    ).select(
        "book_id",
        F.col("source").alias("source_account"),
        F.col("node").alias("account"),
        "hops",
        "via",
    )
