"""One-to-one reconciliation of exported records with postings, with a date tolerance of a few days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import materialize
from tallyhouse.config import BOOK
from tallyhouse.operators.joins import null_safe_join, broadcast_if_small, union_by_name

_MATCH_KEYS = ("book_id", "account", "commodity", "amount")
_COPIES_PER_ROW = 10_000


def match_records(
    records: DataFrame, postings: DataFrame, within_days: int = 5
) -> DataFrame:
    """Return one row with a `status` for each matched record-posting pair and each unmatched record or posting.

    A pair must have the same book, account, commodity and amount. Same-day pairs are matched first. Each remaining
    record is then matched, in date order, to the earliest unmatched posting within `within_days` of it.

    Identical rows are aggregated into counts before matching, so the work per amount is bounded by the number of
    dates, however often it was posted. Only unmatched rows in books with an export are shuffled again.
    """
    combined = union_by_name(
        records.select(*_MATCH_KEYS, "xtn_date", F.lit(1).alias("records")),
        postings.select(*_MATCH_KEYS, "xtn_date", F.lit(1).alias("postings")),
    )
    is_matchable = (
        F.col("account").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("xtn_date").isNotNull()
    )
    daily_counts = materialize(
        combined.groupBy(*_MATCH_KEYS, "xtn_date")
        .agg(F.count("records").alias("records"), F.count("postings").alias("postings"))
        .withColumn(
            "same_day",
            F.when(is_matchable, F.least("records", "postings")).otherwise(0),
        )
        .withColumns(
            {side: F.col(side) - F.col("same_day") for side in ("records", "postings")}
        )
    )
    exported_books = materialize(
        daily_counts.filter(F.col("records") + F.col("same_day") > 0)
        .select(*BOOK)
        .distinct()
    )
    daily_counts = null_safe_join(
        daily_counts,
        broadcast_if_small(exported_books.withColumn("exported", F.lit(True))),
        BOOK,
        "left",
    )
    has_export = F.col("exported").isNotNull()
    is_candidate = (
        has_export & is_matchable & (F.col("records") + F.col("postings") > 0)
    )
    candidates = daily_counts.filter(is_candidate).select(
        *_MATCH_KEYS, "xtn_date", "records", "postings"
    )
    tolerance_matches = _match_within_date_tolerance(candidates, within_days)

    xtn_date = F.col("xtn_date")
    posted_date = F.col("posted_date")
    pair_count = F.col("pairs")
    null_date = F.lit(None).cast("date")
    resolved_counts = _explode_statuses(
        daily_counts,
        same_day=(xtn_date, xtn_date, F.col("same_day")),
        export_only=(xtn_date, null_date, F.when(~is_candidate, F.col("records"))),
        posted_only=(
            null_date,
            xtn_date,
            F.when(has_export & ~is_candidate, F.col("postings")),
        ),
        no_export=(null_date, xtn_date, F.when(~has_export, F.col("postings"))),
    )
    unmatched_counts = _explode_statuses(
        candidates,
        export_only=(xtn_date, null_date, F.col("records")),
        posted_only=(null_date, xtn_date, F.col("postings")),
    )
    adjustments = _explode_statuses(
        tolerance_matches,
        slipped=(xtn_date, posted_date, pair_count),
        export_only=(xtn_date, null_date, -pair_count),
        posted_only=(null_date, posted_date, -pair_count),
    )
    output_cols = (*_MATCH_KEYS, "export_date", "posted_date", "status")
    net_counts = (
        unmatched_counts.union(adjustments)
        .groupBy(*output_cols)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return _replicate_rows(resolved_counts.unionByName(net_counts)).select(*output_cols)


def _match_within_date_tolerance(
    daily_counts: DataFrame, within_days: int
) -> DataFrame:
    """Count the `pairs` matched between the records of each `xtn_date` and the postings of each `posted_date`.

    Postings are indexed in date order within each match key. Each day's records are allocated a contiguous index
    range, starting at the end of the previous range or at the first posting within tolerance, whichever is later.
    """
    date_window = Window.partitionBy(*_MATCH_KEYS).orderBy(F.unix_date("xtn_date"))
    range_end = F.sum("postings").over(date_window)
    posting_range = F.struct(
        (range_end - F.col("postings")).alias("start"),
        range_end.alias("end"),
        F.col("xtn_date").alias("day"),
    )
    demands = (
        daily_counts.withColumn("offer", F.when(F.col("postings") > 0, posting_range))
        .withColumn(
            "offers",
            F.collect_list("offer").over(
                date_window.rangeBetween(-within_days, within_days)
            ),
        )
        .filter((F.col("records") > 0) & (F.size("offers") > 0))
        .groupBy(*_MATCH_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("xtn_date", "records", "offers"))
            ).alias("demands")
        )
    )

    def allocate_range(acc: Column, demand: Column) -> Column:
        start = F.greatest(
            F.try_element_at(acc, F.lit(-1))["end"],
            F.array_min(demand["offers"]["start"]),
        )
        stop = F.least(start + demand["records"], F.array_max(demand["offers"]["end"]))
        return F.array_append(acc, F.struct(start.alias("start"), stop.alias("end")))

    allocated_ranges = F.aggregate(
        "demands",
        F.array().cast("array<struct<start: bigint, end: bigint>>"),
        allocate_range,
    ).alias("taken")
    overlap = F.least("taken.end", "offer.end") - F.greatest(
        "taken.start", "offer.start"
    )
    return (
        demands.select(
            *_MATCH_KEYS, F.inline(F.arrays_zip("demands", allocated_ranges))
        )
        .select(
            *_MATCH_KEYS,
            "demands.xtn_date",
            "taken",
            F.explode("demands.offers").alias("offer"),
        )
        .select(
            *_MATCH_KEYS,
            "xtn_date",
            F.col("offer.day").alias("posted_date"),
            overlap.alias("pairs"),
        )
        .filter(F.col("pairs") > 0)
    )


def _explode_statuses(
    df: DataFrame, **by_status: tuple[Column, Column, Column]
) -> DataFrame:
    """Explode each row into one row per status with both dates and a `copies` count, dropping zero or null counts."""
    field_names = ("status", "export_date", "posted_date", "copies")
    status_structs = (
        F.struct(
            *(
                value.alias(name)
                for name, value in zip(field_names, (F.lit(status), *values))
            )
        )
        for status, values in by_status.items()
    )
    return df.select(*_MATCH_KEYS, F.inline(F.array(*status_structs))).filter(
        F.col("copies") != 0
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times. Large counts are first split into chunks and distributed across tasks."""
    fits_one_chunk = F.col("copies") <= _COPIES_PER_ROW
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_ROW))
    split_rows = df.filter(~fits_one_chunk).withColumn("first", F.explode(chunk_starts))
    chunks = union_by_name(
        df.filter(fits_one_chunk).withColumn("first", F.lit(1)),
        split_rows.repartition(*_MATCH_KEYS, "export_date", "posted_date", "first"),
    )
    chunk_end = F.least("copies", F.col("first") + _COPIES_PER_ROW - 1)
    return chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
