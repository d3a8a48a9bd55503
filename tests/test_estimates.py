"""Test that sketches and samples stay within their error bounds, compared with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import estimates
from tallyhouse.operators.entries import sample_entries
from tallyhouse.operators.spending import with_book_kind
from tallyhouse.queries import insights, reports
from tallyhouse.queries.inputs import enriched
from tallyhouse.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir, collect_dicts, collect_tuples


@pytest.fixture(params=["shared", "odd"])
def folder(odd_dir, request):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def assert_quantiles(actual, values, probabilities, rank_error):
    values = sorted(values)
    for estimate, probability in zip(actual, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) / len(values) <= probability + rank_error
        assert bisect_right(values, estimate) / len(values) >= probability - rank_error


def generate_postings(spark, num_rows, **columns):
    day = F.date_add(F.lit("2010-01-01").cast("date"), (F.col("id") % 59).cast("int"))
    defaults = {
        "book_id": F.col("id"),
        "xtn_date": day,
        "xtn_month": F.trunc(day, "month"),
        "account": F.lit("Expenses"),
    }
    return spark.range(num_rows).withColumns(
        {**defaults, "commodity": F.lit("$"), **columns}
    )


def test_account_usage(spark, folder):
    rows_by_account_month = defaultdict(list)
    for row in collect_dicts(
        enriched(spark, folder, "note").dropna(subset=["xtn_date", "account"])
    ):
        rows_by_account_month[
            row["account"], row["xtn_month"].year * 12 + row["xtn_month"].month
        ].append(row)
    actual = collect_tuples(insights.approx_account_reach(spark, folder))
    assert len(actual) == len(rows_by_account_month)
    for account, month, count, *approx_counts in actual:
        month_index = month.year * 12 + month.month
        trailing_year_rows = [
            row
            for lag in range(12)
            for row in rows_by_account_month.get((account, month_index - lag), [])
        ]
        windows = (rows_by_account_month[account, month_index], trailing_year_rows)
        exact_counts = [
            len({row[key] for row in rows} - {None, ""})
            for rows in windows
            for key in ("book_id", "note")
        ]
        assert count == len(rows_by_account_month[account, month_index])
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_high_cardinality_account_usage_is_accurate_and_ignores_duplicates_and_order(
    spark,
):
    postings_df = generate_postings(
        spark, 100_000, note=(F.col("id") % 30_011).cast("string")
    )
    result_df = estimates.estimate_account_usage(postings_df.coalesce(1)).drop(
        "posting_count"
    )
    assert max(collect_tuples(result_df))[-2:] == pytest.approx(
        (100_000, 30_011), rel=0.03
    )
    assert_same_rows(
        estimates.estimate_account_usage(
            postings_df.union(postings_df).repartition(5)
        ).drop("posting_count"),
        result_df,
    )


def test_amount_quantiles(spark, folder):
    amounts = defaultdict(list)
    for row in collect_dicts(
        enriched(spark, folder).filter("amount > 0 AND contains(account, 'Expenses')")
    ):
        amounts[row["account"], row["commodity"]].append(row["amount"])
    actual = collect_tuples(insights.approx_amount_quantiles(spark, folder))
    assert len(actual) == len(amounts)
    for account, commodity, count, min_amount, *quantiles, max_amount in actual:
        values = amounts[account, commodity]
        assert (count, min_amount, max_amount) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles(quantiles, values, (0.5, 0.9, 0.99), 0.001)


def test_amount_quantiles_beyond_sketch_capacity(spark):
    postings_df = generate_postings(
        spark,
        1_000_000,
        amount=(F.col("id") * 7919 % 1_000_000 + 1).cast("decimal(18,2)"),
    )
    quantiles = (
        estimates.amount_quantiles(postings_df).select("p50", "p90", "p99").first()
    )
    assert [int(quantile) for quantile in quantiles] == pytest.approx(
        [500_000, 900_000, 990_000], abs=1000
    )


def test_burn_benchmarks(spark, folder):
    groups = defaultdict(list)
    for row in collect_dicts(
        with_book_kind(
            reports.runway_history(spark, folder), read_table(spark, folder, "books")
        )
    ):
        groups[row["kind"], row["report_month"]].append(row)
    actual = collect_tuples(insights.approx_burn_benchmarks(spark, folder))
    assert len(actual) == len(groups)
    for kind, month, book_count, runway_count, *quartiles, median_runway in actual:
        runways = [
            row["months"] for row in groups[kind, month] if row["months"] is not None
        ]
        assert (book_count, runway_count) == (len(groups[kind, month]), len(runways))
        assert_quantiles(
            quartiles,
            [row["burn"] for row in groups[kind, month]],
            (0.25, 0.5, 0.75),
            0.01,
        )
        if runways:
            assert_quantiles([median_runway], runways, [0.5], 0.01)
        else:
            assert median_runway is None


def assert_frequent_payees(postings_df):
    note_counts = Counter(
        collect_tuples(
            postings_df.filter("xtn_date IS NOT NULL AND note <> ''").select(
                F.year("xtn_date"), "note"
            )
        )
    )
    year_counts = Counter(year for year, _ in note_counts.elements())
    actual = {
        (year, note): counts
        for year, note, *counts in collect_tuples(
            estimates.frequent_payees(postings_df)
        )
    }
    assert actual.keys() >= {
        key
        for key, count in note_counts.items()
        if count >= 0.002 * year_counts[key[0]]
    }
    for key, (estimate, total) in actual.items():
        assert total == year_counts[key[0]]
        assert (
            note_counts[key] >= 0.001 * total
            and abs(estimate - note_counts[key]) <= 0.0005 * total
        )


def test_frequent_payees(spark, folder):
    assert_frequent_payees(read_table(spark, folder, "postings"))


def test_frequent_payees_beyond_sketch_capacity(spark):
    frequent_note = F.floor(F.sqrt(F.col("id") * 7919 % 90_000))
    note = (
        F.when(F.col("id") % 7 < 3, frequent_note)
        .otherwise(-F.col("id"))
        .cast("string")
    )
    assert_frequent_payees(generate_postings(spark, 400_000, note=note))


def test_audit_sample_is_complete_uniform_and_reproducible(spark, folder):
    entries_df = read_table(spark, folder, "journal_entries")
    strata = defaultdict(list)
    sampled_ids = defaultdict(list)
    for txn_id, *stratum in collect_tuples(
        entries_df.select("txn_id", "book_id", F.year("xtn_date"))
    ):
        strata[tuple(stratum)].append(txn_id)
    sample = collect_tuples(sample_entries(entries_df))
    for txn_id, book_id, year, size, weight in sample:
        assert size == len(strata[book_id, year]) and weight == pytest.approx(
            size / min(size, 5)
        )
        sampled_ids[book_id, year].append(txn_id)

    total_deviation = 0
    for stratum, ids in strata.items():
        assert (
            len(set(sampled_ids[stratum]) & set(ids))
            == len(sampled_ids[stratum])
            == min(len(ids), 5)
        )
        below_median = {txn_id for txn_id in ids if txn_id < median(ids)}
        total_deviation += len(below_median.intersection(sampled_ids[stratum])) - len(
            sampled_ids[stratum]
        ) * len(below_median) / len(ids)
    assert abs(total_deviation) <= 4 * math.sqrt(len(sample) / 4)
    assert_same_rows(sample_entries(entries_df.repartition(7)), sample)
    assert set(collect_tuples(sample_entries(entries_df, seed=1))) != set(sample)
