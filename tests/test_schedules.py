import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import Horizon
from tallyhouse.operators import schedules
from tallyhouse.plans.generation import project_schedule
from tallyhouse.queries import steps
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    data_dir,
    make_df,
    collect_dicts,
    collect_tuples,
)

WINTER_HORIZON = Horizon(date(2008, 1, 1), date(2008, 2, 29))
LEGS = [
    {"account": "Expenses:X", "amount": Decimal(10)},
    {"account": "Assets:Checking"},
]


def make_rules_df(spark, selectors):
    defaults = {"book_id": 1, "payees": ["P"], "legs": LEGS}
    rows = [
        {"rule_id": rule_id, **defaults, **selector}
        for rule_id, selector in enumerate(selectors)
    ]
    return make_df(spark, "schedule_rules", rows)


def assert_count_near_expected(observed, probabilities):
    """Assert that a count of independent events is within five standard deviations of its expected value."""
    assert (
        abs(observed - sum(probabilities))
        <= 5 * math.sqrt(sum(p * (1 - p) for p in probabilities)) + 1
    )


@pytest.fixture(params=["shared", "odd"])
def rules(spark, odd_dir, request):
    return read_table(
        spark,
        odd_dir if request.param == "odd" else data_dir("sf0.01"),
        "schedule_rules",
    )


def test_date_selectors(spark):
    cases = [
        ({"dows": [3]}, 9),
        ({"month_days": [31]}, 1),
        ({"month_days": [7, 22], "day_is_list": True}, 4),
        ({"month_days": [15], "day_is_list": False, "dows": [3]}, 11),
        ({"month_days": [15], "day_is_list": True, "dows": [3]}, 2),
        ({"once": True, "start_date": date(2008, 1, 10)}, 1),
        ({"once": True, "month_days": [20]}, 3),
        (
            {
                "month_days": [7, 22],
                "start_date": date(2008, 1, 22),
                "end_date": date(2008, 2, 7),
            },
            2,
        ),
        ({}, 0),
        ({"dows": [5, 6], "probability": 1.0}, 16),
        ({"month_days": [1], "start_date": date(2008, 3, 1)}, 0),
    ]
    postings = collect_dicts(
        schedules.project_postings(
            make_rules_df(spark, [selector for selector, _ in cases]), WINTER_HORIZON
        )
    )
    occurrence_counts = Counter(
        row["rule_id"] for row in postings if row["posting_idx"] == 0
    )
    assert [occurrence_counts[rule_id] for rule_id in range(len(cases))] == [
        count for _, count in cases
    ]
    assert {(row["posting_idx"], row["amount"]) for row in postings} == {
        (0, 10),
        (1, -10),
    }


def test_one_off_rule_occurs_on_first_sampled_day(spark):
    sampled = schedules.sample_occurrences(
        make_rules_df(spark, [{"once": True, "probability": 0.5}] * 4000),
        WINTER_HORIZON,
    )
    counts = Counter(
        row["xtn_date"].day for row in collect_dicts(sampled.select("xtn_date"))
    )
    assert counts.total() == 4000
    for day in (1, 2, 3, 4):
        assert_count_near_expected(counts[day], [0.5**day] * 4000)


def test_days_are_sampled_with_equal_probability(spark):
    daily_rules = make_rules_df(
        spark, [{"dows": list(range(7)), "probability": 0.2}] * 2000
    )
    counts = dict(
        collect_tuples(
            schedules.sample_occurrences(daily_rules, WINTER_HORIZON)
            .groupBy("xtn_date")
            .count()
        )
    )
    assert len(counts) == 60
    for count in counts.values():
        assert_count_near_expected(count, [0.2] * 2000)


def test_occurrences_and_payees_match_expected_probabilities(rules):
    valid_rules = {
        row["rule_id"]: row
        for row in collect_dicts(schedules.filter_valid_rules(rules))
    }
    raw_probs = {rule_id: row["probability"] for rule_id, row in valid_rules.items()}
    probs = {
        rule_id: 1.0 if p is None else min(max(p, 0), 1)
        for rule_id, p in raw_probs.items()
    }
    due = {
        key
        for key in collect_tuples(
            schedules.due_dates(rules).select("rule_id", "xtn_date")
        )
        if key[0] in valid_rules
    }
    sampled = collect_tuples(
        schedules.sample_occurrences(rules).select("rule_id", "xtn_date", "payee")
    )

    assert len({row[:2] for row in sampled}) == len(sampled)
    assert all(
        payee in valid_rules[rule_id]["payees"] and probs[rule_id] > 0
        for rule_id, _, payee in sampled
    )
    assert {row[:2] for row in sampled if probs[row[0]] == 1} == {
        key for key in due if probs[key[0]] == 1
    }
    recurring = [row for row in sampled if not valid_rules[row[0]]["once"]]
    assert {row[:2] for row in recurring} <= due
    assert_count_near_expected(
        len(recurring),
        [probs[rule_id] for rule_id, _ in due if not valid_rules[rule_id]["once"]],
    )
    choices = [
        (valid_rules[rule_id]["payees"], payee) for rule_id, _, payee in recurring
    ]
    first_payee_count = sum(payee == payees[0] for payees, payee in choices)
    assert_count_near_expected(
        first_payee_count,
        [payees.count(payees[0]) / len(payees) for payees, _ in choices],
    )


def test_projected_postings_balance_and_match_rule_legs(rules):
    legs_by_rule = {row["rule_id"]: row["legs"] for row in collect_dicts(rules)}
    totals = defaultdict(Decimal)
    residual_sum = 0.0
    variance = 0.0
    sample_count = 0
    for row in collect_dicts(schedules.project_postings(rules)):
        leg = legs_by_rule[row["rule_id"]][row["posting_idx"]]
        totals[row["rule_id"], row["xtn_date"], row["note"]] += row["amount"]
        assert (row["account"], row["commodity"], row["cleared"]) == (
            leg["account"],
            "$",
            "*",
        )
        if leg["amount"] is not None:
            assert row["amount"] == leg["amount"]
        elif leg["low"] is not None:
            low, high = sorted((leg["low"], leg["high"]))
            mode = (low + high) / 2 if leg["peak"] is None else leg["peak"]
            assert low - 0.005 <= row["amount"] <= high + 0.005
            residual_sum += float(row["amount"]) - (low + high + mode) / 3
            variance += ((high - low) ** 2 - (mode - low) * (high - mode)) / 18
            sample_count += 1
    assert set(totals.values()) == {0}
    assert totals.keys() == set(
        collect_tuples(
            schedules.sample_occurrences(rules).select("rule_id", "xtn_date", "payee")
        )
    )
    assert sample_count > 1000
    assert abs(residual_sum) <= 5 * math.sqrt(variance)


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, odd_dir):
    rules = read_table(spark, odd_dir, "schedule_rules")
    projected = collect_tuples(schedules.project_postings(rules, WINTER_HORIZON))
    assert_same_rows(
        schedules.project_postings(
            rules.orderBy(F.desc("rule_id")).repartition(5), WINTER_HORIZON
        ),
        projected,
    )
    assert set(
        collect_tuples(schedules.project_postings(rules, WINTER_HORIZON, seed=7))
    ) != set(projected)


def test_projection_job_writes_postings_and_quarantines_invalid_rules(
    spark, odd_dir, target
):
    rules = read_table(spark, odd_dir, "schedule_rules")
    stored_df = project_schedule(
        spark, table_path(odd_dir, "schedule_rules"), target, WINTER_HORIZON, seed=3
    )
    assert_same_rows(
        stored_df, schedules.project_postings(rules, WINTER_HORIZON, seed=3)
    )
    invalid_df = Warehouse(spark, target).read("unusable_rules")
    assert (
        invalid_df.filter(F.col("fault").isNotNull()).count()
        == rules.count() - schedules.filter_valid_rules(rules).count()
    )


def test_individual_steps_match_full_projection(spark, odd_dir):
    projected = schedules.project_postings(read_table(spark, odd_dir, "schedule_rules"))
    assert_same_rows(
        steps.explode_postings(spark, odd_dir).select(*projected.columns), projected
    )
    counts_df = (
        projected.filter(F.col("posting_idx") == 0)
        .groupBy("rule_id", "book_id", "note")
        .count()
    )
    assert_same_rows(steps.pick_payee(spark, odd_dir), counts_df)
    assert_same_rows(
        steps.resolve_amount(spark, odd_dir)
        .groupBy("rule_id", "book_id", "payee")
        .count(),
        counts_df,
    )
