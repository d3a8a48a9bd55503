"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.config import REPORT_MONTH, SPENDING, Horizon
from tallyhouse.models.expense_accounts import suggest_expense_accounts
from tallyhouse.models.overdraft_risk import predict_overdrafts
from tallyhouse.models.rewrite_suggestions import suggest_account_rewrites
from tallyhouse.models.rule_learning import learn_schedule_rules
from tallyhouse.models.segments import segment_books
from tallyhouse.models.spend_forecast import forecast_monthly_spend
from tallyhouse.operators import schedules
from tallyhouse.operators.balances import daily_asset_balances
from tallyhouse.operators.burn import runway_history
from tallyhouse.operators.derived import enrich_postings
from tallyhouse.operators.filters import select_accounts
from tallyhouse.operators.rewrites import rewrite_accounts_by_book
from tallyhouse.operators.series import monthly_totals
from tallyhouse.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    data_dir,
    make_df,
    make_posting,
    collect_dicts,
    make_transfer,
    collect_tuples,
)

NEW_YEAR = date(2011, 1, 1)


@pytest.fixture
def shared(spark):
    return read_table(spark, data_dir("sf0.01"), "postings")


@pytest.fixture(params=["shared", "odd"])
def postings(spark, shared, odd_dir, request):
    return (
        shared if request.param == "shared" else read_table(spark, odd_dir, "postings")
    )


def perturb_postings(postings, start_date, **overrides):
    """Override column values on or after `start_date` and repartition to change the row order."""
    should_override = F.col("xtn_date") >= start_date
    updates = {
        name: F.when(should_override, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return postings.withColumns(updates).repartition(5)


def test_spend_forecast_beats_burn_rate_baseline(shared):
    result = forecast_monthly_spend(enrich_postings(shared), REPORT_MONTH)
    mae, burn_mae = result.agg(
        *(F.avg(F.abs(F.col(name) - F.col("actual"))) for name in ("forecast", "burn"))
    ).first()
    assert mae < 0.95 * float(burn_mae)


def test_spend_forecast_returns_expected_rows_without_data_leakage(postings):
    df = enrich_postings(postings)
    actuals = {
        row[:2]: row[2]
        for row in collect_tuples(
            monthly_totals(select_accounts(df, SPENDING.real_money()))
        )
    }
    history_df = runway_history(df, REPORT_MONTH, REPORT_MONTH).where(
        "active_months >= 3"
    )
    burn_rates = collect_tuples(history_df.select("book_id", "burn"))
    months = [date(2011, month, 1) for month in (7, 8, 9)]
    result = forecast_monthly_spend(df, REPORT_MONTH)
    expected = [
        (book, month, burn, actuals.get((book, month)) or 0)
        for book, burn in burn_rates
        for month in months
    ]
    assert_same_rows(result.drop("forecast"), expected)
    assert np.isfinite(np.array(collect_tuples(result.select("forecast")), float)).all()
    perturbed_df = enrich_postings(
        perturb_postings(postings, REPORT_MONTH, amount=-F.col("amount"))
    )
    assert_same_rows(
        forecast_monthly_spend(perturbed_df, REPORT_MONTH).drop("actual"),
        result.drop("actual"),
    )


def test_spend_forecast_learns_strong_seasonality_from_old_history(spark):
    def make_year(year, book):
        spend = {month: 800 if month == 7 else 100 for month in range(1, 13)}
        return [
            make_posting(f"{year}-{month:02}-01", "Expenses:A", amount, book)
            for month, amount in spend.items()
        ]

    rows = [row for book in range(1, 901) for row in make_year(2001, book)] + make_year(
        2011, 0
    )
    result = forecast_monthly_spend(
        enrich_postings(make_df(spark, "postings", rows)), REPORT_MONTH
    ).orderBy("xtn_month")
    # Each historical July is a training example for three forecast origins; the global factor has a weight of 300.
    assert [row.forecast for row in result.collect()] == pytest.approx(
        [100 + 700 * 2700 / 3000, 100, 100], rel=0.01
    )


def test_overdraft_risk_is_calibrated_and_has_high_auc(spark):
    pdf = predict_overdrafts(
        read_table(spark, data_dir("sf0.1"), "postings"), REPORT_MONTH
    ).toPandas()
    assert abs(pdf.risk.mean() - pdf.overdrawn.mean()) < 0.01
    assert (
        pdf.risk[pdf.overdrawn].to_numpy()[:, None]
        > pdf.risk[~pdf.overdrawn].to_numpy()
    ).mean() > 0.85


def test_overdraft_risk_returns_expected_rows_without_data_leakage(postings):
    balances, overdrawn = {}, set()
    for book, account, day, _, balance in sorted(
        collect_tuples(daily_asset_balances(postings))
    ):
        if day < REPORT_MONTH:
            balances[book, account] = balance
        elif day <= date(2011, 9, 30) and balance < 0:
            overdrawn.add((book, account))
    result = predict_overdrafts(postings, REPORT_MONTH)
    assert_same_rows(
        result.where(F.col("risk").between(0, 1)).drop("risk"),
        [
            (*key, balance, key in overdrawn)
            for key, balance in balances.items()
            if balance >= 0
        ],
    )
    perturbed_df = predict_overdrafts(
        perturb_postings(postings, REPORT_MONTH, amount=-F.abs("amount")), REPORT_MONTH
    )
    assert_same_rows(perturbed_df.drop("overdrawn"), result.drop("overdrawn"))


def get_account_suggestions(postings, train_cutoff=NEW_YEAR):
    return suggest_expense_accounts(
        enrich_postings(postings, keep=("book_id", "note")), train_cutoff
    )


def test_account_suggestions_match_or_beat_most_frequent_account_per_note(shared):
    labels = defaultdict(Counter)
    for row in collect_dicts(
        get_account_suggestions(shared, date(2000, 1, 1)).where(
            F.col("xtn_date") < NEW_YEAR
        )
    ):
        assert row["suggested"] is None and row["confidence"] is None
        labels[row["note"]][row["account"]] += 1
    global_counts = sum(labels.values(), Counter())
    pdf = get_account_suggestions(shared).toPandas()
    baseline = pdf.note.map(
        lambda note: labels.get(note, global_counts).most_common(1)[0][0]
    )
    accuracy = (pdf.suggested == pdf.account).mean()
    assert accuracy >= (baseline == pdf.account).mean()
    assert abs(pdf.confidence.mean() - accuracy) < 0.1


def test_account_suggestions_cover_recent_expenses_without_label_leakage(postings):
    expenses = enrich_postings(postings, keep=("book_id", "note")).where(
        "amount IS NOT NULL AND note <> '' AND startswith(account, 'Expenses:')"
    )
    result = get_account_suggestions(postings).where(
        F.col("suggested").isNotNull() & F.col("confidence").between(0, 1)
    )
    input_cols = result.columns[:5]
    assert_same_rows(
        result.select(*input_cols),
        expenses.where(F.col("xtn_date") >= NEW_YEAR).select(*input_cols),
    )
    relabelled = suggest_expense_accounts(
        perturb_postings(expenses, NEW_YEAR, account=F.lit("Expenses:New")), NEW_YEAR
    )
    assert_same_rows(relabelled.drop("account"), result.drop("account"))


def test_segments_are_compact_converged_and_deterministic(postings):
    df = enrich_postings(postings)
    spend = df.where(
        "amount > 0 AND commodity = '$' AND startswith(account, 'Expenses:')"
    ).toPandas()
    totals = (
        spend.groupby(["book_id", spend.account.str.split(":").str[1]])
        .amount.sum()
        .unstack(fill_value=0)
    )
    profiles = totals.astype(float).div(totals.sum(axis=1).astype(float), axis=0)
    segments_df = segment_books(df)
    pdf = segments_df.toPandas().set_index("book_id").sort_index()

    assert list(pdf.spent) == list(totals.sum(axis=1)) and list(
        pdf.top_category
    ) == list(profiles.idxmax(axis=1))
    centroids = profiles.groupby(pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(pdf.distance) == pytest.approx(
        distances[range(len(pdf)), pdf.segment], abs=1e-7
    )
    assert (pdf.distance <= distances.min(axis=1) + 1e-7).mean() >= 0.95
    assert (pdf.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    assert_same_rows(segment_books(df.repartition(3)), segments_df)


def test_fewer_distinct_profiles_than_segments(spark):
    rows = [
        make_posting(None, f"Expenses:{'AB'[book % 2]}", book + 1, book)
        for book in range(8)
    ]
    result = segment_books(enrich_postings(make_df(spark, "postings", rows)))
    assert (
        len(set(collect_tuples(result.select("top_category", "segment", "distance"))))
        == 2
    )
    assert {row[0] for row in collect_tuples(result.select("segment"))} == {0, 1}


def test_outlier_profile_gets_its_own_segment(spark):
    rows = [make_posting(None, "Expenses:Rare", 1, -1)]
    for book in range(3000):
        rows += [
            make_posting(None, "Expenses:A", 10**7, book),
            make_posting(None, "Expenses:B", book + 1, book),
        ]
    result = segment_books(
        enrich_postings(make_df(spark, "postings", rows)), segments=2
    )
    assert sorted(
        collect_tuples(result.groupBy("segment").count().select("count"))
    ) == [(1,), (3000,)]


def test_rule_learning_recovers_rules_from_projected_postings(spark):
    bank = {"account": "Assets:Bank"}
    pay = [
        {"account": "Income:Salary", "amount": -900},
        {"account": "Expenses:Taxes", "amount": 200},
        bank,
    ]
    bill = {"account": "Expenses:Power", "low": 50, "high": 60}
    meal = {"account": "Expenses:Lunch", "low": 5, "high": 20, "peak": 6}
    rules = [
        {
            "rule_id": 0,
            "payees": ["Employer"],
            "month_days": [7, 22],
            "end_date": date(2009, 12, 31),
            "legs": pay,
        },
        {
            "rule_id": 3,
            "payees": ["Employer"],
            "month_days": [1, 15],
            "start_date": date(2010, 1, 1),
            "legs": pay,
        },
        {
            "rule_id": 1,
            "payees": ["Power"],
            "month_days": [16],
            "end_date": date(2009, 6, 16),
            "legs": [bill, bank],
        },
        {
            "rule_id": 2,
            "payees": ["Cafe", "Diner"],
            "dows": [0, 4],
            "probability": 0.5,
            "legs": [meal, bank],
        },
    ]
    rules_df = make_df(
        spark, "schedule_rules", [{"book_id": 1, **rule} for rule in rules]
    )
    projected = schedules.project_postings(
        rules_df, Horizon(date(2008, 1, 1), date(2010, 12, 31))
    )
    learned = sorted(
        collect_dicts(learn_schedule_rules(projected)),
        key=lambda rule: (rule["payees"], rule["start_date"]),
    )
    lunch, old_salary, salary, power = learned

    get_schedule = itemgetter(
        "month_days", "start_date", "end_date", "probability", "occurrences"
    )
    assert get_schedule(old_salary) == (
        [7, 22],
        date(2008, 1, 7),
        date(2009, 12, 22),
        None,
        48,
    )
    assert get_schedule(salary) == ([1, 15], date(2010, 1, 1), None, None, 24)
    assert [
        {key: value for key, value in leg.items() if value is not None}
        for leg in salary["legs"]
    ] == pay
    assert (power["month_days"], power["start_date"], power["end_date"]) == (
        [16],
        date(2008, 1, 16),
        date(2009, 6, 16),
    )
    assert (lunch["payees"], lunch["month_days"], lunch["dows"]) == (
        ["Cafe", "Diner"],
        None,
        [0, 4],
    )
    assert lunch["probability"] == pytest.approx(0.5, abs=0.1)
    assert [
        lunch["legs"][0][field] for field in ("low", "high", "peak")
    ] == pytest.approx([5, 20, 6], abs=2.5)


def test_rule_learning_recovers_month_days_and_schedule_changes(spark):
    schedules_by_payee = {
        "Many days": [[1, 7, 13, 19, 25]] * 3,
        "Long months": [[31]] * 3,
        "Moves twice": [[5], [12], [20]],
        "Moves back": [[5], [12], [5]],
        "Dense move": [[2, 9, 16, 23], [4, 11, 18, 25], [4, 11, 18, 25]],
    }
    rows = [
        row
        for payee, days_by_year in schedules_by_payee.items()
        for day in (
            date(2008, 1, 1) + timedelta(day_offset) for day_offset in range(1096)
        )
        if day.day in days_by_year[day.year - 2008]
        for row in make_transfer(
            str(day), "Expenses:Bills", "Assets:Bank", 10, note=payee
        )
    ]
    learned = learn_schedule_rules(make_df(spark, "postings", rows))
    assert_same_rows(
        learned.select(
            F.col("payees")[0], F.year("start_date"), "month_days", "probability"
        ),
        [
            (payee, 2008 + year_offset, days, None)
            for payee, days_by_year in schedules_by_payee.items()
            for year_offset, days in enumerate(days_by_year)
            if days_by_year[year_offset - 1 : year_offset] != [days]
        ],
    )


def test_learned_rules_are_valid_and_have_unique_ids(postings):
    learned = schedules.validate_rules(learn_schedule_rules(postings))
    rule_count, id_count, error_count = learned.agg(
        F.count("*"), F.count_distinct("rule_id"), F.count("fault")
    ).first()
    assert (rule_count, error_count) == (id_count, 0)


def test_rule_learning_has_high_recall_on_monthly_rules(spark, shared):
    true_rules = schedules.filter_valid_rules(
        read_table(spark, data_dir("sf0.01"), "schedule_rules")
    )
    due = schedules.due_dates(true_rules.where("probability IS NULL")).where(
        "reason = 'day'"
    )
    frequent = (
        due.groupBy("book_id", F.lower(F.col("payees")[0]), F.dayofmonth("xtn_date"))
        .count()
        .where("count >= 12")
    )
    expected = {row[:3] for row in collect_tuples(frequent)}
    learned = learn_schedule_rules(shared).select(
        "book_id", F.lower(F.col("payees")[0]), F.explode("month_days")
    )
    assert len(expected & set(collect_tuples(learned))) > 0.8 * len(expected)


def get_account_renames(postings, rules):
    rewritten_df = rewrite_accounts_by_book(postings, rules).select(
        "book_id", "account", "rewritten"
    )
    return {row[:2]: row[2] for row in collect_tuples(rewritten_df)}


def append_proposed_rules(rules, proposals):
    safe_proposals = proposals.where("withheld IS NULL")
    return rules.unionByName(
        safe_proposals.withColumn("rewrite_id", F.lit(0)).select(*rules.columns)
    )


def test_proposals_normalize_name_variants_and_preserve_other_accounts(spark):
    common = ["Expenses:Pets", "Expenses:Petrol", "Expenses:Rent", "Assets:Box 1"]
    variants = {
        "EXPENSES::PETS ": "Expenses:Pets",
        "(Expenses:Pets)": "Expenses:Pets",
        "Expenses:Pet": "Expenses:Pets",
        "Expenses:Pertol": "Expenses:Petrol",
        "Expenses:Petrol:Pump:Four": "Expenses:Petrol",
        "Archive:Expenses:Petrol": "Expenses:Petrol",
        "expenses:rent": "Expenses:Home",
    }
    others = [
        "[Expenses:Petrol]",
        "Assets:Box 2",
        "Expenses:Rare",
        "Expenses:Rent:Garage",
        "",
    ]
    postings = make_df(
        spark,
        "postings",
        [
            make_posting(None, name, 1)
            for name in [*common * 10, *variants, *others, None]
        ],
    )
    existing_rule = {
        "rewrite_id": 1,
        "book_id": 1,
        "match_text": "Rent",
        "becomes": "Expenses:Home",
    }
    rules = make_df(spark, "account_rewrites", [existing_rule])
    proposals = suggest_account_rewrites(postings, rules)
    assert dict(collect_tuples(proposals.select("match_text", "becomes"))) == variants
    renames = {(1, name): replacement for name, replacement in variants.items()}
    assert (
        get_account_renames(postings, append_proposed_rules(rules, proposals))
        == get_account_renames(postings, rules) | renames
    )


def test_unsafe_proposal_is_withheld_with_reason(spark):
    names = [
        *["Expenses:Pets", "Expenses:Petrol", "Expenses:Petty Cash"] * 10,
        "Expenses:Pet",
    ]
    postings = make_df(
        spark, "postings", [make_posting(None, name, 1) for name in names]
    )
    proposals = suggest_account_rewrites(
        postings, make_df(spark, "account_rewrites", [])
    )
    assert collect_tuples(proposals.select("match_text", "becomes", "withheld")) == [
        ("Expenses:Pet", "Expenses:Pets", "it would also rename Expenses:Petty Cash")
    ]


@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_applying_all_proposals_renames_only_name_variants(spark, odd_dir, tables):
    input_dir = odd_dir if tables == "odd" else data_dir("sf0.01")
    postings, rules = (
        read_table(spark, input_dir, name) for name in ("postings", "account_rewrites")
    )
    proposals = suggest_account_rewrites(postings, rules)
    safe_proposals = proposals.where("withheld IS NULL").select(
        "book_id", "match_text", "becomes"
    )
    renames = {row[:2]: row[2] for row in collect_tuples(safe_proposals)}
    assert renames
    assert (
        get_account_renames(postings, append_proposed_rules(rules, proposals))
        == get_account_renames(postings, rules) | renames
    )
