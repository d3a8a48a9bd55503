"""Test holdings, archiving, audit history, reconciliation and plan risk on synthetic books with hand-computed results."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import Horizon
from tallyhouse.operators.derived import enrich_postings
from tallyhouse.operators.entries import recover_transactions
from tallyhouse.operators.entry_history import entries_as_of
from tallyhouse.operators.matching import match_records
from tallyhouse.operators.plan_risk import estimate_plan_risk
from tallyhouse.operators.schedules import project_postings
from tallyhouse.operators.statements import balance_sheet
from tallyhouse.plans import entry_store
from tallyhouse.plans.archiving import archive_closed_years
from tallyhouse.plans.export_reloads import reload_csv_exports
from tallyhouse.plans.holdings import load_holdings
from tallyhouse.queries import feeds, reports, transactions
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    data_dir,
    make_df,
    make_posting,
    collect_dicts,
    stopping,
    collect_tuples,
    write_files,
    write_table,
)

AUTUMN_HORIZON = Horizon(date(2011, 8, 1), date(2011, 11, 30))


def test_fractional_shares_load_and_sum_exactly(spark, tmp_path, target):
    def make_export(*amounts):
        return "".join(f",,,Assets:Fund,ACME,{amount},,\n" for amount in amounts)

    files = {
        "book_id=1/a": make_export("1.234", "0.0010", "2.5", ""),
        "book_id=2/a": make_export("1.2345"),
    }
    source = write_files(tmp_path / "exports", files)
    holdings_df = load_holdings(spark, source, target, decimals=3)
    assert collect_tuples(holdings_df.drop("export_id")) == [
        ("Assets:Fund", "ACME", 1, Decimal("3.735"), 4, 2)
    ]
    rejected_df = Warehouse(spark, target).read("rejected_holding_exports")
    assert collect_tuples(rejected_df.select("book_id", "fault")) == [(2, "amount")]
    assert load_holdings(spark, source, target).isEmpty()


def test_incremental_archiving_matches_single_run_and_preserves_balances(
    spark, odd_dir, tmp_path, target
):
    source = table_path(odd_dir, "postings")
    cutoff = date(2011, 1, 1)
    single_run_target = str(tmp_path / "at once")
    live_df = archive_closed_years(spark, source, single_run_target, cutoff)
    archive_closed_years(spark, source, target, date(2010, 1, 1))
    with stopping(Warehouse, "commit"):
        archive_closed_years(spark, target, target, cutoff)
    for _ in range(2):
        assert_same_rows(archive_closed_years(spark, target, target, cutoff), live_df)
    postings_df = read_table(spark, odd_dir, "postings")
    archived_df = Warehouse(spark, target).read("archived_postings")
    assert_same_rows(
        archived_df.union(live_df.filter("NOT opening").drop("opening")), postings_df
    )
    periods = {"now": 0, "eve": 1}
    assert_same_rows(
        *(
            balance_sheet(enrich_postings(df), cutoff, periods=periods)
            for df in (live_df, postings_df)
        )
    )


def test_history_orders_late_arriving_edit_by_event_time(spark, target):
    def make_edit(edit_id, day, op, payee):
        return {
            "edit_id": edit_id,
            "edited_at": datetime(2011, 3, day),
            "op": op,
            "txn_id": 1,
            "payee": payee,
        }

    entry_store.initialize_history(
        make_df(spark, "journal_entries", [{"txn_id": 1, "payee": "first"}]), target
    )
    deletion = make_edit(1, 20, "delete", "ignored")
    late_edit = make_edit(2, 10, "put", "second")
    entry_store.record_edits(make_df(spark, "entry_edits", [deletion]), target)
    history_df = entry_store.record_edits(
        make_df(
            spark, "entry_edits", [late_edit, deletion, make_edit(3, 5, "PUT", "no")]
        ),
        target,
    )
    assert sorted(
        collect_tuples(
            history_df.select(
                "version_no", "op", "payee", F.day("valid_from"), F.day("valid_to")
            )
        )
    ) == [
        (1, "original", "first", None, 10),
        (2, "put", "second", 10, 20),
        (3, "delete", None, 20, None),
    ]
    snapshots = [
        collect_tuples(
            entries_as_of(history_df, datetime(2011, 3, day)).select("payee")
        )
        for day in (9, 10, 20)
    ]
    assert snapshots == [[("first",)], [("second",)], []]


def test_latest_history_snapshot_matches_merged_entries(spark, odd_dir):
    latest_df = entries_as_of(
        transactions.keep_entry_history(spark, odd_dir), datetime.max
    )
    assert_same_rows(
        latest_df, transactions.merge_entry_edits(spark, odd_dir).drop("last_edit_id")
    )


def reconcile_brute_force(exported, posted, within_days):
    dates_by_key = defaultdict(lambda: ([], []))
    exported_book_ids = {row["book_id"] for row in exported}
    for side, rows in enumerate((exported, posted)):
        for row in rows:
            dates_by_key[
                row["book_id"], row["account"], row["commodity"], row["amount"]
            ][side].append(row["xtn_date"])
    for key, (exported_dates, posted_dates) in dates_by_key.items():
        for status, tolerance_days in (
            (("same_day", 0), ("slipped", within_days)) if None not in key[1::2] else ()
        ):
            for day in sorted(filter(None, exported_dates)):
                if candidates := [
                    posted_date
                    for posted_date in posted_dates
                    if posted_date and abs((posted_date - day).days) <= tolerance_days
                ]:
                    exported_dates.remove(day)
                    posted_dates.remove(min(candidates))
                    yield *key, day, min(candidates), status
        yield from ((*key, day, None, "export_only") for day in exported_dates)
        yield from (
            (
                *key,
                None,
                day,
                "posted_only" if key[0] in exported_book_ids else "no_export",
            )
            for day in posted_dates
        )


@pytest.mark.parametrize("within_days", [0, 2, 5])
def test_match_records_agrees_with_brute_force(spark, within_days):
    rng = Random(within_days)

    def generate_rows(book_ids):
        days = [
            None,
            *(str(date(2011, 1, 1) + timedelta(offset)) for offset in range(60)),
        ]
        choices = (days, ["A", "A", None], [1, 1, 2, None], book_ids)
        postings = (
            make_posting(*map(rng.choice, choices), commodity=rng.choice(["$", None]))
            for _ in range(900)
        )
        return [row for row in postings for _ in range(rng.choice([1, 1, 4]))]

    exported = generate_rows([1, 2])
    posted = generate_rows([1, 2, 3]) + [make_posting("2011-06-01", "Many", 1)] * 20_001
    result_df = match_records(
        make_df(spark, "postings", exported),
        make_df(spark, "postings", posted),
        within_days,
    )
    assert_same_rows(result_df, reconcile_brute_force(exported, posted, within_days))


def test_reconciliation_uses_same_records_as_export_reload(spark, odd_dir, target):
    reloaded = collect_dicts(
        reload_csv_exports(spark, table_path(odd_dir, "csv_exports"), target)
    )
    expected = reconcile_brute_force(
        reloaded, collect_dicts(read_table(spark, odd_dir, "postings")), 5
    )
    assert_same_rows(feeds.match_exports_to_postings(spark, odd_dir), expected)


def test_plan_risk_follows_rule_distributions(spark):
    def make_rule(rule_id, account, leg, **schedule):
        legs = [{"account": "Expenses:Any", **leg}, {"account": account}]
        return {
            "rule_id": rule_id,
            "book_id": 1,
            "payees": ["Any"],
            "month_days": [1],
            "legs": legs,
            **schedule,
        }

    rules = [
        make_rule(1, "Assets:Coin", {"amount": 10}, probability=0.5),
        make_rule(
            2, "Assets:Range", {"low": 0, "high": 100}, end_date=AUTUMN_HORIZON.start
        ),
        make_rule(3, "Assets:Idle", {"amount": 10}, month_days=None),
        make_rule(4, "Assets:One-off", {"amount": 10}, once=True),
        make_rule(
            5,
            "Assets:Itself",
            {"account": "Assets:Itself", "low": 1, "high": 9},
            probability=0.5,
        ),
    ]
    opening_postings = [
        make_posting("2011-07-31", "Assets:Coin", 25),
        make_posting("2011-08-01", "Assets:Idle", -5),
    ]
    inputs = (
        make_df(spark, "schedule_rules", rules),
        make_df(spark, "postings", opening_postings),
        AUTUMN_HORIZON,
    )
    coin_flip_risk, idle_risk, self_transfer_risk, range_risk = (
        row[2:]
        for row in sorted(collect_tuples(estimate_plan_risk(*inputs, trials=2005)))
    )
    # Four charges of 10 each occur with probability 0.5. An overdraft takes at least three, with probability 5/16.
    assert coin_flip_risk == (25, -5, 5, 15, pytest.approx(5 / 16, abs=0.03))
    assert idle_risk == self_transfer_risk == (0, 0, 0, 0, 0)
    assert list(map(float, range_risk)) == pytest.approx(
        [0, -77.6, -50, -22.4, 1], abs=2.5
    )


@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_plan_risk_is_reproducible_and_exact_for_deterministic_rules(
    spark, odd_dir, tables
):
    input_dir = odd_dir if tables == "odd" else data_dir("sf0.001")
    rules_df, postings_df = (
        read_table(spark, input_dir, name) for name in ("schedule_rules", "postings")
    )
    assert_same_rows(
        *(
            estimate_plan_risk(df, postings_df, AUTUMN_HORIZON, 20)
            for df in (rules_df, rules_df.repartition(3))
        )
    )

    deterministic_rules_df = rules_df.filter(
        "once IS NOT TRUE AND probability IS NULL AND forall(legs, leg -> leg.low IS NULL)"
    )
    daily_totals_df = (
        project_postings(deterministic_rules_df, AUTUMN_HORIZON)
        .groupBy("book_id", "account", "xtn_date")
        .sum("amount")
    )
    running_total = defaultdict(int)
    min_running_total = defaultdict(int)
    for book_id, account, _, amount in sorted(collect_tuples(daily_totals_df)):
        running_total[book_id, account] += amount
        min_running_total[book_id, account] = min(
            min_running_total[book_id, account], running_total[book_id, account]
        )
    actual = collect_tuples(
        estimate_plan_risk(deterministic_rules_df, postings_df, AUTUMN_HORIZON, 3)
    )
    assert any(min_running_total[row[:2]] for row in actual)
    for (
        book_id,
        account,
        opening_balance,
        *min_balances,
        overdraft_probability,
    ) in actual:
        assert min_balances == [
            opening_balance + min_running_total[book_id, account]
        ] * 3 and overdraft_probability == (min_balances[0] < 0)


def test_recover_transactions_splits_by_arrival_time_and_matches_late_leg(spark):
    def make_leg(received_day, account, amount):
        return make_posting(
            "2008-01-01",
            account,
            amount,
            note="Roastery",
            received_at=datetime(2008, 1, received_day),
        )

    rows = [
        make_leg(2, "Food", 3),
        make_leg(2, "Bank", -3),
        make_leg(3, "Food", 7),
        make_leg(3, "Card", -7),
    ]
    result_df = recover_transactions(
        make_df(
            spark, "postings", [*rows, make_leg(4, "Food", 9), make_leg(20, "Cash", -9)]
        )
    )
    assert_same_rows(
        result_df.filter("balanced").select(F.abs("amount"), "txn_no"),
        [(9, 1), (3, 2), (7, 3)] * 2,
    )


def test_backfilled_balance_sheets_carry_balances_through_inactive_months(
    spark, tmp_path
):
    rows = [
        make_posting("2010-03-31", "Assets:Cash", 10),
        make_posting("2011-02-01", "Liabilities:Loan", -4),
    ]
    write_table(tmp_path, "postings", rows)
    balance_sheets_df = reports.backfill_balance_sheets(
        spark, str(tmp_path), "2011-02", "2011-03"
    )
    assert_same_rows(
        balance_sheets_df.select(
            F.month("report_month"),
            "account",
            "years_ago_2",
            "years_ago_1",
            "months_ago_1",
            "this_month",
        ),
        [
            (2, "Assets:Cash", 0, 0, 10, 10),
            (2, "Liabilities:Loan", 0, 0, 0, -4),
            (2, "Total", 0, 0, 10, 6),
            (3, "Assets:Cash", 0, 10, 10, 10),
            (3, "Liabilities:Loan", 0, 0, -4, -4),
            (3, "Total", 0, 10, 6, 6),
        ],
    )


def test_journal_versions_are_diffed_against_last_valid_version(spark, tmp_path):
    def make_entry(amount):
        return f"2011/06/05 * Shop\n    Food    ${amount}.00\n    Cash\n"

    bodies = {
        7: make_entry(1),
        5: "oops",
        3: make_entry(1) * 3 + make_entry(2),
        1: make_entry(2),
    }
    files = [
        {
            "file_id": file_id,
            "book_id": 1,
            "file_name": "a",
            "saved_at": datetime(2011, 7, day),
            "body": body,
        }
        for day, (file_id, body) in enumerate(bodies.items(), 1)
    ]
    write_table(tmp_path, "journal_files", files)
    changes_df = feeds.diff_journal_versions(spark, str(tmp_path)).filter(
        "account = 'Cash'"
    )
    columns = ("file_id", "previous_file_id", "amount", "copies_before", "copies_after")
    assert_same_rows(
        changes_df.select(*columns),
        [(3, 7, -1, 1, 3), (3, 7, -2, 0, 1), (1, 3, -1, 3, 0)],
    )
