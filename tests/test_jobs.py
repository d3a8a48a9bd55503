"""Tests for batch job outputs, quarantined records and failure recovery. All inputs are synthetic."""

import json
import os
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from html import unescape
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import Horizon
from tallyhouse.plans import (
    closing,
    derived_tables,
    entry_store,
    generation,
    publishing,
    what_if,
)
from tallyhouse.plans.export_reloads import reload_csv_exports
from tallyhouse.plans.journal_loads import load_journals
from tallyhouse.queries import reports, steps, transactions
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    data_dir,
    make_df,
    make_posting,
    collect_dicts,
    settings,
    stopping,
    make_transfer,
    collect_tuples,
    write_files,
    write_table,
)

JUNE, JULY = date(2011, 6, 1), date(2011, 7, 1)


def make_journal_text(amount):
    return f"2011/06/05 * Landlord\n    Expenses:Rent    ${amount}.00\n    Assets:Savings\n"


def make_export_csv(amount):
    return f"2011/06/05,,Landlord,Expenses:Rent,$,{amount},*,\n"


def sum_rent_by_book(df):
    return dict(
        collect_tuples(
            df.filter(F.col("account") == "Expenses:Rent")
            .groupBy("book_id")
            .sum("amount")
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        load_journals,
        reload_csv_exports,
        closing.close_month,
        publishing.publish_reports,
    ],
)
def test_missing_arguments_raise_value_error(spark, job):
    with pytest.raises(ValueError, match="missing source and target"):
        job(spark, "", None)


def test_load_replaces_postings_but_keeps_last_valid_version_of_rejected_journals(
    spark, tmp_path, target
):
    initial = {
        f"book_id={book_id}/main": make_journal_text(100) for book_id in (1, 2, 3, 4)
    }
    loaded = load_journals(spark, write_files(tmp_path / "first", initial), target)
    assert sum_rent_by_book(loaded) == dict.fromkeys((1, 2, 3, 4), 100)

    updated = {
        "book_id=1/main": make_journal_text(7),
        "book_id=2/main": make_journal_text(8) + "oops\n",
        "book_id=3/main": "",
    }
    source = write_files(tmp_path / "second", updated)
    with stopping(Warehouse, "commit"):
        load_journals(spark, source, target)
    assert sum_rent_by_book(Warehouse(spark, target).read("postings")) == dict.fromkeys(
        (1, 2, 3, 4), 100
    )

    (tmp_path / "nothing").mkdir()
    with pytest.raises(ValueError, match="lists no journals"):
        load_journals(spark, str(tmp_path / "nothing"), target)

    for _ in range(2):
        assert sum_rent_by_book(load_journals(spark, source, target)) == {
            1: 7,
            2: 100,
            3: 100,
        }
    warehouse = Warehouse(spark, target)
    assert (
        sum_rent_by_book(warehouse.read("enriched"))
        == sum_rent_by_book(warehouse.read("postings"))
        == {1: 7, 2: 100, 3: 100}
    )
    assert_same_rows(
        warehouse.read("rejected_journal_entries").select(
            "file_name", "entry_no", "line_no", "fault"
        ),
        [("book_id=2/main", 2, 4, "header"), ("book_id=3/main", 0, None, "empty")],
    )


def test_reload_replaces_only_books_with_newer_valid_export(spark, tmp_path, target):
    initial = {
        f"book_id={book_id}/a.csv": make_export_csv(100) * 2 for book_id in (1, 2, 3, 4)
    }
    reload_csv_exports(spark, write_files(tmp_path / "first", initial), target)

    updated = {
        "book_id=1/b.csv": make_export_csv(7),
        "book_id=2/b.csv": make_export_csv("7.456"),
        "book_id=3/old.csv": make_export_csv(9),
    }
    source = write_files(tmp_path / "second", updated)
    os.utime(f"{source}/book_id=3/old.csv", (1000, 1000))
    with stopping(Warehouse, "commit"):
        reload_csv_exports(spark, source, target)
    for _ in range(2):
        assert sum_rent_by_book(reload_csv_exports(spark, source, target)) == {
            1: 7,
            2: 200,
            3: 200,
            4: 200,
        }
    warehouse = Warehouse(spark, target)
    assert (
        sum_rent_by_book(warehouse.read("enriched"))
        == sum_rent_by_book(warehouse.read("monthly"))
        == {1: 7, 2: 200, 3: 200, 4: 200}
    )
    assert collect_tuples(
        warehouse.read("rejected_exports").select("book_id", "fault")
    ) == [(2, "amount")]


def test_rebuild_fully_overwrites_derived_tables(spark, odd_dir, tmp_path, target):
    derived_tables.rebuild_derived_tables(
        spark, table_path(odd_dir, "postings"), target
    )
    source = write_table(
        tmp_path,
        "postings",
        make_transfer("2011-06-05", "Expenses:Rent", "Assets:Savings", 5),
    )
    assert derived_tables.rebuild_derived_tables(spark, source, target).count() == 2
    assert Warehouse(spark, target).read("enriched").count() == 2


def test_merge_postings_batch_is_idempotent_and_order_independent(
    spark, odd_dir, target
):
    postings = read_table(spark, odd_dir, "postings")
    is_late = F.col("received_at").cast("date") >= JULY
    derived_tables.merge_postings_batch(postings.filter(is_late), 2, target)
    with stopping(Warehouse, "commit"):
        derived_tables.merge_postings_batch(postings.filter(~is_late), 1, target)
    derived_tables.merge_postings_batch(postings.filter(~is_late), 1, target)
    derived_tables.merge_postings_batch(postings.filter(is_late), 2, target)
    stored = Warehouse(spark, target).read("monthly")
    assert_same_rows(
        stored.drop("last_batch"), steps.monthly_account_totals(spark, odd_dir)
    )


def test_monthly_total_records_max_contributing_batch_id(spark, target):
    derived_tables.replace_postings(
        make_df(
            spark, "postings", [make_posting(None, account, 1) for account in "AB"]
        ),
        target,
    )
    for batch_id, accounts in ((5, "BC"), (2, "CD")):
        batch_df = make_df(
            spark, "postings", [make_posting(None, account, 2) for account in accounts]
        )
        derived_tables.merge_postings_batch(batch_df, batch_id, target)
    totals = (
        Warehouse(spark, target)
        .read("monthly")
        .select("account", "amount", "posting_count", "last_batch")
    )
    assert_same_rows(
        totals, [("A", 1, 1, None), ("B", 3, 2, 5), ("C", 4, 2, 5), ("D", 2, 1, 2)]
    )


def test_different_load_types_run_sequentially_on_same_warehouse(
    spark, tmp_path, target
):
    postings = make_df(
        spark,
        "postings",
        [
            make_posting("2011-06-05", "Expenses:Rent", 100, book_id)
            for book_id in (1, 2)
        ],
    )
    exports = write_files(tmp_path / "exports", {"book_id=2/a.csv": make_export_csv(7)})
    for _ in range(2):
        assert sum_rent_by_book(derived_tables.replace_postings(postings, target)) == {
            1: 100,
            2: 100,
        }
        assert sum_rent_by_book(reload_csv_exports(spark, exports, target)) == {
            1: 100,
            2: 7,
        }
    assert sum_rent_by_book(Warehouse(spark, target).read("monthly")) == {1: 100, 2: 7}
    assert sum_rent_by_book(
        load_journals(
            spark,
            write_files(tmp_path / "journals", {"a": make_journal_text(3)}),
            target,
        )
    ) == {0: 3}


def test_invalid_entries_are_quarantined_with_reason(spark, target):
    cases = {
        "no_amount": [("$", None)],
        "many_blanks": [("$", 1), ("$", None), ("$", None)],
        "mixed_commodities": [("$", 1), ("EUR", 1), ("$", None)],
        "unbalanced": [("$", 1), ("EUR", -1)],
        None: [("EUR", 4), (None, None)],
    }
    entries = [
        {
            "txn_id": txn_id,
            "legs": [
                {"account": "A", "commodity": commodity, "amount": amount}
                for commodity, amount in legs
            ],
        }
        for txn_id, legs in enumerate(cases.values())
    ]
    postings = entry_store.balance_entries(
        make_df(spark, "journal_entries", entries), target
    )
    assert_same_rows(
        postings.select("txn_id", "commodity", "amount"),
        [(4, "EUR", 4), (4, "EUR", -4)],
    )
    quarantined = Warehouse(spark, target).read("unsound_entries")
    assert_same_rows(quarantined.select("txn_id", "fault"), list(enumerate(cases))[:4])


def test_merge_entry_edits_is_idempotent_and_order_independent(spark, odd_dir, target):
    edits = read_table(spark, odd_dir, "entry_edits")
    is_recent = F.col("edited_at").cast("date") >= JULY
    entry_store.store_entries(read_table(spark, odd_dir, "journal_entries"), target)
    entry_store.merge_entry_edits(edits.filter(is_recent), target)
    with stopping(Warehouse, "commit"):
        entry_store.merge_entry_edits(edits, target)
    assert_same_rows(
        entry_store.merge_entry_edits(edits, target),
        transactions.merge_entry_edits(spark, odd_dir),
    )


def test_republishing_overwrites_only_requested_months(spark, tmp_path, target):
    def write_source(name, amount):
        days = ("2011-06-05", "2011-07-05")
        rows = [
            row
            for day in days
            for row in make_transfer(day, "Expenses:Rent", "Assets:Savings", amount)
        ]
        return write_table(tmp_path / name, "postings", rows)

    def read_published_rents():
        statement = (
            Warehouse(spark, target)
            .read("income_statement")
            .filter(F.col("account") != "Total")
        )
        return sorted(collect_tuples(statement.select("report_month", "this_month")))

    publishing.publish_reports(spark, write_source("first", 100), target, JUNE, JULY)
    with stopping(publishing, "_write_month", after_calls=2):
        publishing.publish_reports(spark, write_source("second", 7), target, JULY)
    assert read_published_rents() == [(JUNE, 100), (JULY, 100)]
    publishing.publish_reports(spark, write_source("second", 7), target, JULY)
    assert read_published_rents() == [(JUNE, 100), (JULY, 7)]

    publishing.backfill_statements(
        spark, write_source("third", 8), target, "2011-05", JUNE
    )
    assert read_published_rents() == [(JUNE, 8), (JULY, 7)]
    publishing.backfill_statements(spark, write_source("fourth", 0), target, JULY, JULY)
    assert read_published_rents() == [(JUNE, 8)]


def test_publish_reports_defaults_to_current_month(spark, tmp_path, target):
    source = write_table(
        tmp_path,
        "postings",
        make_transfer("2011-06-05", "Expenses:Rent", "Assets:Savings", 5),
    )
    publishing.publish_reports(spark, source, target)
    months = (
        publishing.report_lines(Warehouse(spark, target))
        .select("report_month")
        .distinct()
    )
    assert collect_tuples(months) == [(date.today().replace(day=1),)]


def table_cells(html):
    return [
        list(map(unescape, row.split("</td><td>")))
        for row in re.findall("(?s)<tr><td>(.*?)</td></tr>", html)
    ]


def test_rendered_pages_match_report_rows(spark, odd_dir, target):
    sections = {
        "Balance Sheet": reports.balance_sheet(spark, odd_dir),
        "Net Worth by Month": reports.net_worth_by_month(spark, odd_dir),
        "Income Statement": reports.income_statement(spark, odd_dir),
        "Burn Rate": reports.burn_report(spark, odd_dir).drop("savings"),
    }
    expected = defaultdict(lambda: {heading: [] for heading in sections})
    for heading, report in sections.items():
        for book_id, *cells in sorted(collect_tuples(report), key=lambda row: row[:2]):
            expected[book_id][heading].append(
                ["" if cell is None else str(cell) for cell in cells]
            )

    reports.render_report_pages(spark, odd_dir, target=target)
    pages = collect_dicts(reports.render_report_pages(spark, odd_dir, target=target))
    assert sorted(page["book_id"] for page in pages) == sorted(expected)
    for page in pages:
        head, *parts = re.split("<h2>(.*?)</h2>", page["html"])
        actual = dict(zip(parts[::2], map(table_cells, parts[1::2])))
        assert list(actual.items()) == list(expected[page["book_id"]].items())
        assert [
            page["balance_rows"],
            page["series_points"],
            page["income_rows"],
            1,
        ] == list(map(len, actual.values()))
        assert (
            page["file_name"] == "2011-07-01.html"
            and "<title>2011-07-01 Reports</title>" in head
        )
        assert "<b>" not in page["html"]
    assert any("&lt;b&gt;" in page["html"] for page in pages)
    assert (
        publishing.read_page(spark, target, pages[0]["book_id"], JULY)
        == pages[0]["html"]
    )
    assert publishing.read_page(spark, target, 404, JULY) is None


def test_writes_one_file_per_book_and_month_and_overwrites_only_rerun_months(
    spark, tmp_path, target
):
    def write_reports(name, amount, *months):
        rows = [
            *make_transfer("2011-06-05", "Expenses:Rent", "Assets:<é>", amount),
            make_posting(None, None, None, book_id=2),
        ]
        write_table(tmp_path / name, "postings", rows)
        return reports.write_report_files(spark, str(tmp_path / name), months, target)

    write_reports("first", 100, JUNE, JULY)
    files = write_reports("second", 7, JULY)
    assert_same_rows(
        files.drop("html"),
        [
            (1, "2011-06-01.html", "2011-06-01 Reports", -100, 100, -100, None),
            (1, "2011-07-01.html", "2011-07-01 Reports", -7, 0, -7, 7),
            (2, "2011-06-01.html", "2011-06-01 Reports", 0, 0, None, None),
            (2, "2011-07-01.html", "2011-07-01 Reports", 0, 0, None, None),
        ],
    )
    on_disk = {
        path: path.read_bytes().decode()
        for path in Path(target).rglob("*")
        if path.is_file()
    }
    assert on_disk == {
        Path(target, f"book_id={row.book_id}", row.file_name): row.html
        for row in files.collect()
    }


def test_report_file_metrics_match_reports(spark, odd_dir):
    files = reports.write_report_files(spark, odd_dir, [JULY])
    pages = reports.render_report_pages(spark, odd_dir)
    assert_same_rows(files.select("book_id", "html"), pages.select("book_id", "html"))
    assert_same_rows(
        files.select("book_id", "burn"),
        reports.burn_report(spark, odd_dir).select("book_id", "burn"),
    )
    latest = (
        reports.net_worth_by_month(spark, odd_dir)
        .groupBy("book_id")
        .agg(F.max_by("total", "xtn_month"))
    )
    assert_same_rows(files.select("book_id", "net_worth").dropna(), latest.dropna())
    totals = reports.balance_sheet(spark, odd_dir).filter(
        "account = 'Total' AND this_month <> 0"
    )
    nonzero_balances = files.filter("balance_total <> 0")
    assert_same_rows(
        nonzero_balances.select("book_id", "balance_total"),
        totals.select("book_id", "this_month"),
    )


def test_close_month_summary_metrics(spark, tmp_path, target):
    opening = "2011/05/01 * Opening\n    Assets:Savings    $1000.00\n    Equity\n"
    july = make_journal_text(50).replace("06/05", "07/05")
    source = write_files(
        tmp_path / "journals",
        {"a": opening + make_journal_text(200), "b": july, "c": "oops"},
    )
    with pytest.raises(ValueError, match="entry 1 of c cannot be loaded: header"):
        closing.close_month(spark, source, target, JULY, strict=True)
    assert not Warehouse(spark, target).exists()
    # Savings of 750 at a monthly burn rate of 200 give 3.75 months of runway; 1 August + 3.8 months is 25 November.
    assert collect_tuples(closing.close_month(spark, source, target, JULY)) == [
        (0, 2, 6, 50, 750, 750, 200, Decimal("3.8"), date(2011, 11, 25))
    ]


@pytest.fixture(scope="module")
def unbroken_close(spark, odd_dir, tmp_path_factory):
    baseline_dir = str(tmp_path_factory.mktemp("close"))
    return baseline_dir, collect_tuples(
        closing.close_month(
            spark, table_path(odd_dir, "journal_files"), baseline_dir, JULY
        )
    )


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [(Warehouse, "replace", 3), (publishing, "_write_month", 2)],
)
def test_resumed_close_matches_uninterrupted_run(
    spark, odd_dir, target, unbroken_close, owner, step, calls
):
    source, (baseline_dir, summary) = (
        table_path(odd_dir, "journal_files"),
        unbroken_close,
    )
    with stopping(owner, step, calls):
        closing.close_month(spark, source, target, JULY)
    assert_same_rows(closing.close_month(spark, source, target, JULY), summary)
    for table in ("postings", "enriched", "monthly"):
        assert_same_rows(
            Warehouse(spark, target).read(table),
            Warehouse(spark, baseline_dir).read(table),
        )
    assert_same_rows(
        *(
            publishing.report_lines(Warehouse(spark, path))
            for path in (target, baseline_dir)
        )
    )
    if owner is publishing:
        assert len(os.listdir(f"{target}/postings")) == 1, "the load was done twice"


def test_generated_journals_have_exact_text_and_order(spark, tmp_path, target):
    rules = [
        {
            "payee": "Rent",
            "day": 2,
            "postings": [["Expenses:Rent", 800], ["Assets:Bank Account"]],
        },
        {"payee": "Unbalanced", "day": 2, "postings": [["Expenses:Rent", 1]]},
        {
            "payee": ["Opening"],
            "once": False,
            "day": 2,
            "postings": [["Equity", -0.5], ["Assets:Cash", 0.5]],
        },
    ]
    source = write_files(
        tmp_path / "rules",
        {"book_id=3/plan.json": json.dumps(rules), "book_id=4/cut.json": "[{"},
    )
    written = generation.generate_journals(
        spark, source, target, Horizon(date(2008, 1, 1), date(2008, 1, 31))
    )

    opening = "* Opening\n    Equity    $-0.50\n    Assets:Cash    $0.50"
    expected_texts = [
        f"2008/01/01 {opening}",
        "2008/01/02 * Rent\n    Expenses:Rent    $800.00\n    Assets:Bank Account    ",
        f"2008/01/02 {opening}",
    ]
    assert_same_rows(
        written.select("entry_no", "rule_idx", "entry_text"),
        zip((1, 2, 3), (2, 0, 2), expected_texts),
    )
    warehouse = Warehouse(spark, target)
    part_files = sorted(
        Path(urlparse(*warehouse.folders("journal_files")).path).glob(
            "book_id=3/**/part-*"
        )
    )
    assert (
        "".join(part_file.read_text() for part_file in part_files)
        == "\n".join(expected_texts) + "\n"
    )
    assert collect_tuples(
        warehouse.read("unusable_rules").select("rule_idx", "fault")
    ) == [(1, "unbalanced")]
    assert collect_tuples(
        warehouse.read("rejected_rule_files").select("book_id", "fault")
    ) == [(4, "not_json")]


def test_generated_entries_are_numbered_sequentially_per_file(spark, odd_dir, target):
    written = generation.generate_journals(
        spark, table_path(odd_dir, "rule_files"), target
    )
    entry_nos_by_file = defaultdict(list)
    columns = ("rule_file_id", "xtn_date", "rule_idx", "entry_no", "entry_text")
    for file_id, xtn_date, _, entry_no, text in sorted(
        collect_tuples(written.select(*columns))
    ):
        assert datetime.strptime(text[:13], "%Y/%m/%d * ").date() == xtn_date
        entry_nos_by_file[file_id].append(entry_no)
    assert len(entry_nos_by_file) > 20
    assert all(
        entry_nos == list(range(1, len(entry_nos) + 1))
        for entry_nos in entry_nos_by_file.values()
    )


@pytest.mark.parametrize("partitions", [2, 4])
def test_amount_overflow_quarantines_only_affected_rules(
    spark, tmp_path, target, partitions
):
    rules = [
        {
            "payee": "Rent",
            "day": 1,
            "postings": [["Expenses:Rent", 10], ["Assets:Bank"]],
        },
        {
            "payee": "Windfall",
            "once": True,
            "postings": [["Assets:Bank", 999999999999.999], ["Income"]],
        },
        {
            "payee": "Gamble",
            "once": True,
            "postings": [["Assets:Bank", [0, -999999999999.996]], ["Income"]],
        },
    ]
    source = write_files(tmp_path / "rules", {"plan.json": json.dumps(rules)})
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        summary = what_if.run_what_if(spark, source, target)
    assert collect_tuples(
        summary.select("rules_set_aside", "posting_count", "balance_total")
    ) == [(2, 86, -430)]
    quarantined = Warehouse(spark, target).read("unusable_rules")
    assert_same_rows(
        quarantined.select("rule_idx", "fault"), [(1, "amount"), (2, "amount")]
    )


@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_what_if_round_trip_through_journal_text_is_lossless(
    spark, odd_dir, target, tables
):
    source = table_path(
        odd_dir if tables == "odd" else data_dir("sf0.001"), "rule_files"
    )
    summary = what_if.run_what_if(
        spark, source, target, horizon=Horizon(date(2010, 1, 1), date(2010, 6, 9))
    )
    warehouse = Warehouse(spark, target)
    assert warehouse.read("rejected_journal_entries").isEmpty()
    line_counts = (
        warehouse.read("journal_text")
        .groupBy("book_id")
        .agg(F.sum(F.regexp_count("entry_text", F.lit("\n"))))
    )
    assert_same_rows(
        summary.filter("entry_count > 0").select("book_id", "posting_count"),
        line_counts,
    )
    assert_same_rows(
        summary.select("book_id", "rule_files"),
        spark.read.parquet(source).groupBy("book_id").count(),
    )
    for name, report_fn in publishing.REPORTS.items():
        stored = publishing.read_report(warehouse, name, "2010-06")
        assert_same_rows(stored, report_fn(warehouse.read("enriched"), "2010-06"))
