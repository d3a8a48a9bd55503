"""Tests for the reports, using fifteen transactions with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import burn, series, statements
from tallyhouse.operators.derived import enrich_postings, monthly_account_totals
from tallyhouse.operators.net_worth import net_worth
from tallyhouse.plans.derived_tables import replace_postings
from tallyhouse.plans.sql_views import run_query
from tests.helpers import (
    make_df,
    make_posting,
    make_transfer,
    collect_tuples,
    write_table,
)

MONTH = "2011-07"
POSTINGS = [
    *make_transfer("2008-07-01", "Assets:Checking", "Equity:Opening", 1000),
    *make_transfer("2008-07-07", "Assets:Checking", "Income:Salary", 2000),
    *make_transfer("2009-07-22", "Expenses:Food:Lunch", "Liabilities:Amex", 30),
    *make_transfer("2010-06-30", "Expenses:Rent", "Assets:Checking", 700),
    *make_transfer("2010-07-06", "Expenses:Food:Groceries", "Assets:Checking", 100),
    *make_transfer("2010-11-21", "Assets:Savings", "Assets:Checking", 400),
    *make_transfer("2010-12-14", "Assets:401K", "Income:Salary", 50),
    *make_transfer("2010-12-22", "Expenses:Taxes:Income", "Assets:Checking", 80),
    *make_transfer("2011-06-15", "Expenses:Household", "assets:cash", 200),
    *make_transfer("2011-06-20", "[Expenses:Food:Budget]", "[Assets:Budget]", 40),
    *make_transfer("2011-06-21", "Expenses:Books", "Assets:Euro", 60, commodity="EUR"),
    *make_transfer("2011-07-01", "Assets:Checking", "Income:Dividends", 25),
    *make_transfer("2011-07-31", "Expenses:Insurance:Car", "Assets:Checking", 90),
    *make_transfer("2011-08-02", "Expenses:Rent", "Assets:Checking", 200),
    *make_transfer("2011-08-03", "Assets:Savings", "Assets:Checking", 100),
]


@pytest.fixture(params=["enriched", "monthly"])
def rows(spark, request):
    """Return the enriched postings or monthly totals for a single book, without a `book_id` column."""
    enriched_df = enrich_postings(make_df(spark, "postings", POSTINGS), keep=())
    return (
        enriched_df
        if request.param == "enriched"
        else monthly_account_totals(enriched_df, by=())
    )


def test_income_statement(rows):
    assert collect_tuples(statements.income_statement(rows, MONTH, by=())) == [
        ("Expenses:Food:Groceries", 0, 0, 100, 0, 0),
        ("Expenses:Food:Out", 0, 30, 0, 40, 0),
        ("Expenses:Housing", 0, 0, 0, 200, 0),
        ("Expenses:Insurance", 0, 0, 0, 0, 90),
        ("Income:Other", 0, 0, 0, 0, -25),
        ("Income:Salary", -2000, 0, 0, 0, 0),
        ("Total", -2000, 30, 100, 240, 65),
    ]


def test_balance_sheet_sorts_total_row_with_accounts(rows):
    assert collect_tuples(statements.balance_sheet(rows, MONTH, by=())) == [
        ("Assets:Checking", 3000, 3000, 2200, 1720, 1655),
        ("Assets:Savings", 0, 0, 0, 400, 400),
        ("Liabilities:Amex", 0, -30, -30, -30, -30),
        ("Total", 3000, 2970, 2170, 1890, 1825),
        ("assets:cash", 0, 0, 0, -200, -200),
    ]


def test_statements_support_custom_periods(rows):
    result = statements.balance_sheet(
        rows, "2008-08", by=(), periods={"before": 2, "now": 0}
    )
    assert result.columns == ["account", "before", "now"]
    assert collect_tuples(result) == [("Assets:Checking", 0, 3000), ("Total", 0, 3000)]


def test_statements_are_empty_without_matching_postings(rows):
    assert statements.income_statement(rows, "1990-01", by=()).isEmpty()
    assert statements.balance_sheet(rows, "1990-01", by=()).isEmpty()


def test_net_worth_keeps_zero_change_months_and_is_case_sensitive(rows):
    totals = {(2008, 7): 3000, (2009, 7): 2970, (2010, 6): 2270, (2010, 7): 2170}
    totals |= {(2010, 11): 2170, (2010, 12): 2090, (2011, 7): 2025}
    assert collect_tuples(net_worth(rows, MONTH, by=())) == [
        (date(*month, 1), total) for month, total in totals.items()
    ]


def test_series_json(rows):
    json_df = series.series_json(net_worth(rows, "2009-12", by=()), by=())
    assert collect_tuples(json_df) == [
        (2, '[["2008-07-01",3000.00],["2009-07-01",2970.00]]')
    ]


def test_burn_report_includes_later_postings_by_default(rows):
    assert collect_tuples(burn.burn_report(rows, MONTH, by=())) == [
        (200, 500, Decimal("2.5"), date(2011, 10, 16))
    ]
    assert collect_tuples(burn.current_burn(rows, MONTH, by=())) == [(200,)]
    assert collect_tuples(burn.savings_balance(rows, by=())) == [(500,)]


def test_burn_report_as_of_month(rows):
    report = burn.burn_report(rows, MONTH, by=(), as_of=True)
    assert collect_tuples(report) == [(170, 400, Decimal("2.4"), date(2011, 10, 13))]
    assert collect_tuples(burn.format_burn_report(report, by=())) == [
        ("170.00", "2.4", "2011-10-13")
    ]


def test_runway_edge_cases(spark):
    amounts_by_book = {
        1: (245, 100),
        2: (1200, 100),
        3: (50, 0),
        4: (None, 100),
        5: (50, None),
    }
    postings = [
        make_posting("2011-06-01", account, amount, book)
        for book, amounts in amounts_by_book.items()
        for account, amount in zip(("Assets:Savings", "Expenses:Rent"), amounts)
    ]
    report = burn.burn_report(
        enrich_postings(make_df(spark, "postings", postings)), MONTH
    )
    assert dict(collect_tuples(report.select("book_id", "months"))) == {
        1: Decimal("2.5"),
        2: 12,
        3: None,
        4: None,
        5: None,
    }


def test_null_month_sorts_last(spark):
    postings = make_df(
        spark,
        "postings",
        [make_posting(day, "A", 1) for day in (None, "2011-02-03", "2010-05-06")],
    )
    sorted_df = series.order_by_month(series.monthly_totals(enrich_postings(postings)))
    assert collect_tuples(sorted_df.select("xtn_month")) == [
        (date(2010, 5, 1),),
        (date(2011, 2, 1),),
        (None,),
    ]


def test_sql_functions(spark, tmp_path):
    source = write_table(tmp_path, "postings", POSTINGS)
    sql = """SELECT this_month(:day), this_month() = trunc(current_date(), 'month'), this_month('soon'),
                    current_burn(1, :day), months_at_current_burn(1, :day), current_burn(2, :day)"""
    assert collect_tuples(run_query(spark, source, sql, {"day": "2011-07-07"})) == [
        (date(2011, 7, 1), True, None, 200, Decimal("2.5"), None)
    ]


def test_sql_exposes_views_and_binds_parameters_as_literals(spark, tmp_path):
    source = write_table(tmp_path, "postings", POSTINGS)
    # Simulate a SQL injection attempt.
    payload = "\\'; DROP VIEW monthly; --"
    counts = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}"
        for view in ("postings", "enriched", "monthly")
    )
    assert collect_tuples(
        run_query(spark, source, f"SELECT :text, {counts}", {"text": payload})
    ) == [(payload, 30, 30, 27)]


def test_sql_as_of_month_excludes_later_and_null_dates(spark, tmp_path, target):
    amounts = {"2011-06-30": 1, "2011-07-31": 2, "2011-08-01": 4, None: 8}
    source = write_table(
        tmp_path,
        "postings",
        [make_posting(day, "A", amount) for day, amount in amounts.items()],
    )
    replace_postings(spark.read.parquet(source), target)
    sums = ", ".join(
        f"(SELECT sum(amount) FROM {view}) AS {view}"
        for view in ("postings", "enriched", "monthly")
    )
    for path in (source, target):
        assert collect_tuples(
            run_query(spark, path, f"SELECT {sums}", as_of="2011-07-07")
        ) == [(3, 3, 3)]
