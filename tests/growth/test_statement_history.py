import re
from datetime import date

from tallyhouse.operators.derived import enrich_postings
from tallyhouse.operators.statements import income_statement_history
from tests.helpers import assert_same_rows, make_df, get_physical_plan, make_posting


def test_statement_history_avoids_aggregating_by_report_month(spark):
    postings = [
        make_posting("2009-12-31", "Expenses:Rent", 3),
        make_posting("2010-01-05", "Expenses:Rent", 4),
    ]
    history_df = income_statement_history(
        enrich_postings(make_df(spark, "postings", postings)), "2010-01", "2010-12"
    )
    assert not re.search(
        r"Aggregate\(keys?=\[report_month", get_physical_plan(history_df)
    )
    expected_amounts = {1: (0, 0, 0, 3, 4), 2: (0, 0, 0, 4, 0), 12: (0, 0, 3, 0, 0)}
    accounts = ("Expenses:Rent", "Total")
    assert_same_rows(
        history_df,
        [
            (date(2010, month, 1), 1, account, *expected_amounts[month])
            for month in expected_amounts
            for account in accounts
        ],
    )
