import re
from collections import Counter

from tallyhouse.operators.matching import match_records
from tests.helpers import make_df, get_physical_plan, make_posting


def test_reshuffles_only_unmatched_rows_of_exported_books(spark):
    exact_matches = [make_posting("2011-01-01", "A", amount) for amount in range(200)]
    unexported = [
        make_posting("2011-01-01", "A", amount, book_id=2) for amount in range(200)
    ]
    records = [
        *exact_matches,
        *[make_posting("2011-01-01", "B", 1)] * 2,
        make_posting(None, "B", 1),
    ]
    postings = [
        *exact_matches,
        *unexported,
        make_posting("2011-01-03", "B", 1),
        make_posting(None, "B", 1),
    ]
    matched_df = match_records(
        make_df(spark, "postings", records), make_df(spark, "postings", postings)
    )
    status_counts = Counter(row.status for row in matched_df.collect())
    assert status_counts == {
        "same_day": 200,
        "no_export": 200,
        "slipped": 1,
        "export_only": 2,
        "posted_only": 1,
    }
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)",
        get_physical_plan(matched_df, "formatted"),
    )
    assert sum(map(float, shuffle_row_counts)) < 50
