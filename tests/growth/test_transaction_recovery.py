from datetime import datetime

from tallyhouse.operators.entries import recover_transactions
from tallyhouse.operators.ordered import HOT_GROUP_SETTING
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_posting,
    settings,
    get_shuffled_columns,
    make_transfer,
    collect_tuples,
)


def test_unskewed_books_are_shuffled_once_and_numbered_like_skewed_books(
    spark, shuffled
):
    late_postings = [
        make_posting("2011-01-02", "A", 5),
        make_posting("2011-01-02", "B", -5, received_at=datetime(2011, 3, 1)),
    ]
    edge_cases = [
        make_posting(None, "A", None),
        make_posting("2011-01-03", "A", 1, commodity=None),
        make_posting("2011-01-03", "B", -1),
    ]
    rows = [
        *make_transfer("2011-01-01", "A", "B", 7) * 2,
        *late_postings,
        *edge_cases,
        *make_transfer(None, "A", "B", 9, book_id=None),
    ]
    recovered_df = recover_transactions(make_df(spark, "postings", rows))
    assert (shuffled + get_shuffled_columns(recovered_df)).count("received_at") == 1
    leg_counts_df = recovered_df.groupBy("book_id", "txn_no", "balanced").count()
    assert_same_rows(
        leg_counts_df,
        [
            (1, 1, False, 1),
            (1, 2, True, 4),
            (1, 3, True, 2),
            (1, 4, False, 2),
            (None, 1, True, 2),
        ],
    )
    with settings(spark, {HOT_GROUP_SETTING: 3}):
        assert_same_rows(
            recover_transactions(make_df(spark, "postings", rows)),
            collect_tuples(recovered_df),
        )
