from datetime import date

from tallyhouse.plans.derived_tables import merge_postings_batch
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, make_df, make_posting


def test_merge_shuffles_stored_totals_once_and_rewrites_only_affected_months(
    spark, shuffled, target
):
    initial_postings = [
        make_posting("2011-05-01", "A", 1),
        make_posting("2011-06-01", "A", 2),
        make_posting("2011-06-01", "B", None),
    ]
    merge_postings_batch(
        make_df(spark, "postings", [*initial_postings, make_posting(None, None, 3)]),
        0,
        target,
    )
    initial_folders = set(Warehouse(spark, target).folders("monthly"))
    shuffled.clear()
    merge_postings_batch(
        make_df(
            spark,
            "postings",
            [make_posting("2011-06-09", "A", 5), make_posting(None, None, 4)],
        ),
        1,
        target,
    )
    assert shuffled.count("last_batch") == 1
    merge_postings_batch(make_df(spark, "postings", []), 2, target)

    warehouse = Warehouse(spark, target)
    may = date(2011, 5, 1)
    june = date(2011, 6, 1)
    assert len(initial_folders & set(warehouse.folders("monthly"))) == 1
    expected = [
        (may, "A", 1, 1, 0),
        (june, "A", 7, 2, 1),
        (june, "B", None, 1, 0),
        (None, None, 7, 2, 1),
    ]
    assert_same_rows(warehouse.read("monthly").drop("book_id", "commodity"), expected)
