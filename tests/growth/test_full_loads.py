from datetime import date

from tallyhouse.plans.derived_tables import read_stored_totals
from tallyhouse.sources.warehouse import BUCKETS_SETTING, Warehouse
from tallyhouse.streaming import refresh
from tests.helpers import (
    assert_same_rows,
    settings,
    stopping,
    make_transfer,
    write_table,
)


def test_full_load_skips_postings_shuffle_when_files_are_large_enough(
    spark, shuffled, tmp_path, target
):
    source = write_table(
        tmp_path,
        "postings",
        make_transfer("2011-06-01", "Expenses:Rent", "Assets:Bank", 1) * 6000,
    )
    with settings(spark, {BUCKETS_SETTING: 2}), stopping(
        refresh, "merge_postings_batch"
    ):
        refresh.refresh_reports(
            spark, source, target, ["2011-06"], date(2011, 7, 1), date(2011, 8, 1)
        )
    assert "tags" not in shuffled and "pay_period" not in shuffled
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    warehouse = Warehouse(spark, target)
    assert (
        warehouse.read("postings").count()
        == warehouse.read("enriched").count()
        == 12_000
    )
    totals_df = read_stored_totals(warehouse).select("account", "amount")
    assert_same_rows(totals_df, [("Assets:Bank", -6000), ("Expenses:Rent", 6000)])
