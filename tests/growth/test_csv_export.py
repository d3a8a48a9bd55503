from pathlib import Path

from tallyhouse.sources.postings_csv import read_postings_csv, write_postings_csv
from tests.helpers import assert_same_rows, make_df, make_posting, settings


def test_part_files_are_split_per_book_and_independent_of_row_order(spark, tmp_path):
    rows = [make_posting("2011-01-01", "A\nB", i, i % 2) for i in range(14)]

    def export_parts(name, postings):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
            write_postings_csv(
                make_df(spark, "postings", postings),
                str(tmp_path / name),
                records_per_file=3,
            )
        return [
            part.read_bytes()
            for part in sorted(Path(tmp_path, name, "book_id=1").iterdir())
        ]

    forward_parts = export_parts("forwards", rows)
    assert [part.count(b"2011/01/01") for part in forward_parts] == [3, 3, 1]
    assert forward_parts == export_parts("backwards", reversed(rows))
    actual_df = read_postings_csv(spark, str(tmp_path / "forwards"))
    assert_same_rows(actual_df, make_df(spark, "postings", rows).drop("received_at"))
