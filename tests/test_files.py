"""Tests for reading and writing journals, CSV exports and rule files. All file contents are synthetic."""

import gzip
import os
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.entries import infer_elided_amounts
from tallyhouse.plans.derived_tables import export_postings
from tallyhouse.plans.export_reloads import reload_csv_exports
from tallyhouse.queries import feeds, transactions
from tallyhouse.sources import csv_exports, journals, rule_files
from tallyhouse.sources.files import (
    CSV_EXPORTS,
    JOURNALS,
    LARGE_FILE_SETTING,
    RULE_FILES,
    read_files,
)
from tallyhouse.sources.postings_csv import read_postings_csv, write_postings_csv
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Warehouse
from tests import plain_rules
from tests.helpers import (
    assert_same_rows,
    data_dir,
    make_df,
    make_posting,
    collect_dicts,
    settings,
    get_shuffled_columns,
    collect_tuples,
    write_archive,
    write_files,
    write_table,
)

JOURNAL = """2008/01/01 * Opening
    Liabilities:Loan    $-500.00
    Assets:Checking    $120.50
    Equity:Opening Balances
2008/01/03 * Joe's Cafe
    Expenses:Food:Lunch    $7.45
    Assets:Checking    $-7.45
"""
EXPORT = """"2008/01/03","","Joe ""J"", Inc","Expenses:X","$","7.45","*",""
"2008/01/04",,"b","Assets:Y","$","-7.45",,
"""
EXPECTED_EXPORT_ROWS = [
    (date(2008, 1, 3), "", 'Joe "J", Inc', "Expenses:X", "$", Decimal("7.45"), "*", ""),
    (date(2008, 1, 4), None, "b", "Assets:Y", "$", Decimal("-7.45"), None, None),
]


def test_reads_single_journal_file(spark, tmp_path):
    source = f"{write_files(tmp_path, {'home.journal': JOURNAL})}/home.journal"
    postings = journals.read_journal(read_files(spark, source, JOURNALS))
    columns = (
        "entry_no",
        "posting_idx",
        "book_id",
        "note",
        "account",
        "amount",
        "inferred",
    )
    assert sorted(collect_tuples(postings.select(*columns))) == [
        (1, 0, 0, "Opening", "Liabilities:Loan", -500, False),
        (1, 1, 0, "Opening", "Assets:Checking", Decimal("120.50"), False),
        (1, 2, 0, "Opening", "Equity:Opening Balances", Decimal("379.50"), True),
        (2, 0, 0, "Joe's Cafe", "Expenses:Food:Lunch", Decimal("7.45"), False),
        (2, 1, 0, "Joe's Cafe", "Assets:Checking", Decimal("-7.45"), False),
    ]


def test_directory_read_derives_metadata_from_paths_and_mtimes(spark, tmp_path):
    source_dir = tmp_path / "my books"
    write_files(
        source_dir,
        {
            "book_id=7/2008/a b+ü%20.txt": JOURNAL,
            "book_id=8/empty": "",
            "loose": JOURNAL,
        },
    )
    os.utime(source_dir / "loose", (86_400, 86_400))
    files = {
        row["file_name"]: row
        for row in collect_dicts(read_files(spark, str(source_dir), JOURNALS).bodies)
    }
    assert {name: (row["book_id"], row["body"]) for name, row in files.items()} == {
        "book_id=7/2008/a b+ü%20.txt": (7, JOURNAL),
        "book_id=8/empty": (8, None),
        "loose": (0, JOURNAL),
    }
    assert files["loose"]["saved_at"] == datetime(1970, 1, 2)


def test_discovers_hidden_and_nested_files_with_book_ids(spark, tmp_path):
    book_ids = {
        "book_id=1/_opening": 1,
        "book_id=1/.draft": 1,
        "_old/book_id=3/x": 3,
        "2011/book_id=2/a/b/c/deep": 2,
        "book_id=4/book_id=5/x": 5,
        "notebook_id=6/x": 0,
    }
    ignored_paths = ["_SUCCESS", "book_id=1/.main.crc", "book_id=1/_temporary/0/x"]
    root = write_files(tmp_path, dict.fromkeys([*book_ids, *ignored_paths], JOURNAL))
    assert (
        dict(
            collect_tuples(
                read_files(spark, root, JOURNALS).bodies.select("file_name", "book_id")
            )
        )
        == book_ids
    )
    for source in ("2011/book_id=2", "2011/book_id=2/a/b/c/deep"):
        assert collect_tuples(
            read_files(spark, f"{root}/{source}", JOURNALS).catalog.select("book_id")
        ) == [(2,)]
    with pytest.raises(FileNotFoundError):
        read_files(spark, f"{root}/missing", JOURNALS)


@pytest.mark.parametrize("limit", [16, 2**20], ids=["in blocks", "whole"])
def test_bom_and_gzip_files_are_rejected_regardless_of_size(spark, tmp_path, limit):
    def make_file_variants(kind, text):
        variants = {
            "book_id=1/a": text,
            "book_id=2/a": f"\ufeff{text}",
            "book_id=3/a.gz": gzip.compress(text.encode()),
        }
        return read_files(spark, write_files(tmp_path / kind.table, variants), kind)

    with settings(spark, {LARGE_FILE_SETTING: limit}):
        entries = journals.get_invalid_entries(
            journals.read_entries(make_file_variants(JOURNALS, JOURNAL))
        )
        assert_same_rows(
            entries.filter("entry_no = 1").select("book_id", "fault"),
            [(2, "header"), (3, "header")],
        )
        exports = csv_exports.check_exports(
            csv_exports.read_records(make_file_variants(CSV_EXPORTS, EXPORT))
        )
        assert_same_rows(
            exports.select("book_id", "fault"),
            [(1, None), (2, "syntax"), (3, "syntax")],
        )


def test_large_body_is_split_in_multi_file_table(spark, tmp_path):
    for part in range(2 * spark.sparkContext.defaultParallelism):
        file_row = {
            "file_id": part,
            "book_id": 1,
            "file_name": "a",
            "body": JOURNAL * (1 if part else 9),
        }
        source = write_table(tmp_path, "journal_files", [file_row], part)
    with settings(
        spark, {LARGE_FILE_SETTING: 1000, "spark.sql.files.maxPartitionBytes": 4096}
    ):
        files = read_files(spark, source, JOURNALS)
        assert collect_tuples(files.lines.groupBy("file_id").count()) == [(0, 63)]
        assert "body" not in get_shuffled_columns(journals.read_journal(files))


def test_file_contents_are_never_shuffled(spark, odd_dir, tmp_path):
    sources = [
        write_archive(tmp_path / "archive", odd_dir, JOURNALS),
        write_files(tmp_path / "plain", {"a": JOURNAL}),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for source in sources:
            shuffled = get_shuffled_columns(
                journals.read_journal(read_files(spark, source, JOURNALS))
            )
            assert "uri" in shuffled and not {"body", "content", "text", "legs"} & set(
                shuffled
            )


# Treat nearly every file as large, with blocks small enough that entries and records span block boundaries.
BLOCK_READ_CONF = {LARGE_FILE_SETTING: 29}


def journal_results(files):
    return [journals.read_entries(files)]


def export_results(files):
    return [
        csv_exports.check_exports(csv_exports.read_records(files)),
        csv_exports.read_exports(files),
    ]


@pytest.mark.parametrize(
    ("kind", "results"), [(JOURNALS, journal_results), (CSV_EXPORTS, export_results)]
)
@pytest.mark.parametrize(
    ("layout", "reading"),
    [("files", {}), ("files", BLOCK_READ_CONF), ("table", {LARGE_FILE_SETTING: 4})],
)
def test_all_read_modes_return_same_rows(
    spark, odd_dir, tmp_path, kind, results, layout, reading
):
    table = table_path(odd_dir, kind.table)
    expected = [
        collect_tuples(result) for result in results(read_files(spark, table, kind))
    ]
    with settings(spark, reading):
        files = read_files(
            spark,
            table if layout == "table" else write_archive(tmp_path, odd_dir, kind),
            kind,
        )
        assert (files.lines is not None) == bool(reading)
        for actual, expected_rows in zip(results(files), expected):
            assert_same_rows(actual, expected_rows)


def read_exports_strict(spark, source):
    return csv_exports.read_exports(read_files(spark, source, CSV_EXPORTS)).drop(
        "export_id", "book_id"
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_both_csv_readers_distinguish_null_from_empty_string(spark, tmp_path, ending):
    source = write_files(tmp_path, {"a.csv": EXPORT.replace("\n", ending)})
    assert_same_rows(
        read_postings_csv(spark, source),
        [(0, *record) for record in EXPECTED_EXPORT_ROWS],
    )
    assert_same_rows(read_exports_strict(spark, source), EXPECTED_EXPORT_ROWS)


def test_read_postings_csv_supports_custom_escape_and_file_splitting(spark, tmp_path):
    source = write_files(tmp_path, {"a.csv": EXPORT.replace('""J""', r"\"J\"") * 10})
    with settings(
        spark,
        {
            LARGE_FILE_SETTING: 300,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        postings = read_postings_csv(spark, source, escape="\\").drop("book_id")
        assert postings.select(F.spark_partition_id()).distinct().count() > 1
        assert_same_rows(postings, EXPECTED_EXPORT_ROWS * 10)


@pytest.mark.parametrize(
    ("good", "bad", "complaint"),
    [
        ("7.45", "7.456", "fault amount"),
        ("01/03", "02/30", "fault date"),
        ('"*"', '"**"', "fault cleared"),
        (",,\n", "\n", "fault syntax"),
    ],
)
def test_read_postings_csv_raises_on_malformed_record(
    spark, tmp_path, good, bad, complaint
):
    source = write_files(tmp_path, {"a.csv": EXPORT.replace(good, bad)})
    with pytest.raises(Exception, match=complaint):
        read_postings_csv(spark, source).collect()


def test_export_overwrites_previous_export(spark, odd_dir, tmp_path, target):
    feeds.export_postings_csv(spark, odd_dir, target)
    write_table(tmp_path, "postings", [make_posting("2011-01-01", "Later", 1)])
    assert collect_tuples(
        feeds.export_postings_csv(spark, str(tmp_path), target).select("account")
    ) == [("Later",)]


def test_csv_round_trip_preserves_special_characters(spark, target):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('",\n\r \\a\0', repeat=length)
    ]
    postings = make_df(
        spark, "postings", [make_posting(None, text, None, tags=text) for text in texts]
    ).drop("received_at")
    write_postings_csv(postings, target)
    assert_same_rows(read_postings_csv(spark, target), postings)


def test_export_round_trip_preserves_postings_and_book_ids(
    spark, odd_dir, tmp_path, target
):
    export_postings(
        spark, table_path(odd_dir, "postings"), export_dir := str(tmp_path / "exported")
    )
    postings = read_table(spark, odd_dir, "postings").drop("received_at")
    assert_same_rows(
        reload_csv_exports(spark, export_dir, target).drop("export_id"), postings
    )


@pytest.mark.parametrize("limit", [50, 2**20], ids=["in blocks", "whole"])
def test_export_part_files_are_accepted_or_rejected_together(spark, target, limit):
    postings = make_df(
        spark,
        "postings",
        [make_posting("2011-01-01", "A\nB", i, i % 2) for i in range(20)],
    )
    write_postings_csv(postings, target, records_per_file=3)
    # Deliberately truncate one part file.
    part_file = min(Path(target, "book_id=0").glob("part-*"))
    part_file.write_bytes(part_file.read_bytes()[:-9])
    with settings(spark, {LARGE_FILE_SETTING: limit}):
        assert_same_rows(
            read_exports_strict(spark, target),
            postings.filter("book_id = 1").drop("book_id", "received_at"),
        )


@pytest.mark.parametrize("tables", ["shared", "odd"])
def test_rule_file_parsing_matches_python_reference(spark, odd_dir, tmp_path, tables):
    source_dir = odd_dir if tables == "odd" else data_dir("sf0.1")
    files = collect_dicts(read_table(spark, source_dir, "rule_files"))
    expected = [
        (
            file["rule_file_id"],
            file["book_id"],
            *plain_rules.validate_rule_file(file["body"]),
        )
        for file in files
    ]
    assert {row[2] for row in expected} == {None, "not_json", "not_array", "bad_rule"}
    assert_same_rows(feeds.validate_rule_files(spark, source_dir), expected)
    archive = read_files(
        spark, write_archive(tmp_path, source_dir, RULE_FILES), RULE_FILES
    )
    assert_same_rows(
        rule_files.read_schedule_rules(archive), plain_rules.parse_valid_rules(files)
    )


def test_written_journals_are_ordered_and_round_trip(spark, odd_dir, target):
    written = transactions.write_journals(spark, odd_dir, target)
    entry_rows = sorted(
        collect_tuples(written.select("book_id", "entry_no", "entry_text"))
    )
    journal_dir = urlparse(*Warehouse(spark, target).folders("journal_files")).path
    for book_id in {book_id for book_id, _, _ in entry_rows}:
        part_files = sorted(Path(journal_dir, f"book_id={book_id}").glob("part-*"))
        assert b"".join(
            part_file.read_bytes() for part_file in part_files
        ).decode() == "".join(
            f"{text}\n"
            for entry_book_id, _, text in entry_rows
            if entry_book_id == book_id
        )

    entries = read_table(spark, odd_dir, "journal_entries")
    columns = ("book_id", "xtn_date", "posting_idx", "account", "amount", "inferred")
    loaded = journals.read_journal(read_files(spark, target, JOURNALS))
    balanced = infer_elided_amounts(entries).join(written, "txn_id", "semi")
    assert_same_rows(loaded.select(*columns), balanced.select(*columns))
    quarantined = (
        Warehouse(spark, target)
        .read("unwritable_entries")
        .filter(F.col("fault").isNotNull())
    )
    assert quarantined.count() + len(entry_rows) == entries.count()
