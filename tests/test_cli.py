"""Test the CLI end to end, from a synthetic rule file to a report page."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.sources.tables import table_path
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import data_dir, write_files

RULES = [
    {
        "payee": "Opening",
        "once": True,
        "postings": [["Assets:Savings", 5000], ["Equity"]],
    },
    {
        "payee": "Landlord",
        "day": 3,
        "postings": [["Expenses:Rent", 500], ["Assets:Savings"]],
    },
]


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(command, /, **options):
        cli.main(
            [
                command,
                *(
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_builds_report_page_from_rules_via_csv_round_trip(run, tmp_path):
    rules_path = f"{write_files(tmp_path, {'plan.json': json.dumps(RULES)})}/plan.json"
    run(
        "generate",
        source=rules_path,
        target=tmp_path / "plan",
        horizon="2011-01-01:2011-04-30",
        seed=1,
    )
    run("load-journals", source=tmp_path / "plan", target=tmp_path / "books")
    run("export-csv", source=tmp_path / "books", target=tmp_path / "csv")
    run("load-csv", source=tmp_path / "csv", target=tmp_path / "copy")
    run("pages", source=tmp_path / "copy", target=tmp_path / "site", month="2011-04")
    page = run("page", target=tmp_path / "site", book=0, month="2011-04")
    assert "<td>500.00</td><td>6.0</td><td>2011-11-01</td>" in page
    sql = "SELECT months_at_current_burn(0, :day) AS months"
    assert "|6.0" in run(
        "sql", source=tmp_path / "books", sql=sql, bind="day=2011-04-09"
    )


def test_builds_page_files_and_archive_from_csv_file(spark, run, tmp_path, target):
    source = write_files(
        tmp_path / "csv", {"a.csv": "2009/01/03,,Cafe,Assets:Cash,$,7.45,*,\r\n"}
    )
    run("load-csv", source=f"{source}/a.csv", target=target)
    run("load-holdings", source=source, target=target, decimals=3)
    run("page-files", source=target, folder=tmp_path / "site", month="2009-01")
    run("archive", source=target, target=target, cutoff="2010-01-01")
    assert "<td>7.45</td>" in (tmp_path / "site/book_id=0/2009-01-01.html").read_text()
    counts = [
        Warehouse(spark, target).read(f"{name}_postings").count()
        for name in ("holding", "archived", "live")
    ]
    assert counts == [1, 1, 2]


def test_commands_populate_output_tables_from_parquet_sources(spark, run, target):
    def make_options(table):
        return {"source": table_path(data_dir("sf0.001"), table), "target": target}

    run("store-entries", **make_options("journal_entries"))
    run("merge-edits", **make_options("entry_edits"))
    run("start-history", **make_options("journal_entries"))
    run("record-edits", **make_options("entry_edits"))
    run("write-journals", **make_options("journal_entries"))
    run("project", **make_options("schedule_rules"), horizon="2011-01-01:2011-01-31")
    run("merge-postings", **make_options("postings"), batch=0)
    run(
        "backfill",
        source=target,
        target=target,
        first="2011-01",
        last="2011-03",
        report="balance_sheet",
    )
    run("rebuild", **make_options("postings"))

    warehouse = Warehouse(spark, target)
    assert not any(
        warehouse.read(name).isEmpty()
        for name in ("entries", "projected_postings", "balance_sheet")
    )
    assert run(
        "folders", target=target, table="journal_files"
    ).split() == warehouse.folders("journal_files")
    assert "/monthly/" in run("unused", target=target)


def test_named_query_writes_parquet(spark, run, target):
    run(
        "query",
        name="burn_report",
        data_dir=data_dir("sf0.001"),
        month="2010-01",
        output=target,
    )
    assert spark.read.parquet(target).columns == [
        "book_id",
        "burn",
        "savings",
        "months",
        "drop_dead",
    ]


def test_rejects_invalid_arguments(run):
    with pytest.raises(SystemExit):
        run("load-journals", source="only")
    with pytest.raises(SystemExit, match="takes no --month"):
        run("query", name="unbalanced_days", data_dir="tables", month="2010-01")
