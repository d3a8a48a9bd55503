"""Command-line interface. Run `python -m tallyhouse <command> --help`, or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import Horizon
from tallyhouse.functions.dates import Month, first_day
from tallyhouse.plans import (
    archiving,
    closing,
    derived_tables,
    entry_store,
    export_reloads,
    generation,
    holdings,
    journal_loads,
    publishing,
    sql_views,
    what_if,
)
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.session import get_session
from tallyhouse.sources import postings_csv
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.warehouse import Warehouse

_ROWS_SHOWN = 50


def load_csv(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the stored postings with all source CSV files and rebuild the derived tables."""
    derived_tables.replace_postings(
        postings_csv.read_postings_csv(spark, source), target
    )


def merge_postings(spark: SparkSession, source: str, target: str, batch: int) -> None:
    """Merge a numbered batch of Parquet postings into the stored tables exactly once."""
    derived_tables.merge_postings_batch(
        read_parquet(spark, source, "postings"), batch, target
    )


def store_entries(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the stored journal entries with those in a Parquet table."""
    entry_store.store_entries(read_parquet(spark, source, "journal_entries"), target)


def merge_edits(spark: SparkSession, source: str, target: str) -> None:
    """Merge a Parquet table of edits into the stored entries."""
    entry_store.merge_entry_edits(read_parquet(spark, source, "entry_edits"), target)


def start_history(spark: SparkSession, source: str, target: str) -> None:
    """Initialize an audit trail from a Parquet table of journal entries."""
    entry_store.initialize_history(
        read_parquet(spark, source, "journal_entries"), target
    )


def record_edits(spark: SparkSession, source: str, target: str) -> None:
    """Record a Parquet table of edits in the audit trail."""
    entry_store.record_edits(read_parquet(spark, source, "entry_edits"), target)


def show_page(spark: SparkSession, target: str, book: int, month: Month = None) -> None:
    """Print a book's stored report page as HTML."""
    page = publishing.read_page(spark, target, book, month)
    if page is None:
        raise SystemExit(f"book {book} has no page for {first_day(month)}")
    print(page)


def run_sql(
    spark: SparkSession,
    source: str,
    sql: str,
    bind: Sequence[str] = (),
    as_of: Month = None,
    output: str | None = None,
) -> None:
    """Run SQL against the postings, enriched and monthly views, with the burn functions registered."""
    _write_or_show(
        sql_views.run_query(
            spark, source, sql, dict(pair.split("=", 1) for pair in bind), as_of
        ),
        output,
    )


def run_named(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str | None = None,
    month: Month = None,
    output: str | None = None,
) -> None:
    """Run a predefined query against a directory of input tables."""
    options = {
        key: value for key, value in {"target": target, "month": month}.items() if value
    }
    unsupported = options.keys() - inspect.signature(QUERIES[name]).parameters.keys()
    if unsupported:
        raise SystemExit(f"{name} takes no --{unsupported.pop()}")
    _write_or_show(QUERIES[name](spark, data_dir, **options), output)


def list_folders(spark: SparkSession, target: str, table: str) -> None:
    """Print the current data directories of a warehouse table, such as journal_files or postings_csv."""
    for path in Warehouse(spark, target).folders(table):
        print(path)


def list_unused(spark: SparkSession, target: str) -> None:
    """Print the warehouse directories that are no longer referenced by any table."""
    for path in Warehouse(spark, target).unused_parts():
        print(path)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_ROWS_SHOWN, truncate=False)


def _parse_horizon(text: str) -> Horizon:
    start, end = text.split(":")
    return Horizon(date.fromisoformat(start), date.fromisoformat(end))


# Each handler parameter listed in `_OPTIONS` is exposed as a command-line option.
_COMMANDS: dict[str, Callable] = {
    "load-journals": journal_loads.load_journals,
    "reload-exports": export_reloads.reload_csv_exports,
    "load-csv": load_csv,
    "load-holdings": holdings.load_holdings,
    "export-csv": derived_tables.export_postings,
    "rebuild": derived_tables.rebuild_derived_tables,
    "merge-postings": merge_postings,
    "archive": archiving.archive_closed_years,
    "store-entries": store_entries,
    "merge-edits": merge_edits,
    "start-history": start_history,
    "record-edits": record_edits,
    "publish": publishing.publish_reports,
    "backfill": publishing.backfill_statements,
    "pages": publishing.publish_pages,
    "page": show_page,
    "page-files": publishing.write_page_files,
    "close": closing.close_month,
    "write-journals": generation.write_journals,
    "generate": generation.generate_journals,
    "project": generation.project_schedule,
    "what-if": what_if.run_what_if,
    "sql": run_sql,
    "query": run_named,
    "folders": list_folders,
    "unused": list_unused,
}

_OPTIONS = {
    "source": {"help": "the input file, folder, Parquet table or warehouse"},
    "target": {"help": "the folder that holds the job's tables"},
    "folder": {"help": "the folder that the files are written to"},
    "table": {"help": "the name of a table in the warehouse"},
    "data_dir": {"help": "the folder of input tables"},
    "output": {
        "help": f"a new folder for the result as Parquet; without it {_ROWS_SHOWN} rows are shown"
    },
    "month": {
        "type": first_day,
        "help": "the report month, as YYYY-MM or any day of it",
    },
    "as_of": {
        "type": first_day,
        "help": "the last month whose rows the views hold; without it they hold all",
    },
    "first": {"type": first_day, "help": "the first report month"},
    "last": {"type": first_day, "help": "the last report month"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that stays live, as YYYY-MM-DD",
    },
    "decimals": {"type": int, "help": "how many decimals an amount may have"},
    "report": {
        "choices": list(publishing.HISTORIES),
        "help": "the statement to produce",
    },
    "horizon": {
        "type": _parse_horizon,
        "help": "the days to expand rules over, as YYYY-MM-DD:YYYY-MM-DD",
    },
    "seed": {"type": int, "help": "the seed of the random draws"},
    "batch": {"type": int, "help": "the number that identifies this batch"},
    "book": {"type": int, "help": "the id of the book"},
    "sql": {"help": "the statement, with :name markers for values"},
    "bind": {"nargs": "+", "metavar": "NAME=VALUE", "help": "values for the markers"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Double-entry bookkeeping analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, handler in _COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        for name, parameter in inspect.signature(handler).parameters.items():
            if name in _OPTIONS:
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **_OPTIONS[name]
                )
    args = vars(parser.parse_args(argv))
    _COMMANDS[args.pop("command")](get_session(), **args)


if __name__ == "__main__":
    main()
