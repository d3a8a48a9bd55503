"""Publish reports to a warehouse, with one table per report partitioned by `report_month`.

A run atomically overwrites only the months it processes, so it is safe to interrupt and
rerun. `source` is a warehouse or a Parquet table of postings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Month, first_day, month_range
from tallyhouse.operators.burn import burn_report
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.net_worth import net_worth
from tallyhouse.operators.pages import render_pages
from tallyhouse.operators.statements import (
    balance_sheet,
    balance_sheet_history,
    income_statement,
    income_statement_history,
)
from tallyhouse.plans.derived_tables import read_derived, read_monthly
from tallyhouse.plans.steps import require_arguments, run_concurrently
from tallyhouse.schemas import TOTAL_TYPE
from tallyhouse.sources.files import extract_book_id
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.storage import list_files, with_contents, write_contents
from tallyhouse.sources.warehouse import Warehouse

# Skip sorting, since stored tables do not preserve row order.
REPORTS = {
    "income_statement": partial(income_statement, ordered=False),
    "balance_sheet": partial(balance_sheet, ordered=False),
    "net_worth_by_month": partial(net_worth, ordered=False),
    "burn_report": burn_report,
}
HISTORIES = {
    "income_statement": income_statement_history,
    "balance_sheet": balance_sheet_history,
}
PAGES = "pages"


def publish_reports(
    spark: SparkSession,
    source: str,
    target: str,
    month: Month = None,
    *more_months: Month,
) -> None:
    """Store all four reports for every book for `month` (default: current month), then for `more_months`."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    monthly = read_monthly(spark, source)
    for report_month in (month, *more_months):
        write_reports(warehouse, monthly, first_day(report_month))
        warehouse.commit()


def write_reports(warehouse: Warehouse, monthly: DataFrame, month: date) -> None:
    """Write all four reports for one month without committing."""
    writes = (
        partial(_write_month, warehouse, name, build(monthly, month), month)
        for name, build in REPORTS.items()
    )
    run_concurrently(warehouse.spark, *writes)


def publish_pages(
    spark: SparkSession, source: str, target: str, month: Month = None
) -> DataFrame:
    """Store and return each book's report page for `month` (default: current month)."""
    require_arguments(source=source, target=target)
    warehouse = Warehouse(spark, target)
    monthly = read_monthly(spark, source)
    month = first_day(month)
    _write_month(
        warehouse,
        PAGES,
        _build_pages(monthly, month).sortWithinPartitions("book_id"),
        month,
    )
    warehouse.commit()
    return read_report(warehouse, PAGES, month)


def read_page(
    spark: SparkSession, target: str, book_id: int, month: Month = None
) -> str | None:
    """Return the stored HTML page for a book and month, or None if the book has no page."""
    page = (
        read_report(Warehouse(spark, target), PAGES, month)
        .filter(F.col("book_id") == book_id)
        .first()
    )
    return page.html if page else None


def write_page_files(
    spark: SparkSession,
    source: str,
    folder: str,
    month: Month = None,
    *more_months: Month,
) -> None:
    """Write each book's page for the given months (default: current month) to `book_id=N/YYYY-MM-01.html`.

    Each file is written atomically on an executor. A rerun overwrites only the files for those months.
    """
    require_arguments(source=source, folder=folder)
    monthly = read_monthly(spark, source)
    pages_dir = Folder(spark, folder)
    pages_dir.create()
    uri = F.concat(
        F.lit(f"{pages_dir}/book_id="),
        F.col("book_id").cast("string"),
        F.lit("/"),
        "file_name",
    ).alias("uri")
    for report_month in (month, *more_months):
        write_contents(
            _build_pages(monthly, first_day(report_month)).select(
                uri, F.col("html").cast("binary").alias("content")
            )
        )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `book_id`, `file_name` and `html` of every page written to `folder` by `write_page_files`.

    Files are listed and read on the executors. Empty and hidden files are skipped.
    """
    pages_dir = Folder(spark, folder)
    if not pages_dir.exists():
        raise FileNotFoundError(str(pages_dir))
    is_hidden = F.substr("uri", F.lit(len(str(pages_dir)) + 1)).rlike("/[._]")
    pages = list_files(pages_dir).filter(
        F.col("uri").endswith(".html") & (F.col("file_size") > 0) & ~is_hidden
    )
    return with_contents(pages).select(
        extract_book_id("uri").alias("book_id"),
        F.substring_index("uri", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("html"),
    )


def backfill_statements(
    spark: SparkSession,
    source: str,
    target: str,
    first: Month,
    last: Month,
    report: str = "income_statement",
) -> DataFrame:
    """Store and return the income statements or balance sheets for all months from `first` to `last`."""
    require_arguments(source=source, target=target, first=first, last=last)
    warehouse = Warehouse(spark, target)
    months = month_range(first, last)
    history = HISTORIES[report](read_derived(spark, source), first, last)
    warehouse.replace_slices(report, history, "report_month", months)
    warehouse.commit()
    return warehouse.read(report, months)


def read_report(warehouse: Warehouse, name: str, month: Month) -> DataFrame:
    """Read one month of a stored report."""
    return warehouse.read(name, [first_day(month)]).drop("report_month")


def report_lines(
    warehouse: Warehouse, months: Sequence[date] | None = None
) -> DataFrame:
    """Unpivot the stored reports' key metrics into one `line`/`value` table, optionally limited to `months`."""
    statement_labels = {"this_month": F.col("account")}
    labels_by_report = {
        "income_statement": statement_labels,
        "balance_sheet": statement_labels,
        "net_worth_by_month": {"total": F.col("xtn_month").cast("string")},
        "burn_report": {"burn": F.lit("burn"), "months": F.lit("months")},
    }

    def unpivot_report(name: str) -> DataFrame:
        line_structs = [
            F.struct(label.alias("line"), F.col(metric).cast(TOTAL_TYPE).alias("value"))
            for metric, label in labels_by_report[name].items()
        ]
        report = warehouse.read(name, months)
        return report.select(
            "report_month",
            "book_id",
            F.lit(name).alias("report"),
            F.inline(F.array(*line_structs)),
        )

    return union_by_name(*map(unpivot_report, labels_by_report))


def _build_pages(monthly: DataFrame, month: date) -> DataFrame:
    return render_pages(
        **{name: build(monthly, month) for name, build in REPORTS.items()}, month=month
    )


def _write_month(
    warehouse: Warehouse, name: str, report: DataFrame, month: date
) -> None:
    warehouse.replace_slices(
        name,
        report.select(F.lit(month).alias("report_month"), "*"),
        "report_month",
        [month],
    )
