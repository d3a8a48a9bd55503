"""The four monthly reports, their variants, and the jobs that publish them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import new_shared_path
from tallyhouse.config import HORIZON, REPORT_MONTH
from tallyhouse.functions.dates import Month, first_day
from tallyhouse.operators import burn, net_worth, pages, series, statements
from tallyhouse.plans import publishing, sql_views
from tallyhouse.queries.inputs import enriched
from tallyhouse.schemas import TOTAL_TYPE
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import refresh

ACCOUNT_BALANCES_SQL = f"""
    SELECT book_id, account, commodity,
           CAST(coalesce(sum(amount), 0) AS {TOTAL_TYPE}) AS balance,
           CAST(coalesce(sum(amount) FILTER (WHERE xtn_month = report_month), 0) AS {TOTAL_TYPE}) AS this_month
    FROM (SELECT *, this_month(:month) AS report_month FROM monthly)
    WHERE xtn_month <= report_month AND account RLIKE concat('(?s)', :pattern)
    GROUP BY book_id, account, commodity
"""

REQUESTED_BURN_SQL = """
    WITH asked AS (
        SELECT DISTINCT request_id, book_id, coalesce(month_text, string(date(requested_at))) AS day_text
        FROM report_requests
    ), answers AS (
        SELECT book_id, day_text,
               this_month(day_text) AS report_month,
               current_burn(book_id, day_text) AS burn,
               months_at_current_burn(book_id, day_text) AS months
        FROM (SELECT DISTINCT book_id, day_text FROM asked)
    )
    SELECT request_id, asked.book_id, report_month, burn, months
    FROM asked JOIN answers ON asked.book_id <=> answers.book_id AND asked.day_text <=> answers.day_text
"""


def income_statement(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's activity per account for five comparison months, with a total row."""
    return statements.income_statement(enriched(spark, data_dir), month)


def balance_sheet(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's asset and liability balances at five month-ends, with a total row."""
    return statements.balance_sheet(enriched(spark, data_dir), month)


def net_worth_by_month(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's running total of assets and liabilities."""
    return net_worth.net_worth(enriched(spark, data_dir), month)


def burn_report(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each book's burn rate, runway and savings depletion date."""
    return burn.burn_report(enriched(spark, data_dir), month)


def net_worth_series_json(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Serialize each book's net worth series as a JSON array for charting."""
    return series.series_json(
        net_worth.net_worth(enriched(spark, data_dir), month, ordered=False)
    )


def format_burn_report(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Format the burn report as text using fixed number formats."""
    return burn.format_burn_report(burn_report(spark, data_dir, month))


def consolidated_statements(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the income statement and balance sheet consolidated across all books."""
    return statements.consolidated_statements(enriched(spark, data_dir), month)


def consolidate_book_tree(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Roll up net worth through the book hierarchy and flag cycles."""
    return net_worth.consolidate_book_tree(
        read_table(spark, data_dir, "books"), enriched(spark, data_dir), month
    )


def reconcile_net_worth(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Reconcile each book's net worth with its balance sheet total and related totals."""
    return net_worth.reconcile_net_worth(enriched(spark, data_dir), month)


def runway_history(
    spark: SparkSession,
    data_dir: str,
    first: Month = HORIZON.start,
    last: Month = REPORT_MONTH,
) -> DataFrame:
    """Return the burn rate and runway as of each report month."""
    return burn.runway_history(enriched(spark, data_dir), first, last)


def publish_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Month] = (first_day(REPORT_MONTH, -1), REPORT_MONTH, REPORT_MONTH),
    target: str | None = None,
) -> DataFrame:
    """Publish the four reports for each month in order and return all stored report lines.

    A repeated month is republished, overwriting its existing rows.
    """
    target = target or new_shared_path(spark, "reports")
    publishing.publish_reports(spark, table_path(data_dir, "postings"), target, *months)
    return publishing.report_lines(Warehouse(spark, target))


def render_report_pages(
    spark: SparkSession,
    data_dir: str,
    month: Month = REPORT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Write and return each book's HTML report page."""
    target = target or new_shared_path(spark, "pages")
    return publishing.publish_pages(
        spark, table_path(data_dir, "postings"), target, month
    )


def write_report_files(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Month] = (first_day(REPORT_MONTH, -1), REPORT_MONTH, REPORT_MONTH),
    target: str | None = None,
) -> DataFrame:
    """Write one HTML file per book for each month in order and return the files with their metrics."""
    target = target or new_shared_path(spark, "site")
    publishing.write_page_files(
        spark, table_path(data_dir, "postings"), target, *months
    )
    return pages.extract_page_metrics(publishing.read_page_files(spark, target))


def refresh_published_reports(
    spark: SparkSession,
    data_dir: str,
    month: Month = REPORT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Return how postings received after `month` change the published lines for that month and the previous one.

    Postings that arrive in the following month are merged as a batch; all later ones are streamed.
    """
    source = table_path(data_dir, "postings")
    target = target or new_shared_path(spark, "warehouse")
    months = (first_day(month, -1), month)
    return refresh.refresh_reports(
        spark, source, target, months, first_day(month, 1), first_day(month, 2)
    )


def backfill_income_statements(
    spark: SparkSession,
    data_dir: str,
    first: Month = HORIZON.start,
    last: Month = REPORT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Write and return each book's income statements for a range of report months."""
    target = target or new_shared_path(spark, "reports")
    return publishing.backfill_statements(
        spark, table_path(data_dir, "postings"), target, first, last
    )


def backfill_balance_sheets(
    spark: SparkSession,
    data_dir: str,
    first: Month = HORIZON.start,
    last: Month = REPORT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Write and return each book's balance sheets for a range of report months."""
    source = table_path(data_dir, "postings")
    target = target or new_shared_path(spark, "reports")
    return publishing.backfill_statements(
        spark, source, target, first, last, "balance_sheet"
    )


def sql_bound_query(
    spark: SparkSession,
    data_dir: str,
    month: str = "2011-07-07",
    pattern: str = r"\[.*\]",
) -> DataFrame:
    """Query the balances of accounts matching `pattern` (budget envelopes by default) using parameterized SQL."""
    parameters = {"month": month, "pattern": pattern}
    return sql_views.run_query(
        spark,
        table_path(data_dir, "postings"),
        ACCOUNT_BALANCES_SQL,
        parameters,
        as_of=month,
    )


def sql_burn_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report month, burn rate and runway for each report request using the SQL functions."""
    read_table(spark, data_dir, "report_requests").createOrReplaceTempView(
        "report_requests"
    )
    return sql_views.run_query(
        spark, table_path(data_dir, "postings"), REQUESTED_BURN_SQL
    )
