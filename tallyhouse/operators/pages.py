"""Render each book's monthly report as a self-contained HTML page using string expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import PERIODS, TOTAL_LABEL
from tallyhouse.functions.dates import Month, first_day
from tallyhouse.functions.money import or_zero
from tallyhouse.functions.text import escape_html
from tallyhouse.operators.joins import union_by_name
from tallyhouse.schemas import TOTAL_TYPE

# The column headings of the page's tables.
_STATEMENT_HEADINGS = (
    "Account",
    "3 years ago",
    "2 years ago",
    "1 year ago",
    "1 month ago",
    "This month",
)
_SERIES_HEADINGS = ("Month", "Total")
_BURN_HEADINGS = ("Burn", "Months", "Drop Dead")

_CHART_WIDTH, _CHART_HEIGHT = 640, 200
_STYLE = (
    "body{font-family:sans-serif;max-width:60em;margin:2em auto}"
    "table{border-collapse:collapse}"
    "th,td{padding:.2em .8em;border-bottom:1px solid #ddd;text-align:right;white-space:pre}"
    "th:first-child,td:first-child{text-align:left}"
    "svg{overflow:visible;margin:1em 0}"
    "polyline{fill:none;stroke:#2a6fb0;stroke-width:2}"
)


def render_pages(
    balance_sheet: DataFrame,
    net_worth_by_month: DataFrame,
    income_statement: DataFrame,
    burn_report: DataFrame,
    month: Month,
) -> DataFrame:
    """Render one page per book from its four reports, with row counts for the first three sections.

    Table rows are rendered map-side, so a single shuffle collects only the rendered content of each page.
    """
    statement_cols = ["account", *PERIODS]
    point = F.struct(
        F.unix_date("xtn_month").alias("day"),
        F.col("total").cast("double").alias("total"),
    )
    chart_point = F.when(F.col("total").isNotNull(), point).alias("point")
    table_rows = union_by_name(
        _render_table_rows(balance_sheet, "balance", statement_cols),
        _render_table_rows(
            net_worth_by_month, "series", ["xtn_month", "total"], chart_point
        ),
        _render_table_rows(income_statement, "income", statement_cols),
        _render_table_rows(burn_report, "burn", ["burn", "months", "drop_dead"]),
    )
    sections = table_rows.groupBy("book_id").agg(
        *(
            F.sort_array(F.collect_list(name))["html"].alias(name)
            for name in ("balance", "series", "income", "burn")
        ),
        F.sort_array(F.collect_list("point")).alias("points"),
    )
    title = f"{first_day(month)} Reports"
    html = F.concat_ws(
        "\n",
        F.lit(
            f'<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>{title}</title>'
        ),
        F.lit(f"<style>{_STYLE}</style></head><body>\n<h1>{title}</h1>"),
        F.lit("<h2>Balance Sheet</h2>"),
        _render_table(_STATEMENT_HEADINGS, "balance"),
        F.lit("<h2>Net Worth by Month</h2>"),
        _render_chart(),
        _render_table(_SERIES_HEADINGS, "series"),
        F.lit("<h2>Income Statement</h2>"),
        _render_table(_STATEMENT_HEADINGS, "income"),
        F.lit("<h2>Burn Rate</h2>"),
        _render_table(_BURN_HEADINGS, "burn"),
        F.lit("</body></html>"),
    )
    return sections.withColumn("extent", _chart_bounds()).select(
        "book_id",
        F.lit(f"{first_day(month)}.html").alias("file_name"),
        F.size("balance").cast("bigint").alias("balance_rows"),
        F.size("series").cast("bigint").alias("series_points"),
        F.size("income").cast("bigint").alias("income_rows"),
        html.alias("html"),
    )


def extract_page_metrics(pages: DataFrame) -> DataFrame:
    """Return each page with the `title` and summary metrics parsed from its `html`."""

    def extract_section(heading: str) -> Column:
        return F.substring_index(
            F.substring_index("html", f"<h2>{heading}</h2>", -1), "</table>", 1
        )

    def extract_metric(heading: str, pattern: str) -> Column:
        return F.regexp_extract(extract_section(heading), pattern, 1).try_cast(
            TOTAL_TYPE
        )

    latest_total_pattern = rf"<tr><td>{TOTAL_LABEL}</td>(?:<td>([^<]*)</td>)+</tr>"
    return pages.select(
        "book_id",
        "file_name",
        F.regexp_extract("html", "<title>([^<]*)</title>", 1).alias("title"),
        or_zero(extract_metric("Balance Sheet", latest_total_pattern)).alias(
            "balance_total"
        ),
        or_zero(extract_metric("Income Statement", latest_total_pattern)).alias(
            "income_total"
        ),
        extract_metric("Net Worth by Month", r"<td>([^<]*)</td></tr>\n</tbody>").alias(
            "net_worth"
        ),
        extract_metric("Burn Rate", "<tr><td>([^<]*)</td>").alias("burn"),
        "html",
    )


def _render_table_rows(
    report: DataFrame, section: str, columns: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Render each report row as an HTML table row, with its first cell as the sort key."""
    cells = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    escaped = [
        escape_html(cell) if dict(report.dtypes)[name] == "string" else cell
        for name, cell in zip(columns, cells)
    ]
    html = F.concat(
        F.lit("<tr><td>"), F.concat_ws("</td><td>", *escaped), F.lit("</td></tr>")
    )
    return report.select(
        "book_id",
        F.struct(cells[0].alias("key"), html.alias("html")).alias(section),
        *extra_cols,
    )


def _render_table(headings: Sequence[str], rows_col: str) -> Column:
    header = "".join(f"<th>{heading}</th>" for heading in headings)
    return F.concat_ws(
        "\n",
        F.lit(f"<table><thead><tr>{header}</tr></thead><tbody>"),
        rows_col,
        F.lit("</tbody></table>"),
    )


def _chart_bounds() -> Column:
    """Return the minimum and range of `points` along each axis."""

    def axis_bounds(name: str) -> Column:
        min_value = F.array_min(f"points.{name}")
        max_value = F.array_max(f"points.{name}")
        return F.struct(
            min_value.alias("least"), (max_value - min_value).alias("range")
        ).alias(name)

    return F.struct(axis_bounds("day"), axis_bounds("total"))


def _render_chart() -> Column:
    """Render the net worth series as an SVG line chart, or null if it has fewer than two points."""

    def to_svg_coordinates(point: Column) -> Column:
        x, y = (
            F.coalesce(
                F.try_divide(
                    point[name] - F.col(f"extent.{name}.least"), f"extent.{name}.range"
                ),
                F.lit(0.5),
            )
            for name in ("day", "total")
        )
        return F.concat_ws(
            ",", (x * _CHART_WIDTH).cast("int"), ((1 - y) * _CHART_HEIGHT).cast("int")
        )

    svg_prefix = f'<svg viewBox="0 0 {_CHART_WIDTH} {_CHART_HEIGHT}" role="img"><polyline points="'
    svg = F.concat(
        F.lit(svg_prefix),
        F.array_join(F.transform("points", to_svg_coordinates), " "),
        F.lit('"/></svg>'),
    )
    return F.when(F.size("points") > 1, svg)
