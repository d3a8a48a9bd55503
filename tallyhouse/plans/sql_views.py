"""SQL interface to the books: three views, burn rate functions and queries with named parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import BURN_MONTHS, SAVINGS, SPENDING
from tallyhouse.functions.accounts import is_selected
from tallyhouse.functions.dates import Month
from tallyhouse.functions.money import total
from tallyhouse.operators.derived import enrich_postings, monthly_account_totals
from tallyhouse.operators.filters import filter_as_of
from tallyhouse.schemas import MONTHS_TYPE, TOTAL_TYPE
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.warehouse import Warehouse

VIEWS = ("postings", "enriched", "monthly")

_HISTORY_TYPE = f"STRUCT<savings: {TOTAL_TYPE}, spending: ARRAY<STRUCT<xtn_month: DATE, spent: {TOTAL_TYPE}>>>"
_BURN_BASIS_TYPE = (
    f"STRUCT<savings: {TOTAL_TYPE}, spent: {TOTAL_TYPE}, active_months: INT>"
)

# The subquery is correlated only on equality, so Spark plans a single equi-join regardless of the row count.
_BOOK_BURN_BASIS_SQL = "burn_basis((SELECT first(history) FROM burn_history WHERE book_id = book), this_month(day_text))"

_FUNCTIONS = (
    r"""this_month(day_text STRING DEFAULT CAST(current_date() AS STRING)) RETURNS DATE
        RETURN if(day_text RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z', trunc(try_cast(day_text AS DATE), 'month'), NULL)""",
    f"""burn_basis(history {_HISTORY_TYPE}, report_month DATE) RETURNS {_BURN_BASIS_TYPE}
        RETURN aggregate(
            filter(history.spending,
                   m -> m.xtn_month >= add_months(report_month, -{BURN_MONTHS}) AND m.xtn_month <> report_month),
            CAST(struct(history.savings, 0, 0) AS {_BURN_BASIS_TYPE}),
            (b, m) -> CAST(struct(b.savings, b.spent + m.spent, b.active_months + 1) AS {_BURN_BASIS_TYPE}))""",
    f"""burn_of(basis {_BURN_BASIS_TYPE}) RETURNS {TOTAL_TYPE}
        RETURN round(try_divide(basis.spent, basis.active_months), 2)""",
    # Truncate the quotient to two decimal places using exact arithmetic to avoid double rounding.
    f"""runway_of(basis {_BURN_BASIS_TYPE}) RETURNS {MONTHS_TYPE}
        RETURN round(
            try_divide(basis.savings * basis.active_months * 100
                       - try_mod(basis.savings * basis.active_months * 100, basis.spent), basis.spent * 100), 1)""",
    f"current_burn(book BIGINT, day_text STRING) RETURNS {TOTAL_TYPE} RETURN burn_of({_BOOK_BURN_BASIS_SQL})",
    f"months_at_current_burn(book BIGINT, day_text STRING) RETURNS {MONTHS_TYPE} RETURN runway_of({_BOOK_BURN_BASIS_SQL})",
)


def register_views(spark: SparkSession, source: str, as_of: Month = None) -> None:
    """Register the `postings`, `enriched` and `monthly` temp views from a warehouse or Parquet postings.

    If `as_of` is set, the views only include rows dated through the end of that month. This filter is pushed
    down to the raw posting files, unlike a query's own predicate on the derived `xtn_month` column.
    """

    def apply_cutoff(df: DataFrame) -> DataFrame:
        return filter_as_of(df, as_of) if as_of else df

    warehouse = Warehouse(spark, source)
    views = {
        name: apply_cutoff(warehouse.read(name))
        for name in VIEWS
        if warehouse.has(name)
    }
    if not views:
        postings = apply_cutoff(read_parquet(spark, source, "postings"))
        enriched = enrich_postings(postings)
        views = dict(zip(VIEWS, (postings, enriched, monthly_account_totals(enriched))))
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_sql_functions(spark: SparkSession, monthly_view: str = "monthly") -> None:
    """Register the following temporary functions, which return null for an invalid date string:

    * `this_month()` and `this_month('2011-07-07')`: the first day of the month;
    * `current_burn(book_id, '2011-07-07')`: the book's burn rate for that report month;
    * `months_at_current_burn(book_id, '2011-07-07')`: the book's runway in months.
    """
    is_spending = is_selected(SPENDING)
    is_savings = is_selected(SAVINGS)
    spending = F.collect_list(
        F.when(F.col("spent").isNotNull(), F.struct("xtn_month", "spent"))
    )
    (
        spark.table(monthly_view)
        .filter(is_spending | is_savings)
        .groupBy("book_id", "xtn_month")
        .agg(
            total(where=is_spending).alias("spent"),
            total(where=is_savings).alias("saved"),
        )
        .groupBy("book_id")
        .agg(
            F.struct(total("saved").alias("savings"), spending.alias("spending")).alias(
                "history"
            )
        )
        .createOrReplaceTempView("burn_history")
    )
    for definition in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_query(
    spark: SparkSession,
    source: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    as_of: Month = None,
) -> DataFrame:
    """Run a query using the views and functions. `:name` parameters are bound as values, never parsed as SQL."""
    register_views(spark, source, as_of)
    register_sql_functions(spark)
    return spark.sql(sql, args=dict(parameters or {}))
