"""Monthly close pipeline: load journal files into the warehouse and publish reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import TOTAL_LABEL
from tallyhouse.functions.dates import Month, first_day
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.derived_tables import MONTHLY
from tallyhouse.plans.journal_loads import REJECTED, journal_status, replace_journals
from tallyhouse.plans.publishing import read_report, write_reports
from tallyhouse.plans.steps import require_arguments
from tallyhouse.sources.files import JOURNALS, read_files
from tallyhouse.sources.warehouse import Warehouse

_PENDING_CLOSE_KEY = "loaded_but_unpublished"


def close_month(
    spark: SparkSession,
    source: str,
    target: str,
    month: Month = None,
    resume: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Load the journals at `source`, publish the month's reports, and return one summary row per book.

    The load's commit marks this close as pending. A run that fails before that commit changes nothing.
    After that commit, a rerun skips the load and publishes reports from the loaded tables, unless
    `resume` is false. With `strict`, an invalid journal raises `ValueError` instead of being quarantined.
    """
    require_arguments(source=source, target=target)
    month = first_day(month)
    warehouse = Warehouse(spark, target)
    close_marker = {"source": source, "month": str(month)}
    if not resume or warehouse.mark(_PENDING_CLOSE_KEY) != close_marker:
        replace_journals(warehouse, read_files(spark, source, JOURNALS))
        if strict and (rejected := warehouse.read(REJECTED.name).first()):
            raise ValueError(
                f"entry {rejected.entry_no} of {rejected.file_name} cannot be loaded: {rejected.fault}"
            )
        warehouse.commit({_PENDING_CLOSE_KEY: close_marker})
    write_reports(warehouse, warehouse.read(MONTHLY.name), month)
    warehouse.commit({_PENDING_CLOSE_KEY: None})
    return close_summary(warehouse, month)


def close_summary(warehouse: Warehouse, month: Month) -> DataFrame:
    """Return each book's load counts and the key metrics from its published reports."""

    def load_report(name: str) -> DataFrame:
        return read_report(warehouse, name, month)

    def load_report_total(name: str) -> DataFrame:
        return (
            load_report(name)
            .filter(F.col("account") == TOTAL_LABEL)
            .select("book_id", F.col("this_month").alias(name))
        )

    burn_cols = ("burn", "months", "drop_dead")
    metrics = union_by_name(
        journal_status(warehouse).select("book_id", "file_id", "posting_count"),
        load_report_total("income_statement"),
        load_report_total("balance_sheet"),
        load_report("net_worth_by_month"),
        load_report("burn_report").select("book_id", *burn_cols),
    )
    return metrics.groupBy("book_id").agg(
        F.count("file_id").alias("files_loaded"),
        F.sum("posting_count").alias("posting_count"),
        sum_or_zero("income_statement").alias("income_total"),
        sum_or_zero("balance_sheet").alias("balance_total"),
        F.max_by("total", "xtn_month").alias("net_worth"),
        *(F.max(name).alias(name) for name in burn_cols),
    )
