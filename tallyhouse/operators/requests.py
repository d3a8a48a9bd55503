"""Respond to requests for a book's summary metrics in a given month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import BALANCE_SHEET, INCOME_STATEMENT, NET_WORTH
from tallyhouse.functions.accounts import is_selected
from tallyhouse.functions.columns import first_matching_label
from tallyhouse.functions.dates import this_month
from tallyhouse.functions.money import sum_amounts, total
from tallyhouse.operators.joins import null_safe_join


def build_metrics_history(df: DataFrame) -> DataFrame:
    """Return one row per book with its monthly income statement totals and changes in balance and net worth.

    `df` is either of the derived tables. `history` has one entry per month, which bounds its size.
    """
    selections = {
        "income": INCOME_STATEMENT,
        "balance": BALANCE_SHEET,
        "net_worth": NET_WORTH,
    }
    return (
        df.groupBy("book_id", "xtn_month")
        .agg(
            *(
                total(where=is_selected(selection)).alias(name)
                for name, selection in selections.items()
            )
        )
        .groupBy("book_id")
        .agg(F.collect_list(F.struct("xtn_month", *selections)).alias("history"))
    )


def answer_requests(requests: DataFrame, metrics_history: DataFrame) -> DataFrame:
    """Return one response per distinct request, using the output of `build_metrics_history`.

    Metrics are computed once per book and month, regardless of the request count. `status` explains missing metrics.
    """
    lookup_keys = ["book_id", "report_month"]
    parsed_requests = requests.withColumn(
        "report_month", this_month("month_text", "requested_at")
    )
    status = first_matching_label(
        {
            "bad_month": F.col("report_month").isNull(),
            "unknown_book": F.col("history").isNull(),
        },
        otherwise="ok",
    )
    month_history = F.filter(
        "history", lambda entry: entry["xtn_month"] == F.col("report_month")
    )
    history_to_date = F.filter(
        "history", lambda entry: entry["xtn_month"] <= F.col("report_month")
    )
    metrics = {
        "income_total": sum_amounts(month_history["income"]),
        "balance_total": sum_amounts(history_to_date["balance"]),
        "net_worth": F.when(
            F.array_max(history_to_date["net_worth"]).isNotNull(),
            sum_amounts(history_to_date["net_worth"]),
        ),
    }
    responses = (
        null_safe_join(
            parsed_requests.select(*lookup_keys).distinct(),
            metrics_history,
            ["book_id"],
            "left",
        )
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", metric)
                for name, metric in metrics.items()
            }
        )
        .drop("history")
    )
    return null_safe_join(
        parsed_requests.select("request_id", *lookup_keys).distinct(),
        responses,
        lookup_keys,
    )
