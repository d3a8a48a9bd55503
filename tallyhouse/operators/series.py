"""Monthly time series. Each has one row per month, so window partition size is bounded by the number of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.config import BOOK
from tallyhouse.functions.dates import month_number, shift_months
from tallyhouse.functions.money import total
from tallyhouse.schemas import TOTAL_TYPE


def by_month(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month. Aggregates over it are cumulative."""
    return Window.partitionBy(*keys).orderBy("xtn_month")


def monthly_totals(df: DataFrame, by: Sequence[str] = BOOK) -> DataFrame:
    """Sum `amount` by month across all accounts."""
    return df.groupBy(*by, "xtn_month").agg(total().alias("amount"))


def running_total(
    series: DataFrame,
    by: Sequence[str] = BOOK,
    amount: str = "amount",
    name: str = "total",
) -> DataFrame:
    """Add the cumulative sum of `amount` up to and including each month."""
    return series.withColumn(name, F.sum(amount).over(by_month(*by)).cast(TOTAL_TYPE))


def order_by_month(series: DataFrame, by: Sequence[str] = BOOK) -> DataFrame:
    """Sort each series by month, nulls last."""
    return series.orderBy(*by, F.asc_nulls_last("xtn_month"))


def explode_months(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per month from `first` to `last`, dropping rows whose range is empty."""
    return (
        df.withColumns(
            {"_first": first, "_span": month_number(last) - month_number(first)}
        )
        .withColumn(
            "_step",
            F.explode(F.when(F.col("_span") >= 0, F.sequence(F.lit(0), "_span"))),
        )
        .withColumn(name, shift_months("_first", "_step"))
        .drop("_first", "_span", "_step")
    )


def series_json(series: DataFrame, by: Sequence[str] = BOOK) -> DataFrame:
    """Serialize each series as a JSON array of [month, total] pairs and count its data points."""
    pair = F.concat(
        F.lit('["'),
        F.col("xtn_month").cast("string"),
        F.lit('",'),
        F.coalesce(F.col("total").cast("string"), F.lit("null")),
        F.lit("]"),
    )
    pairs = F.sort_array(F.collect_list(F.struct("xtn_month", pair.alias("pair"))))[
        "pair"
    ]
    return series.groupBy(*by).agg(
        F.count("*").cast("int").alias("points"),
        F.concat(F.lit("["), F.array_join(pairs, ","), F.lit("]")).alias("series"),
    )
