"""Forecasts each book's spending.

A forecast is the book's baseline level times a scaling factor fitted across all books. The level is the
interquartile mean of the last twelve months, which is robust to a single outlier posting. The factor
minimizes historical absolute error for books with the same activity status in the same month of
the year. It captures seasonality and the tendency of inactive books to remain inactive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.config import BURN_MONTHS, SPENDING
from tallyhouse.functions.columns import evaluated_once
from tallyhouse.functions.dates import Month, first_day, shift_months
from tallyhouse.functions.money import sum_amounts, rounded_ratio
from tallyhouse.operators.filters import select_accounts, with_values
from tallyhouse.operators.series import explode_months, monthly_totals

# Bucket ratios on a log scale, in steps of 1% of (1 + |ratio|), to keep the histogram small at any magnitude.
_RATIO_BUCKET_WIDTH = 0.01
# Seasonal factors are shrunk towards the overall factor, which is weighted as this many examples.
_GLOBAL_PRIOR_WEIGHT = 300


def forecast_monthly_spend(
    df: DataFrame, month: Month, months_ahead: int = 3, min_months: int = 3
) -> DataFrame:
    """Return each book's `forecast` from `month` onwards, with its `burn` rate and `actual` spending.

    `df` is either of the derived tables. The model is fitted on all earlier months. A book needs
    spending in at least `min_months` of the last twelve.
    """
    month = first_day(month)
    spending = monthly_totals(
        select_accounts(with_values(df, "xtn_month", "amount"), SPENDING.real_money())
    )
    books = checkpoint(
        spending.groupBy("book_id").agg(
            F.collect_list(F.struct("xtn_month", "amount")).alias("months")
        )
    )

    following_months = F.transform(
        "months.xtn_month", lambda spend_month: _months_after(spend_month, BURN_MONTHS)
    )
    forecast_origins = books.withColumn(
        "start", F.explode(F.array_distinct(F.flatten(following_months)))
    )
    training_features = _build_forecast_features(
        forecast_origins.filter(F.col("start") < month), months_ahead, min_months
    )
    scoring_features = _build_forecast_features(
        books.withColumn("start", F.lit(month)), months_ahead, min_months
    )

    # Small enough to broadcast: 2 activity states x (12 months + overall) gives at most 26 factors.
    factors = checkpoint(
        _fit_scaling_factors(training_features.filter(F.col("xtn_month") < month))
    )
    seasonal = factors.withColumnRenamed("factor", "seasonal")
    overall = factors.filter(F.col("season").isNull()).select(
        "is_active", F.col("factor").alias("overall")
    )
    prior = F.coalesce("overall", F.col("is_active").cast("double"))
    num_examples = F.col("examples")
    factor = prior + F.zeroifnull(
        (F.col("seasonal") - prior)
        * num_examples
        / (num_examples + _GLOBAL_PRIOR_WEIGHT)
    )
    return (
        scoring_features.join(F.broadcast(seasonal), ["is_active", "season"], "left")
        .join(F.broadcast(overall), "is_active", "left")
        .select(
            "book_id",
            "xtn_month",
            "burn",
            "actual",
            (F.col("level").cast("double") * factor).alias("forecast"),
        )
    )


def _months_after(month: Column, count: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(count)), lambda offset: F.add_months(month, offset)
    )


def _build_forecast_features(
    books: DataFrame, months_ahead: int, min_months: int
) -> DataFrame:
    """Build features from each book's history before `start`, with one row per forecast month."""

    def amounts_between(first: Column, last: Column) -> Column:
        return F.filter(
            "months", lambda entry: entry["xtn_month"].between(first, last)
        )["amount"]

    previous_month = shift_months("start", -1)
    num_months = F.size("year")
    trim_count = F.floor((num_months + 1) / 4).cast("int")
    trailing_amounts = F.sort_array(
        amounts_between(shift_months("start", -BURN_MONTHS), previous_month)
    )
    features = (
        books.withColumn("year", evaluated_once(trailing_amounts))
        .filter(num_months >= min_months)
        .withColumn(
            "middle", F.slice("year", trim_count + 1, num_months - 2 * trim_count)
        )
        .withColumns(
            {"year_total": sum_amounts("year"), "middle_total": sum_amounts("middle")}
        )
        .withColumn("burn", rounded_ratio("year_total", num_months, 2))
        .withColumn(
            "level", evaluated_once(rounded_ratio("middle_total", F.size("middle"), 2))
        )
        .withColumn(
            "is_active", F.size(amounts_between(previous_month, previous_month)) > 0
        )
    )
    month = F.col("xtn_month")
    forecast_months = explode_months(
        features, F.col("start"), shift_months("start", months_ahead - 1), "xtn_month"
    )
    return forecast_months.withColumns(
        {"season": F.month(month), "actual": sum_amounts(amounts_between(month, month))}
    )


def _fit_scaling_factors(examples: DataFrame) -> DataFrame:
    """Fit each factor as the level-weighted median of actual / level, which minimizes absolute error."""
    ratio = F.col("actual").cast("double") / F.col("level").cast("double")
    bucket = F.signum(ratio) * F.rint(F.log1p(F.abs(ratio)) / _RATIO_BUCKET_WIDTH)
    bucket_ratio = F.signum("step") * F.expm1(F.abs("step") * _RATIO_BUCKET_WIDTH)
    group_window = Window.partitionBy("is_active", "season")
    reaches_median = 2 * F.sum("weight").over(group_window.orderBy("step")) >= F.sum(
        "weight"
    ).over(group_window)
    return (
        examples.filter(F.col("level") > 0)
        .withColumn("step", bucket)
        .groupingSets(
            [["is_active", "season", "step"], ["is_active", "step"]],
            "is_active",
            "season",
            "step",
        )
        .agg(F.sum("level").alias("weight"), F.count("*").alias("examples"))
        .withColumn("factor", F.when(reaches_median, bucket_ratio))
        .groupBy("is_active", "season")
        .agg(F.min("factor").alias("factor"), F.sum("examples").alias("examples"))
    )
