"""Predicts which asset accounts will be overdrawn, using logistic regression trained on earlier quarters.

Each training example is a snapshot of an account at the start of a past quarter. The features compare its
opening balance with its drawdowns over the prior year; the label is whether it was overdrawn that quarter.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.columns import evaluated_once
from tallyhouse.functions.dates import Month, first_day, month_number
from tallyhouse.functions.money import sum_amounts, total
from tallyhouse.operators.balances import ACCOUNT_KEYS, daily_asset_balances
from tallyhouse.operators.filters import filter_as_of

# Floating-point sums vary slightly with task order, so round the weights to keep results deterministic.
_WEIGHT_DECIMALS = 3


def predict_overdrafts(postings: DataFrame, month: Month) -> DataFrame:
    """Predict the three-month overdraft `risk` of each account that starts `month` with a non-negative balance.

    Only earlier postings are used for training. `overdrawn` is the actual outcome, based on the available postings.
    """
    examples = checkpoint(_build_examples(postings, first_day(month)))
    risk = _fit_risk_model(examples.filter(F.col("start") < 0))
    return examples.filter(F.col("start") == 0).select(
        *ACCOUNT_KEYS, "balance", "overdrawn", risk.alias("risk")
    )


def _build_examples(postings: DataFrame, month: Month) -> DataFrame:
    """Build one example per account and `start` quarter (relative to `month`) with a non-negative opening balance."""
    quarter = F.floor((month_number("xtn_date") - month_number(F.lit(month))) / 3)
    opening_balance = F.max_by("balance", "xtn_date") - total()
    accounts = (
        daily_asset_balances(filter_as_of(postings, first_day(month, 2)))
        .groupBy(*ACCOUNT_KEYS, quarter.alias("quarter"))
        .agg(
            total().alias("change"),
            F.min("balance").cast("double").alias("lowest"),
            F.greatest(opening_balance - F.min("balance"), F.lit(0))
            .cast("double")
            .alias("dip"),
            F.count_if(F.col("amount") < 0).alias("paying_days"),
        )
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.collect_list(
                F.struct("quarter", "change", "lowest", "dip", "paying_days")
            ).alias("quarters")
        )
    )

    def filter_quarters(min_offset: int | None, max_offset: int) -> Column:
        def is_in_range(stats: Column) -> Column:
            offset = stats["quarter"] - F.col("start")
            return (
                offset <= max_offset
                if min_offset is None
                else offset.between(min_offset, max_offset)
            )

        return F.filter("quarters", is_in_range)

    return (
        accounts.withColumn(
            "start", F.explode(F.sequence(F.array_min("quarters.quarter"), F.lit(0)))
        )
        .withColumn("past", evaluated_once(filter_quarters(None, -1)))
        .withColumns(
            {
                "balance": sum_amounts("past.change"),
                "year": filter_quarters(-4, -1),
                "last": filter_quarters(-1, -1),
            }
        )
        .filter((F.size("past") > 0) & (F.col("balance") >= 0))
        .select(
            *ACCOUNT_KEYS,
            "start",
            "balance",
            F.exists(filter_quarters(0, 0), lambda stats: stats["lowest"] < 0).alias(
                "overdrawn"
            ),
            F.array(*_features()).alias("features"),
        )
    )


def _features() -> list[Column]:
    balance = F.col("balance").cast("double")

    def max_or_zero(array_col: str) -> Column:
        return F.zeroifnull(F.array_max(array_col))

    def scale_by_balance(amount: Column) -> Column:
        return amount / (F.abs(amount) + balance + 1)

    return [
        F.log1p(balance),
        scale_by_balance(max_or_zero("year.dip")),
        scale_by_balance(max_or_zero("last.dip")),
        scale_by_balance(sum_amounts("year.change").cast("double") / 4),
        F.log1p(max_or_zero("last.paying_days")),
        F.exists("year", lambda stats: stats["lowest"] < 0).cast("double"),
    ]


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return the risk as an expression over `features`, or a constant if there is only one class."""
    num_examples, num_overdrafts = examples.agg(
        F.count("*"), F.count_if("overdrawn")
    ).first()
    if num_overdrafts in (0, num_examples):
        return F.lit(num_overdrafts / (num_examples + 1))
    label = F.col("overdrawn").cast("double")
    training_data = examples.select(
        label.alias("label"), array_to_vector("features").alias("features")
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(training_data)
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    logit = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-logit))
