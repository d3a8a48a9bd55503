"""Exact and approximate quantiles per group. Both return values that occur in the group, without interpolation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.columns import any_of
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import running_sum

# Maps each output column name to the fraction of values at or below its quantile.
QuantileProbabilities = Mapping[str, float]

# The relative rank error of an approximate quantile is at most 1 / _ACCURACY.
_ACCURACY = 10_000
# The sketch stores doubles, which lose cent precision beyond this value.
_MAX_SKETCH_VALUE = 10**13


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: QuantileProbabilities,
    weight_col: str | None = None,
) -> DataFrame:
    """Return, for each probability, the smallest value with at least that fraction of its group at or below it.

    Values are counted rather than collected, so groups can be any size. `weight_col` holds optional frequency weights.
    """
    counts = checkpoint(
        with_values(df, value_col)
        .groupBy(*group_by, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("_copies"))
    )
    sizes = counts.groupBy(*group_by).agg(F.sum("_copies").alias("_size"))
    ranked = null_safe_join(
        running_sum(counts, group_by, [value_col], "_copies", "_through"),
        sizes,
        group_by,
    )

    def quantile(p: float) -> Column:
        return F.min(
            F.when(
                F.col("_through") >= F.col("_size") * F.lit(Decimal(str(p))),
                F.col(value_col),
            )
        )

    return ranked.groupBy(*group_by).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def sketched_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    quantiles_by_col: Mapping[str, QuantileProbabilities],
    *aggregates: Column,
) -> DataFrame:
    """Compute approximate quantiles of decimal columns, along with any other `aggregates`, in one pass.

    Groups with values too large for the sketch fall back to exact quantiles in a second pass.
    """
    estimates = [
        F.percentile_approx(value_col, list(probabilities.values()), _ACCURACY)[
            index
        ].alias(name)
        for value_col, probabilities in quantiles_by_col.items()
        for index, name in enumerate(probabilities)
    ]
    exceeds_limit = (
        F.count_if(
            any_of(
                F.abs(value_col) >= _MAX_SKETCH_VALUE for value_col in quantiles_by_col
            )
        )
        > 0
    )
    approx_df = checkpoint(
        df.groupBy(*group_by).agg(
            *aggregates, *estimates, exceeds_limit.alias("_too_large")
        )
    )
    fallback_df = approx_df.filter("_too_large")
    if fallback_df.isEmpty():
        return approx_df.drop("_too_large")
    fallback_input = null_safe_join(df, fallback_df, group_by, "semi")
    for value_col, probabilities in quantiles_by_col.items():
        fallback_df = null_safe_join(
            fallback_df.drop(*probabilities),
            exact_quantiles(fallback_input, group_by, value_col, probabilities),
            group_by,
            "left",
        )
    return (
        approx_df.filter(~F.col("_too_large"))
        .unionByName(fallback_df)
        .drop("_too_large")
    )
