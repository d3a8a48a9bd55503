"""Skew-tolerant running sums, ranks and lags within groups of any size.

A window sends all rows of a group to one task. That is fine where the calendar bounds the group,
such as the months of an account, but not where one book may hold a third of all postings. These
operators use a plain window for regular groups and range-partition each hot group to process it
in parallel, offsetting each range by the aggregate of the earlier ones. Both paths give the same rows.

A group is hot above `spark.tallyhouse.hotGroupRows` rows. Detecting hot groups eagerly runs a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, get_shuffle_partitions
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.joins import null_safe_join

HOT_GROUP_SETTING = "spark.tallyhouse.hotGroupRows"
_HOT_GROUP_ROWS = 200_000


def get_latest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest `order_by`. Only one row per group and partition is shuffled."""
    return get_first_per_group(df, group_by, [F.desc(name) for name in order_by])


def get_first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each group's first row in sort order. Only one row per group and partition is shuffled."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including rows tied with the current row."""
    return _add_running_aggregate(
        df, group_by, order_by, output_col, F.sum(value), F.sum, value, inclusive=True
    )


def rank_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's 1-based rank within its group. Tied rows share a rank and leave a gap after it."""
    ranked = _add_running_aggregate(
        df,
        group_by,
        order_by,
        output_col,
        F.rank(),
        F.sum,
        F.lit(1),
        inclusive=False,
        start=F.lit(1),
    )
    return ranked.withColumn(output_col, F.col(output_col).cast("bigint"))


def add_previous_key(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the `order_by` columns of the group's previous row as a struct. `order_by` must have no ties."""
    sort_key = F.struct(*order_by)
    return _add_running_aggregate(
        df,
        group_by,
        order_by,
        output_col,
        F.lag(sort_key),
        F.max,
        sort_key,
        inclusive=False,
    )


def split_hot_groups(
    df: DataFrame, group_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into the rows of regular groups and the rows of hot groups (None if there are none).

    The number of hot groups is capped at the shuffle partition count, so their keys are safe to
    broadcast. A group excluded by this cap is no larger than an average partition.
    """
    threshold = int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(_HOT_GROUP_ROWS)))
    sizes = (
        df.groupBy(*group_by)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > threshold)
    )
    hot_keys = checkpoint(
        sizes.orderBy(F.desc("_rows"))
        .limit(get_shuffle_partitions(df.sparkSession))
        .select(*group_by)
    )
    if hot_keys.isEmpty():
        return df, None
    return null_safe_join(df, F.broadcast(hot_keys), group_by, "anti"), null_safe_join(
        df, F.broadcast(hot_keys), group_by, "semi"
    )


def _add_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    window_function: Column,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    inclusive: bool,
    start: Column | None = None,
) -> DataFrame:
    """Apply `window_function` to regular groups, and the equivalent running `agg_func` of `value` to hot groups."""
    window_expr = window_function.over(Window.partitionBy(*group_by).orderBy(*order_by))
    regular_df, hot_df = split_hot_groups(df, group_by)
    if hot_df is None:
        return regular_df.withColumn(output_col, window_expr)
    # Pre-aggregate tied rows so that a heavily duplicated sort key cannot skew a range partition.
    preaggregated = hot_df.groupBy(*group_by, *order_by).agg(
        agg_func(value).alias(output_col)
    )
    cumulative = _running_aggregate_by_range(
        preaggregated, group_by, order_by, output_col, agg_func, inclusive
    )
    if start is not None:
        cumulative = cumulative.withColumn(
            output_col, F.coalesce(F.col(output_col) + start, start)
        )
    # Use a sort-merge join: both sides are large, regardless of their estimated size.
    return regular_df.withColumn(output_col, window_expr).unionByName(
        null_safe_join(hot_df, cumulative.hint("merge"), [*group_by, *order_by])
    )


def _running_aggregate_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    agg_func: Callable[[ColumnOrName], Column],
    inclusive: bool,
) -> DataFrame:
    """Replace `value_col` with its running aggregate, with no task holding more than one range of a group."""
    # Range boundaries are sampled, so checkpoint the partitions before reading them twice.
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_by, *order_by
    )
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))

    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_ranges),
                "_is_step": F.lit(False),
            }
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy("_is_step", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        partitioned.withColumn("_is_step", F.lit(True))
        .unionByName(offsets, allowMissingColumns=True)
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter("_is_step")
        .select(*group_by, *order_by, value_col)
    )
