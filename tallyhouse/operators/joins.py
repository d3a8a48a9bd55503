"""Join and union helpers that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of

# Up to this many patterns, testing each against every text is cheaper than joining on the text's substrings.
_MAX_DIRECT_MATCH_PATTERNS = 64
# Row limit for broadcasting, assuming narrow rows of a few numeric columns.
_MAX_BROADCAST_ROWS = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The join keys appear once in the result.

    Also use this join when a key may be skewed. Adaptive query execution splits a skewed partition
    only if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. A null-safe join always gets its own shuffles, so both conditions hold.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` is small and broadcasting is enabled, otherwise a sort-merge join.

    `df` should be narrow and cheap to count. Either hint keeps Spark from broadcasting the other side,
    whose size estimate may be far too low because it ignores the rows added by exploding.
    """
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df.hint(
        "broadcast"
        if broadcast_enabled and df.count() <= _MAX_BROADCAST_ROWS
        else "merge"
    )


def join_on_substring(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_col: str,
    pattern_col: str,
    max_direct_patterns: int = _MAX_DIRECT_MATCH_PATTERNS,
) -> DataFrame:
    """Join rows on `keys` where the right side's `pattern_col` is a substring of the left side's `text_col`.

    For keys with at most `max_direct_patterns` patterns, every pattern is tested against every text. For other
    keys, each text's substrings are equi-joined to the patterns, which avoids a cross product of texts and patterns.
    """
    pattern_lengths = right.groupBy(*keys).agg(
        F.when(
            F.count("*") > max_direct_patterns, F.collect_set(F.length(pattern_col))
        ).alias("_lengths")
    )
    texts = null_safe_join(left, pattern_lengths, keys).withColumn(
        "_probe", F.explode_outer(_substrings(text_col, "_lengths"))
    )
    patterns = null_safe_join(right, pattern_lengths, keys).withColumn(
        "_probe", F.when(F.col("_lengths").isNotNull(), F.col(pattern_col))
    )
    candidates = null_safe_join(
        texts.drop("_lengths"), patterns.drop("_lengths"), [*keys, "_probe"]
    )
    return candidates.filter(F.contains(text_col, pattern_col)).drop("_probe")


def _substrings(text_col: str, lengths_col: str) -> Column:
    """Return the distinct substrings of `text_col` for each length in `lengths_col`."""
    text_length = F.length(text_col)

    def substrings_of_length(length: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), text_length - length + 1),
            lambda start: F.substr(text_col, start, length),
        )

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.filter(lengths_col, lambda length: length <= text_length),
                substrings_of_length,
            )
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. Grouping the result can replace outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
