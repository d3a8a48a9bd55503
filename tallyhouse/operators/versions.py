"""Differences between successive versions of a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.operators.filters import with_values
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordered import add_previous_key


def diff_versions(
    df: DataFrame,
    versions: DataFrame,
    version_col: str,
    partition_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return the distinct rows whose occurrence count changed from the previous version.

    `versions` has one row per id in `version_col`. Versions with the same `partition_cols` are ordered by
    `time_col`, then id. `df` also contains `version_col`, and all its other columns are compared.
    """
    version_pairs = add_previous_key(
        checkpoint(versions), partition_cols, [time_col, version_col], "previous"
    )
    # Every version is the newer side of at most one comparison and the older side of at most one.
    comparison_sides = with_values(version_pairs, "previous").select(
        F.col(version_col).alias("newer"),
        F.col("previous")[version_col].alias(f"previous_{version_col}"),
        F.explode(F.array(version_col, f"previous.{version_col}")).alias(version_col),
    )
    is_newer = F.col(version_col) == F.col("newer")
    return (
        null_safe_join(df, comparison_sides, [version_col])
        .groupBy("newer", f"previous_{version_col}", *df.drop(version_col).columns)
        .agg(
            F.count_if(~is_newer).alias("copies_before"),
            F.count_if(is_newer).alias("copies_after"),
        )
        .filter(F.col("copies_before") != F.col("copies_after"))
        .withColumnRenamed("newer", version_col)
    )
