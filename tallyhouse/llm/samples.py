"""Deterministic, size-limited sampling for model training, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import columns_except

# Safety margin of five standard errors above the `approx_count_distinct` estimate.
_SKETCH_MARGIN = 1.25


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, returning all of them if they fit within the limit."""
    row_hash = F.xxhash64(*df.columns)
    # Duplicate rows share a hash, so counting them would make the sampling rate too low.
    (n_distinct,) = df.agg(
        F.least(
            F.count("*"), F.ceil(F.approx_count_distinct(row_hash) * _SKETCH_MARGIN)
        )
    ).first()
    # Downsample first; otherwise every task would send `max_rows` rows to the task that applies the final limit.
    candidates_df = df.filter(
        F.pmod(row_hash, F.lit(max(n_distinct, 1))) < 2 * max_rows
    )
    return candidates_df.distinct().orderBy(row_hash).limit(max_rows)


def sample_documents(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows of `labels`, join them to their documents and deduplicate by `doc_id`.

    The sampled labels are broadcast, so texts outside the sample are never shuffled.
    """
    joined_df = docs.join(
        F.broadcast(bounded_sample(labels.dropna(), max_rows)), "doc_id"
    )
    deduped_df = joined_df.groupBy("doc_id").agg(
        F.max(F.struct(*columns_except(joined_df, ["doc_id"]))).alias("row")
    )
    return deduped_df.select("doc_id", "row.*")


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for the rows where `label_col` is 0 or 1."""
    return labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
