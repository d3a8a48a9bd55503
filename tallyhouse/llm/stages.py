"""Pipeline stages from raw documents to packed sequences. Each stage consumes the previous stage's output."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.quality_classifier import score_quality
from tallyhouse.llm.queries import build_packing_plan, train_quality_model, read
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tasks import store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Output columns of every stage except the last. Other columns are dropped, and empty input gives empty output.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `data_dir`.

    Rows are scored independently, even with null or duplicate ids. Null text is treated as an empty string.
    """
    scored_df = score_quality(
        docs.select(*DOCUMENT_COLUMNS), train_quality_model(spark, data_dir)
    )
    return scored_df.filter(F.col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group.

    Rows with no words or a null id are always kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and drop documents whose words are all removed.

    Rows with no words or a null id pass through unchanged. Rows that share an id are deduplicated.
    """
    return _apply_cleaned_text(
        remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)),
        F.col("text"),
        F.col("n_removed"),
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark in `data_dir`, and drop documents whose words are all removed.

    Rows are processed independently, even with null or duplicate ids. Rows with no words pass through unchanged.
    """
    decontaminated_df = decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read(spark, data_dir, "benchmark")
    )
    return _apply_cleaned_text(decontaminated_df, F.col("clean_text"), F.col("n_hit"))


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize each row and pack its pieces into sequences. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in `data_dir`, materialising each result as Parquet in the shared directory."""
    df = read(spark, data_dir, "documents")
    for stage in stages:
        df = store(stage(spark, df, data_dir))
    return df


def _apply_cleaned_text(
    docs: DataFrame, cleaned_text: Column, n_removed: Column
) -> DataFrame:
    n_chars = F.when(n_removed > 0, F.length(cleaned_text)).otherwise(F.col("n_chars"))
    filtered_df = docs.filter((n_removed == 0) | (n_removed < F.col("n_words")))
    return filtered_df.withColumns({"text": cleaned_text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )
