"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import new_shared_path
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.near_dedup import find_near_duplicate_groups
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tokens import tokenize_into_pieces
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, filter_urls
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.sources.tables import table_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# The vocabulary file, relative to TOKENIZER_DIR, and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to a tree model trained on the pages that match a rule."""
    return filter_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared directory and read the records back."""
    warc_dir = new_shared_path(spark, "warc")
    write_warc(read(spark, data_dir, "pages"), warc_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )
    return read_warc(spark, warc_dir).select(*columns)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the isolation forest."""
    result_df = apply_quality_rules(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return result_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The `held_out` fold (20%) is excluded from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4096-token sequences."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    return decontaminate(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` fold (25%) is excluded from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The `held_out` fold (20%) is excluded from training."""
    scored_df = score_quality(
        read(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on an 80% split of the labels, with log2-bucketed `n_chars` as metadata."""
    labels = read(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_quality_model(
        read(spark, data_dir, "documents"),
        labels,
        metadata=[F.floor(F.log2("n_chars"))],
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and pack their pieces, replacing each piece's token ids with a checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, END_ID)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet corpus table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
