"""Corpus pipeline: filter, deduplicate, decontaminate and pack raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.cut_benchmark_passages),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return each chunk's position in the packed sequences."""
    return stages.run_stages(spark, (stage for _, stage in STAGES), sf_dir)
