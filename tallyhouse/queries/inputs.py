"""Helpers for reading common query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import ensure_parallelism
from tallyhouse.config import BOOK
from tallyhouse.operators.derived import enrich_postings
from tallyhouse.sources.tables import read_table


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw postings table."""
    return read_table(spark, data_dir, "postings")


def enriched(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read and enrich the postings, retaining any `extra_columns`."""
    return enrich_postings(postings(spark, data_dir), keep=(*BOOK, *extra_columns))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recurring rules, partitioned for parallel expansion."""
    return ensure_parallelism(read_table(spark, data_dir, "schedule_rules"))
