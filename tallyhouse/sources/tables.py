"""Read the Parquet input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources.folders import Folder


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema declared for `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files arriving at `path` using the schema declared for `table_name`."""
    if Folder(spark, path).is_file():
        # The streaming file source requires a directory or glob, so wrap a single file name in a glob pattern.
        parent, slash, file_name = path.rpartition("/")
        path = f"{parent}{slash}{{{file_name}}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, table_name), table_name)
