"""Cluster utilities for checkpointing intermediate results to shared storage and managing parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session in local mode may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, enabling column pruning and accurate size statistics.

    Iterative self-joins need accurate statistics. `checkpoint` retains the estimated size, which each
    self-join squares, until planning time is dominated by arithmetic on numbers with millions of digits.
    """
    return IterationCheckpointer().store(rows)


class IterationCheckpointer:
    """Materializes each iteration's state and deletes the previous state once the new one is written."""

    def __init__(self):
        self._own_folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the new state to Parquet and read it back. The previous state becomes unreadable."""
        spark = rows.sparkSession
        path = new_shared_path(rows.sparkSession, "table")
        rows.write.parquet(path)
        if self._own_folder:
            old_path = spark._jvm.org.apache.hadoop.fs.Path(self._own_folder)
            old_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(old_path, True)
        self._own_folder = path
        return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a session config value, unless it is already set."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scanned table if it has fewer partitions than the cluster has cores.

    Intended for tables whose rows are expensive to process, such as whole files and recurring rules.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)
