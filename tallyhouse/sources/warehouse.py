"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions: an overwrite that fails midway loses the table. Here every write goes to
a new directory, called a part, and becomes visible only once a small JSON commit file references it:

    <root>/<table>/part=<id>/bucket=3/xtn_month=2011-07-01/*.parquet
    <root>/_commits/0000000007.json

The commit maps each table partition to the parts that store it. Updates are copy-on-write: affected
partitions are rewritten and the others are left in place, so a read is always a plain scan.

A job that fails before committing has no visible effect and can safely be rerun. Files are never
overwritten or deleted, so concurrent readers are unaffected; `unused_parts` lists what a retention job
may remove. Only one job at a time may write to a warehouse.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.cluster import default_setting, materialize
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.folders import NULL_PARTITION, Folder

BUCKETS_SETTING = "spark.tallyhouse.buckets"

# Thresholds for writing without a shuffle: maximum open files per task and minimum average rows per file.
_OPEN_FILES, _FILE_ROWS = 96, 10_000

_BUCKET, _MONTH = "bucket", "xtn_month"
# A partition fragmented across this many parts is compacted on the next append.
_MAX_PARTS = 32
# Target number of rows per task in a merge.
_MERGE_ROW_THRESHOLD = 500_000


@dataclass(frozen=True)
class Table:
    """Storage layout of a table, shared by every job that writes it.

    Rows are hash-partitioned into buckets on the `bucket_by` column, and also by `xtn_month` if `by_month`
    is set. If `columns` declares a schema, rows are conformed to it, with missing columns set to null.
    """

    name: str
    bucket_by: str | None = None
    by_month: bool = False
    columns: str | None = None


class Warehouse:
    """A snapshot of the tables under `root` at the latest commit, plus later writes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        folder = Folder(spark, root)
        self.root = str(folder)
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._state = {"version": 0, "tables": {}, "marks": {}}
        if not folder.is_file() and (version := _find_latest_version(self._commits)):
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(version))
            )
        self._tables = self._state["tables"]

    def exists(self) -> bool:
        """Return whether the warehouse has at least one commit."""
        return self._state["version"] > 0

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return name in self._tables

    def read(self, name: str, slices: Sequence[object] | None = None) -> DataFrame:
        """Read a table, or only the given `slices` of a table written by `replace_slices`."""
        return self._scan(
            name,
            (
                self._partitions(name)
                if slices is None
                else (f"slice={value}" for value in slices)
            ),
        )

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns, scanning only the relevant partitions.

        `keys_df` is evaluated twice, so it should be cheap to recompute.
        """
        return null_safe_join(
            self._scan(table.name, self._touched(table, keys_df)),
            keys_df.distinct(),
            keys_df.columns,
            "semi",
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's current data directories."""
        return self._folders(name, self._partitions(name))

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker recorded by an earlier commit, such as the last batch applied."""
        return self._state["marks"].get(name, default)

    def replace(self, table: Table, df: DataFrame, is_cheap: bool = False) -> None:
        """Overwrite the table with `df`.

        This sets the table's bucket count: `spark.tallyhouse.buckets`, or one per cluster core by default.
        For a table also partitioned by month, that is the number of partitions per year.

        Set `is_cheap` if `df` is cheap to evaluate twice; the shuffle is then skipped when tasks can fill their own files.
        """
        buckets = int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )
        buckets = math.ceil(buckets / 12) if table.by_month else buckets
        df = _conform_to_schema(table, df)
        partition_cols = _get_partition_columns(table, buckets)
        if (
            is_cheap
            and partition_cols
            and _can_write_without_shuffle(df, partition_cols)
        ):
            # Concurrent output writers keep all of a task's files open, which also avoids a sort.
            with default_setting(
                df.sparkSession,
                "spark.sql.maxConcurrentOutputFileWriters",
                _OPEN_FILES + 1,
            ):
                partitions = self._write_part(
                    table.name, df.withColumns(partition_cols), list(partition_cols)
                )
        else:
            partitions = self._write(table.name, df, partition_cols)
        self._tables[table.name] = {
            "schema": df.schema.jsonValue(),
            "buckets": buckets,
            "partitions": partitions,
        }

    def replace_slices(
        self, name: str, df: DataFrame, column: str, values: Sequence[object]
    ) -> None:
        """Overwrite the partitions for the given `values` of `column`, clearing any that have no rows in `df`."""
        if len(values) == 1:
            part = _new_part_dir_name()
            partition = f"slice={values[0]}"
            df.write.parquet(f"{self.root}/{name}/{part}/{partition}")
            new_partitions = {partition: [part]}
        else:
            new_partitions = self._write(name, df, {"slice": F.col(column)})
        self._tables.setdefault(name, {"partitions": {}})[
            "schema"
        ] = df.schema.jsonValue()
        self._exchange(name, [f"slice={value}" for value in values], new_partitions)

    def replace_files(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Overwrite the table with files of any format, written by `write_fn` to the new directory passed to it."""
        part = _new_part_dir_name()
        write_fn(f"{self.root}/{name}/{part}")
        self._tables[name] = {"partitions": {"": [part]}}

    def append(self, table: Table, df: DataFrame, is_cheap: bool = False) -> None:
        """Append `df` to the table, creating the table with `replace` if it does not exist."""
        if not self.has(table.name):
            self.replace(table, df, is_cheap)
            return
        fragmented = [
            partition
            for partition, parts in self._partitions(table.name).items()
            if len(parts) >= _MAX_PARTS
        ]
        self._rewrite(
            table,
            fragmented,
            self._scan(table.name, fragmented).unionByName(
                _conform_to_schema(table, df)
            ),
        )

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `df`, replacing all existing rows with the same keys, and return the new rows materialized."""
        if not self.has(table.name):
            self.replace(table, df)
            return self.read(table.name)
        df = materialize(_conform_to_schema(table, df))
        if affected_partitions := self._touched(table, df.select(*keys)):
            unchanged_df = null_safe_join(
                self._scan(table.name, affected_partitions),
                df.select(*keys).distinct(),
                keys,
                "anti",
            )
            self._rewrite(table, affected_partitions, unchanged_df.unionByName(df))
        else:
            self.append(table, df)
        return df

    def merge(
        self,
        table: Table,
        changes_df: DataFrame,
        keys: Sequence[str],
        aggregations: Mapping[str, Column],
    ) -> None:
        """Merge `changes_df`, which should be cheap to recompute, into a table that has one row per key.

        `aggregations` maps each non-key column to an aggregate, which must leave a single row unchanged. Affected
        partitions are shuffled once, both to co-locate equal keys and to lay out the output files.
        """
        affected_partitions = self._touched(table, changes_df.select(*keys))
        schema = self._schema(table.name)
        partition_cols = _get_partition_columns(
            table, self._tables[table.name]["buckets"]
        )
        combined_df = self._scan(table.name, affected_partitions).unionByName(
            changes_df
        )
        group_cols = [
            *partition_cols,
            *(key for key in keys if key not in partition_cols),
        ]
        merged_df = (
            combined_df.withColumns(partition_cols)
            .repartitionByRange(
                combined_df.count() // _MERGE_ROW_THRESHOLD + 1, *group_cols
            )
            .groupBy(*group_cols)
            .agg(
                *(
                    agg_expr.cast(schema[name].dataType).alias(name)
                    for name, agg_expr in aggregations.items()
                )
            )
        )
        self._exchange(
            table.name,
            affected_partitions,
            self._write_part(table.name, merged_df, list(partition_cols)),
        )

    def forget(self, *tables: Table) -> None:
        """Drop the tables from the next commit without deleting their files."""
        for table in tables:
            self._tables.pop(table.name, None)

    def commit(self, marks: Mapping[str, Any] | None = None) -> None:
        """Atomically commit all pending writes together with the given progress markers."""
        self._state["marks"].update(marks or {})
        self._state["version"] += 1
        self._commits.create_text(
            _commit_file_name(self._state["version"]), json.dumps(self._state)
        )

    def unused_parts(self) -> list[str]:
        """List unreferenced part directories. They are safe to delete once no job is reading or writing."""
        referenced_parts = {
            part
            for name in self._tables
            for parts in self._partitions(name).values()
            for part in parts
        }
        return [
            f"{self.root}/{name}/{part}"
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
            for part in Folder(self.spark, f"{self.root}/{name}").names()
            if part.startswith("part=") and part not in referenced_parts
        ]

    def _partitions(self, name: str) -> dict[str, list[str]]:
        """Return the mapping from each partition's relative path to the parts that store it."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name!r}")
        return self._tables[name]["partitions"]

    def _folders(self, name: str, partitions: Iterable[str]) -> list[str]:
        manifest = self._partitions(name)
        return [
            f"{self.root}/{name}/{part}/{path}".rstrip("/")
            for path in partitions
            for part in manifest.get(path, ())
        ]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(self, name: str, partitions: Iterable[str]) -> DataFrame:
        folders = self._folders(name, partitions)
        schema = self._schema(name)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*folders).select(*schema.names)

    def _touched(self, table: Table, keys: DataFrame) -> list[str]:
        """Return the existing partitions that may contain these keys. Collects at most one row per partition."""
        manifest = self._partitions(table.name)
        path_exprs = {
            name: F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(NULL_PARTITION)),
            )
            for name, value in _get_partition_columns(
                table, self._tables[table.name]["buckets"]
            ).items()
            if (table.bucket_by if name == _BUCKET else name) in keys.columns
        }
        requested = {
            tuple(row) for row in keys.select(*path_exprs.values()).distinct().collect()
        }
        return [
            path
            for path in manifest
            if tuple(
                segment
                for segment in path.split("/")
                if _parse_partition_column(segment) in path_exprs
            )
            in requested
        ]

    def _rewrite(
        self, table: Table, old_partitions: Iterable[str], df: DataFrame
    ) -> None:
        conformed_df = df.to(self._schema(table.name).toNullable())
        partition_cols = _get_partition_columns(
            table, self._tables[table.name]["buckets"]
        )
        self._exchange(
            table.name,
            old_partitions,
            self._write(table.name, conformed_df, partition_cols),
        )

    def _exchange(
        self,
        name: str,
        old_partitions: Iterable[str],
        new_partitions: Mapping[str, list[str]],
    ) -> None:
        manifest = self._partitions(name)
        for partition in old_partitions:
            manifest.pop(partition, None)
        for partition, parts in new_partitions.items():
            manifest.setdefault(partition, []).extend(parts)

    def _write(
        self, name: str, df: DataFrame, partition_cols: Mapping[str, Column]
    ) -> dict[str, list[str]]:
        """Rebalance `df` by its partition columns and write it as a new part."""
        if partition_cols:
            df = df.withColumns(dict(partition_cols)).hint("rebalance", *partition_cols)
        return self._write_part(name, df, list(partition_cols))

    def _write_part(
        self, name: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> dict[str, list[str]]:
        """Write a new part and return the partitions it contains."""
        part, partitions = _new_part_dir_name(), [""]
        folder = f"{self.root}/{name}/{part}"
        df.write.partitionBy(*partition_cols).parquet(folder)
        for column in partition_cols:
            children = (
                (parent, child)
                for parent in partitions
                for child in Folder(self.spark, folder + parent).names()
            )
            partitions = [
                f"{parent}/{child}"
                for parent, child in children
                if _parse_partition_column(child) == column
            ]
        return {partition.lstrip("/"): [part] for partition in partitions}


def resolve_source_path(spark: SparkSession, source: str, name: str) -> str:
    """Return the directory of table `name` if `source` is a warehouse, otherwise `source` itself."""
    warehouse = Warehouse(spark, source)
    return warehouse.folders(name)[0] if warehouse.exists() else source


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df if table.columns is None else df.to(StructType.fromDDL(table.columns))


def _get_partition_columns(table: Table, buckets: int) -> dict[str, Column]:
    bucket = (
        {_BUCKET: F.pmod(F.xxhash64(F.col(table.bucket_by).cast("bigint")), buckets)}
        if table.bucket_by
        else {}
    )
    return bucket | ({_MONTH: F.col(_MONTH)} if table.by_month else {})


def _can_write_without_shuffle(
    df: DataFrame, partition_cols: Mapping[str, Column]
) -> bool:
    """Return whether writing without a shuffle would meet the open-file and rows-per-file thresholds."""
    files_df = df.select(
        F.spark_partition_id().alias("task"),
        F.struct(*partition_cols.values()).alias("partition"),
    )
    task_stats_df = files_df.groupBy("task").agg(
        F.count_distinct("partition").alias("files"), F.count("*").alias("rows")
    )
    return bool(
        task_stats_df.agg(
            (F.max("files") <= _OPEN_FILES)
            & (F.sum("rows") >= _FILE_ROWS * F.sum("files"))
        ).first()[0]
    )


def _parse_partition_column(segment: str) -> str:
    return segment.partition("=")[0]


def _new_part_dir_name() -> str:
    return f"part={uuid.uuid4()}"


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(commits: Folder) -> int:
    """Binary-search the contiguous versions for the latest, to avoid listing a long-running stream's commits."""

    def is_missing(version: int) -> bool:
        return not commits.has(_commit_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
