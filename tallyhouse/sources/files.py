"""Readers for collections of text files: journals, CSV exports and rule files.

Supported sources:

* a Parquet table, whose path ends in `.parquet`, with one row per file and its text in `body`;
* an archive: a folder of files with a Parquet table `_catalog` that has the same columns, except
  for a relative `path` in place of `body`;
* a warehouse to which a job has written such files;
* any other folder, or a single file. The book ID comes from the nearest ancestor folder named `book_id=N`
  and defaults to 0. A file's modification time is used as its version.
  All files are included regardless of name, except Hadoop marker files.

Files of any size are read as raw bytes: they are not decompressed, and byte order marks are not stripped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.cluster import checkpoint, get_shuffle_partitions, ensure_parallelism
from tallyhouse.functions.columns import ColumnOrName, is_true
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sources import storage
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import read_parquet
from tallyhouse.sources.warehouse import resolve_source_path

CATALOG_DIR = "_catalog"

LARGE_FILE_SETTING = "spark.tallyhouse.largeFileBytes"
_DEFAULT_LARGE_FILE_BYTES = 16 * 2**20
_LINES_PER_BLOCK = 50_000
_BYTES_PER_TASK = 64 * 2**20
# Maximum number of IDs (32 MB) to broadcast when filtering a table of files.
_MAX_BROADCAST_IDS = 4_000_000
# Matches Spark part file names, capturing the UUID shared by all files of one write.
_PART_FILE_PATTERN = r"(?<![^/])part-[0-9]+-([0-9a-f-]{36})[^/]*\z"


@dataclass(frozen=True)
class FileKind:
    """A file type: its table, its ID column and how it can be split.

    If `has_lines` is set, it can be read line by line. If `has_parts` is set, the part files of one Spark write
    in one folder are treated as a single logical file, which is accepted or rejected as a unit.
    """

    table: str
    id: str
    has_lines: bool = True
    has_parts: bool = False

    @property
    def columns(self) -> list[str]:
        """The names of the file metadata columns."""
        return [
            name
            for name in StructType.fromDDL(TABLE_SCHEMAS[self.table]).names
            if name != "body"
        ]


JOURNALS = FileKind("journal_files", "file_id")
CSV_EXPORTS = FileKind("csv_exports", "export_id", has_parts=True)
RULE_FILES = FileKind("rule_files", "rule_file_id", has_lines=False)


@dataclass(frozen=True)
class TextFiles:
    """Metadata and contents of a collection of text files.

    `catalog` holds the metadata of every file. Files in `whole` are read unsplit, either from a table's `body` or
    from their `uri` across `tasks` partitions. Large files are read in parallel blocks and appear in `lines` instead,
    with each line's file `part` and that part's `file_size` in bytes; `block` and `position` define the line order.
    Large files that cannot be split by line are held separately in `bulky`, which is read like `whole`.
    """

    kind: FileKind
    catalog: DataFrame
    whole: DataFrame
    lines: DataFrame | None = None
    tasks: int | None = None
    bulky: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame, kind: FileKind) -> TextFiles:
        """Create a collection from a table with file contents in its `body` column."""
        file_size = F.octet_length("body").alias("file_size")
        is_large = is_true(file_size > _get_large_file_threshold(table.sparkSession))
        if table.filter(is_large).count() == 0:
            return cls(kind, table.drop("body"), ensure_parallelism(table))
        if not kind.has_lines:
            return cls(
                kind,
                table.drop("body"),
                ensure_parallelism(table.filter(~is_large)),
                bulky=table.filter(is_large),
            )
        lines = _split_lines(F.regexp_replace("body", r"\n\z", ""))
        numbered_lines = table.filter(is_large).select(
            *kind.columns, F.lit(0).alias("part"), file_size, lines
        )
        blocks = numbered_lines.withColumn(
            "block", F.floor(F.col("position") / _LINES_PER_BLOCK)
        )
        rebalanced_lines = checkpoint(blocks.hint("rebalance", kind.id, "block"))
        return cls(
            kind,
            table.drop("body"),
            ensure_parallelism(table.filter(~is_large)),
            rebalanced_lines,
        )

    @property
    def bodies(self) -> DataFrame:
        """The unsplit files, with their text in `body`. Each file is read by the task that parses it."""
        if self.tasks is None:
            return self.whole
        contents = storage.with_contents(self.whole.repartition(self.tasks, "uri"))
        return contents.select(
            *self.kind.columns, F.col("content").cast("string").alias("body")
        )

    def pieces(
        self, split_fn: Callable[[DataFrame], DataFrame], *keys: str
    ) -> DataFrame:
        """Split all bodies into rows with `split_fn`, repartitioning rows from `bulky` by `keys` for later stages."""
        if self.bulky is None:
            return split_fn(self.bodies)
        large_file_rows = split_fn(replace(self, whole=self.bulky).bodies)
        return split_fn(self.bodies).unionByName(
            large_file_rows.repartition(
                get_shuffle_partitions(large_file_rows.sparkSession), *keys
            )
        )

    def only(self, selected_files: DataFrame) -> TextFiles:
        """Filter to the IDs in `selected_files`, which should be cheap to evaluate. Other files are not parsed."""
        ids = selected_files.select(self.kind.id)
        if self.tasks is None and ids.count() <= _MAX_BROADCAST_IDS:
            ids = F.broadcast(ids)
        tables = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        return replace(
            self,
            **{
                name: null_safe_join(df, ids, ids.columns, "semi")
                for name, df in tables.items()
            },
        )


def read_files(spark: SparkSession, source: str, kind: FileKind) -> TextFiles:
    """Read the files in a source. A file that is listed but missing or empty has a null body."""
    if source.rstrip("/").endswith(".parquet"):
        return TextFiles.of(read_parquet(spark, source, kind.table), kind)
    folder = Folder(spark, resolve_source_path(spark, source, kind.table))
    if not folder.exists():
        raise FileNotFoundError(str(folder))
    files = checkpoint(
        _read_catalog(folder, kind)
        if folder.has(CATALOG_DIR)
        else _infer_catalog(folder, kind)
    )
    total_bytes, max_file_bytes = files.agg(
        F.zeroifnull(F.sum("file_size")), F.zeroifnull(F.max("file_size"))
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BYTES_PER_TASK)
    )
    threshold = _get_large_file_threshold(spark)
    catalog = (
        files.select(*kind.columns).distinct()
        if kind.has_parts
        else files.select(*kind.columns)
    )
    if max_file_bytes <= threshold:
        return TextFiles(kind, catalog, files, None, num_tasks)

    is_large = is_true(F.col("file_size") > threshold)
    if not kind.has_lines:
        return TextFiles(
            kind,
            catalog,
            files.filter(~is_large),
            None,
            num_tasks,
            bulky=files.filter(is_large),
        )
    blocks = (
        files.filter(is_large)
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(threshold))),
        )
        .withColumn("block_end", F.col("block") + threshold)
        .repartition(num_tasks, "uri", "block")
    )
    part = F.xxhash64("uri").alias("part")
    lines = _split_lines(F.col("content").cast("string"))
    numbered_lines = storage.with_lines(blocks).select(
        *kind.columns, part, "file_size", "block", lines
    )
    return TextFiles(kind, catalog, files.filter(~is_large), numbered_lines, num_tasks)


def extract_book_id(path: ColumnOrName) -> Column:
    """Extract the book ID from the innermost `book_id=N` folder in a path, defaulting to 0."""
    book_id = F.regexp_extract(path, r"(?s)\A.*/book_id=(-?[0-9]+)/", 1)
    return F.coalesce(F.nullif(book_id, F.lit("")).cast("bigint"), F.lit(0))


def _get_large_file_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_FILE_SETTING, str(_DEFAULT_LARGE_FILE_BYTES)))


def _split_lines(text: Column) -> Column:
    return F.posexplode(F.split(text, "\n")).alias("position", "line")


def _read_catalog(folder: Folder, kind: FileKind) -> DataFrame:
    """Read file metadata from an archive's catalog."""
    catalog = folder.spark.read.schema(
        f"{TABLE_SCHEMAS[kind.table]}, path string"
    ).parquet(f"{folder}/{CATALOG_DIR}/*")
    return storage.with_file_sizes(
        ensure_parallelism(
            catalog.select(
                *kind.columns, F.concat(F.lit(f"{folder}/"), "path").alias("uri")
            )
        )
    )


def _infer_catalog(folder: Folder, kind: FileKind) -> DataFrame:
    """Infer file metadata from paths and modification times for a folder without a catalog."""
    root = str(folder).rpartition("/")[0] if folder.is_file() else str(folder)
    files = storage.list_files(folder).withColumn(
        "path", F.substr("uri", F.lit(len(root) + 2))
    )
    if kind.has_parts:
        parts = checkpoint(
            files.withColumn("path", F.regexp_replace("path", _PART_FILE_PATTERN, "$1"))
        )
        last_modified = parts.groupBy("path").agg(F.max("modified").alias("modified"))
        # Force a sort-merge join: the listing expands from one row, so Spark always estimates it as tiny.
        files = null_safe_join(
            parts.drop("modified"), last_modified.hint("merge"), ["path"]
        )
    modified_utc = F.timestamp_add(
        "microsecond", F.col("modified"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    metadata_columns = {
        kind.id: F.xxhash64(extract_book_id("uri"), "path", "modified"),
        "book_id": extract_book_id("uri"),
        "file_name": F.col("path"),
        "saved_at": modified_utc,
        "exported_at": modified_utc,
    }
    return files.select(
        "uri",
        "file_size",
        *(metadata_columns[name].alias(name) for name in kind.columns),
    )


def add_running_totals(
    lines: DataFrame, file_keys: Sequence[str], **counts: Column
) -> DataFrame:
    """Add a per-file running total of each count to the lines of large files, including the current line.

    Each block is summed independently and then offset by the totals of the preceding blocks.
    """
    block_keys = [*file_keys, "block"]
    preceding_blocks_window = (
        Window.partitionBy(*file_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*block_keys).orderBy("position")
    lines_with_counts = lines.withColumns(counts)
    offsets = (
        lines_with_counts.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(
            *block_keys,
            F.struct(
                *(
                    F.sum(name).over(preceding_blocks_window).alias(name)
                    for name in counts
                )
            ).alias("offset"),
        )
    )
    running_totals = {
        name: F.zeroifnull(f"offset.{name}") + F.sum(name).over(block_window)
        for name in counts
    }
    return (
        lines_with_counts.join(offsets, block_keys)
        .withColumns(running_totals)
        .drop("offset")
    )


def concat_ordered_lines(condition: Column | None = None) -> Column:
    """Return an aggregate expression that joins the lines matching `condition` with line feeds, in file order."""
    line = F.struct("block", "position", "line")
    return F.array_join(
        F.sort_array(
            F.collect_list(line if condition is None else F.when(condition, line))
        )["line"],
        "\n",
    )
