"""List, read and write raw files on the executors.

Spark's built-in readers skip names starting with `_` or `.`, decompress by extension, strip byte order marks
and cannot take their input paths from a DataFrame. These helpers take a DataFrame with one `uri` per file
and operate on raw bytes. They only perform I/O; all parsing is done in Spark.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.batches import group_batches_by_key
from tallyhouse.sources.folders import NULL_PARTITION, Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Success markers, checksums and temporary directories that Hadoop writers leave alongside data files.
_MARKER_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:_SUCCESS\Z|\.[^/]*\.crc\Z|_temporary(?:/|\Z))"
)
_URI_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_LISTING_SCHEMA = "uri string, file_size long, modified long"
# Directories up to this depth are repartitioned across tasks; deeper ones are listed by the task that found them.
_DISTRIBUTED_LISTING_DEPTH = 2
# A Python worker holds several copies of each batch of file contents and retains that memory until it exits.
BATCH_BYTES = 2 * 2**20
_BATCH_ROWS = 10_000
_STEP_BYTES = 64 * 2**10


class Storage:
    """Resolves Hadoop-style URIs, caching one connection per file system."""

    def __init__(self):
        self._roots: dict[tuple, tuple[FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Return the file system for `uri` and the path within it."""
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
        if (scheme, authority) not in self._roots:
            self._roots[scheme, authority] = FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{authority}/"
            )
        fs, root = self._roots[scheme, authority]
        return fs, root.rstrip("/") + path


def list_files(folder: Folder) -> DataFrame:
    """Return `uri`, `file_size` and `modified` (in microseconds) for a file, or recursively for a directory's files."""
    spark = folder.spark
    num_partitions = folder.spark.sparkContext.defaultParallelism
    listing = spark.createDataFrame(
        pa.Table.from_pylist(
            [{"uri": str(folder)}], _ddl_to_arrow_schema(_LISTING_SCHEMA)
        ),
        _LISTING_SCHEMA,
    )
    for _ in range(_DISTRIBUTED_LISTING_DEPTH):
        listing = _flat_map_files(
            listing, _LISTING_SCHEMA, partial(_list_path, False)
        ).repartition(num_partitions, "uri")
    return _flat_map_files(listing, _LISTING_SCHEMA, partial(_list_path, True))


def with_file_sizes(files: DataFrame) -> DataFrame:
    """Add a `file_size` column, which is null for missing files."""
    return _flat_map_files(files, "file_size long", _get_file_size)


def with_contents(files: DataFrame) -> DataFrame:
    """Add a `content` column with each file's bytes, or null if its `file_size` is zero or null."""
    return _flat_map_files(files, "content binary", _read_whole_file)


def with_lines(blocks: DataFrame) -> DataFrame:
    """Add a `content` column with the complete lines that start in the byte range [`block`, `block_end`).

    The trailing newline is stripped. Blocks in which no line starts are dropped.
    """
    return _flat_map_files(blocks, "content binary", _read_lines)


def write_contents(files: DataFrame) -> None:
    """Write each `content` to its `uri` atomically, overwriting any existing file."""
    _flat_map_files(files.select("uri", "content"), "uri string", _write).write.format(
        "noop"
    ).mode("append").save()


def write_lines(
    df: DataFrame,
    text_col: str,
    folder: str,
    partition_cols: Sequence[str],
    rows_per_file: int = 0,
) -> None:
    """Write `text_col` to a new partitioned directory. Each task's rows must be sorted by `partition_cols`.

    The `column=value` layout matches Spark's partitioned writer, where the driver tracks and moves every partition
    directory. Here each task commits its own files atomically, and `_SUCCESS` marks completion. A retried task
    overwrites its own files. Without `rows_per_file`, a task writes one file per partition directory.
    """
    target = Folder(df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(str(target))
    target.create()
    partition_values = {
        name: F.coalesce(
            F.url_encode(F.col(name).cast("string")), F.lit(NULL_PARTITION)
        )
        for name in partition_cols
    }
    partition_path = F.concat_ws(
        "",
        *(
            F.concat(F.lit(f"/{name}="), value)
            for name, value in partition_values.items()
        ),
    )
    lines = df.select(
        partition_path.alias("below"),
        F.concat_ws("", text_col, F.lit("\n")).alias("line"),
    )
    write_batches = partial(
        _write_parts,
        str(target),
        str(uuid.uuid4()),
        rows_per_file if rows_per_file > 0 else sys.maxsize,
    )
    lines.mapInArrow(write_batches, "uri string").write.format("noop").mode(
        "append"
    ).save()
    target.create_text("_SUCCESS", "")


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _flat_map_files(
    files: DataFrame, result_ddl: str, func: Callable[[Storage, dict], Iterable[dict]]
) -> DataFrame:
    """Apply `func` to each row and emit one row per result, adding or replacing the columns in `result_ddl`."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = _ddl_to_arrow_schema(result_ddl)
    passthrough_schema = files.drop(*result_schema.names).schema
    input_cols = [
        name
        for name in ("uri", "file_size", "modified", "block", "block_end", "content")
        if name in files.columns
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            rows = enumerate(batch.select(input_cols).to_pylist())
            for row_indexes, results in _batch_results(
                (index, result) for index, row in rows for result in func(storage, row)
            ):
                passthrough_batch = batch.take(row_indexes).select(
                    passthrough_schema.names
                )
                result_batch = pa.RecordBatch.from_pylist(results, arrow_schema)
                yield pa.record_batch(
                    [*passthrough_batch.columns, *result_batch.columns],
                    names=[*passthrough_schema.names, *arrow_schema.names],
                )

    return files.mapInArrow(
        process_batches, StructType([*passthrough_schema, *result_schema])
    )


def _batch_results(
    indexed_results: Iterable[tuple[int, dict]],
) -> Iterator[tuple[list[int], list[dict]]]:
    row_indexes, results, size_bytes = [], [], 0
    for index, result in indexed_results:
        row_indexes.append(index)
        results.append(result)
        size_bytes += len(result.get("content") or b"")
        if size_bytes >= BATCH_BYTES or len(results) >= _BATCH_ROWS:
            yield row_indexes, results
            row_indexes, results, size_bytes = [], [], 0
    if results:
        yield row_indexes, results


def _list_path(recursive: bool, storage: Storage, entry: dict) -> Iterator[dict]:
    """Yield the contents of a directory (which has a null `file_size`), or the entry itself if it is a file."""
    if entry["file_size"] is not None:
        yield entry
        return
    fs, path = storage.locate(entry["uri"])
    path_info = fs.get_file_info(path)
    for info in (
        [path_info]
        if path_info.is_file
        else fs.get_file_info(FileSelector(path, recursive=recursive))
    ):
        relative_path = info.path.removeprefix(path)
        if not _MARKER_PATH_PATTERN.search(relative_path) and (
            info.is_file or info.type == FileType.Directory and not recursive
        ):
            yield {
                "uri": entry["uri"] + relative_path,
                "file_size": info.size,
                "modified": (info.mtime_ns or 0) // 1000,
            }


def _get_file_size(storage: Storage, file: dict) -> Iterator[dict]:
    fs, path = storage.locate(file["uri"])
    yield {"file_size": fs.get_file_info(path).size}


def _read_whole_file(storage: Storage, file: dict) -> Iterator[dict]:
    if not file["file_size"]:
        yield {"content": None}
        return
    fs, path = storage.locate(file["uri"])
    with fs.open_input_file(path) as stream:
        yield {"content": stream.read()}


def _read_lines(storage: Storage, block: dict) -> Iterator[dict]:
    fs, path = storage.locate(block["uri"])
    with fs.open_input_file(path) as stream:
        start, end = (
            _find_next_line_start(stream, block[boundary])
            for boundary in ("block", "block_end")
        )
        if start < end:
            yield {"content": stream.read_at(end - start, start).removesuffix(b"\n")}


def _find_next_line_start(stream: pa.NativeFile, offset: int) -> int:
    """Return the byte offset of the first line starting at or after `offset`, or the file size if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, stream.size(), _STEP_BYTES):
        if (newline_index := stream.read_at(_STEP_BYTES, start).find(b"\n")) >= 0:
            return start + newline_index + 1
    return stream.size()


def _write(storage: Storage, file: dict) -> Iterable[dict]:
    fs, path = storage.locate(file["uri"])
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(file["content"])
    fs.move(temp_path, path)
    return ()


def _write_parts(
    folder: str, write_id: str, rows_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = Storage().locate(folder)
    # Readers skip this directory, so partial files from failed task attempts are never read.
    fs.create_dir(temp_dir := f"{root}/_temporary")
    temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
    file_prefix = f"part-{TaskContext.get().partitionId():05d}-{write_id}"
    for (partition_path,), partition_batches in group_batches_by_key(
        batches, ["below"]
    ):
        fs.create_dir(root + partition_path)
        for file_index, chunks in groupby(
            _split_into_file_chunks(partition_batches, rows_per_file),
            lambda indexed_chunk: indexed_chunk[0],
        ):
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, chunk in chunks:
                    stream.write(chunk)
            fs.move(
                temp_path, f"{root}{partition_path}/{file_prefix}.c{file_index:03d}.txt"
            )
    return iter(())


def _split_into_file_chunks(
    batches: Iterable[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[int, pa.Buffer]]:
    """Yield chunks of concatenated lines, each paired with the index of its output file."""
    rows_written = 0
    for batch in batches:
        lines = batch["line"]
        while len(lines):
            file_index, rows_in_file = divmod(rows_written, rows_per_file)
            chunk_size = min(len(lines), rows_per_file - rows_in_file)
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, chunk_size], lines),
                pa.scalar("", lines.type),
            )
            yield file_index, joined[0].as_buffer()
            lines = lines[chunk_size:]
            rows_written = rows_written + chunk_size
