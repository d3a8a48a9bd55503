"""Writes web pages to a deterministic, sorted and sharded WARC archive, and reads it back."""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.cluster import get_shuffle_partitions
from tallyhouse.llm.tasks import store
from tallyhouse.llm.warc_records import (
    Capture,
    build_info_record,
    build_page_record,
    read_pages,
)
from tallyhouse.operators.joins import null_safe_join, union_by_name
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.storage import Storage

MANIFEST_SCHEMA = "file_name string, shard int, records long, bytes long, sha256 string, first_url string, last_url string"
PAGES_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
    "payload binary, file_name string"
)

# Commit marker holding the name of the completed run. The archive is not visible to readers until it exists.
_COMMIT = "COMMIT"
_KEYS_PER_SHARD = 16
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveConfig:
    """Sharding, file size and record settings for an archive.

    One shard is created per `shard_bytes` of page data, up to `max_shards`; beyond that, shards grow larger.
    A file rolls over before its compressed size would exceed `file_bytes`, but always holds at least one page.
    Payloads of at least `revisit_bytes` are deduplicated. `date` is the capture timestamp of every record;
    the system clock is never used.
    """

    shard_bytes: int = 2**24
    max_shards: int = 50_000
    file_bytes: int = 10**9
    revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write the `page_id`, `url` and `html` columns to a WARC archive and return its manifest.

    `folder` must be accessible to all executors. Records are globally sorted by URL and page ID. Among pages
    with identical payloads, the one with the highest ID is written as a response record and the rest as revisit
    records referring to it. Output is byte-identical regardless of input partitioning. Payloads are shuffled once.

    Each file is written to a temporary path and renamed on completion, so task retries are idempotent. The
    archive is committed only after its manifest is written. A failed run commits nothing and can be retried.
    Raises `FileExistsError` if the folder already holds a committed archive.

    A null `html` becomes an empty payload, and a null or empty `url` is read back as null. A page with a null ID
    is always written as a response. Rows are deduplicated on these three columns, and other columns are ignored.
    Empty input produces an archive with no files.
    """
    spark = pages.sparkSession
    root = Folder(pages.sparkSession, folder)
    if root.has(_COMMIT):
        raise FileExistsError(f"{root} already holds an archive")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select(
        F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit("")).alias(
            "url"
        ),
        F.col("page_id").cast("long").alias("page_id"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    captures = store(
        records.select(*Capture._fields, F.octet_length("payload").alias("size"))
    )
    boundaries = _compute_shard_boundaries(captures, layout)
    # To avoid joining against the payloads, flag each revisit with a marker row that sorts just before its page.
    sorted_records = (
        union_by_name(records, _find_revisits(captures, layout))
        .withColumn("shard", _shard_id(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", *Capture._fields, F.col("original").isNull())
    )
    run_id = f"run-{uuid.uuid4().hex}"
    write_partition = partial(
        _write_shards,
        f"{root}/{run_id}",
        layout,
        to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA)),
    )
    sorted_records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{root}/{run_id}/manifest"
    )
    root.create_text(_COMMIT, run_id)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with the `MANIFEST_SCHEMA` columns and the file's `path`."""
    root = Folder(spark, folder)
    if not root.has(_COMMIT):
        raise FileNotFoundError(f"{root} holds no finished archive")
    run_dir = f"{root}/{root.read_text(_COMMIT)}"
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{run_dir}/manifest")
    return manifest.withColumn("path", F.concat(F.lit(f"{run_dir}/"), "file_name"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records into a DataFrame with `PAGES_SCHEMA`.

    Files are streamed one record at a time. The read fails on a digest mismatch or if a file's record count
    differs from the manifest. Files not listed in the manifest are ignored.
    """
    files = read_manifest(spark, folder).select("path", "file_name", "records")
    read_partition = partial(
        _read_files, to_arrow_schema(StructType.fromDDL(PAGES_SCHEMA))
    )
    return files.repartition(get_shuffle_partitions(spark), "file_name").mapInArrow(
        read_partition, PAGES_SCHEMA
    )


def _find_revisits(captures: DataFrame, layout: ArchiveConfig) -> DataFrame:
    """Return captures with a duplicate payload, with the page that stores the payload as `original`."""
    eligible = captures.where(
        (F.col("size") >= layout.revisit_bytes) & F.col("page_id").isNotNull()
    )
    originals = (
        eligible.groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
    )
    duplicates = null_safe_join(eligible, originals, ["sha1"]).where(
        F.col("page_id") != F.col("original.page_id")
    )
    return duplicates.select(*Capture._fields, "original")


def _sort_key(url: str, page_id: int | None) -> tuple:
    """Return a sort key that matches Spark's ordering: by code point, with nulls first."""
    return url, -math.inf if page_id is None else page_id


def _compute_shard_boundaries(
    captures: DataFrame, layout: ArchiveConfig
) -> list[tuple]:
    """Return the inclusive upper-bound key of every shard except the last.

    Spark's built-in range partitioning samples randomly. This uses a hash-based, size-weighted sample of
    a few keys per shard instead, so the boundaries depend only on the input data.
    """
    weight = F.col("size").cast("long") + F.octet_length("url") + 1
    total_bytes = captures.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(math.ceil(total_bytes / layout.shard_bytes), layout.max_shards)
    sample_interval = math.ceil(total_bytes / (num_shards * _KEYS_PER_SHARD))
    sampled = captures.where(
        F.pmod(F.xxhash64("url", "page_id"), F.lit(sample_interval)) < weight
    )
    keys = sorted(
        _sort_key(*row) for row in sampled.select("url", "page_id").distinct().collect()
    )
    return (
        sorted(
            {keys[len(keys) * shard // num_shards] for shard in range(1, num_shards)}
        )
        if keys
        else []
    )


def _shard_id(boundaries: list[tuple]) -> Column:
    def assign_shards(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        keys = map(_sort_key, urls.to_pylist(), page_ids.to_pylist())
        return pa.array([bisect_left(boundaries, key) for key in keys], pa.int32())

    return F.arrow_udf(assign_shards, "int")("url", "page_id")


class _ArchiveFile:
    """Writer for one WARC file of a shard. Uses a temporary path until `finish` is called."""

    def __init__(self, folder: str, shard: int, file_index: int, date: str):
        name = f"{shard:05d}-{file_index:05d}.warc.gz"
        self.entry = {"file_name": name, "shard": shard, "records": 0, "bytes": 0}
        self._files, dir_path = Storage().locate(folder)
        self._files.create_dir(dir_path)
        self._draft = f"{dir_path}/.{name}.{uuid.uuid4().hex}.open"
        self._path = f"{dir_path}/{name}"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        self._checksum = hashlib.sha256()
        self._write(build_info_record(name, date))

    def add(self, url: str, record: bytes) -> None:
        self._write(record)
        self.entry.setdefault("first_url", url)
        self.entry |= {"last_url": url, "records": self.entry["records"] + 1}

    def finish(self) -> dict:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        self._files.move(self._draft, self._path)
        return self.entry | {"sha256": self._checksum.hexdigest()}

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self._checksum.update(content)
        self.entry["bytes"] += len(content)


def _compressed_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[int, str, bytes]]:
    """Yield the shard, URL and compressed record of each distinct page. Input rows must be sorted."""
    revisit_marker = original = last_written = None
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            for row in batch.slice(start, _RECORDS_PER_BATCH).to_pylist():
                capture = Capture(row["url"], row["page_id"], row["sha1"])
                if row["original"]:
                    revisit_marker = capture
                    original = capture._replace(**row["original"])
                elif capture != last_written:
                    last_written = capture
                    refers_to = original if capture == revisit_marker else None
                    yield row["shard"], capture.url, build_page_record(
                        capture, row["payload"], date, refers_to
                    )


def _write_shards(
    folder: str,
    layout: ArchiveConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, records in groupby(
        _compressed_records(batches, layout.date), key=itemgetter(0)
    ):
        entries = []
        file = _ArchiveFile(folder, shard, 0, layout.date)
        for _, url, record in records:
            if (
                file.entry["records"]
                and file.entry["bytes"] + len(record) > layout.file_bytes
            ):
                entries.append(file.finish())
                file = _ArchiveFile(folder, shard, len(entries), layout.date)
            file.add(url, record)
        yield pa.RecordBatch.from_pylist([*entries, file.finish()], schema)


def _read_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        filesystem, path = Storage().locate(entry["path"])
        record_count = 0
        with filesystem.open_input_stream(path, compression=None) as raw, gzip.open(
            raw
        ) as stream:
            for pages in batched(read_pages(stream), _RECORDS_PER_BATCH):
                record_count += len(pages)
                yield pa.RecordBatch.from_pylist(
                    [page | {"file_name": entry["file_name"]} for page in pages], schema
                )
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['path']} has {record_count} records, and its manifest says {entry['records']}"
            )
