import base64
import gzip
import hashlib
import zlib
from pathlib import Path
from random import Random

import pytest

from tallyhouse.llm.warc import ArchiveConfig, read_warc, write_warc
from tallyhouse.sources.folders import Folder
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    settings,
    stopping,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    prose,
    table,
    with_conflicting_columns,
)

SMALL_LAYOUT = ArchiveConfig(shard_bytes=40_000, file_bytes=9_000)
COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "payload",
)


@pytest.fixture(scope="module")
def pages():
    rng = Random(0)
    # One synthetic page mimics a WARC header to check that the reader never treats a payload as a record boundary.
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *(prose(rng, 80) for _ in range(90)),
        *["same"] * 50,
    ]
    return [
        (page_id, f"https://{rng.randrange(9)}.example.org/", body)
        for page_id, body in enumerate(bodies, -3)
    ]


def read_manifest_files(manifest_df):
    entries = sorted(collect_dicts(manifest_df), key=lambda entry: entry["file_name"])
    return [
        entry | {"content": Path(entry.pop("path").removeprefix("file:")).read_bytes()}
        for entry in entries
    ]


@pytest.mark.parametrize("revisit_bytes", [0, 5])
def test_pages_round_trip_with_digests_and_revisit_records(
    spark, pages, tmp_path, revisit_bytes
):
    archive_dir = str(tmp_path / "an archive %41")
    write_warc(
        table(spark, "pages", pages),
        archive_dir,
        ArchiveConfig(shard_bytes=40_000, revisit_bytes=revisit_bytes),
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= revisit_bytes
    }

    def make_expected_record(page_id, payload):
        original_id = last_id_by_payload.get(payload, page_id)
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )

    assert_same_rows(
        read_warc(spark, archive_dir).select(*COLUMNS),
        [make_expected_record(*page) for page in payloads.items()],
    )


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, pages, tmp_path):
    files = read_manifest_files(
        write_warc(table(spark, "pages", pages), str(tmp_path / "one"), SMALL_LAYOUT)
    )
    with settings(spark, MULTI_PARTITION_CONF):
        rerun_manifest_df = write_warc(
            table(spark, "pages", pages[::-1]).repartition(5),
            str(tmp_path / "two"),
            SMALL_LAYOUT,
        )
    assert read_manifest_files(rerun_manifest_df) == files
    assert len(files) > len({file["shard"] for file in files}) > 2
    urls = [file[column] for file in files for column in ("first_url", "last_url")]
    assert urls == sorted(urls) and not list(tmp_path.rglob("*.open"))
    for file in files:
        content, members = file["content"], []
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            file["bytes"],
            file["sha256"],
        )
        assert len(content) <= SMALL_LAYOUT.file_bytes
        while content:
            members.append((decompressor := zlib.decompressobj(31)).decompress(content))
            content = decompressor.unused_data
        assert (
            len(members) == file["records"] + 1 and b"WARC-Type: warcinfo" in members[0]
        )
        assert all(
            record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            for record in members
        )


def test_handles_edge_case_rows_and_extra_columns(spark, target):
    rows = [
        (0, None, "x"),
        (0, None, "x"),
        (-1, "http://é/a b\r\nX: y", "x"),
        (None, "u", "x"),
        (0, "", "y"),
    ]
    write_warc(
        with_conflicting_columns(
            table(spark, "pages", rows), "payload", "shard", "original"
        ),
        target,
    )
    assert_same_rows(
        read_warc(spark, target).select("page_id", "url", "refers_to", "payload"),
        [
            (0, None, None, b"x"),
            (0, None, None, b"y"),
            (-1, "http://%C3%A9/a%20b%0D%0AX:%20y", 0, None),
            (None, "u", None, b"x"),
        ],
    )


def test_archive_write_is_atomic_and_never_overwrites(spark, pages, target):
    pages_df = table(spark, "pages", pages[:5])
    with stopping(Folder, "create_text"):
        write_warc(pages_df, target)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, target)
    write_warc(pages_df, target)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, target)
    assert read_warc(spark, target).count() == 5


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda content: content.replace(b"hello", b"jello"), "is damaged"),
        (
            lambda content: content[: content.rindex(b"WARC/1.1\r\n")],
            "its manifest says 1",
        ),
    ],
)
def test_read_fails_on_corrupt_file(spark, target, damage, complaint):
    ((path,),) = collect_tuples(
        write_warc(table(spark, "pages", [(1, "u", "hello")]), target).select("path")
    )
    # Deliberately corrupt the file.
    file = Path(path.removeprefix("file:"))
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, target).collect()
