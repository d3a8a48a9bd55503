"""Serializes, parses and validates WARC 1.1 (ISO 28500) records for web pages."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Constants defined by the WARC standard.
VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for pages without a URL, since WARC-Target-URI is a required field.
_UNKNOWN_URI = "urn:x-unknown-address"
_GZIP_WBITS = 31


class Capture(NamedTuple):
    """The unique key of an archived page."""

    url: str
    page_id: int | None
    sha1: bytes

    @property
    def record_id(self) -> str:
        """A deterministic record ID, stable across runs."""
        return _record_id(f"{self.page_id} {self.sha1.hex()} {self.url}")

    @property
    def target(self) -> str:
        """The header-safe target URI, with spaces, control characters and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) or _UNKNOWN_URI


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts each archive file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        "warcinfo", _record_id(f"{file_name} {date}"), date, fields, block
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a page's compressed response record, or a revisit record if `original` stores its payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    fields = {
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": HTTP_RESPONSE,
    }
    if original is None:
        return _build_gzip_member(
            "response",
            capture.record_id,
            date,
            fields,
            http_headers + BLANK_LINE + payload,
        )
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(
        "revisit", capture.record_id, date, fields, http_headers + BLANK_LINE
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from an uncompressed stream. Raise on corrupt records."""
    while first_line := stream.readline():
        if first_line != VERSION_LINE:
            raise ValueError(f"a WARC record cannot start with {first_line[:40]!r}")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_fields(lines)
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(BLANK_LINE)) != BLANK_LINE
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"the block of record {fields['WARC-Record-ID']} is damaged"
            )
        yield fields, block


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield one row per response or revisit record in an uncompressed stream. Only responses have a payload."""
    for fields, block in read_records(stream):
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} is damaged"
            )
        page_id = fields.get("WARC-Page-ID")
        refers_to = fields.get("WARC-Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "url": (
                None
                if fields["WARC-Target-URI"] == _UNKNOWN_URI
                else fields["WARC-Target-URI"]
            ),
            "record_type": fields["WARC-Type"],
            "payload_bytes": int(
                _parse_fields(http_headers.splitlines()[1:])["Content-Length"]
            ),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": refers_to and int(refers_to),
            "payload": payload if is_response else None,
        }


def _build_gzip_member(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting the gzip timestamp to keep output deterministic."""
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    header |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in header.items() if value is not None
    )
    return zlib.compress(
        b"".join((VERSION_LINE, lines.encode(), BLANK_LINE, block, BLANK_LINE)),
        wbits=_GZIP_WBITS,
    )


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
