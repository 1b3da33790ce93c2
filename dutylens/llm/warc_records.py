"""Serialization and parsing of WARC 1.1 response and revisit records."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def format_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a :data:`RECORD_SCHEMA` row as a WARC record. Revisits have HTTP headers but no payload."""
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + (page["payload"] or b"")
    original_id = page["refers_to_record"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Profile": original_id and _REVISIT_PROFILE_URI,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    headers = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", headers.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_records(data: bytes) -> Iterator[dict[str, Any]]:
    """Parse a sequence of complete WARC records into rows. Raises ``ValueError`` on a payload digest mismatch."""
    position = 0
    while position < len(data):
        fields, block_start = _parse_headers(data, position, "WARC/")
        block_end = block_start + int(fields["content-length"])
        http_fields, payload_start = _parse_headers(data, block_start, "HTTP/")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        payload = (
            None if fields["warc-type"] == "revisit" else data[payload_start:block_end]
        )
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": fields["warc-target-uri"],
            "payload": payload,
            "payload_bytes": (
                int(http_fields["content-length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest,
            "refers_to_record": fields.get("warc-refers-to", "").strip("<>") or None,
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        }
        position = block_end + len(_HEADER_TERMINATOR)


def _parse_headers(
    data: bytes, start: int, protocol: str
) -> tuple[dict[str, str], int]:
    end = data.index(_HEADER_TERMINATOR, start)
    start_line, *lines = data[start:end].decode().split("\r\n")
    if not start_line.startswith(protocol):
        raise ValueError(f"Expected {protocol} at byte {start}")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, end + len(
        _HEADER_TERMINATOR
    )


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
