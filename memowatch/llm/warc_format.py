"""Parse and serialize WARC 1.1 (ISO 28500) records, represented as dictionaries keyed by column name."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Maps column names to the retained WARC header fields. WARC-Page-ID is an extension that other readers ignore.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "concurrent_to": "WARC-Concurrent-To",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "page_id": "WARC-Page-ID",
}
CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(record: dict) -> bytes:
    """Serialize a record, recomputing its length and block digest. Control characters in fields are percent-encoded."""
    block = record["http_headers"] + record["payload"]
    fields = {
        name: record[column]
        for column, name in WARC_HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = f"sha1:{record['payload_digest']}"
    fields |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        CONTROL_CHARACTER.sub(lambda match: quote(match[0]), f"{name}: {value}")
        for name, value in fields.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO, name: str) -> Iterator[dict]:
    """Yield the records in ``stream``. A malformed or truncated record raises ValueError citing the archive ``name``."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{name} has a damaged or cut-off record")
        yield _build_record(fields, block)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(name.lower()) for column, name in WARC_HEADER_FIELDS.items()
    }
    is_http = (record["content_type"] or "").startswith("application/http")
    payload_start = END_OF_HTTP_HEADERS.search(block).end() if is_http else 0
    payload = block[payload_start:]
    if record["record_type"] == "revisit":
        algorithm, _, declared_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        digest = declared_digest if algorithm == "SHA1" else None
        size = None
    else:
        digest, size = sha1_base32(payload), len(payload)
    return record | {
        "page_id": (
            int(record["page_id"])
            if re.fullmatch(r"-?[0-9]+", record["page_id"] or "")
            else None
        ),
        "payload_digest": digest,
        "payload_bytes": size,
        "http_headers": block[:payload_start],
        "payload": payload,
    }
