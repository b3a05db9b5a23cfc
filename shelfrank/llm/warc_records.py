"""Header serialization and chunked payload parsing for WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from itertools import count
from typing import BinaryIO

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Header blocks are held in memory, so anything larger is treated as corrupt.
_MAX_HEADER_BYTES = 2**26


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains malformed records."""


def encode_base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def build_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header block, skipping None values and percent-encoding line breaks in values."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join(
            line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
        ).encode()
        + RECORD_END
    )


def iter_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one or more chunks per record in a stream, each with the running payload size and digest."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        headers, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(
                f"expected the start of a record and its length, found {line[:40]!r}"
            )
        remaining = int(headers["content-length"])
        http_headers = {}
        if headers.get("content-type", "").startswith("application/http"):
            http_headers, bytes_read = _read_header_fields(
                stream, min(remaining, _MAX_HEADER_BYTES)
            )
            remaining -= bytes_read
        digest, payload_bytes = hashlib.sha1(), remaining
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise CorruptArchiveError(
                    f"record {headers.get('warc-record-id')} is cut off"
                )
            digest.update(data)
            remaining -= len(data)
            yield {
                "record_id": headers.get("warc-record-id"),
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
                "bytes_so_far": payload_bytes - remaining,
                "digest_so_far": encode_base32(digest.digest()),
                "headers": None if remaining else headers,
                "http_headers": None if remaining else http_headers,
            }
            if not remaining:
                break


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line. Return the fields, keyed by lowercase name, and the byte count."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        elif ":" in text:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields, bytes_read
