"""Parse and serialize individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Mapping

from tillstar.llm.zip_directory import ArchiveError

_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as it appears after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Headers set to None are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n",
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an optionally gzipped record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the body with any chunked framing removed. Otherwise it is the whole block.
    """
    try:
        record = gzip.decompress(raw) if raw.startswith(_GZIP_MAGIC) else raw
    except (OSError, EOFError, zlib.error) as error:
        raise ArchiveError(f"a record cannot be decompressed: {error}") from error
    headers, content = _split_message(record)
    length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not length.isdecimal()
        or int(length) > len(content)
    ):
        raise ArchiveError("an index entry does not point at a whole WARC record")
    block = content[: int(length)]
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return headers, block
    http_headers, body = _split_message(block)
    return headers, (
        _decode_chunked_body(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    fields = (
        line.partition(":")
        for line in _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split("\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}, b"".join(
        body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    A body without valid framing is returned unchanged, because some crawlers remove the framing but keep the
    ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        position = min(header.end() + size, len(body))
        chunks.append(body[header.end() : position])
    return body
