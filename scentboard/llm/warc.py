"""Serialize and parse individual WARC 1.1 records (ISO 28500) containing HTTP responses."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from scentboard.llm.zip_directory import CorruptArchiveError

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its HTTP status and payload.

    For non-HTTP records, the status is None and the payload is the entire content block.
    """

    fields: dict[str, str]
    status: int | None
    payload: bytes


def serialize_record(
    fields: dict[str, object], payload: bytes, payload_length: int
) -> bytes:
    """Serialize a record as its own gzip member so that it can be read independently.

    Fields set to None are omitted. A revisit record has no payload but reports the original length.
    """
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_length},
    )
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    compressor = zlib.compressobj(level=1, wbits=_GZIP_WBITS)
    record = (
        _serialize_headers("WARC/1.1", fields | content_fields)
        + http_headers
        + payload
        + _BLANK_LINE
    )
    return compressor.compress(record) + compressor.flush()


def parse_record(data: bytes) -> Record:
    """Parse the record at the start of ``data``, which may be gzipped."""
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(decompress_gzip([data]))
    version, fields, rest = _parse_headers(data)
    content_length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(rest)
    ):
        raise CorruptArchiveError("not a whole WARC record")
    block = rest[: int(content_length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, block)
    status_line, headers, body = _parse_headers(block)
    status_match = re.match(r"HTTP/\S+ ([0-9]{3})", status_line)
    is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
    return Record(
        fields,
        status_match and int(status_match[1]),
        _decode_chunked(body) if is_chunked else body,
    )


def decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of one or more concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise CorruptArchiveError("a gzip member is cut off")


def _serialize_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, rest = data.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    first_line, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        rest,
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if the framing is invalid.

    Some crawlers strip the framing but keep the ``Transfer-Encoding`` header.
    """
    size_pattern = re.compile(rb"([0-9A-Fa-f]+)(;[^\r]*)?\r\n")
    chunks = []
    offset = 0
    while size_match := size_pattern.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = min(size_match.end() + size + 2, len(body))
    return body
