"""Locate the members of a ZIP file from its central directory, using only range reads."""

import zlib
from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record layouts (PKWARE's APPNOTE, section 4.3). Unused fields are skipped as padding.
_EOCD_FORMAT = "<4s8xIIH"
_ZIP64_LOCATOR_FORMAT = "<4s4xQ4x"
_ZIP64_EOCD_FORMAT = "<4s36xQQ"
_ENTRY_FORMAT = "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_EXTRA_FIELD_FORMAT = "<HH"
_EOCD_SIGNATURE = b"PK\x05\x06"
_ZIP64_LOCATOR_SIGNATURE = b"PK\x06\x07"
_ZIP64_EOCD_SIGNATURE = b"PK\x06\x06"
_ENTRY_SIGNATURE = b"PK\x01\x02"
_LOCAL_HEADER_SIGNATURE = b"PK\x03\x04"
_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records does not match the expected format."""


class Member(NamedTuple):
    """A ZIP archive member; ``size`` is its compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the entries of the central directory."""
    size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _fields(_ENTRY_FORMAT, _ENTRY_SIGNATURE, directory, pos)
        )
        name_pos = pos + calcsize(_ENTRY_FORMAT)
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        yield Member(name, method, header_offset, compressed_size)
        pos = name_pos + sum(lengths)


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the byte offset of a member's data.

    This requires the local header, whose extra field may differ from the central directory's.
    """
    header = read_range(file, member.header_offset, calcsize(_LOCAL_HEADER_FORMAT))
    lengths = _fields(_LOCAL_HEADER_FORMAT, _LOCAL_HEADER_SIGNATURE, header)
    return member.header_offset + calcsize(_LOCAL_HEADER_FORMAT) + sum(lengths)


def chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    data_offset = read_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for pos in range(0, member.size, _CHUNK_BYTES):
        chunk = read_range(
            file, data_offset + pos, min(_CHUNK_BYTES, member.size - pos)
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at ``offset``, raising if the range is out of bounds."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptArchiveError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_size = min(
        file.size(),
        calcsize(_ZIP64_LOCATOR_FORMAT) + calcsize(_EOCD_FORMAT) + _MAX_COMMENT_BYTES,
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature may also occur in the comment; the real EOCD record's comment ends at EOF.
    pos = max(tail_size - calcsize(_EOCD_FORMAT) + len(_EOCD_SIGNATURE), 0)
    while (pos := tail.rfind(_EOCD_SIGNATURE, 0, pos)) >= 0:
        size, offset, comment_length = _fields(_EOCD_FORMAT, _EOCD_SIGNATURE, tail, pos)
        if pos + calcsize(_EOCD_FORMAT) + comment_length == tail_size:
            break
    else:
        raise CorruptArchiveError("there is no end of a central directory")
    locator_pos = pos - calcsize(_ZIP64_LOCATOR_FORMAT)
    if locator_pos < 0 or not tail.startswith(_ZIP64_LOCATOR_SIGNATURE, locator_pos):
        return size, offset
    (eocd_offset,) = _fields(
        _ZIP64_LOCATOR_FORMAT, _ZIP64_LOCATOR_SIGNATURE, tail, locator_pos
    )
    return _fields(
        _ZIP64_EOCD_FORMAT,
        _ZIP64_EOCD_SIGNATURE,
        read_range(file, eocd_offset, calcsize(_ZIP64_EOCD_FORMAT)),
    )


def _fields(record_format: str, signature: bytes, data: bytes, pos: int = 0) -> tuple:
    if not data.startswith(signature, pos) or len(data) < pos + calcsize(record_format):
        raise CorruptArchiveError(f"a record marked {signature!r} is missing")
    return unpack_from(record_format, data, pos)[1:]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with values from the ZIP64 extra field."""
    zip64_data = b""
    while len(extra) >= calcsize(_EXTRA_FIELD_FORMAT):
        header_id, length = unpack_from(_EXTRA_FIELD_FORMAT, extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_data = extra[calcsize(_EXTRA_FIELD_FORMAT) :][:length]
        extra = extra[calcsize(_EXTRA_FIELD_FORMAT) + length :]
    if len(zip64_data) < 8 * values.count(_ZIP64_SENTINEL):
        raise CorruptArchiveError("a ZIP64 extra field is missing")
    zip64_values = iter(unpack_from(f"<{len(zip64_data) // 8}Q", zip64_data))
    return [
        next(zip64_values) if value == _ZIP64_SENTINEL else value for value in values
    ]
