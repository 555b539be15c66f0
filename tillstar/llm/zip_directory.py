"""List the members of a ZIP file from its central directory, using range reads instead of extracting it."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts. Unused fields are skipped.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH6xIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xI20xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_EXTRA_HEADER = struct.Struct("<HH")
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_LENGTH = 0xFFFF


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


@dataclass(frozen=True)
class Member:
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset using the local header, whose extra field may differ from the central directory's."""
        header_size = _LOCAL_HEADER[1].size
        lengths = _unpack(
            _LOCAL_HEADER, read_range(file, self.header_offset, header_size)
        )
        return self.header_offset + header_size + sum(lengths)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries, using ZIP64 sizes and offsets where present."""
    directory = read_range(file, *_locate_central_directory(file))
    position = 0
    while position < len(directory):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, position
        )
        name_start = position + _DIRECTORY_ENTRY[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        yield Member(name, method, size, header_offset)
        position = name_start + sum(lengths)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    eocd_size = _EOCD[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_LENGTH)
    tail = read_range(file, file.size() - tail_size, tail_size)

    # The archive comment may also contain the EOCD signature. The real record is the one whose comment ends at EOF.
    position = max(len(tail) - eocd_size + 1, 0)
    while (position := tail.rfind(_EOCD[0], 0, position + len(_EOCD[0]) - 1)) >= 0:
        disk_number, size, offset, comment_length = _unpack(_EOCD, tail, position)
        if position + eocd_size + comment_length == len(tail):
            break
    else:
        raise ArchiveError("the file has no ZIP directory")
    if position >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], position - locator_size
    ):
        (zip64_eocd_offset,) = _unpack(
            _ZIP64_EOCD_LOCATOR, tail, position - locator_size
        )
        disk_number, size, offset = _unpack(
            _ZIP64_EOCD, read_range(file, zip64_eocd_offset, _ZIP64_EOCD[1].size)
        )
    if disk_number:
        raise ArchiveError("the file is one part of a split ZIP file")
    return offset, size


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow markers, in order, with the 64-bit values from the ZIP64 extra field."""
    overflow_count = values.count(_IN_ZIP64_EXTRA)
    position = 0
    if not overflow_count:
        return values
    while position + _EXTRA_HEADER.size + 8 * overflow_count <= len(extra):
        header_id, length = _EXTRA_HEADER.unpack_from(extra, position)
        position += _EXTRA_HEADER.size
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, position)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        position += length
    raise ArchiveError("a directory entry lacks its ZIP64 field")


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise ArchiveError(f"a record with the signature {signature!r} is missing")
    return layout.unpack_from(data, position)
