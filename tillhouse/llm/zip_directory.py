"""List the members of a ZIP or ZIP64 file with a few range reads (PKWARE APPNOTE, section 4.3)."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct layout of each record type. Unused fields are skipped.
_END_RECORD = b"PK\x05\x06", struct.Struct("<12xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END_RECORD = b"PK\x06\x06", struct.Struct("<40xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_MAX_COMMENT_LENGTH = 0xFFFF
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x001, 0x800


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. ``length`` is the compressed size in bytes."""

    name: str
    method: int
    crc32: int
    length: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        header_size = _LOCAL_HEADER[1].size
        field_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(header_size, self.header_offset)
        )
        return self.header_offset + header_size + sum(field_lengths)

    def read(self, file: pa.NativeFile) -> bytes:
        """Read a small member fully into memory and verify its CRC-32."""
        content = file.read_at(self.length, self.data_offset(file))
        if self.method == DEFLATED:
            content = zlib.decompress(content, -zlib.MAX_WBITS)
        if zlib.crc32(content) != self.crc32:
            raise ValueError(
                f"the member {self.name} is damaged or packed in an unknown way"
            )
        return content


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the file's members. Raise ``ValueError`` unless it is a complete, unencrypted ZIP."""
    directory = file.read_at(*_locate_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        (
            flags,
            method,
            crc32,
            compressed_size,
            uncompressed_size,
            *field_lengths,
            offset,
        ) = _unpack(_CENTRAL_HEADER, directory, pos)
        pos += _CENTRAL_HEADER[1].size
        name_end = pos + field_lengths[0]
        name = directory[pos:name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[name_end : name_end + field_lengths[1]]
        _, compressed_size, offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, offset], extra
        )
        members.append(ZipMember(name, method, crc32, compressed_size, offset))
        pos += sum(field_lengths)
    return members


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, pos: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, pos) or pos + layout.size > len(data):
        raise ValueError(f"the ZIP record {signature!r} is missing or cut short")
    return layout.unpack_from(data, pos)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    (signature, layout), locator_size = _END_RECORD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail) - layout.size + 1
    # The signature can also occur in a comment, so only accept a record whose comment ends at EOF.
    while pos > 0 and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        length, offset, comment_length = layout.unpack_from(tail, pos)
        if pos + layout.size + comment_length != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            (end_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
            return _unpack(
                _ZIP64_END_RECORD, file.read_at(_ZIP64_END_RECORD[1].size, end_offset)
            )
        return length, offset
    raise ValueError("there is no ZIP directory at the end of the file")


def _apply_zip64_extra(fields: list[int], extra: bytes) -> list[int]:
    """Replace the fields that overflowed 32 bits with their values from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if field == _SEE_ZIP64 else field for field in fields
            ]
        pos += 4 + size
    return fields
