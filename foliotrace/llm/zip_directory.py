"""Locate the members of a ZIP file through its central directory, using only range reads.

Record layouts and signatures follow sections 4.3 and 4.5 of the ZIP file format specification.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from foliotrace.llm.files import read_range

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 1 << 0, 1 << 11
ZIP64_EXTRA_ID = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
CHUNK_BYTES = 1 << 20


class RecordLayout(NamedTuple):
    """Layout of a fixed-size record: its signature and a ``struct`` format that skips unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes, pos: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, pos) or pos + self.size > len(data):
            raise ValueError(
                f"The ZIP record {self.signature!r} is missing or cut short."
            )
        return struct.unpack_from(self.fields, data, pos + len(self.signature))


# Directory size, directory offset, comment length.
END = RecordLayout(b"PK\x05\x06", "<8xIIH")
# Offset of the ZIP64 end record, number of disks.
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<4xQI")
# Directory size, directory offset.
ZIP64_END = RecordLayout(b"PK\x06\x06", "<36xQQ")
# Flags, method, compressed size, size, lengths of the name, extra field and comment, offset of the local header.
CENTRAL_DIRECTORY_ENTRY = RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
# Lengths of the name and the extra field.
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<22xHH")


class Member(NamedTuple):
    """A ZIP member whose data occupies ``length`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    length: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members in directory order. Raises ``ValueError`` for a corrupt, encrypted or multi-disk file."""
    directory = read_range(file, *_directory_range(file))
    members, pos = [], 0
    while pos < len(directory):
        (
            flags,
            method,
            length,
            size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = CENTRAL_DIRECTORY_ENTRY.parse(directory, pos)
        name_end = pos + CENTRAL_DIRECTORY_ENTRY.size + name_length
        name = directory[pos + CENTRAL_DIRECTORY_ENTRY.size : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"The member {name} is encrypted.")
        _, length, header_offset = _resolve_zip64_values(
            (size, length, header_offset), directory[name_end : name_end + extra_length]
        )
        # The local header has its own extra field, whose length may differ from the central directory's.
        header_size = LOCAL_HEADER.size + sum(
            LOCAL_HEADER.parse(read_range(file, header_offset, LOCAL_HEADER.size))
        )
        members.append(Member(name, method, header_offset + header_size, length))
        pos = name_end + extra_length + comment_length
    return members


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    length = min(file.size(), ZIP64_LOCATOR.size + END.size + MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - length, length)
    # The signature may also appear inside the comment, so find the record whose comment ends at EOF.
    pos = tail.rfind(END.signature)
    while pos >= 0 and (
        pos + END.size > length or pos + END.size + END.parse(tail, pos)[2] != length
    ):
        pos = tail.rfind(END.signature, 0, pos)
    if pos < 0:
        raise ValueError("The file is not a ZIP file, or is cut short.")
    size, offset, _ = END.parse(tail, pos)
    if pos >= ZIP64_LOCATOR.size and tail.startswith(
        ZIP64_LOCATOR.signature, pos - ZIP64_LOCATOR.size
    ):
        zip64_end_offset, n_disks = ZIP64_LOCATOR.parse(tail, pos - ZIP64_LOCATOR.size)
        if n_disks > 1:
            raise ValueError("The ZIP file spans several disks.")
        size, offset = ZIP64_END.parse(
            read_range(file, zip64_end_offset, ZIP64_END.size)
        )
    return offset, size


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace each overflowed value with the next 64-bit value from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            )
        pos += 4 + length
    return values


def read_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, also decompressing gzip if it is named ``*.gz``."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} uses the unsupported compression method {member.method}."
        )
    end = member.offset + member.length
    chunks = (
        read_range(file, pos, min(CHUNK_BYTES, end - pos))
        for pos in range(member.offset, end, CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
