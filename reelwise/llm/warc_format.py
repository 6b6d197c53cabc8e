"""Parse and serialize WARC (ISO 28500) records, uncompressed or gzip-compressed."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

VERSION = "WARC/1.1"
_MAX_HEADER_BYTES = 1 << 24

# Bytes per read when scanning for a record boundary, and valid records that must follow to accept one.
_SEARCH_BYTES = 1 << 20
_PROBE_RECORDS = 3

# A gzip header with the "sl" extra field suggested by the standard: the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SIZE_FIELD = b"\x0c\x00sl\x08\x00"


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


def encode_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize header fields and a block as a record, omitting null fields and percent-encoding header line breaks."""
    header_lines = [
        f"{name}: {value}"
        for name, value in fields
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        VERSION,
        *(line.replace("\r", "%0D").replace("\n", "%0A") for line in header_lines),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with its size in the header, so that readers can skip it."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    sizes = _SIZED_HEADER_BYTES + len(body), len(record)
    return struct.pack(_SIZED_HEADER, _GZIP_WITH_EXTRA, _SIZE_FIELD, *sizes) + body


class Record:
    """A WARC record with a parsed header. Its content block is readable until the next record is requested."""

    def __init__(self, stream: BinaryIO):
        self.fields: dict[str, str] = {}
        name, remaining_bytes = "", _MAX_HEADER_BYTES
        while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
            remaining_bytes -= len(line)
            if not line.endswith(b"\n"):
                raise CorruptArchiveError("a header does not end")
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                self.fields[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                self.fields[name] = (
                    f"{self.fields[name]}, " if name in self.fields else ""
                ) + value.strip()
        self._lowered = {name.lower(): value for name, value in self.fields.items()}
        if not self._lowered.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record does not state its length")
        self.length = self._unread = int(self._lowered["content-length"])
        self._stream = stream

    def get(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        return self._lowered.get(name.lower())

    def block(self) -> bytes:
        block, self._unread = self._stream.read(self._unread), 0
        if len(block) < self.length:
            raise CorruptArchiveError("a record is cut short")
        return block

    def pass_over(self) -> None:
        self._stream.seek(self._unread, io.SEEK_CUR)
        if self._stream.readline(2) not in (b"\r\n", b"\n"):
            raise CorruptArchiveError("a record does not end where it says")


def _read_next_record(stream: BinaryIO) -> Record | None:
    while line := stream.readline(64):
        if line.startswith(b"WARC/"):
            return Record(stream)
        if line.strip():
            raise CorruptArchiveError(f"a record begins with {line[:16]!r}")
    return None


def _read_gzip_member_size(file: BinaryIO) -> int | None:
    """Return the size of the gzip member at the current position, or None if it has no size field."""
    header = file.read(_SIZED_HEADER_BYTES)
    file.seek(-len(header), io.SEEK_CUR)
    magic, field, size, _ = struct.unpack(
        _SIZED_HEADER, header.ljust(_SIZED_HEADER_BYTES)
    )
    return size if (magic, field) == (_GZIP_WITH_EXTRA, _SIZE_FIELD) else None


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield a file's records, parsing headers eagerly and reading content blocks lazily.

    An unread block is skipped with a seek in an uncompressed file, and left compressed in a gzip member with
    a size field. In any other gzip file it must be decompressed, but is never held in memory.
    """
    while size := _read_gzip_member_size(file):
        if len(member := file.read(size)) < size:
            raise CorruptArchiveError("a record is cut short")
        if record := _read_next_record(gzip.GzipFile(fileobj=io.BytesIO(member))):
            yield record
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb") if file.peek(1)[:1] == b"\x1f" else file
    )
    while record := _read_next_record(stream):
        yield record
        record.pass_over()


class _FileSlice(io.RawIOBase):
    """A read-only, file-like view of the byte range ``[start, end)`` of a file."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        if self._place >= self._size:
            return 0
        self._file.seek(self._start + self._place)
        n_read = self._file.readinto(memoryview(buffer)[: self._size - self._place])
        self._place += n_read
        return n_read


def _is_record_boundary(file: BinaryIO, start: int, file_size: int) -> bool:
    try:
        return bool(
            list(
                islice(
                    read_records(io.BufferedReader(_FileSlice(file, start, file_size))),
                    _PROBE_RECORDS,
                )
            )
        )
    except CORRUPTION_ERRORS:
        return False


def _find_record_boundary(file: BinaryIO, start: int, end: int, file_size: int) -> int:
    """Return the offset of the first record boundary in ``[start, end)``, or ``file_size`` if there is none."""
    file.seek(0)
    marker = b"\x1f\x8b\x08" if file.read(1) == b"\x1f" else b"WARC/"
    for offset in range(start, end, _SEARCH_BYTES):
        file.seek(offset)
        for match in re.finditer(
            marker, file.read(min(_SEARCH_BYTES, end - offset) + len(marker) - 1)
        ):
            if _is_record_boundary(file, offset + match.start(), file_size):
                return offset + match.start()
    return file_size


def read_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, end)``.

    Each range is read from its first record boundary to that of the next range. If the latter is a false match
    inside a payload, the enclosing record is truncated and raises, so ranges read without error yield every
    record exactly once. A file compressed as a single gzip member is not splittable: its only boundary is offset 0.
    """
    if (
        first_boundary := start and _find_record_boundary(file, start, end, file_size)
    ) < file_size:
        file_slice = _FileSlice(
            file, first_boundary, _find_record_boundary(file, end, file_size, file_size)
        )
        yield from read_records(io.BufferedReader(file_slice, _SEARCH_BYTES))
