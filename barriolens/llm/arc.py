"""Reader for ARC, the web archive format that preceded WARC.

A record consists of a header line, a content block and a newline. The last header field is the block length.
The first record describes the file and declares the format version, which determines the header fields.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header fields by ARC format version.
HEADER_FIELDS = {
    1: ("url", "ip_address", "date", "content_type", "length"),
    2: (
        "url",
        "ip_address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}

FILE_SCHEME = "filedesc:"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_ERRORS = (EOFError, OSError, zlib.error)

# Legacy crawlers sometimes omitted the seconds or the time of day.
_DATE_LENGTHS = (8, 10, 12, 14)

# Maximum bytes per read, so that an untrusted declared length cannot trigger a huge allocation.
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``offset`` is the byte position of its header line in the uncompressed file."""

    offset: int
    url: str
    ip_address: str
    captured_at: datetime
    content_type: str
    block: bytes


@dataclass(frozen=True)
class CorruptSegment:
    """An unreadable segment of an archive, from ``offset`` to the next valid record."""

    offset: int
    reason: str


def opened(content: bytes) -> BinaryIO:
    """Open archive bytes as a stream, decompressing on the fly if they are gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(GZIP_MAGIC) else stream


class _PushbackStream:
    """A stream with a pushback buffer. Seeking backwards in a gzip stream would decompress it again from the start."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()
        self.offset = 0

    def read(self, size: int) -> bytes:
        data = self._returned.read(size) or self._stream.read(size)
        self.offset += len(data)
        return data

    def readline(self) -> bytes:
        line = self._returned.readline()
        if not line.endswith(b"\n"):
            line += self._stream.readline()
        self.offset += len(line)
        return line

    def unread(self, data: bytes) -> None:
        self._returned = io.BytesIO(data + self._returned.read())
        self.offset -= len(data)


def read_block(stream: BinaryIO | _PushbackStream, length: int) -> bytes:
    """Read the next ``length`` bytes, or fewer at EOF."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def arc_records(content: bytes) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield the records and corrupt segments of an ARC file, resuming at the next valid header after corruption."""
    stream = _PushbackStream(opened(content))
    version = None
    is_corrupt = False
    offset = 0
    try:
        while line := stream.readline():
            if not line.isspace():
                is_filedesc = line.startswith(FILE_SCHEME.encode())
                record = _record(
                    stream,
                    offset,
                    _parse_header(line, None if is_filedesc else version),
                )
                was_corrupt, is_corrupt = is_corrupt, isinstance(record, CorruptSegment)
                if is_filedesc:
                    version = None if is_corrupt else _parse_version(record.block)
                if not (was_corrupt and is_corrupt):
                    yield record
            offset = stream.offset
    except GZIP_ERRORS:
        yield CorruptSegment(offset, "broken compression")


def _record(
    stream: _PushbackStream, offset: int, header: dict | None
) -> ArcRecord | CorruptSegment:
    """Read the record for a parsed header. On a length mismatch, rewind the stream to just after the header."""
    if header is None:
        return CorruptSegment(offset, "unreadable header line")
    length = int(header["length"])
    block = read_block(stream, length)
    # Some writers include the trailing newline in the declared length of the filedesc record.
    includes_terminator = header["url"].startswith(FILE_SCHEME) and block.endswith(
        b"\n"
    )
    terminator = b"" if includes_terminator else stream.read(1)
    if len(block) == length and terminator in (b"\n", b"\r", b""):
        return ArcRecord(
            offset,
            header["url"],
            header["ip_address"],
            header["date"],
            header["content_type"],
            block,
        )
    stream.unread(block + terminator)
    return CorruptSegment(
        offset,
        (
            "block cut off"
            if len(block) < length
            else "block does not end at its declared length"
        ),
    )


def _parse_version(description: bytes) -> int | None:
    """Return the format version declared in the filedesc record, or None if it is unknown."""
    return {str(version).encode(): version for version in HEADER_FIELDS}.get(
        description.partition(b" ")[0]
    )


def _parse_header(line: bytes, version: int | None) -> dict | None:
    """Parse a header line into fields, or return None if it is invalid. If ``version`` is None, try each version.

    Fields are split from the right because archived URLs can contain spaces.
    """
    text = line.decode(errors="backslashreplace").rstrip("\r\n")
    for field_names in (
        [HEADER_FIELDS[version]] if version else reversed(HEADER_FIELDS.values())
    ):
        fields = dict(zip(field_names, text.rsplit(" ", len(field_names) - 1)))
        length = fields.get("length", "")
        date = fields.get("date", "")
        if (
            length.isdecimal()
            and len(length) < 20
            and date.isdecimal()
            and len(date) in _DATE_LENGTHS
        ):
            try:
                return fields | {
                    "date": datetime.fromisoformat(f"{date[:8]}T{date[8:]:0<6}Z")
                }
            except ValueError:
                continue
    return None
