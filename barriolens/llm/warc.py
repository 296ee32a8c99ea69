"""Read and write WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from barriolens.llm.arc import GZIP_ERRORS, CorruptSegment, opened, read_block

HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

COMPRESSION_LEVEL = 4

_BLANK_LINE = re.compile(rb"\n\r?\n")


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. ``fields`` is keyed by lowercase header name."""

    offset: int
    fields: Mapping[str, str]
    block: bytes


def record_id(name: str) -> str:
    """Return a deterministic record ID for ``name``, so that reconverting an archive produces the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header (including the terminating blank line) and its payload."""
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def gzip_member(data: bytes) -> bytes:
    return gzip.compress(data, COMPRESSION_LEVEL, mtime=0)


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting empty ``fields`` and adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return gzip_member(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block))


def warc_records(content: bytes) -> Iterator[WarcRecord | CorruptSegment]:
    """Yield the records of a plain or gzipped file. After a corrupt segment, resume at the next version line."""
    stream = opened(content)
    is_resyncing = False
    offset = 0
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            fields, error = {}, "unreadable header"
            while line.startswith(b"WARC/") and (header_line := stream.readline()):
                offset += len(header_line)
                if header_line.isspace():
                    break
                name, _, value = header_line.decode(
                    errors="backslashreplace"
                ).partition(":")
                fields[name.lower()] = value.strip()
            length = fields.get("content-length", "")
            if length.isdecimal() and len(length) < 20:
                block = read_block(stream, int(length))
                offset += len(block)
                error = _validation_error(fields, block, int(length))
                if not error:
                    yield WarcRecord(start, fields, block)
            if error and (fields or not is_resyncing):
                yield CorruptSegment(start, error)
            is_resyncing = error is not None
    except GZIP_ERRORS:
        yield CorruptSegment(offset, "broken compression")


def _validation_error(
    fields: Mapping[str, str], block: bytes, expected_length: int
) -> str | None:
    if len(block) < expected_length:
        return "block cut off"
    expected = fields.get("warc-block-digest", "")
    actual = digest(block)
    is_comparable = expected.startswith("sha1:") and len(expected) == len(actual)
    return (
        "block does not match its digest"
        if is_comparable and expected != actual
        else None
    )
