"""Tests that ARC-to-WARC conversion is lossless and that only corrupt records are skipped."""

import gzip
import random
import re
from pathlib import Path

import pytest

from barriolens.llm import warc
from barriolens.llm.arc import CorruptSegment, arc_records
from barriolens.llm.archives import (
    read_archive_files,
    convert_arc,
    read_warc,
    with_originals,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# A payload that mimics both ARC and WARC records and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = (
    b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 192.0.2.1 19990101000000 text/html 3\nabc\n"
    * 20
)


def record(
    url: str,
    block: bytes,
    version: int = 1,
    date: str = "19961104142103",
    length: int | None = None,
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/plain{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version: int) -> bytes:
    return record(
        "filedesc://old.arc", b"%d 0 Somebody\nthe legend\n" % version, version
    )


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary").coalesce(2)


def summarize_records(content: bytes, reader=arc_records) -> list:
    return [
        entry.reason if isinstance(entry, CorruptSegment) else entry.block
        for entry in reader(content)
    ]


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, out, many_tasks):
    v1_records = [
        description(1),
        record(
            "http://a.example/two words",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
            date="199701020304",
        ),
        record("dns:a.example", b"19961104142103\na.example. 300 IN A 192.0.2.7\n"),
        record("ftp://a.example/file", ADVERSARIAL_PAYLOAD),
        record("http://a.example/small", HTTP_HEADERS + b"x" * 999),
    ]
    v2_records = [
        description(2),
        record("http://b.example/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, 2),
        record("http://b.example/small", HTTP_HEADERS + b"x" * 999, 2),
        record("http://b.example/empty", HTTP_HEADERS, 2),
    ]
    inputs = [
        ("1.arc", b"".join(v1_records)),
        (None, b"".join(map(gzip.compress, v2_records))),
        ("3", None),
        ("4", b""),
    ]
    conversion = convert_arc(
        with_conflicting_columns(files(spark, [*inputs, ("5", b"junk")])),
        out,
        records_per_file=2,
    )
    assert collect_sorted_values(conversion.damage, "path", "offset", "error") == [
        ("5", 0, "unreadable header line")
    ]

    warc_df = with_originals(
        read_warc(read_archive_files(spark, out)), "url", "payload"
    )
    columns = ("record_id", "record_type", "date", "payload_digest", "refers_to")
    assert collect_sorted_values(warc_df, *columns) == collect_sorted_values(
        conversion.records, *columns
    )
    captures = {
        row["url"]: row
        for row in collect_rows(warc_df.filter("record_type <> 'warcinfo'"))
    }
    assert {
        url: (row["record_type"], row["payload"]) for url, row in captures.items()
    } == {
        "http://a.example/two%20words": ("revisit", b""),
        "dns:a.example": (
            "response",
            b"19961104142103\na.example. 300 IN A 192.0.2.7\n",
        ),
        "ftp://a.example/file": ("resource", ADVERSARIAL_PAYLOAD),
        "http://a.example/small": ("response", b"x" * 999),
        "http://b.example/": ("response", ADVERSARIAL_PAYLOAD),
        "http://b.example/small": ("response", b"x" * 999),
        "http://b.example/empty": ("response", b""),
    }
    revisit = captures["http://a.example/two%20words"]
    assert (revisit["date"], revisit["http_header"]) == (
        "1997-01-02T03:04:00Z",
        HTTP_HEADERS,
    )
    assert revisit["original"] == {
        "url": "http://b.example/",
        "payload": ADVERSARIAL_PAYLOAD,
    }

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out).glob("*.warc.gz")
    )
    ids = re.findall(
        rb"WARC/1.1\r\nWARC-Type: \w+\r\nWARC-Record-ID: <urn:uuid:([0-9a-f-]{36})>\r\n",
        decompressed,
    )
    assert len(set(ids)) == len(ids) == 9
    assert (
        b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        in decompressed
    )


def test_handles_large_record_and_duplicate_input_file(spark, out):
    large_arc = (
        description(1)
        + record("ftp://a.example/large", b"ab" * 9_000_000)
        + record("ftp://a.example/", b"next")
    )
    small_arc = description(1) + record(
        "http://a.example/", HTTP_HEADERS + ADVERSARIAL_PAYLOAD
    )
    convert_arc(
        files(
            spark,
            [
                ("large", gzip.compress(large_arc, 1)),
                ("small", small_arc),
                ("small", small_arc),
            ],
        ),
        out,
    )
    warc_df = read_warc(read_archive_files(spark, out), with_payload=False).filter(
        "NOT record_type <=> 'warcinfo'"
    )
    assert collect_sorted_values(warc_df, "payload_bytes") == [
        4,
        len(ADVERSARIAL_PAYLOAD),
        len(ADVERSARIAL_PAYLOAD),
        18_000_000,
    ]


def test_handles_empty_input(spark, out):
    assert (
        convert_arc(files(spark, []), out).records.isEmpty()
        and read_warc(read_archive_files(spark, out)).isEmpty()
    )


# These records are deliberately corrupted.
@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"no header\nat all\n", "unreadable header line"),
        (
            record("http://a.example/", b"text", date="19961399000000"),
            "unreadable header line",
        ),
        (record("http://a.example/", b"text", version=2), "unreadable header line"),
        (
            record("http://a.example/", b"longer than declared", length=3),
            "block does not end at its declared length",
        ),
        (
            record("http://a.example/", b"shorter", length=20),
            "block does not end at its declared length",
        ),
        (record("http://a.example/", b"far shorter", length=10**15), "block cut off"),
    ],
)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_resumes_after_corrupt_record(damaged, reason, pack):
    content = (
        description(1)
        + record("news:1", b"before")
        + damaged
        + record("news:2", b"after")
    )
    assert summarize_records(pack(content))[1:] == [b"before", reason, b"after"]


def test_truncated_file_keeps_earlier_records():
    random_bytes = random.Random(0).randbytes(5000)
    members = map(
        gzip.compress,
        (
            description(2),
            record("news:1", b"whole", 2),
            record("news:2", random_bytes, 2),
        ),
    )
    assert summarize_records(b"".join(members)[:-100])[1:] == [
        b"whole",
        "broken compression",
    ]


def test_warc_digest_mismatch_is_reported_as_corruption():
    content = b"".join(
        gzip.decompress(warc.serialize_record({}, block))
        for block in (b"first", b"second", b"third")
    )
    actual = summarize_records(content.replace(b"second", b"SECOND"), warc.warc_records)
    assert actual == [b"first", "block does not match its digest", b"third"]
