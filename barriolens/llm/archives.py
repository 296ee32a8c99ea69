"""Convert legacy ARC files to WARC, deduplicating large payloads, and read WARC files.

Archives are passed as rows of ``path`` and ``content``, as returned by Spark's ``binaryFile`` source. Output is also
written through Spark, so any storage it supports can be used and task retries leave no orphaned files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barriolens.llm import warc
from barriolens.llm.arc import FILE_SCHEME, ArcRecord, CorruptSegment, arc_records
from barriolens.operators.joins import join_skew_aware, broadcast_if_small
from barriolens.runtime import scratch_table
from barriolens.sources.filesystem import Folder

WARC_SUFFIX = ".warc.gz"

# A task flushes its buffered records as an Arrow batch once they reach this size.
BATCH_BYTES = 4 << 20

_MISSING_VALUES = ("", "-", "0", "0.0.0.0", "no-type", "unknown")
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_LOCATION_FIELDS = [
    ("path", pa.string()),
    ("offset", pa.int64()),
    ("error", pa.string()),
]
_CAPTURE_FIELDS = [
    (name, pa.string())
    for name in ("record_id", "record_type", "url", "date", "payload_digest")
]
_CONVERTED_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        *_CAPTURE_FIELDS,
        ("ip_address", pa.string()),
        ("payload_bytes", pa.int64()),
        ("http_header", pa.binary()),
        ("member", pa.binary()),
    ]
)
_WARC_READ_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        *_CAPTURE_FIELDS,
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_sha1", pa.string()),
        ("http_header", pa.binary()),
        ("payload", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Conversion:
    """``records`` maps each ARC ``path`` and ``offset`` to its WARC record; ``damage`` lists the corrupt segments."""

    records: DataFrame
    damage: DataFrame


def read_archive_files(
    spark: SparkSession, input_dir: str, pattern: str = f"*{WARC_SUFFIX}"
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
        .select("path", "content")
    )


def convert_arc(
    files_df: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    records_per_file: int = 5000,
) -> Conversion:
    """Convert ARC files (version 1 or 2, optionally gzipped) to WARC files in ``output_dir``, which must not exist.

    Filedesc records become warcinfo records, HTTP and DNS captures become responses, and all others become
    resources. Each gets an ISO date, SHA-1 digests, and an ID derived from its path, offset, date and URL.
    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest
    ``precedence`` stays a response and the rest become revisit records that refer to it. ``precedence`` is an
    expression over ``url``, ``date`` and ``http_header`` and defaults to the date; ties are broken by path and offset.

    Payloads of any length, including empty ones, are preserved byte for byte. Null or empty content yields no records,
    a null path becomes '', and a file passed twice is converted twice. Corrupt segments are reported and skipped.
    Extra columns are ignored, and empty input produces a directory with no records.
    """
    input_df = files_df.select(F.coalesce("path", F.lit("")).alias("path"), "content")
    parsed_df = scratch_table(_flat_map(input_df, _convert_arc_file, _CONVERTED_SCHEMA))
    records_df = parsed_df.where("error IS NULL")
    revisits_df = _find_revisits(
        records_df,
        min_revisit_bytes,
        F.col("date") if precedence is None else precedence,
    )
    revisit_refs_df = broadcast_if_small(
        revisits_df.selectExpr(
            "record_id", "original.record_id AS refers_to"
        ).distinct()
    )

    original_members_df = records_df.join(
        revisit_refs_df, "record_id", "left_anti"
    ).select("member")
    revisit_members_df = _flat_map(
        revisits_df, _build_revisit_record, pa.schema([("member", pa.binary())])
    )
    _write_members(
        original_members_df.union(revisit_members_df), output_dir, records_per_file
    )

    record_type = F.when(F.col("refers_to").isNull(), F.col("record_type")).otherwise(
        "revisit"
    )
    index_df = records_df.join(revisit_refs_df, "record_id", "left").withColumn(
        "record_type", record_type
    )
    errors_df = parsed_df.where("error IS NOT NULL").select("path", "offset", "error")
    return Conversion(index_df.drop("error", "http_header", "member"), errors_df)


def read_warc(files_df: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Parse WARC files into one row per record, plus one row with an ``error`` per corrupt segment.

    Returns ``path``, ``offset``, ``record_id``, ``record_type``, ``url``, ``date``, the declared ``payload_digest``,
    ``refers_to``, ``http_header``, and the stored ``payload`` with its ``payload_bytes`` and hexadecimal
    ``payload_sha1``. Records with a block digest mismatch are reported as corrupt. Null or empty files yield no rows.
    """
    schema = (
        _WARC_READ_SCHEMA
        if with_payload
        else _WARC_READ_SCHEMA.remove(_WARC_READ_SCHEMA.get_field_index("payload"))
    )
    return _flat_map(files_df.select("path", "content"), _read_warc_file, schema)


def with_originals(records_df: DataFrame, *original_cols: str) -> DataFrame:
    """Add an ``original`` struct to ``read_warc`` rows, with ``original_cols`` from the record each revisit refers to.

    The struct is null for non-revisit records and when the original is missing from the input.
    """
    records_df = scratch_table(records_df)
    referenced_ids_df = records_df.select(
        F.col("refers_to").alias("record_id")
    ).distinct()
    grouped_originals = records_df.join(
        referenced_ids_df, "record_id", "left_semi"
    ).groupBy(F.col("record_id").alias("refers_to"))
    revisits_df = join_skew_aware(
        records_df.where("refers_to IS NOT NULL"),
        grouped_originals.agg(F.min(F.struct(*original_cols)).alias("original")),
        ["refers_to"],
        "left",
        salt="record_id",
    )
    return revisits_df.unionByName(
        records_df.where("refers_to IS NULL"), allowMissingColumns=True
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over rows, passing columns as keyword arguments and materializing one input row at a time."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for row_index in range(len(batch)):
                for result in func(**batch.slice(row_index, 1).to_pylist()[0]):
                    buffer.append(result)
                    buffered_bytes += sum(
                        len(value)
                        for value in result.values()
                        if isinstance(value, (bytes, str))
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def _convert_arc_file(path: str, content: bytes | None) -> Iterator[dict]:
    warcinfo_id = None
    for record in arc_records(content or b""):
        if isinstance(record, CorruptSegment):
            yield {"path": path, "offset": record.offset, "error": record.reason}
            continue
        row = {
            "path": path,
            "offset": record.offset,
            "url": _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), record.url),
            "date": record.captured_at.isoformat().replace("+00:00", "Z"),
            "ip_address": _none_if_missing(record.ip_address),
        }
        row["record_id"] = warc.record_id(
            f"{path}#{record.offset} {row['date']} {row['url']}"
        )
        if record.url.startswith(FILE_SCHEME):
            warcinfo_id = row["record_id"]
            fields = _fields("warcinfo", row["record_id"], row["date"]) | {
                "Content-Type": "text/plain"
            }
            yield row | {
                "record_type": "warcinfo",
                "member": warc.serialize_record(fields, record.block),
            }
        else:
            yield _convert_capture(row, record, warcinfo_id)


def _none_if_missing(value: str) -> str | None:
    """Return an ARC field, or None if it is a missing-value placeholder or contains invalid header characters."""
    return (
        None
        if value in _MISSING_VALUES or _INVALID_HEADER_CHARS.search(value)
        else value
    )


def _fields(
    record_type: str,
    record_id: str,
    date: str,
    url: str | None = None,
    ip_address: str | None = None,
) -> dict:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip_address,
    }


def _convert_capture(row: dict, record: ArcRecord, warcinfo_id: str | None) -> dict:
    is_http = record.block.startswith(b"HTTP/")
    header, payload = warc.split_http(record.block) if is_http else (None, record.block)
    record_type = "response" if is_http or record.url.startswith("dns:") else "resource"
    fields = _fields(
        record_type, row["record_id"], row["date"], row["url"], row["ip_address"]
    ) | {
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": (
            warc.HTTP_RESPONSE
            if is_http
            else _none_if_missing(record.content_type) or "application/octet-stream"
        ),
    }
    return row | {
        "record_type": record_type,
        "payload_digest": fields["WARC-Payload-Digest"],
        "payload_bytes": len(payload),
        "http_header": header,
        "member": warc.serialize_record(fields, record.block),
    }


def _find_revisits(
    records_df: DataFrame, min_bytes: int, precedence: Column
) -> DataFrame:
    """Return responses with duplicate payloads, each with its ``original``. Compares digests, so no payload is read."""
    responses_df = records_df.where(
        F.col("http_header").isNotNull() & (F.col("payload_bytes") >= min_bytes)
    )
    sort_key = F.struct(precedence.isNull(), precedence, "path", "offset", "record_id")
    originals_df = responses_df.groupBy("payload_digest").agg(
        F.min_by(F.struct("record_id", "url", "date"), sort_key).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates_df = join_skew_aware(
        responses_df.select(
            "record_id", "date", "url", "ip_address", "payload_digest", "http_header"
        ),
        originals_df.where("copies > 1").drop("copies"),
        ["payload_digest"],
        salt="record_id",
    )
    return scratch_table(duplicates_df.where("record_id <> original.record_id"))


def _build_revisit_record(
    payload_digest: str, http_header: bytes, original: dict, **capture: str | None
) -> Iterator[dict]:
    fields = _fields("revisit", **capture) | {
        "WARC-Profile": warc.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": payload_digest,
        "WARC-Truncated": "length",
        "Content-Type": warc.HTTP_RESPONSE,
    }
    yield {"member": warc.serialize_record(fields, http_header)}


def _write_members(
    members_df: DataFrame, output_dir: str, records_per_file: int
) -> None:
    """Write concatenated gzip members using Spark's text writer, which requires a separator after every row.

    A member ends with the most significant byte of its uncompressed length, which is 0 below 16 MB, so that byte
    doubles as the separator. Larger members are padded with an empty member.
    """
    padded_member = F.when(
        F.endswith("member", F.lit(b"\0")), F.col("member")
    ).otherwise(F.concat("member", F.lit(warc.gzip_member(b""))))
    lines_df = members_df.select(padded_member.alias("member")).selectExpr(
        "string(substring(member, 1, length(member) - 1))"
    )
    lines_df.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    ).text(output_dir)
    output_folder = Folder(members_df.sparkSession, output_dir)
    for name in output_folder.names_in():
        if name.startswith("part-"):
            output_folder.rename(name, name.removesuffix(".txt") + WARC_SUFFIX)


def _read_warc_file(path: str | None, content: bytes | None) -> Iterator[dict]:
    for record in warc.warc_records(content or b""):
        if isinstance(record, CorruptSegment):
            yield {"path": path, "offset": record.offset, "error": record.reason}
            continue
        get_field = record.fields.get
        is_http = get_field("content-type", "").startswith("application/http")
        header, payload = (
            warc.split_http(record.block) if is_http else (None, record.block)
        )
        yield {
            "path": path,
            "offset": record.offset,
            "record_id": get_field("warc-record-id"),
            "record_type": get_field("warc-type"),
            "url": get_field("warc-target-uri"),
            "date": get_field("warc-date"),
            "payload_digest": get_field("warc-payload-digest"),
            "refers_to": get_field("warc-refers-to"),
            "payload_bytes": len(payload),
            "payload_sha1": hashlib.sha1(payload).hexdigest(),
            "http_header": header,
            "payload": payload,
        }
