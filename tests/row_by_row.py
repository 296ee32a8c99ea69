"""Row-by-row Python reference implementation of the ingestion and load rules, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from barriolens.operators.staging import ALLOWED_CONTENT_TYPES
from barriolens.schemas import (
    COUNT,
    FLAG,
    LIST,
    LISTING_FIELDS,
    MAX_LENGTHS,
    POST_FIELDS,
    SOURCE_FIELDS,
    TEXT,
    TIME,
)
from tests.support import Row, read_stored_rows

MISSING = object()
ZERO_DEFAULT_COLUMNS = (
    "price",
    "square_meters",
    "lot_meters",
    "bedrooms",
    "bathrooms",
    "parking_spaces",
)
STAGED_FIELDS = {
    "properties.csv": LISTING_FIELDS,
    "community_content.csv": POST_FIELDS,
    "source_configs.csv": SOURCE_FIELDS,
}
LISTING_UPDATE_COLUMNS = set(LISTING_FIELDS) - {"created_at"}
POST_UPDATE_COLUMNS = {
    "title",
    "content",
    "source_url",
    "engagement_metrics",
    "crawl_timestamp",
    "legal_status",
}
SOURCE_UPDATE_COLUMNS = set(
    "source_name source_type platform url access_method enabled content_types geographic_scope status".split()
) | {"updated_at"}


class RuleViolationError(Exception):
    """Raised when a value fails validation. The message is the name of the violated rule."""


def select_columns(rows, columns) -> list[Row]:
    return [{name: row[name] for name in columns} for row in rows]


def parse_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return MISSING


def as_text(value) -> str:
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def as_list(value) -> list:
    return (
        [None if item is None else as_text(item) for item in value]
        if isinstance(value, list)
        else []
    )


def coerce_value(value, data_type, max_length=None):
    """Cast a non-empty scalar to its column's data type."""
    if isinstance(value, (bool, list, dict)):
        raise RuleViolationError("unreadable")
    text = as_text(value)
    if data_type == TEXT:
        if max_length and len(text) > max_length:
            raise RuleViolationError("too_large")
        return text
    if data_type == TIME:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-][\d:]+)?)?", text
        ):
            raise RuleViolationError("unreadable")
        try:
            return datetime.fromisoformat(text).replace(tzinfo=None)
        except ValueError:
            raise RuleViolationError("unreadable") from None
    pattern = (
        r"[+-]?\d+" if data_type == COUNT else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    if not re.fullmatch(pattern, text, re.ASCII):
        raise RuleViolationError("unreadable")
    if data_type == COUNT:
        if int(text) not in range(-(2**31), 2**31):
            raise RuleViolationError("too_large")
        return int(text)
    unit = Decimal(1).scaleb(-data_type.scale)
    if (
        Decimal(text).copy_abs()
        >= 10 ** (data_type.precision - data_type.scale) - unit / 2
    ):
        raise RuleViolationError("too_large")
    return Decimal(text).quantize(unit, ROUND_HALF_UP)


def coerce_row(
    values: dict, fields: dict, defaults: dict, max_lengths=MAX_LENGTHS
) -> tuple[Row, dict[str, str]]:
    """Return the typed row and a mapping from each invalid column to the rule it violates."""
    row, errors = {}, {}
    for name, data_type in fields.items():
        value = values.get(name)
        row[name] = defaults.get(name, "" if data_type == TEXT else None)
        if data_type == LIST:
            row[name] = as_list(value)
        elif data_type == FLAG:
            row[name] = as_text(value).lower() == "true"
        elif value is not None and value != "":
            try:
                row[name] = coerce_value(value, data_type, max_lengths.get(name))
            except RuleViolationError as exc:
                errors[name] = str(exc)
    return row, errors


def listing_defaults(timestamp: datetime) -> dict:
    text_defaults = {
        "currency": "MXN",
        "listing_status": "active",
        "legal_status": "manual_review",
    }
    return (
        dict.fromkeys(ZERO_DEFAULT_COLUMNS, 0)
        | dict.fromkeys(("created_at", "updated_at", "last_seen_at"), timestamp)
        | text_defaults
    )


def load_registry(data_dir: str) -> dict[str, Row]:
    sources = {}
    for file in sorted(
        read_stored_rows(data_dir, "registry_files"), key=lambda file: file["file_no"]
    ):
        entries = parse_json(file["body"])
        for entry in entries if isinstance(entries, list) else []:
            if isinstance(entry, dict) and entry.get("source_name"):
                source, _ = coerce_row(entry, SOURCE_FIELDS, {}, {})
                key = source["source_key"] or "_".join(
                    source["source_name"].lower().split(" ")
                )
                needs_partner = (
                    entry.get("partner_required") is True
                    or source["access_method"] == "partner_required"
                )
                source.update(source_key=key, source_ord=len(sources) + 1)
                sources.setdefault(
                    key,
                    source
                    | {"refused": needs_partner and source["status"] == "restricted"},
                )
    return sources


def read_delivered_files(data_dir: str) -> list[Row]:
    sources_by_file_name = {
        f"{key}.json": source for key, source in load_registry(data_dir).items()
    }
    files = read_stored_rows(data_dir, "raw_files")
    for file in files:
        body = parse_json(file["body"])
        file["source"] = sources_by_file_name.get(file["file_name"])
        file["items"] = {list: body, dict: [body]}.get(type(body))
        file["objects"] = sum(isinstance(item, dict) for item in file["items"] or [])
        file.update(
            {
                name: file["source"] and file["source"][name]
                for name in ("source_key", "source_name")
            }
        )
    return files


def identity(record: Row) -> Row:
    item = record["item"]
    source_key = record["source_key"]
    populated_fields = [name for name, value in item.items() if value]
    url = next(
        (
            item[name]
            for name in ("source_url", "thread_url", "parent_url")
            if name in populated_fields
        ),
        "",
    )
    for name in ("content_id", "comment_id", "discussion_id", "post_id"):
        if name in populated_fields:
            return {"content_id": item[name], "source_url": url, "id_origin": name}
    text = next((item[name] for name in ("content", "body") if name in item), "")
    digest = hashlib.sha256(
        "|".join(map(str, [source_key, url, item.get("title", ""), text])).encode()
    )
    return {
        "content_id": f"{source_key}-{digest.hexdigest():.24}",
        "source_url": url,
        "id_origin": "fingerprint",
    }


def _normalize_listing(record: Row) -> tuple[Row, dict]:
    item = record["item"]
    values = item | {
        name: item.get(name) or None for name in (*ZERO_DEFAULT_COLUMNS, "listing_id")
    }
    for name in ZERO_DEFAULT_COLUMNS:
        if LISTING_FIELDS[name] == COUNT and isinstance(values[name], float):
            values[name] = int(values[name])
    is_generated_id = values["listing_id"] is None
    if is_generated_id:
        values["listing_id"] = f"{record['source_name']}-{record['field_count']}"
    values.update(source_name=record["source_name"], last_seen_at=None)
    row, errors = coerce_row(
        values, LISTING_FIELDS, listing_defaults(record["delivered_at"])
    )
    return row | {"record_id": row["listing_id"], "made_up_id": is_generated_id}, errors


def _normalize_post(record: Row) -> tuple[Row, dict]:
    item = record["item"]
    source = record["source"]
    id_fields = identity(record)
    values = {
        "state": source["state"],
        "municipality": source["municipality"],
        "language": source["language"] or "es",
        "content_type": "community_discussion",
        "engagement_metrics": {},
        "crawl_timestamp": record["delivered_at"].isoformat(),
    }
    # Later aliases override earlier ones, and canonical field names take precedence over all aliases.
    for alias, name in (
        ("description", "content"),
        ("body", "content"),
        ("author", "author_display_name"),
        ("created_at", "published_at"),
        ("thread_url", "parent_url"),
        ("thread_id", "discussion_id"),
        ("colonia", "neighborhood"),
        ("price", "asking_price"),
    ):
        if alias in item:
            values[name] = item[alias]
    values |= (
        item
        | id_fields
        | {name: record[name] for name in ("source_key", "source_name")}
    )
    values.update(
        source_type=source["source_type"] or "community",
        platform=source["platform"] or "unknown",
        engagement_metrics=json.dumps(values["engagement_metrics"]),
    )
    row, errors = coerce_row(values, POST_FIELDS, {"legal_status": "manual_review"})
    return (
        row
        | {
            "record_id": row["content_id"],
            "made_up_id": id_fields["id_origin"] == "fingerprint",
        },
        errors,
    )


def staged_rows(data_dir: str, file_name: str) -> list[Row]:
    """Return all typed rows in load order, with raw values in ``texts`` and validation errors in ``problems``."""
    fields, rows = STAGED_FIELDS[file_name], []
    for file in (
        file
        for file in read_stored_rows(data_dir, "staged_files")
        if file["file_name"] == file_name
    ):
        lines = [
            line for line in csv.reader(io.StringIO(file["body"], newline="")) if line
        ]
        for row_no, line in enumerate(lines[1:], start=1):
            raw_values = dict(zip(fields, line))
            row, errors = {}, {"": "field_count"}
            if len(line) == len(fields):
                row, errors = _coerce_staged_row(raw_values, fields, file["staged_at"])
            timestamps = dict.fromkeys(("created_at", "updated_at"), file["staged_at"])
            rows.append(
                file
                | timestamps
                | row
                | {"row_no": row_no, "texts": raw_values, "problems": errors}
            )
    return sorted(
        rows, key=lambda row: (row["staged_at"], row["file_id"], row["row_no"])
    )


def _coerce_staged_row(
    raw_values: dict[str, str], fields: dict, staged_at: datetime
) -> tuple[Row, dict]:
    is_source = fields is SOURCE_FIELDS
    parsed_lists = {
        name: parse_json(text)
        for name, text in raw_values.items()
        if text and fields[name] == LIST
    }
    defaults = {"engagement_metrics": "[]", "legal_status": "manual_review"}
    defaults = listing_defaults(staged_at) if fields is LISTING_FIELDS else defaults
    row, errors = coerce_row(
        raw_values | parsed_lists, fields, defaults, {} if is_source else MAX_LENGTHS
    )
    for name, value in parsed_lists.items():
        if value is MISSING or (is_source and not isinstance(value, list)):
            errors[name] = "unreadable"
    if parse_json(row.get("engagement_metrics", "{}")) is MISSING:
        errors["engagement_metrics"] = "unreadable"
    required_columns = ("listing_id", "content_id", "source_key", "source_name")
    return row, errors | {
        name: "required" for name in required_columns if raw_values.get(name) == ""
    }


def violations(data_dir: str) -> list[Row]:
    known_sources = {
        source["source_key"] for source in read_stored_rows(data_dir, "source_registry")
    }
    violation_rows, seen_keys = [], set()
    for file_name, id_column in (
        ("properties.csv", "listing_id"),
        ("community_content.csv", "content_id"),
    ):
        for row in staged_rows(data_dir, file_name):
            raw_values, errors = row["texts"], list(row["problems"].items())
            if "" not in row["problems"]:
                required_columns = ("source_type", "platform", "crawl_timestamp")
                errors += [
                    (name, "required")
                    for name in required_columns
                    if raw_values.get(name) == ""
                ]
                if (
                    raw_values.get("content_type")
                    and raw_values["content_type"] not in ALLOWED_CONTENT_TYPES
                ):
                    errors.append(("content_type", "not_allowed"))
                if (
                    raw_values.get("source_key")
                    and raw_values["source_key"] not in known_sources
                ):
                    errors.append(("source_key", "unknown_source"))
                key = (row["file_id"], raw_values["source_name"], raw_values[id_column])
                if raw_values[id_column] and key in seen_keys:
                    errors.append((id_column, "repeated_key"))
                seen_keys.add(key)
            violation_rows += [
                row | {"column_name": name, "rule": rule} for name, rule in errors
            ]
    return violation_rows


def merged(
    existing_rows: list[Row],
    incoming_rows: list[Row],
    key_columns: tuple[str, ...],
    update_columns: set[str],
) -> list[Row]:
    rows_by_key = {
        tuple(row[key] for key in key_columns): row
        | {"outcome": "kept", "stored_id": row.get("id")}
        for row in existing_rows
    }
    for row in incoming_rows:
        target = rows_by_key.setdefault(
            tuple(row[key] for key in key_columns),
            row | {"outcome": "inserted", "stored_id": None},
        )
        target.update({name: row[name] for name in update_columns})
        if target["outcome"] == "kept":
            target["outcome"] = "updated"
    return list(rows_by_key.values())


def loaded(data_dir: str) -> dict[str, tuple[list[Row], list[Row]]]:
    """Return each table's valid staged rows and its contents after upserting them."""

    def load_table(
        table, file_name, key_columns, update_columns, row_filter=lambda row: True
    ):
        valid_rows = [
            row
            for row in staged_rows(data_dir, file_name)
            if not row["problems"] and row_filter(row)
        ]
        return valid_rows, merged(
            read_stored_rows(data_dir, table), valid_rows, key_columns, update_columns
        )

    registry_result = load_table(
        "source_registry", "source_configs.csv", ("source_key",), SOURCE_UPDATE_COLUMNS
    )
    known_sources = {source["source_key"] for source in registry_result[1]}
    return {
        "source_registry": registry_result,
        "listings": load_table(
            "listings",
            "properties.csv",
            ("source_name", "listing_id"),
            LISTING_UPDATE_COLUMNS,
        ),
        "community_content": load_table(
            "community_content",
            "community_content.csv",
            ("source_name", "content_id"),
            POST_UPDATE_COLUMNS,
            lambda row: row["source_key"] in known_sources,
        ),
    }
