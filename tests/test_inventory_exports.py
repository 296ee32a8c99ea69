"""Tests that each saved search is exported once per run and the outcome is recorded in the audit table."""

import json
from datetime import datetime

import pytest

from barriolens.plans.exports.jobs import scheduled_exports
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.formats import FileFormat
from barriolens.sources.tables import read_table
from tests.support import (
    read_csv_lines,
    list_published_files,
    collect_sorted_values,
    write_tables,
)

MONDAY_MORNING = datetime(2025, 6, 30, 8)


@pytest.fixture
def data_dir(tmp_path) -> str:
    # The synthetic search name attempts path traversal out of the export directory.
    search = {"user_id": 7, "search_name": "../../Casas", "created_at": MONDAY_MORNING}
    searches = [
        search,
        search | {"min_price": 9, "max_price": 1},
        search | {"created_at": MONDAY_MORNING.replace(second=1)},
    ]
    listings = [
        {
            "source_name": "S",
            "title": ' "a"\r\n',
            "price": 5,
            "broker_phone": "not to be exported",
        }
    ]
    return write_tables(tmp_path / "data", saved_searches=searches, listings=listings)


def test_scheduled_exports_write_one_file_per_search_idempotently(spark, data_dir, out):
    for _ in range(2):
        exported_df = scheduled_exports(spark, data_dir, output_dir=out)
    assert collect_sorted_values(exported_df, "search_id", "row_count", "title") == [
        (1, 1, ' "a"\r\n'),
        (2, 0, None),
    ]
    audit_rows = collect_sorted_values(
        read_table(spark, out, "export_audit"),
        "search_id",
        "export_name",
        "filters",
        "expires_at",
    )
    assert [
        (json.loads(filters), expires_at.day)
        for _, _, filters, expires_at in audit_rows
    ] == [
        ({}, 7),
        ({"min_price": 9, "max_price": 1}, 7),
    ]
    rows_by_partition = {
        file.parent.name: read_csv_lines(file)
        for file in list_published_files(spark, out, "inventory-20250630T080000.csv")
    }
    header = [
        name
        for name in (*TABLE_SCHEMAS["listings"].names, "review_status")
        if name != "broker_phone"
    ]
    rows_per_export = [
        rows_by_partition[f"export_name={name}"] for _, name, _, _ in audit_rows
    ]
    assert [(rows[0], len(rows)) for rows in rows_per_export] == [
        (header, 2),
        (header, 1),
    ]


def test_failed_write_is_audited_and_retried_on_next_run(
    spark, data_dir, out, monkeypatch
):
    def fail_write(df, path):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(
            "barriolens.plans.exports.inventory.partitioned_csv",
            lambda _: FileFormat("csv", fail_write),
        )
        scheduled_exports(spark, data_dir, output_dir=out)
    assert scheduled_exports(spark, data_dir, output_dir=out).count() == 2
    statuses = collect_sorted_values(
        read_table(spark, out, "export_audit"), "search_id", "status", "row_count"
    )
    assert statuses == [
        (1, "completed", 1),
        (1, "failed", None),
        (2, "completed", 0),
        (2, "failed", None),
    ]
