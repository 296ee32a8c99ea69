"""Check the ingestion and load jobs against a row-by-row reference implementation."""

import json
from collections import Counter

import pytest
from barriolens.plans.loading import jobs as loading
from barriolens.streaming.ingest import incremental_ingest
from tests import row_by_row as model
from tests.row_by_row import select_columns
from tests.support import assert_same_rows, read_published_rows, read_stored_rows

KINDS = ("listing", "community")


def assert_matches_expected(result, expected):
    assert_same_rows(result, select_columns(expected, result.columns))


@pytest.mark.parametrize(
    ("job", "file_name"),
    [
        (loading.coerce_staged_listings, "properties.csv"),
        (loading.coerce_staged_community, "community_content.csv"),
    ],
)
def test_coerce_staged(spark, any_dir, job, file_name):
    assert_matches_expected(
        job(spark, any_dir),
        [row for row in model.staged_rows(any_dir, file_name) if not row["problems"]],
    )


def test_validate_staged_rows(spark, any_dir, out):
    expected = model.violations(any_dir)
    assert_matches_expected(
        loading.validate_staged_rows(spark, any_dir, output_dir=out), expected
    )
    invalid_keys = {(row["file_id"], row["row_no"]) for row in expected}
    for table, file_name in (
        ("clean_listing_rows", "properties.csv"),
        ("clean_post_rows", "community_content.csv"),
    ):
        staged_keys = {
            (row["file_id"], row["row_no"])
            for row in model.staged_rows(any_dir, file_name)
        }
        assert {
            (row["file_id"], row["row_no"])
            for row in read_published_rows(spark, out, table)
        } == staged_keys - invalid_keys


def test_upsert_registry(spark, any_dir):
    assert_matches_expected(
        loading.upsert_registry(spark, any_dir),
        model.loaded(any_dir)["source_registry"][1],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.upsert_listings, "listings"),
        (loading.upsert_community, "community_content"),
    ],
)
def test_upsert(spark, any_dir, out, job, table):
    result = job(spark, any_dir, output_dir=out)
    assert_matches_expected(result.drop("id"), model.loaded(any_dir)[table][1])
    written_rows = read_published_rows(spark, out, table)
    assert_same_rows(result.drop("stored_id", "outcome"), written_rows)
    assert len({row["id"] for row in written_rows} - {None}) == len(written_rows)


def test_load_staged_files(spark, any_dir):
    file_names = {"source_registry": "source_configs", "listings": "properties"}
    expected = []
    for table, (applied_rows, rows) in model.loaded(any_dir).items():
        staged_count = len(
            model.staged_rows(any_dir, f"{file_names.get(table, table)}.csv")
        )
        outcome_counts = Counter(row["outcome"] for row in rows)
        expected.append(
            {
                "table_name": table,
                "rows_before": len(read_stored_rows(any_dir, table)),
                "staged_rows": staged_count,
                "rejected_rows": staged_count - len(applied_rows),
                "inserted": outcome_counts["inserted"],
                "updated": outcome_counts["updated"],
                "rows_after": len(rows),
            }
        )
    assert_matches_expected(loading.load_staged_files(spark, any_dir), expected)
