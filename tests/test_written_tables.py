"""Test the output tables and idempotency of the maintenance, form, alert, history and territory jobs."""

from datetime import datetime

import pytest

from barriolens.operators.integrity import LINKED_TABLES
from barriolens.plans.alerts import jobs as alerts
from barriolens.plans.history import jobs as history
from barriolens.plans.operations import jobs as operations
from barriolens.plans.territory import jobs as territory
from barriolens.plans.upkeep import jobs as upkeep
from barriolens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    read_published_rows,
    list_published_files,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)


def get_appended_rows(table, spark, data_dir, out):
    """Assert that IDs are unique and existing rows are unchanged, then return the appended rows without IDs."""
    existing_rows = read_stored_rows(data_dir, table)
    written_rows = read_published_rows(spark, out, table)
    existing_ids = {row["id"] for row in existing_rows}
    assert len({row["id"] for row in written_rows}) == len(written_rows)
    assert_same_rows(
        [row for row in written_rows if row["id"] in existing_ids], existing_rows
    )
    return [row for row in written_rows if row.pop("id") not in existing_ids]


@pytest.mark.parametrize(
    "job",
    [
        upkeep.delete_with_references,
        operations.append_followups,
        operations.contact_directory,
        operations.upsert_kpis,
        alerts.keyword_alert_scan,
        alerts.unified_alert_feed,
        alerts.saved_search_alerts,
        history.price_history,
        territory.territory_dossier,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, out, job):
    job(spark, awkward_dir, output_dir=out)
    first_run_tables = {
        name: read_published_rows(spark, out, name)
        for name in Warehouse(spark, out).names
    }
    job(spark, awkward_dir, output_dir=out)
    for name, rows in first_run_tables.items():
        assert rows
        assert_same_rows(read_published_rows(spark, out, name), rows)


def test_delete_changes_exactly_the_reported_rows(spark, awkward_dir, out):
    effects = collect_rows(
        upkeep.delete_with_references(spark, awkward_dir, output_dir=out)
    )
    effects = {(row["table_name"], row["row_key"]): row["effect"] for row in effects}
    for table in LINKED_TABLES:
        foreign_key = "property_id" if table == "monitoring_alerts" else "source_key"
        row_effects = [
            (row, effects.get((table, str(next(iter(row.values()))))))
            for row in read_stored_rows(awkward_dir, table)
        ]
        expected = [
            row | {foreign_key: None} if effect else row
            for row, effect in row_effects
            if effect != "deleted"
        ]
        assert_same_rows(read_published_rows(spark, out, table), expected)
    assert_same_rows(
        upkeep.orphan_rows(spark, out),
        collect_rows(upkeep.orphan_rows(spark, awkward_dir)),
    )


def test_incomplete_records_reconcile_with_completeness_report(spark, awkward_dir, out):
    report = collect_rows(
        upkeep.completeness_report(spark, awkward_dir, output_dir=out)
    )
    records = read_published_rows(spark, out, "incomplete_records")
    assert all(record["missing_fields"] for record in records)
    assert sum(len(record["missing_fields"]) for record in records) == sum(
        row["missing_rows"] for row in report
    )


def test_appends_valid_followups_and_quarantines_invalid(spark, awkward_dir, out):
    outcomes_df = operations.append_followups(spark, awkward_dir, output_dir=out)
    appended_df = outcomes_df.filter("outcome = 'appended'").drop("entry_id", "outcome")
    assert_same_rows(
        appended_df, get_appended_rows("property_followups", spark, awkward_dir, out)
    )
    reasons = sorted(
        (row["entry_id"], row["reason"])
        for row in read_published_rows(spark, out, "quarantined_followups")
    )
    assert reasons == collect_sorted_values(
        outcomes_df.filter("outcome <> 'appended'"), "entry_id", "outcome"
    )


def test_upsert_replaces_daily_kpis_and_preserves_created_at(spark, tmp_path, out):
    def submit_kpis(day: int, **counters):
        entry = {
            "form": "kpi",
            "metric_date": datetime(2025, 6, 1).date(),
            "submitted_at": datetime(2025, 6, day),
        }
        data_dir = write_tables(tmp_path / str(day), form_entries=[entry | counters])
        merged_df = operations.upsert_kpis(spark, data_dir, output_dir=out)
        return collect_sorted_values(
            merged_df, "properties_added", "appointments", "created_at"
        )

    submit_kpis(1, properties_added=5, appointments=2)
    assert (
        submit_kpis(2, properties_added=3)
        == submit_kpis(3, appointments=-1)
        == [(3, 0, datetime(2025, 6, 1))]
    )
    assert [
        row["reason"] for row in read_published_rows(spark, out, "quarantined_kpis")
    ] == ["negative_counter"]


def test_new_keyword_alerts_are_appended_with_scan_time(spark, awkward_dir, out):
    now = datetime(2025, 7, 1, 8)
    new_alerts = collect_rows(
        alerts.keyword_alert_scan(spark, awkward_dir, output_dir=out, run_at=now)
    )
    expected = [row | {"notes": None, "created_at": now} for row in new_alerts]
    assert_same_rows(
        get_appended_rows("monitoring_alerts", spark, awkward_dir, out), expected
    )


@pytest.mark.parametrize(
    ("keywords", "matched"),
    [("a_b", [1, 2]), ("a\\b", [2]), ("b\\", [3]), ("A%Z", [1]), (" , ", [])],
)
def test_keyword_wildcards(spark, tmp_path, keywords, matched):
    listings = [
        {"title": "a", "description": "b\nz"},
        {"title": "a\\b"},
        {"description": "b\\"},
    ]
    alerts_df = alerts.keyword_alert_scan(
        spark, write_tables(tmp_path, listings=listings), keywords=keywords
    )
    assert collect_sorted_values(alerts_df, "property_id") == matched


def test_dossier_is_retained_after_its_listings_are_removed(spark, tmp_path, out):
    for day, colonias in ((1, "AB"), (2, "BC")):
        listings = [
            {"state": "S", "municipality": "M", "colonia": colonia}
            for colonia in colonias
        ]
        data_dir = write_tables(
            tmp_path / str(day), listings=listings, community_content=[]
        )
        territory.territory_dossier(
            spark, data_dir, output_dir=out, run_at=datetime(2025, 6, day)
        )
    dossiers = read_published_rows(spark, out, "territory_dossiers")
    assert sorted((row["colonia"], row["updated_at"].day) for row in dossiers) == [
        ("A", 1),
        ("B", 2),
        ("C", 2),
    ]


def test_absorption_rates_are_written_as_csv(spark, small_dir, out):
    rates = territory.absorption_rate(spark, small_dir, output_dir=out)
    (file,) = list_published_files(spark, out, "absorption_rate")
    header, *lines = read_csv_lines(file)
    assert (header, len(lines)) == (rates.columns, rates.count())


def test_unattributed_posts_are_logged_with_missing_fields(spark, tmp_path, out):
    complete_post = {
        "published_at": datetime(2025, 6, 1),
        "source_url": "u",
        "author_display_name": "a",
        "platform": "p",
    }
    posts = [complete_post, complete_post | {"published_at": None, "platform": " "}]
    territory.insight_attribution(
        spark, write_tables(tmp_path, community_content=posts), output_dir=out
    )
    unattributed_posts = read_published_rows(spark, out, "unattributed_posts")
    assert [(row["id"], row["missing_fields"]) for row in unattributed_posts] == [
        (2, ["published_at", "platform"])
    ]
