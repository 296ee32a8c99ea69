"""Incrementally maintained views match a full recomputation from all listings after each day."""

import csv
import io
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barriolens.operators.market import PRICE_STATISTICS
from barriolens.operators.market_views import METRIC_COLUMNS, VIEWS
from barriolens.plans.loading.jobs import upsert_listings
from barriolens.plans.market.jobs import market_report, market_view, market_view_refresh
from barriolens.schemas import LISTING_FIELDS, MARKET_GROUP_SCHEMA
from barriolens.sources.warehouse import Warehouse
from tests import row_by_row as model
from tests.support import (
    assert_same_rows,
    read_published_rows,
    list_published_files,
    collect_rows,
    read_stored_rows,
    unreadable,
    collect_sorted_values,
    write_tables,
)

PRICE_BANDS = {2: "<2M", 5: "2M-5M", 10: "5M-10M", 20: "10M-20M"}
UNREVIEWED_STATES = ("", "manual_review", "pending", "unknown")


def compute_market_metrics(rows: list[dict]) -> tuple:
    prices = [row["price"] for row in rows if row["price"] is not None]
    counts = len(rows), sum(
        (row["legal_status"] or "").strip(" ").lower() in UNREVIEWED_STATES
        for row in rows
    )
    if not prices:
        return *counts, None, None, None, None
    mean = (Decimal(sum(prices)) / len(prices)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return *counts, mean, min(prices), float(statistics.median(prices)), max(prices)


def recompute_group_metrics(listings) -> dict[tuple, tuple]:
    groups = defaultdict(list)
    for row in listings:
        bands = (
            label
            for bound, label in PRICE_BANDS.items()
            if row["price"] is not None and row["price"] < bound * 10**6
        )
        row = row | {"price_band": next(bands, "20M+")}
        for view, keys in VIEWS.items():
            groups[
                view,
                *(
                    row[key] if key in keys else None
                    for key in MARKET_GROUP_SCHEMA.names[1:]
                ),
            ].append(row)
    return {group: compute_market_metrics(rows) for group, rows in groups.items()}


def replay_daily_refreshes(data_dir: str) -> tuple[list[dict], dict[tuple, tuple]]:
    valid_rows = [
        row
        for row in model.staged_rows(data_dir, "properties.csv")
        if not row["problems"]
    ]
    daily_batches = [
        (day, list(rows))
        for day, rows in groupby(valid_rows, lambda row: row["staged_at"].date())
    ]
    listings, views, change_log = {}, {}, []
    for day, rows in [
        (
            None,
            sorted(read_stored_rows(data_dir, "listings"), key=lambda row: row["id"]),
        ),
        *daily_batches,
    ]:
        listings |= {(row["source_name"], row["listing_id"]): row for row in rows}
        previous_views, views = views, recompute_group_metrics(listings.values())
        changed_groups = (
            group
            for group in previous_views | views
            if previous_views.get(group) != views.get(group)
        )
        change_log += [
            (day, *group, *views.get(group, compute_market_metrics([])))
            for group in changed_groups
        ]
    return [
        dict(zip(("refresh_date", *MARKET_GROUP_SCHEMA.names, *METRIC_COLUMNS), row))
        for row in change_log
    ], views


def assert_views_match(spark, output_dir: str, views: dict[tuple, tuple]) -> None:
    rows = [
        dict(zip((*MARKET_GROUP_SCHEMA.names, *METRIC_COLUMNS), (*group, *metrics)))
        for group, metrics in views.items()
    ]
    for name, keys in VIEWS.items():
        expected = model.select_columns(
            [row for row in rows if row["view_name"] == name], (*keys, *METRIC_COLUMNS)
        )
        assert_same_rows(
            model.select_columns(
                read_published_rows(spark, output_dir, f"market_view_{name}"),
                (*keys, *METRIC_COLUMNS),
            ),
            expected,
        )


def staged_file(day: int, *rows: dict) -> dict:
    body = io.StringIO()
    writer = csv.DictWriter(body, LISTING_FIELDS)
    writer.writeheader()
    writer.writerows({"source_name": "S"} | row for row in rows)
    return {
        "staged_at": datetime(2025, 7, day),
        "file_name": "properties.csv",
        "body": body.getvalue(),
    }


def test_daily_change_log_matches_full_recomputation(spark, any_dir, out):
    change_log, views = replay_daily_refreshes(any_dir)
    assert_same_rows(market_view_refresh(spark, any_dir, output_dir=out), change_log)
    assert_views_match(spark, out, views)
    merged = model.loaded(any_dir)["listings"][1]
    assert_same_rows(
        model.select_columns(
            read_published_rows(spark, out, "listings"), LISTING_FIELDS
        ),
        model.select_columns(merged, LISTING_FIELDS),
    )


def test_refresh_retracts_min_and_max_and_resumes_after_interruption(
    spark, tmp_path, out
):
    existing_rows = [
        ("A", 9, "x"),
        ("A", 1, "x"),
        ("B", 5, "x"),
        ("C", None, "x"),
        ("D", -2, None),
        ("E", 7, "y"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        listings=[
            dict(zip(("listing_id", "price", "state"), row), source_name="S")
            for row in existing_rows
        ],
        staged_files=[
            staged_file(
                1,
                {"listing_id": "E", "price": 7, "state": "x"},
                {"listing_id": "F", "price": "dear"},
            ),
            staged_file(
                2,
                {"listing_id": "E", "price": 3},
                {"listing_id": "E", "price": 7, "state": "x"},
            ),
            staged_file(
                3,
                {"listing_id": "E", "price": 7, "state": "y"},
                {"listing_id": "A", "price": 3e6},
            ),
        ],
    )
    market_view_refresh(spark, data_dir, output_dir=out, days_per_batch=2)
    # Delete the latest manifest to simulate a run interrupted while processing the last day.
    max(Path(out, "_manifests").glob("*.json")).unlink()
    change_log, views = replay_daily_refreshes(data_dir)
    for _ in range(2):
        assert_same_rows(
            market_view_refresh(spark, data_dir, output_dir=out), change_log
        )
    assert_views_match(spark, out, views)
    assert {row["refresh_date"] for row in change_log} == {
        None,
        date(2025, 7, 1),
        date(2025, 7, 3),
    }
    assert len(Warehouse(spark, out).paths("listings")) == 3
    assert [
        row["reason"] for row in read_published_rows(spark, out, "quarantined_listings")
    ] == ["price:unreadable"]


def test_views_match_reports_after_upsert_without_reading_unaffected_files(
    spark, small_dir, tmp_path, out
):
    max_price_listing = max(
        read_stored_rows(small_dir, "listings"), key=lambda row: row["price"] or 0
    )
    key = {name: max_price_listing[name] for name in ("source_name", "listing_id")}
    upsert_dir = write_tables(
        tmp_path / "loaded", staged_files=[staged_file(1, key | {"price": 1})]
    )
    pending_dir = write_tables(
        tmp_path / "waiting",
        staged_files=[staged_file(2, key | {"price": 3e6, "state": "New"})],
    )
    market_view(spark, small_dir, output_dir=out)
    files = list_published_files(spark, out, "listings")
    with unreadable(
        file
        for file in files
        if max_price_listing["id"] not in pq.read_table(file)["id"].to_pylist()
    ):
        upsert_listings(spark, upsert_dir, output_dir=out)
        market_view_refresh(spark, pending_dir, output_dir=out)
    reports_df = market_report(spark, out)
    for name in ("city", "property_type", "state_and_price_band"):
        columns = (*VIEWS[name], *PRICE_STATISTICS)
        expected = collect_rows(
            reports_df.filter(f"report = '{name}'").select(*columns)
        )
        assert_same_rows(
            market_view(spark, out, output_dir=out, view=name).select(*columns),
            expected,
        )


def test_view_reads_only_its_materialized_table_and_is_stale_after_one_hour(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path, listings=[{"price": 5}])
    built_at = datetime(2025, 7, 1, 9)
    market_view(spark, data_dir, output_dir=out, run_at=built_at)
    with unreadable(
        file
        for file in Path(out).rglob("part-*")
        if "market_view_source" not in file.parts
    ):
        for seconds, is_stale in ((3600, False), (3601, True)):
            now = built_at + timedelta(seconds=seconds)
            view_df = market_view(spark, out, view="source", run_at=now)
            assert collect_sorted_values(
                view_df, "median_price", "refreshed_at", "is_stale"
            ) == [(5, built_at, is_stale)]
    with pytest.raises(ValueError, match="view"):
        market_view(spark, data_dir, view="street")
