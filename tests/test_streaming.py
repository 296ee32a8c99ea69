"""Test that streaming jobs match a single-pass run regardless of batching, restarts and replays."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Warehouse
from barriolens.streaming.alerts import (
    stream_keyword_alerts,
    stream_price_drop_alerts,
    stream_urgency_alerts,
)
from barriolens.streaming.ingest import incremental_ingest
from barriolens.streaming.metrics import stream_community_metrics
from barriolens.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    expected_rows,
    read_published_rows,
    list_published_files,
    collect_rows,
    read_stored_rows,
    unreadable,
    collect_sorted_values,
    write_tables,
)


def run_with_restart(
    spark, job, data_path: Path, out: str, table: str, batches: list[list[dict]]
):
    """Stream one file per batch, restarting after the first two batches and replaying the second."""
    static_tables = {
        name: rows
        for name, rows in generate_edge_case_tables(seed=1).items()
        if name != table
    }
    data_dir = write_tables(data_path, **static_tables)
    landing_dir = data_path / f"{table}.parquet"
    landing_dir.mkdir()

    def write_batches_and_run(batch_ids):
        for batch_id in batch_ids:
            file = landing_dir / f"{batch_id}.parquet"
            pq.write_table(make_arrow_table(table, batches[batch_id]), file)
            os.utime(file, (1_000_000 * (batch_id + 1),) * 2)
        return job(
            spark, data_dir, output_dir=out, pace=TriggerConfig(files_per_batch=1)
        )

    write_batches_and_run([0, 1])
    # Delete the second batch's commit log entry so Spark treats it as incomplete and replays it.
    for commit_file in Path(out, "_streams").glob("*/commits/*1*"):
        commit_file.unlink()
    result = write_batches_and_run(range(2, len(batches)))
    assert list(Warehouse(spark, out).progress.values()) == [len(batches) - 1]
    return result


def build_overlapping_batches() -> list[list[dict]]:
    """Split the sightings into three batches in arrival order, with consecutive batches overlapping."""
    rows = sorted(
        generate_edge_case_tables(seed=1)["listing_sightings"],
        key=lambda row: (row["arrived_at"], row["sighting_id"]),
    )
    return [rows[:250], rows[235:400], rows[390:]]


@pytest.mark.parametrize("job", [stream_keyword_alerts, stream_price_drop_alerts])
def test_alert_streams(spark, awkward_dir, tmp_path, out, job):
    alerts = run_with_restart(
        spark,
        job,
        tmp_path / "data",
        out,
        "listing_sightings",
        build_overlapping_batches(),
    )
    assert_same_rows(alerts, expected_rows(job, awkward_dir))


def test_urgent_sightings_are_alerted_or_suppressed_exactly_once(
    spark, awkward_dir, tmp_path, out
):
    alerts = run_with_restart(
        spark,
        stream_urgency_alerts,
        tmp_path / "data",
        out,
        "listing_sightings",
        build_overlapping_batches(),
    )
    assert_same_rows(alerts, expected_rows(stream_urgency_alerts, awkward_dir))
    urgent_ids = {
        row["sighting_id"]
        for batch in build_overlapping_batches()
        for row in batch
        for phrase in ("liquidación", "remate", "venta urgente")
        if phrase in f"{row['title'] or ''} {row['description'] or ''}".lower()
    }
    processed_rows = collect_rows(alerts) + read_published_rows(
        spark, out, "suppressed_urgency_alerts"
    )
    assert sorted(row["sighting_id"] for row in processed_rows) == sorted(urgent_ids)


@pytest.mark.parametrize("job", [stream_urgency_alerts, stream_price_drop_alerts])
def test_alert_streams_handle_out_of_order_files(
    spark, awkward_dir, tmp_path, out, job
):
    early, middle, late = build_overlapping_batches()
    batches = [late + early[::2], middle, early[1::2]]
    alerts = run_with_restart(
        spark, job, tmp_path / "data", out, "listing_sightings", batches
    )
    assert_same_rows(alerts, expected_rows(job, awkward_dir))


def sighting(
    sighting_id: int, listing_id: str, price: int = 100, title: str = "Venta urgente"
) -> dict:
    timestamps = dict.fromkeys(
        ("seen_at", "arrived_at"), datetime(2025, 6, 1) + timedelta(days=sighting_id)
    )
    return timestamps | {
        "sighting_id": sighting_id,
        "source_name": "S",
        "listing_id": listing_id,
        "price": price,
        "title": title,
    }


def write_landing_file(data_dir: str, *sightings: dict) -> Path:
    file = Path(
        data_dir, "listing_sightings.parquet", f"{sightings[0]['sighting_id']}.parquet"
    )
    file.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table("listing_sightings", sightings), file)
    return file


def test_state_store_deduplicates_matches_without_reading_alert_history(
    spark, tmp_path, out
):
    listings = [{"source_name": "S", "listing_id": key} for key in "AB"]
    data_dir = write_tables(tmp_path / "data", listings=listings[:1])
    write_landing_file(data_dir, sighting(1, "A"), sighting(2, "B"))
    assert collect_sorted_values(
        stream_keyword_alerts(spark, data_dir, output_dir=out), "property_id"
    ) == [1]
    write_landing_file(data_dir, sighting(3, "A"))
    with unreadable(list_published_files(spark, out, "monitoring_alerts")):
        stream_keyword_alerts(spark, data_dir, output_dir=out)
    assert Warehouse(spark, out).progress == {"keyword_alerts": 1}

    write_tables(tmp_path / "data", listings=listings)
    for _ in range(2):
        assert collect_sorted_values(
            stream_keyword_alerts(spark, data_dir, output_dir=out), "property_id"
        ) == [1, 2]


def test_late_sighting_reads_only_affected_partition(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data",
        saved_searches=[{"user_id": 1, "created_at": datetime(2025, 1, 1)}],
    )
    other_sightings = [
        sighting(sighting_id, str(sighting_id)) for sighting_id in range(4, 40)
    ]
    landing_file = write_landing_file(
        data_dir, sighting(1, "A"), sighting(3, "A", 80), *other_sightings
    )
    assert collect_sorted_values(
        stream_price_drop_alerts(spark, data_dir, output_dir=out), "sighting_id"
    ) == [3]
    (alert_file,) = list_published_files(spark, out, "price_drop_alerts")
    write_landing_file(data_dir, sighting(2, "A", 85))
    with unreadable(
        [
            landing_file,
            *(
                file
                for file in Path(out).rglob("part-*")
                if file.parent.name != alert_file.parent.name
            ),
        ]
    ):
        alerts = stream_price_drop_alerts(spark, data_dir, output_dir=out)
    assert collect_sorted_values(alerts, "sighting_id") == [2]


def test_community_metrics_include_late_posts_without_double_counting(
    spark, awkward_dir, tmp_path, out
):
    posts = generate_edge_case_tables(seed=1)["community_content"]
    batches = [posts[0::3], posts[1::3], [], posts[2::3]]
    metrics = run_with_restart(
        spark,
        stream_community_metrics,
        tmp_path / "data",
        out,
        "community_content",
        batches,
    )
    assert_same_rows(metrics, expected_rows(stream_community_metrics, awkward_dir))


def test_ingest_handles_out_of_order_deliveries(spark, awkward_dir, tmp_path, out):
    files = read_stored_rows(awkward_dir, "raw_files")
    batch_by_delivery = random.Random(4).choices(range(3), k=len(files))
    batches = [
        [file for file in files if batch_by_delivery[file["delivery_id"]] == batch_id]
        for batch_id in range(3)
    ]
    single_pass_dir = str(tmp_path / "at_once")
    expected = collect_rows(
        incremental_ingest(spark, awkward_dir, output_dir=single_pass_dir)
    )
    assert_same_rows(
        run_with_restart(
            spark, incremental_ingest, tmp_path / "data", out, "raw_files", batches
        ),
        expected,
    )
    for table in Warehouse(spark, out).names:
        actual_df, expected_df = (
            Workspace(spark, output_dir, output_dir).read(table)
            for output_dir in (out, single_pass_dir)
        )
        assert_same_rows(actual_df.drop("id"), collect_rows(expected_df.drop("id")))
        if "id" in actual_df.columns:
            assert (
                actual_df.select("id").dropna().distinct().count() == actual_df.count()
            )


def test_ingest_merges_only_complete_deliveries_in_timestamp_order(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data", registry_files=[{"body": '[{"source_name": "S"}]'}]
    )
    landing_dir = tmp_path / "landing"

    def write_delivery(name: str, price: int, is_complete: bool = True) -> None:
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        (landing_dir / name / "s.json").write_text(
            json.dumps([{"listing_id": "A", "price": price}])
        )
        if is_complete:
            (landing_dir / name / "_SUCCESS").touch()

    def run_ingest() -> list[tuple]:
        summary = incremental_ingest(
            spark, data_dir, output_dir=out, landing_dir=str(landing_dir)
        )
        return collect_sorted_values(summary, "deliveries", "price")

    write_delivery("20250702T0900", 2)
    write_delivery("just now", 9, is_complete=False)
    assert run_ingest() == [(1, 2)]
    # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
    for commit_file in Path(out, "_streams").glob("*/commits/*0*"):
        commit_file.unlink()
    write_delivery("20250701T0900", 1)
    write_delivery("20250702T0900", 3)
    assert run_ingest() == [(3, 3)]
    write_delivery("just now", 9)
    assert run_ingest() == [(4, 9)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (incremental_ingest, "raw_files"),
        (stream_urgency_alerts, "listing_sightings"),
        (stream_community_metrics, "community_content"),
    ],
)
def test_stream_without_files_returns_empty_result(
    spark, empty_dir, tmp_path, job, table
):
    (tmp_path / f"{table}.parquet").mkdir()
    result = job(spark, str(tmp_path))
    assert result.isEmpty() and result.dtypes == job(spark, empty_dir).dtypes


def test_running_stream_publishes_each_file_on_arrival(spark, tmp_path, out):
    landing_dir = tmp_path / "community_content.parquet"
    landing_dir.mkdir()

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while list(Warehouse(spark, out).progress.values()) != [batch_id]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_community_metrics,
            spark,
            str(tmp_path),
            output_dir=out,
            pace=TriggerConfig(None, 1),
        )
        try:
            for batch_id in range(2):
                pq.write_table(
                    make_arrow_table("community_content", [{"source_name": "S"}]),
                    tmp_path / "next",
                )
                (tmp_path / "next").rename(landing_dir / f"{batch_id}.parquet")
                wait_for_batch(batch_id)
                assert [
                    row["posts"]
                    for row in read_published_rows(
                        spark, out, "daily_community_metrics"
                    )
                ] == [batch_id + 1]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1
