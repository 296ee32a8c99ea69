"""Tests for exported files (read back without Spark) and the export log."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barriolens.plans.exports import jobs
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.formats import GEOJSON
from barriolens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    read_published_rows,
    list_published_files,
    collect_rows,
    read_stored_rows,
    write_tables,
)

VIEW_SLUG = "villa-z-mara-ltimos-90-d-as"
FILTERS = {
    "date_range": "Últimos 90 días",
    "location": "Villa Zúmara",
    "sentiment": "Neutral",
}
SECTIONS = "Trending Questions,Sources,Topics,Sentiment,Concerns,Discussions,Trends,Neighborhoods".split(
    ","
)


def new_log_entries(spark, data_dir, output_dir):
    existing_rows = read_stored_rows(data_dir, "export_history")
    history = sorted(
        read_published_rows(spark, output_dir, "export_history"),
        key=lambda row: row["id"],
    )
    assert_same_rows(history[: len(existing_rows)], existing_rows)
    new_rows = history[len(existing_rows) :]
    return [
        (row["format"], row["filename"], json.loads(row["filters"]), row["row_count"])
        for row in new_rows
    ]


def test_empty_unfiltered_section_exports_header_only(spark, empty_dir, out):
    no_filters = {"days": None, "location": None, "sentiment": None}
    jobs.discussions_csv_export(
        spark, empty_dir, output_dir=out, section="Concerns", **no_filters
    )
    (file,) = list_published_files(
        spark, out, "concerns-all-locations-current-view.csv"
    )
    assert file.read_bytes() == b"\xef\xbb\xbfintent,concern,count,percentage\n"


def test_failed_export_is_not_logged(spark, awkward_dir, out):
    Path(out).mkdir()
    Path(out, f"discussions-{VIEW_SLUG}.csv").write_text(
        "a file stands where the export needs a folder"
    )
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        jobs.discussions_csv_export(spark, awkward_dir, output_dir=out)
    assert Warehouse(spark, out).names == []


def test_json_export_preserves_nulls_and_accents(spark, small_dir, out):
    summary_rows = collect_rows(
        jobs.analytics_json_export(spark, small_dir, output_dir=out)
    )

    def read_section(section):
        files = list_published_files(
            spark, out, f"analytics-{VIEW_SLUG}.json/{section}"
        )
        return "".join(file.read_text(encoding="utf-8") for file in files)

    records = {
        name: [json.loads(line) for line in read_section(name).split("\n")[:-1]]
        for name in SECTIONS
    }
    reported_counts = {row["section_name"]: row["records"] for row in summary_rows}
    assert {name: len(rows) for name, rows in records.items()} == reported_counts
    assert FILTERS.items() <= json.loads(
        read_section("filters")
    ).items() and "Zúmara" in read_section("filters")
    assert any(topic["growth_percent"] is None for topic in records["Trends"])
    assert all(day["total"] == pytest.approx(100) for day in records["Sentiment"])
    assert sum(
        row["percentage"] for row in records["Concerns"] if row["intent"] == "buying"
    ) == pytest.approx(100)


def test_report_has_ten_tables_with_truncated_previews(spark, tmp_path, out):
    post = {
        "source_name": "S",
        "municipality": "Villa Zúmara",
        "published_at": datetime(2025, 6, 1),
    }
    data_dir = write_tables(
        tmp_path,
        community_content=[post | {"content": "ñ" * 500}] * 40,
        export_history=[],
    )
    jobs.analytics_report_tables(spark, data_dir, output_dir=out)
    report = f"analytics-report-{VIEW_SLUG}"
    names = [*SECTIONS, "Executive Summary", "Raw Data"]
    expected = {
        f"{report}/{folder}{name}" for name in names for folder in ("", "previews/")
    }
    assert set(Warehouse(spark, out).names) == expected | {"export_history"}
    assert [
        len(row["summary"])
        for row in read_published_rows(spark, out, f"{report}/Raw Data")
    ] == [500] * 40
    assert [
        len(row["summary"])
        for row in read_published_rows(spark, out, f"{report}/previews/Raw Data")
    ] == [240] * 30
    assert [entry[1:3] for entry in new_log_entries(spark, data_dir, out)] == [
        (report, FILTERS)
    ]


def test_minimized_export_drops_phone_column(spark, awkward_dir, out):
    jobs.minimized_export(spark, awkward_dir, output_dir=out)
    expected_entries = []
    for table in ("listings", "community_content"):
        name = f"{table.replace('_', '-')}-minimized.csv"
        (file,) = list_published_files(spark, out, name)
        header, *lines = read_csv_lines(file)
        assert header == [
            column for column in TABLE_SCHEMAS[table].names if column != "broker_phone"
        ] + ["review_status"]
        expected_entries.append(("CSV", name, {}, len(lines)))
    assert new_log_entries(spark, awkward_dir, out) == expected_entries


def read_geojson_features(file: Path) -> list[dict]:
    collection = json.loads(file.read_text(encoding="utf-8"))
    assert (file.suffix, collection["type"]) == (".geojson", "FeatureCollection")
    return collection["features"]


def test_geojson_points_are_neighborhood_centroids(spark, any_dir, out):
    points_by_area = {}
    posts = read_stored_rows(any_dir, "community_content")
    for row in read_stored_rows(any_dir, "listings"):
        area, point = (row["state"], row["municipality"], row["colonia"]), (
            row["longitude"],
            row["latitude"],
        )
        has_valid_coordinates = (
            None not in point
            and any(point)
            and abs(point[0]) <= 180
            and abs(point[1]) <= 90
        )
        if has_valid_coordinates and all(part and part.strip() for part in area):
            points_by_area.setdefault(area, []).append(point)

    def build_feature(area, points):
        centroid = [
            float((sum(axis) / len(points)).quantize(Decimal("1e-6"), ROUND_HALF_UP))
            for axis in zip(*points)
        ]
        mentions = sum(
            (post["state"], post["municipality"], post["neighborhood"]) == area
            for post in posts
        )
        properties = dict(
            zip(("state", "municipality", "colonia"), area),
            listings=len(points),
            mentions=mentions,
        )
        return {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": centroid},
            "properties": properties,
        }

    expected = [build_feature(area, points) for area, points in points_by_area.items()]
    rows = collect_rows(jobs.geojson_export(spark, any_dir, output_dir=out))
    assert_same_rows([json.loads(row["feature"]) for row in rows], expected)
    collections = [
        read_geojson_features(file)
        for file in list_published_files(spark, out, "neighborhood_activity")
    ]
    assert_same_rows(
        [feature for features in collections for feature in features], expected
    )
    get_partition_key = itemgetter("state", "municipality")
    keys_per_file = [
        sorted({get_partition_key(feature["properties"]) for feature in features})
        for features in collections
    ]
    assert sorted(keys_per_file) == (
        [[key] for key in sorted({area[:2] for area in points_by_area})] or [[]]
    )


def test_geojson_writer_merges_task_outputs_into_one_collection_per_key(
    spark, out, configure, many_tasks
):
    configure({"spark.sql.files.maxRecordsPerFile": "3"})
    # Synthetic names that would collide or be invalid as file names.
    towns = ["León", "leon", "../a/b", "a=b%", "🌞", "x" * 400, None]
    ids_df = spark.range(0, 100, 1, 5).filter("id >= 30")
    town_col = F.lit(towns)[(F.col("id") % 7).cast("int")].alias("town")
    GEOJSON.write(
        ids_df.select(town_col, F.to_json(F.struct("id")).alias("feature")), out
    )
    ids_per_file = [
        sorted(feature["id"] for feature in read_geojson_features(file))
        for file in Path(out).iterdir()
    ]
    assert sorted(ids_per_file) == [
        list(range(first_id, 100, 7)) for first_id in range(30, 37)
    ]


def test_view_export_writes_and_logs_one_csv_per_widget(spark, tmp_path, out):
    posts = [
        {"content_id": name, "title": name, "published_at": datetime(2025, 6, 25)}
        for name in ("Agua", "luz")
    ]
    data_dir = write_tables(tmp_path / "data", community_content=posts)
    jobs.analytics_view_export(
        spark, data_dir, output_dir=out, days=7, source=" ", search="agua"
    )
    log_entries = {
        row["filename"]: row
        for row in read_published_rows(spark, out, "export_history")
    }
    expected_counts = {
        "discussions": 1,
        "questions": 1,
        "locations": 0,
        "sources": 1,
        "concerns": 0,
        "sentiment": 1,
    }
    for widget, count in expected_counts.items():
        entry = log_entries.pop(f"{widget}-all-locations-ltimos-7-d-as.csv")
        (file,) = list_published_files(spark, out, entry["filename"])
        header, *lines = read_csv_lines(file)
        assert (
            header[0].startswith("\N{BYTE ORDER MARK}")
            and len(lines) == entry["row_count"] == count
        )
        assert json.loads(entry["filters"]) == {
            "date_range": "Últimos 7 días",
            "search": "agua",
        }
        assert widget != "discussions" or (len(header), lines[0][0]) == (11, "Agua")
    assert not log_entries


def test_insights_export_includes_metric_value(spark, tmp_path):
    posts = [
        {"extracted_keywords": ["agua"], "published_at": datetime(2025, 6, day)}
        for day in (20, 25, 26, 27)
    ]
    data_dir = write_tables(tmp_path, community_content=posts)
    rows = collect_rows(
        jobs.discussions_csv_export(spark, data_dir, section="Insights")
    )
    assert [(row["type"], row["description"]) for row in rows] == [
        ("trend", "Mentions of agua grew by 200%.")
    ]
