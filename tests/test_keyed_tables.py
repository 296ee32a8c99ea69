"""Tests that keyed tables upsert and delete like a dictionary and touch only the partitions of changed keys."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barriolens.plans.upkeep.jobs import consolidate_tables
from barriolens.sources.keyed import MIN_PARTITIONS, KeyedTable
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output, Warehouse
from barriolens.streaming.ingest import incremental_ingest
from tests.support import (
    get_executed_plan,
    list_published_files,
    read_stored_rows,
    unreadable,
    collect_sorted_values,
    write_tables,
)


def prices(spark, output_dir) -> KeyedTable:
    return KeyedTable(
        Workspace(spark, output_dir, output_dir), "prices", ["town"], ["town", "id"]
    )


def test_upserts_and_deletes_keep_latest_rows(spark, out, many_tasks):
    table, rng, expected = prices(spark, out), random.Random(1), {}
    keys = [(town, row_id) for town in (None, "", "a", "b", "c") for row_id in range(6)]

    def make_prices_df(row_keys, price):
        return spark.createDataFrame(
            [(*key, price) for key in row_keys], "town string, id long, price int"
        ).coalesce(1)

    for step in range(4):
        upsert_keys, delete_keys = rng.sample(keys, 12), rng.sample(keys, 8)
        table.tables.publish(
            table.changed(
                make_prices_df(upsert_keys, step or None),
                make_prices_df(delete_keys, 9),
            )
        )
        expected = {
            key: price for key, price in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, step or None)
        if step == 1:
            expected_snapshot = dict(expected)

    def collect_prices(df):
        return {
            (town, row_id): price
            for town, row_id, price in collect_sorted_values(df, "town", "id", "price")
        }

    current_df = read_table(spark, out, "prices")
    assert collect_prices(current_df) == expected and current_df.count() == len(
        expected
    )
    assert collect_prices(table.lookup(make_prices_df(keys[:1], 0))) == {
        key: price for key, price in expected.items() if key[0] is None
    }
    assert (
        collect_prices(
            table.lookup(make_prices_df(keys, 0), table.tables.batches("prices")[1])
        )
        == expected_snapshot
    )


def test_filters_are_pushed_down_to_base_batch_after_upsert(spark, out):
    table = prices(spark, out)
    for batch_df in (spark.range(100), spark.range(5)):
        table.tables.publish(
            table.changed(
                batch_df.selectExpr("string(id) AS town", "id", "id * 2 AS price")
            )
        )
    assert "GreaterThan(price,190)" in get_executed_plan(
        read_table(spark, out, "prices").filter("price > 190")
    )


@pytest.mark.parametrize("job", [incremental_ingest])
@pytest.mark.parametrize(
    ("table", "key"), [("listings", "listing_id"), ("community_content", "content_id")]
)
def test_single_key_batch_reads_and_writes_one_partition(
    spark, small_dir, tmp_path, out, job, table, key
):
    existing_rows = read_stored_rows(small_dir, table)
    consolidate_tables(spark, small_dir, output_dir=out)
    update = {
        key: existing_rows[0][key],
        "title": "new title",
        "content_type": existing_rows[0].get("content_type") and "comments",
    }
    data_dir = write_tables(
        tmp_path / "data",
        registry_files=[
            {
                "body": json.dumps(
                    [
                        {
                            "source_key": "s",
                            "source_name": existing_rows[0]["source_name"],
                        }
                    ]
                )
            }
        ],
        raw_files=[
            {
                "delivered_at": datetime(2025, 7, 1),
                "file_name": "s.json",
                "body": json.dumps(update),
            }
        ],
    )
    files = list_published_files(spark, out, table)
    (target_file,) = (
        file
        for file in files
        if existing_rows[0]["id"] in pq.read_table(file)["id"].to_pylist()
    )
    with unreadable(set(Path(out).rglob("part-*")) - {target_file}):
        job(spark, data_dir, output_dir=out)

    (new_file,) = set(list_published_files(spark, out, table)) - set(files)
    assert new_file.parent.name == target_file.parent.name and pq.read_table(new_file)[
        "id"
    ].to_pylist() == [existing_rows[0]["id"]]
    expected_titles = {row["id"]: row["title"] for row in existing_rows} | {
        existing_rows[0]["id"]: "new title"
    }
    assert collect_sorted_values(
        read_table(spark, out, table), "id", "title"
    ) == sorted(expected_titles.items())


def test_partition_count_scales_with_initial_load_size(
    spark, small_dir, out, monkeypatch
):
    monkeypatch.setattr("barriolens.sources.keyed.PARTITION_BYTES", 500)
    incremental_ingest(spark, small_dir, output_dir=out)
    assert Warehouse(spark, out).notes("listings")["partitions"] > MIN_PARTITIONS


def test_ids_are_not_reused_after_delete(spark, out):
    table = prices(spark, out)
    df = spark.range(7).withColumn("town", F.lit("a"))
    table.tables.publish(table.changed(df))
    table.tables.publish(table.changed(df.limit(0), df.filter("id > 3")))
    assert collect_sorted_values(
        spark.range(1).select(table.highest_id().alias("id")), "id"
    ) == [6]


def test_compaction_preserves_rows_and_resizes_partitions(spark, out, monkeypatch):
    table = prices(spark, out)
    for step in range(3):
        batch_df = spark.range(step, 50).selectExpr(
            "string(id) AS town", "id", f"{step} AS price"
        )
        table.tables.publish(
            table.changed(batch_df),
            Output("log", spark.range(step, step + 1), append=True),
        )
    monkeypatch.setattr(
        "barriolens.sources.keyed.PARTITION_BYTES",
        table.tables.size_of("prices") // 20 + 1,
    )
    summary_df = consolidate_tables(
        spark, out, output_dir=out, tables=["prices", "log"]
    )
    assert collect_sorted_values(
        summary_df, "table_name", "row_count", "partitions"
    ) == [("log", 3, 1), ("prices", 50, 20)]
    assert [len(Warehouse(spark, out).paths(name)) for name in ("prices", "log")] == [
        1,
        1,
    ]
    assert collect_sorted_values(
        prices(spark, out).lookup(spark.sql("SELECT '1' AS town")), "price"
    ) == [1]
    assert all(Path(path).exists() for path in table.tables.paths("prices"))
