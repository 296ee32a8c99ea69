"""Tests for atomic publishing, file format round trips and scratch storage in the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from barriolens.runtime import (
    ScratchTables,
    checkpoint,
    new_run_folder,
    scratch_scope,
    scratch_table,
    get_shared_folder,
)
from barriolens.sources.formats import CSV, JSON, PARQUET, SPREADSHEET_CSV
from barriolens.sources.tables import TableError, Workspace, read_table
from barriolens.sources.warehouse import Output, Warehouse
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    list_published_files,
    collect_rows,
    collect_sorted_values,
    write_tables,
)

EDGE_CASE_TEXTS = ["a\r\nb", "a\nb", "a\rb", "\r\n", " x ", "#c", '"q"', "a\\", '\\"']
EDGE_CASE_TEXTS += ["x,y", "", '""', '",', "ñ🌞", "\t", "null"]


def test_failed_write_publishes_no_tables(spark, out):
    Warehouse(spark, out).publish(
        Output("a", spark.range(1)), Output("b", spark.range(2))
    )
    failing_df = spark.range(3).select(
        F.raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        Warehouse(spark, out).publish(
            Output("a", spark.range(5)), Output("b", failing_df)
        )
    reopened = Warehouse(spark, out)
    assert [reopened.read(name).count() for name in reopened.names] == [1, 2]


def test_reader_snapshot_is_isolated_from_overwrites_and_appends(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.publish(
        Output("replaced", spark.range(2)), Output("log", spark.range(2), append=True)
    )
    snapshot = Warehouse(spark, out)
    warehouse.publish(
        Output("replaced", spark.range(5, 6)),
        Output("log", spark.range(5, 6), append=True),
    )
    assert [
        collect_sorted_values(snapshot.read(name), "id") for name in ("replaced", "log")
    ] == [[0, 1], [0, 1]]
    assert [
        collect_sorted_values(warehouse.read(name), "id")
        for name in ("replaced", "log")
    ] == [[5], [0, 1, 5]]


def test_dropping_scratch_table_deletes_only_its_files(spark):
    scratch = ScratchTables(spark)
    tables = [scratch.save(spark.range(1)) for _ in range(2)]
    scratch.drop(tables[0])
    assert [
        Path(table.inputFiles()[0].removeprefix("file://")).exists() for table in tables
    ] == [False, True]


def test_scratch_tables_are_deleted_on_scope_exit_and_results_use_warehouse_dir(
    spark, tmp_path
):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_scope(spark):
        scoped_df = scratch_table(spark.range(1))
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(scratch_table(spark.range(1))) and not exists_on_disk(
        scoped_df
    )
    assert Workspace(spark, str(tmp_path)).root.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, out):
    first_writer = Warehouse(spark, out)
    stale_writer = Warehouse(spark, out)
    first_writer.publish(Output("a", spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.publish(Output("b", spark.range(1)))
    assert Warehouse(spark, out).names == ["a"]


def test_read_table_includes_rows_published_to_data_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path, listings=[{"id": 1}])
    workspace = Workspace(spark, data_dir, data_dir)
    workspace.publish(
        workspace.appended(
            "listings", workspace.table("listings").withColumn("id", F.lit(2))
        )
    )
    assert collect_sorted_values(read_table(spark, data_dir, "listings"), "id") == [
        1,
        2,
    ]


def test_missing_table_raises_chained_table_error(spark, tmp_path):
    with pytest.raises(TableError, match="listings") as exc_info:
        read_table(spark, str(tmp_path), "listings")
    assert isinstance(exc_info.value.__cause__, AnalysisException)


@pytest.mark.parametrize("file_format", [CSV, SPREADSHEET_CSV, JSON, PARQUET])
def test_round_trip_preserves_values(spark, out, file_format):
    df = spark.createDataFrame(
        [(text, [text, None]) for text in EDGE_CASE_TEXTS],
        "text string, items array<string>",
    )
    df = df.selectExpr(
        "*",
        "14500000.00 AS price",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS at",
        "text AS last",
    )
    warehouse = Warehouse(spark, out)
    warehouse.publish(Output("rows", df, file_format))
    assert_same_rows(warehouse.read("rows"), collect_rows(df))


def test_csv_output_is_readable_outside_spark(spark, out):
    df = spark.createDataFrame(
        [(text, text) for text in EDGE_CASE_TEXTS], "a string, b string"
    ).coalesce(1)
    Warehouse(spark, out).publish(Output("rows", df, CSV))
    (file,) = list_published_files(spark, out, "rows")
    assert read_csv_lines(file) == [
        ["a", "b"],
        *([text, text] for text in EDGE_CASE_TEXTS),
    ]


def test_scratch_data_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("part-*")) and str(tmp_path) in new_run_folder(
        spark
    )


def test_scratch_data_falls_back_to_warehouse_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context,
        conf={"spark.sql.warehouse.dir": "hdfs:///user/hive/warehouse/"},
    )
    assert (
        get_shared_folder(session) == "hdfs:///user/hive/warehouse/barriolens/scratch"
    )


def test_local_warehouse_dir_is_rejected_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context,
                conf={"spark.sql.warehouse.dir": "file:/spark-warehouse"},
            )
        )
