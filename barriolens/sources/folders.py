"""Readers for registry files and for directories of delivered JSON or staged CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barriolens.functions.dates import moment
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.ordering import number_rows
from barriolens.operators.staging import parse_csv_fields
from barriolens.runtime import checkpoint
from barriolens.schemas import TEXT, TOTAL
from barriolens.sources import json_arrays
from barriolens.sources.csv_rows import read_csv_rows
from barriolens.sources.filesystem import Folder
from barriolens.sources.json_blocks import with_large_files_read
from barriolens.sources.tables import empty_table
from barriolens.sources.warehouse import Warehouse


def read_registry_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read JSON registries as ``registry_files``, numbered in the order given."""
    file_dfs = [
        spark.read.text(str(path), wholetext=True).selectExpr(
            f"{file_no:d}L AS file_no", "_metadata.file_name", "value AS body"
        )
        for file_no, path in enumerate(paths, start=1)
    ]
    return reduce(DataFrame.union, file_dfs)


def read_raw_folder(
    spark: SparkSession, path: str, delivered_at: datetime
) -> DataFrame:
    """Read a snapshot of a directory of ``<source key>.json`` files as one delivery of ``raw_files``.

    A large file is split into several rows, each with an ``items_before`` offset. The file ID is a hash of the delivery
    time, file name and content digest, so only unchanged files keep their IDs when a delivery is read again.
    """
    parts = _load_json_parts(spark, spark.read, path).withColumn(
        "delivered_at", moment(delivered_at)
    )
    return _as_raw_files(parts, F.lit(int(f"{delivered_at:%Y%m%d%H%M%S}")))


def stream_landed_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Stream each subdirectory of ``path`` as a delivery. All files of a delivery arrive in the same micro-batch."""
    return _load_json_parts(spark, spark.readStream, path)


def landed_batch_to_raw_files(batch_df: DataFrame) -> DataFrame:
    """Convert a micro-batch from ``stream_landed_deliveries`` to ``raw_files``."""
    return _as_raw_files(batch_df, F.xxhash64("delivery"))


def _load_json_parts(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    spark.dataSource.register(json_arrays.JsonArrays)
    size_options = {
        "partBytes": json_arrays.PART_BYTES,
        "blockBytes": json_arrays.BLOCK_BYTES,
    }
    return reader.load(
        Folder(spark, path).uri, json_arrays.JsonArrays.name(), **size_options
    )


def _as_raw_files(parts: DataFrame, delivery_id: Column) -> DataFrame:
    parts = with_large_files_read(
        parts, json_arrays.PART_BYTES, json_arrays.BLOCK_BYTES
    )
    file_id = F.xxhash64(delivery_id, "file_name", "digest").alias("file_id")
    return parts.select(
        file_id,
        delivery_id.alias("delivery_id"),
        "delivered_at",
        "file_name",
        "body",
        "items_before",
    )


def read_staged_csv(
    spark: SparkSession,
    path: str,
    file_name: str,
    fields: Sequence[str],
    staged_at: datetime,
) -> DataFrame:
    """Read a CSV file under ``path`` with the schema of ``staging.staged_rows``. A missing file yields no rows.

    ``path`` may also be an ingestion output directory, in which case deliveries are applied in ID order.
    """
    folder = Folder(spark, path)
    if not folder.exists("."):
        raise FileNotFoundError(path)
    if folder.exists(file_name):
        rows = read_csv_rows(
            spark,
            Warehouse(spark, path).paths(file_name) or [f"{folder.path}/{file_name}"],
        )
    else:
        rows = empty_table(
            spark,
            StructType().add("path", TEXT).add("row_no", TOTAL).add("original", TEXT),
        )
    delivery_id = F.regexp_extract("path", r"/delivery_id=(-?\d+)/", 1).try_cast("long")
    file_ids = number_rows(
        checkpoint(rows.filter("row_no = 0").select("path")),
        [delivery_id, "path"],
        name="file_id",
    )
    data_rows = join_skew_aware(
        rows.filter("row_no > 0"), file_ids, ["path"], salt="row_no"
    ).select(
        "file_id",
        F.lit(file_name).alias("file_name"),
        moment(staged_at).alias("staged_at"),
        F.col("row_no").cast("int"),
        "original",
    )
    return parse_csv_fields(data_rows, fields)
