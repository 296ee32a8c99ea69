"""Plain Parquet, hash-partitioned by key, for tables that receive small incremental updates.

Each batch is written under ``batch=<n>/key_partition=<p>``. Spark treats both as partition columns: filtering on
``key_partition`` prunes files that cannot contain a key, and aggregating on ``batch`` selects each row's latest version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barriolens.functions.columns import struct_of
from barriolens.operators.joins import join_null_safe
from barriolens.runtime import rebalance_by_keys
from barriolens.sources.formats import FileFormat
from barriolens.sources.warehouse import BATCH_COLUMN, Warehouse

KEY_PARTITION = "key_partition"

# True for a version that marks its row as deleted.
TOMBSTONE_COLUMN = "withdrawn"

# Up to this many partitions are read by explicit path, which avoids listing the files of all other partitions.
MAX_EXPLICIT_PARTITIONS = 32


def key_partition(keys: Sequence[Column | str], num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions))


def key_partitioned_format(metadata: Mapping[str, Any]) -> FileFormat:
    """Return a format partitioned by ``key_partition`` that records the layout and the highest ``id`` written so far."""

    def write(df: DataFrame, path: str) -> Mapping[str, Any]:
        observation = Observation()
        highest_id = F.greatest(
            F.max("id") if "id" in df.columns else F.max(F.lit(0)),
            F.lit(metadata["highest_id"]),
        )
        rebalanced_df = rebalance_by_keys(df, KEY_PARTITION).observe(
            observation, highest_id.alias("highest_id")
        )
        rebalanced_df.sortWithinPartitions(
            KEY_PARTITION, *metadata["keys"]
        ).write.partitionBy(KEY_PARTITION).parquet(path)
        return {**metadata, **observation.get}

    return FileFormat("parquet", write)


def read_row_versions(
    warehouse: Warehouse, name: str, partition_ids: Sequence[int] | None
) -> DataFrame:
    """Read all row versions in the given partitions, or in the whole table if ``partition_ids`` is None."""
    if (
        partition_ids is None
        or len(partition_ids) == warehouse.notes(name)["partitions"]
    ):
        return warehouse.read_batches(name)
    partition_dirs = (
        [f"{KEY_PARTITION}={partition_id}" for partition_id in partition_ids]
        if len(partition_ids) <= MAX_EXPLICIT_PARTITIONS
        else None
    )
    return warehouse.read_batches(name, partition_dirs).filter(
        f"{KEY_PARTITION} IN ({', '.join(map(str, [-1, *partition_ids]))})"
    )


def get_latest_versions(versions: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """Return the latest version for each primary key. Within a batch, a row takes precedence over its tombstone."""
    sort_key = F.struct(BATCH_COLUMN, ~F.col(TOMBSTONE_COLUMN))
    return (
        versions.groupBy(*primary_key)
        .agg(F.max_by(struct_of(versions.columns), sort_key).alias("_row"))
        .select("_row.*")
    )


def drop_tombstones(latest_versions: DataFrame) -> DataFrame:
    return latest_versions.filter(~F.col(TOMBSTONE_COLUMN)).drop(
        BATCH_COLUMN, KEY_PARTITION, TOMBSTONE_COLUMN
    )


def read_current_rows(
    warehouse: Warehouse, name: str, partition_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the current rows of a published table, optionally restricted to ``partition_ids``.

    The first batch holds most rows and is not aggregated, so predicate pushdown and column pruning still apply to it.
    """
    if "partitions" not in warehouse.notes(name):
        return warehouse.read_batches(name).drop(BATCH_COLUMN)
    versions = read_row_versions(warehouse, name, partition_ids)
    primary_key = warehouse.notes(name)["identity"]
    base_batch, *delta_batches = warehouse.batches(name)
    if primary_key and delta_batches:
        changed_df = get_latest_versions(
            versions.filter(F.col(BATCH_COLUMN) > base_batch), primary_key
        )
        unchanged_df = join_null_safe(
            versions.filter(F.col(BATCH_COLUMN) == base_batch),
            changed_df.select(*primary_key),
            primary_key,
            "anti",
        )
        versions = unchanged_df.unionByName(changed_df)
    return drop_tombstones(versions)
