"""Look up, upsert and delete rows by key without scanning or rewriting the whole table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.operators.joins import (
    broadcast_if_small,
    broadcast_limit,
    join_null_safe,
    estimated_bytes,
)
from barriolens.runtime import checkpoint_and_measure
from barriolens.sources.key_partitions import (
    KEY_PARTITION,
    TOMBSTONE_COLUMN,
    key_partition,
    get_latest_versions,
    key_partitioned_format,
    drop_tombstones,
    read_row_versions,
)
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import BATCH_COLUMN, Output

# Target partition size and partition count bounds, applied whenever a table is written in full.
PARTITION_BYTES = 128 << 20
MIN_PARTITIONS = 8
MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class KeyedTable:
    """A workspace table that uses the ``key_partitions`` layout, and is migrated to it on the first write.

    Rows with the same ``keys`` share a partition. ``identity`` is the primary key: rows that share it are versions of
    one row, whose ``keys`` must not change. Without it, the table is append-only. A full write derives the partition
    count from the larger of the current size and ``expected_bytes``. Metadata in ``notes`` persists until overwritten.
    """

    tables: Workspace
    name: str
    keys: Sequence[str]
    identity: Sequence[str] = ()
    expected_bytes: int = 0

    @property
    def is_partitioned(self) -> bool:
        """Whether the table is already partitioned by ``keys`` in the output directory."""
        return self.tables.notes(self.name).get("keys") == list(self.keys)

    def highest_id(self) -> Column:
        """Return the ``id`` high-water mark. Once the table is partitioned, it comes from metadata without a scan."""
        if self.is_partitioned or not self.tables.has(self.name):
            max_id = self.tables.notes(self.name).get("highest_id")
        else:
            ((max_id,),) = self.tables.table(self.name).agg(F.max("id")).collect()
        return F.lit(max_id or 0).cast("long")

    def lookup(self, lookup_df: DataFrame, as_of_batch: str | None = None) -> DataFrame:
        """Return rows matching the keys in ``lookup_df``, optionally as of a batch, reading only their partitions."""
        warehouse = self.tables.home_of(self.name)
        keys_df = lookup_df.select(*self.keys).distinct()
        notes = warehouse.notes(self.name)
        if notes.get("keys") != list(self.keys):
            if not self.tables.has(self.name):
                return self.tables.table_or_empty(self.name)
            return join_null_safe(
                self.tables.table(self.name),
                broadcast_if_small(keys_df),
                self.keys,
                "left_semi",
            )

        # Cast the keys to the stored types, because the hash depends on the type as well as the value.
        keys_df = keys_df.to(
            warehouse.read_batches(self.name, []).select(*self.keys).schema
        )
        partition_ids = F.concat_ws(
            " ",
            F.collect_set(key_partition(self.keys, notes["partitions"]).cast("string")),
        )
        keys_df, metrics = checkpoint_and_measure(
            keys_df, size=estimated_bytes(keys_df), numbers=partition_ids
        )
        can_broadcast = metrics["size"] <= broadcast_limit(keys_df.sparkSession)
        versions = read_row_versions(
            warehouse,
            self.name,
            [int(partition_id) for partition_id in metrics["numbers"].split()],
        )
        if as_of_batch:
            versions = versions.filter(F.col(BATCH_COLUMN) <= as_of_batch)
        versions = join_null_safe(
            versions,
            F.broadcast(keys_df) if can_broadcast else keys_df,
            self.keys,
            "left_semi",
        )
        needs_deduplication = (
            notes["identity"] and len(warehouse.batches(self.name)) > 1
        )
        return drop_tombstones(
            get_latest_versions(versions, notes["identity"])
            if needs_deduplication
            else versions
        )

    def keys_changed_after(self, batch: str) -> DataFrame:
        return (
            self.tables.read_batches(self.name)
            .filter(F.col(BATCH_COLUMN) > batch)
            .select(*self.keys)
        )

    def changed(
        self, rows: DataFrame, rows_to_delete: DataFrame | None = None, **notes: Any
    ) -> Output:
        """Return an output that upserts ``rows`` and deletes ``rows_to_delete``. Upserts take precedence."""
        versions = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if rows_to_delete is not None:
            tombstones = rows_to_delete.select(
                *dict.fromkeys([*self.keys, *self.identity]),
                F.lit(True).alias(TOMBSTONE_COLUMN),
            )
            versions = versions.unionByName(tombstones, allowMissingColumns=True)
        if self.is_partitioned:
            schema_df = (
                self.tables.read_batches(self.name, [])
                .drop(BATCH_COLUMN, KEY_PARTITION)
                .limit(0)
            )
            return self._output(
                schema_df.unionByName(versions, allowMissingColumns=True),
                notes,
                append=True,
            )
        if self.tables.has(self.name):
            existing_df = self.tables.table(self.name)
            if self.identity:
                existing_df = join_null_safe(
                    existing_df,
                    versions.select(*self.identity),
                    self.identity,
                    "left_anti",
                )
            rows = existing_df.unionByName(rows, allowMissingColumns=True)
        return self.whole(rows, **notes)

    def whole(self, rows: DataFrame, **notes: Any) -> Output:
        """Return an output that overwrites the entire table with ``rows``."""
        estimated_partitions = math.ceil(
            max(self.tables.table_bytes(self.name), self.expected_bytes)
            / PARTITION_BYTES
        )
        num_partitions = min(max(estimated_partitions, MIN_PARTITIONS), MAX_PARTITIONS)
        layout = {
            "keys": list(self.keys),
            "identity": list(self.identity),
            "partitions": num_partitions,
        }
        return self._output(
            rows.withColumn(TOMBSTONE_COLUMN, F.lit(False)),
            notes | layout,
            append=False,
        )

    def _output(
        self, versions: DataFrame, notes: dict[str, Any], append: bool
    ) -> Output:
        notes = {"highest_id": 0, **self.tables.notes(self.name), **notes}
        partitioned_df = versions.withColumn(
            KEY_PARTITION, key_partition(self.keys, notes["partitions"])
        )
        return Output(self.name, partitioned_df, key_partitioned_format(notes), append)
