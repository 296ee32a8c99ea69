"""Upserts into stored tables. After the initial merge, only the incoming keys' partitions are read and written."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.operators.joins import broadcast_limit, checkpoint_and_size
from barriolens.operators.merging import (
    MergeRule,
    net_changes,
    upsert_changes,
    with_outcomes,
)
from barriolens.runtime import checkpoint, run_concurrently
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Output


def get_merge_target(
    tables: Workspace, rule: MergeRule, incoming_bytes: int = 0
) -> KeyedTable:
    return KeyedTable(tables, rule.table, rule.keys, ("id",), incoming_bytes)


class Merge:
    """An upsert of ``rows`` into a table's ``existing`` rows, ordered by ``order_by``. Publish ``output`` to commit it.

    Tables without an id column, such as the registry, are maintained manually and are rewritten in full.
    """

    def __init__(
        self,
        tables: Workspace,
        rule: MergeRule,
        existing: DataFrame,
        rows: DataFrame,
        order_by: Sequence[str],
    ):
        target = get_merge_target(tables, rule)
        has_ids = "id" in existing.columns
        self._tables = tables
        self.rule = rule
        self.stored = existing
        checkpoint_changes = partial(
            checkpoint_and_size, net_changes(rows, rule, order_by)
        )
        (self.changes, size_bytes), self._highest_id = run_concurrently(
            tables.spark,
            [checkpoint_changes, lambda: target.highest_id() if has_ids else None],
        )
        self._are_few = size_bytes <= broadcast_limit(tables.spark)
        # Existing rows that the merge needs to read.
        self.concerned = (
            checkpoint(target.lookup(self.changes).to(existing.schema))
            if target.is_partitioned
            else existing
        )

        merged = upsert_changes(
            self.concerned, self.changes, self._are_few, rule, self._highest_id
        ).drop("outcome")
        if target.is_partitioned:
            self.output = target.changed(merged)
        else:
            self.output = (
                get_merge_target(tables, rule, size_bytes).whole(merged)
                if has_ids
                else Output(rule.table, merged)
            )

    def outcomes(self) -> DataFrame:
        """Return every table row with its ``outcome``: 'inserted', 'updated' or 'kept'. Call after publishing."""
        changes = F.broadcast(self.changes) if self._are_few else self.changes
        return with_outcomes(
            self._tables.table(self.rule.table), changes, self.rule, self._highest_id
        )
