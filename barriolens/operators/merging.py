"""Set-based upserts that are equivalent to applying the incoming rows sequentially."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.columns import struct_of
from barriolens.operators.joins import checkpoint_and_check_size, filter_new_rows
from barriolens.operators.ordering import Order, number_rows
from barriolens.schemas import LISTING_FIELDS, LISTING_KEY, POST_KEY, TABLE_SCHEMAS


@dataclass(frozen=True)
class MergeRule:
    """Merge keys and update columns for a table. Columns not in ``overwritten`` are insert-only."""

    table: str
    keys: tuple[str, ...]
    overwritten: tuple[str, ...]

    @property
    def kept(self) -> list[str]:
        return [
            name
            for name in TABLE_SCHEMAS[self.table].names
            if name not in ("id", *self.keys, *self.overwritten)
        ]


LISTING_MERGE = MergeRule(
    "listings",
    LISTING_KEY,
    tuple(name for name in LISTING_FIELDS if name not in (*LISTING_KEY, "created_at")),
)
POST_MERGE = MergeRule(
    "community_content",
    POST_KEY,
    (
        "title",
        "content",
        "source_url",
        "engagement_metrics",
        "crawl_timestamp",
        "legal_status",
    ),
)
SOURCE_MERGE = MergeRule(
    "source_registry",
    ("source_key",),
    (
        "source_name",
        "source_type",
        "platform",
        "url",
        "access_method",
        "enabled",
        "content_types",
        "geographic_scope",
        "status",
        "updated_at",
    ),
)
KPI_MERGE = MergeRule(
    "kpi_entries", ("metric_date",), ("properties_added", "appointments", "notes")
)


def highest_id(target: DataFrame) -> Column:
    """Return a scalar subquery for the table's maximum ``id``, or 0 if the table is empty."""
    return target.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


def assign_new_ids(
    df: DataFrame, max_id: Column, order_by: Order, is_small: bool = False
) -> DataFrame:
    """Assign deterministic, sequential ids starting after ``max_id``.

    Input already measured as small enough to broadcast is numbered in a single task, avoiding two passes.
    """
    if is_small:
        return df.select(
            (F.row_number().over(Window.orderBy(*order_by)) + max_id).alias("id"), "*"
        )
    return number_rows(df, order_by, name="id").withColumn("id", F.col("id") + max_id)


def net_changes(
    incoming: DataFrame, rule: MergeRule, order_by: Sequence[str]
) -> DataFrame:
    """Collapse to one row per key, taking the first insert-only and last overwritten values by ``order_by``."""
    sort_key = struct_of(order_by)
    collapsed = incoming.groupBy(*rule.keys).agg(
        F.min_by(struct_of(rule.kept), sort_key).alias("_first"),
        F.max_by(struct_of(rule.overwritten), sort_key).alias("_last"),
    )
    return collapsed.select(*rule.keys, "_first.*", "_last.*")


def upsert(
    target: DataFrame, incoming: DataFrame, rule: MergeRule, order_by: Sequence[str]
) -> DataFrame:
    """Merge ``incoming`` into ``target``, ordered by ``order_by``. ``outcome`` is 'inserted', 'updated' or 'kept'."""
    max_id = highest_id(target) if "id" in target.columns else None
    return upsert_changes(
        target,
        *checkpoint_and_check_size(net_changes(incoming, rule, order_by)),
        rule,
        max_id,
    )


def upsert_changes(
    target: DataFrame,
    changes: DataFrame,
    is_small: bool,
    rule: MergeRule,
    max_id: Column | None,
) -> DataFrame:
    """Upsert materialised ``net_changes``. ``target`` only needs rows with matching keys; new ids follow ``max_id``.

    Incoming nulls overwrite existing values. Updates and inserts use separate joins instead of a full outer join,
    so a small batch can be broadcast without shuffling the target.
    """
    keys = list(rule.keys)
    updates = (F.broadcast(changes) if is_small else changes).select(
        *keys, struct_of(rule.overwritten).alias("_new")
    )
    exprs = [
        (
            f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
            if name in rule.overwritten
            else name
        )
        for name in target.columns
    ]
    existing = target.join(updates, keys, "left").selectExpr(
        *exprs, "IF(_new IS NULL, 'kept', 'updated') AS outcome"
    )
    inserted = filter_new_rows(changes, target.join(updates, keys, "left_semi"), keys)
    if max_id is not None:
        inserted = assign_new_ids(inserted, max_id, keys, is_small)
    return existing.unionByName(inserted.withColumn("outcome", F.lit("inserted")))


def with_outcomes(
    merged: DataFrame, changes: DataFrame, rule: MergeRule, previous_max_id: Column
) -> DataFrame:
    """Reconstruct the ``outcome`` column for a persisted ``upsert`` result without rerunning the merge."""
    changed_keys = changes.select(*rule.keys, F.lit(True).alias("_arrived"))
    outcome = (
        F.when(F.col("id") > previous_max_id, "inserted")
        .when(F.col("_arrived"), "updated")
        .otherwise("kept")
    )
    return merged.join(changed_keys, list(rule.keys), "left").select(
        *merged.columns, outcome.alias("outcome")
    )
