"""Listing change history derived from sightings, which may be heavily skewed towards one listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import labels_where
from barriolens.functions.dates import Period
from barriolens.functions.listings import status_label
from barriolens.functions.numbers import growth_percent
from barriolens.operators.ordering import (
    group_sum,
    next_row,
    previous_row,
    slice_in_order,
    sum_before,
    with_measures,
)
from barriolens.schemas import LISTING_KEY

SIGHTING_ORDER = ("seen_at", "sighting_id")
TRACKED_FIELDS = ("description", "listing_status", "price", "title")


def _partition_sightings(sightings: DataFrame, value: Column) -> DataFrame:
    deduplicated = sightings.select(*LISTING_KEY, *SIGHTING_ORDER, value).distinct()
    return slice_in_order(deduplicated, LISTING_KEY, SIGHTING_ORDER)


def listing_changes(sightings: DataFrame, period: Period) -> DataFrame:
    """Compare each listing's latest sighting in ``period`` with its latest in the previous period."""
    snapshot = F.struct(*TRACKED_FIELDS)

    def get_latest_snapshot(target_period: Period) -> Column:
        return F.max_by(
            snapshot, F.when(target_period.holds("seen_at"), F.struct(*SIGHTING_ORDER))
        )

    old, new = F.col("old"), F.col("new")
    changed_names = labels_where(
        {name: ~old[name].eqNullSafe(new[name]) for name in TRACKED_FIELDS}
    )
    changed_fields = F.when(
        old.isNotNull() & new.isNotNull(), F.array_join(changed_names, ",")
    ).otherwise("")
    change_type = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "withdrawn")
        .when(changed_fields != "", "changed")
        .otherwise("unchanged")
    )
    return (
        sightings.filter(period.with_previous.holds("seen_at"))
        .groupBy(*LISTING_KEY)
        .agg(
            get_latest_snapshot(period.previous).alias("old"),
            get_latest_snapshot(period).alias("new"),
        )
        .select(
            *LISTING_KEY,
            change_type.alias("change_type"),
            changed_fields.alias("changed_fields"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def price_history(sightings: DataFrame) -> DataFrame:
    """Return every change between a listing's consecutive positive prices, numbered from 1."""
    priced = _partition_sightings(sightings.filter("price > 0"), F.col("price"))
    changes = with_measures(priced, LISTING_KEY, earlier=previous_row("price")).filter(
        "price <> earlier.price"
    )
    return with_measures(
        changes, LISTING_KEY, changes_before=sum_before(F.lit(1))
    ).select(
        *LISTING_KEY,
        (F.col("changes_before") + 1).alias("change_no"),
        "sighting_id",
        F.col("seen_at").alias("changed_at"),
        F.col("earlier.price").alias("old_price"),
        F.col("price").alias("new_price"),
        growth_percent("price", "earlier.price").alias("change_percent"),
    )


def status_history(sightings: DataFrame) -> DataFrame:
    """Collapse consecutive sightings with the same status into periods valid until the next status change."""
    numbered = with_measures(
        _partition_sightings(sightings, status_label().alias("status")),
        LISTING_KEY,
        earlier=previous_row("status"),
        place=sum_before(F.lit(1)),
        total=group_sum(F.lit(1)),
    )
    run_starts = numbered.filter("NOT (status <=> earlier.status)")
    runs = with_measures(
        run_starts,
        LISTING_KEY,
        runs_before=sum_before(F.lit(1)),
        later=next_row("seen_at", "place"),
    )
    return runs.selectExpr(
        *LISTING_KEY,
        "runs_before + 1 AS period_no",
        "status",
        "seen_at AS valid_from",
        "later.seen_at AS valid_to",
        "coalesce(later.place, total) - place AS sightings",
    )
