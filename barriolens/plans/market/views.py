"""Materialized market views and the histograms that ``market_views`` uses to refresh them incrementally."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.dates import moment
from barriolens.operators import market_views
from barriolens.operators.market_views import (
    METRIC_COLUMNS,
    VIEWS,
    deduplicate_listings,
)
from barriolens.operators.merging import LISTING_MERGE
from barriolens.operators.staging import LOAD_ORDER
from barriolens.plans.merges import Merge, get_merge_target
from barriolens.runtime import checkpoint
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Output

CHANGE_LOG_TABLE = "market_view_changes"

STALE_AFTER = timedelta(hours=1)


class MarketViews:
    """A workspace's five materialized views, always published in sync with the listings they aggregate."""

    def __init__(self, tables: Workspace, run_at: datetime):
        self._tables, self._run_at = tables, run_at
        self._listings = get_merge_target(tables, LISTING_MERGE)
        self._buckets = KeyedTable(tables, "market_price_buckets", ["group"])
        self._prices = KeyedTable(
            tables,
            "market_prices",
            ["group", "bucket"],
            (),
            tables.table_bytes("listings"),
        )
        self._views = {
            name: KeyedTable(tables, f"market_view_{name}", keys, keys)
            for name, keys in VIEWS.items()
        }

    @property
    def exist(self) -> bool:
        return self._buckets.is_partitioned

    def served(self, name: str) -> DataFrame:
        """Read a materialized view and add its last refresh time and a staleness flag."""
        view = self._views[name]
        refreshed_at = datetime.fromisoformat(
            self._tables.notes(view.name)["refreshed_at"]
        )
        freshness = {
            "refreshed_at": moment(refreshed_at),
            "is_stale": F.lit(self._run_at - refreshed_at > STALE_AFTER),
        }
        return self._tables.read(view.name).withColumns(freshness)

    def catch_up(self) -> None:
        """Refresh the views incrementally from keys that other jobs have merged, falling back to a full rebuild."""
        batches = self._tables.batches("listings")
        processed = self._tables.batches_up_to(
            "listings", self._tables.notes(self._buckets.name).get("as_of_batch", 0)
        )
        if not processed:
            listings = (
                self._tables.read("listings")
                if batches
                else self._tables.table("listings")
            )
            listing_outputs = (
                []
                if self._listings.is_partitioned
                else [self._listings.whole(listings)]
            )
            metrics, outputs = self._outputs(
                deduplicate_listings(listings).withColumn("sign", F.lit(1)), afresh=True
            )
            self._tables.publish(
                *listing_outputs,
                *outputs,
                *([] if self.exist else [Output(CHANGE_LOG_TABLE, metrics)]),
            )
        elif processed != batches:
            keys = self._listings.keys_changed_after(processed[-1])
            retractions = deduplicate_listings(
                self._listings.lookup(keys, processed[-1])
            ).withColumn("sign", F.lit(-1))
            deltas = retractions.union(
                deduplicate_listings(self._listings.lookup(keys)).withColumn(
                    "sign", F.lit(1)
                )
            )
            self._tables.publish(
                *self._outputs(deltas.withColumn("day", F.lit(self._run_at.date())))[1]
            )

    def merged(self, rows: DataFrame) -> list[Output]:
        """Build the outputs that upsert staged rows, refresh the views and log daily changes.

        ``rows`` must have a ``day`` column.
        """
        merge = Merge(
            self._tables,
            LISTING_MERGE,
            self._tables.table("listings"),
            rows,
            LOAD_ORDER,
        )
        metrics, outputs = self._outputs(
            market_views.signed_changes(merge.concerned, rows, LOAD_ORDER)
        )
        return [merge.output, *outputs, Output(CHANGE_LOG_TABLE, metrics, append=True)]

    def _outputs(
        self, deltas: DataFrame, afresh: bool = False
    ) -> tuple[DataFrame, list[Output]]:
        """Return the metrics changed by the signed listing deltas, and the outputs for the views and histograms."""
        changes = checkpoint(market_views.price_counts(deltas))
        histogram_deltas = {
            self._prices.name: changes.drop("day"),
            self._buckets.name: market_views.bucket_counts(changes).drop("day"),
        }

        def lookup_counts(table: KeyedTable, keys: DataFrame) -> DataFrame:
            return (
                histogram_deltas[table.name].limit(0) if afresh else table.lookup(keys)
            )

        metrics = market_views.daily_metrics(
            changes,
            lookup_counts(self._buckets, changes),
            lambda keys: lookup_counts(self._prices, keys),
        )
        metrics = metrics.filter(F.col("day").isNull() == afresh)
        metrics = checkpoint(
            metrics.selectExpr(
                "day AS refresh_date", "group.*", *METRIC_COLUMNS, "is_latest"
            )
        )

        def build_output(
            table: KeyedTable, rows: DataFrame, deleted_rows: DataFrame | None = None
        ) -> Output:
            metadata = {
                "refreshed_at": self._run_at.isoformat(),
                "as_of_batch": self._tables.next_number,
            }
            return (
                table.whole(rows, **metadata)
                if afresh
                else table.changed(rows, deleted_rows, **metadata)
            )

        outputs = [
            build_output(table, histogram_deltas[table.name])
            for table in (self._prices, self._buckets)
        ]
        for name, view in self._views.items():
            groups = metrics.filter(F.col("is_latest") & (F.col("view_name") == name))
            groups = groups.select(
                *view.keys, *METRIC_COLUMNS, moment(self._run_at).alias("refreshed_at")
            )
            outputs.append(
                build_output(
                    view,
                    groups.filter("total_listings > 0"),
                    groups.filter("total_listings = 0"),
                )
            )
        return metrics.drop("is_latest"), outputs
