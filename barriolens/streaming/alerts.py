"""Streaming alerts on listing sightings.

The keyword stream deduplicates (keyword, listing) pairs in Spark's state store. The other two keep their state in
tables, so a hot listing can be spread across many tasks. These tables are partitioned by listing, so a batch reads
only the partitions for its own listings. No watermark evicts either kind of state, since any lateness is allowed.

Files may land out of arrival order. When a batch contains sightings that predate those already processed for a
listing, its affected alerts are recomputed, so the result matches a single pass in arrival order.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.dates import moment
from barriolens.operators import alerts
from barriolens.operators.alerts import ARRIVAL_ORDER, PRICE_DROP_KEY, WATCHED_KEYWORDS
from barriolens.operators.joins import (
    join_skew_aware,
    filter_by_batch_keys,
    filter_new_rows,
)
from barriolens.operators.merging import LISTING_MERGE
from barriolens.plans.alerts.keywords import (
    NEW_ALERT_COLUMNS,
    create_keyword_alerts,
    read_alerts_with_origin,
)
from barriolens.plans.defaults import RUN_TIME
from barriolens.plans.merges import get_merge_target
from barriolens.runtime import checkpoint, checkpoint_and_measure, run_concurrently
from barriolens.schemas import LISTING_KEY
from barriolens.sources.keyed import KeyedTable
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Output
from barriolens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_table,
)

URGENCY_ALERT_COOLDOWN = timedelta(hours=24)

PENDING_MATCHES_TABLE = "unplaced_keyword_matches"


def stream_keyword_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    keywords: str = WATCHED_KEYWORDS,
    run_at: datetime = RUN_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match incoming listings against keywords, alerting once per (keyword, listing) pair across all runs.

    Alerts are written to ``monitoring_alerts``, shared with the keyword scan. Only pairs new to the state store are
    looked up in that table. Pairs whose listing is not stored yet are saved as pending and retried at the start of
    each later run. Returns all alerts raised by the stream.
    """
    tables = Workspace(spark, data_dir, output_dir)

    def build_outputs(new_matches: DataFrame, is_retry: bool = False) -> list[Output]:
        pairs, stats = checkpoint_and_measure(new_matches, pairs=F.count("*"))
        if not stats["pairs"]:
            return []
        listings = (
            get_merge_target(tables, LISTING_MERGE)
            .lookup(pairs)
            .select("id", *LISTING_KEY)
        )
        joined, stats = checkpoint_and_measure(
            pairs.join(listings, list(LISTING_KEY), "left"),
            pairs=F.count("*"),
            placed=F.count("id"),
        )
        outputs = (
            create_keyword_alerts(tables, joined.dropna(), "stream", run_at)[1]
            if stats["placed"]
            else []
        )
        if stats["placed"] if is_retry else stats["placed"] < stats["pairs"]:
            outputs.append(
                Output(
                    PENDING_MATCHES_TABLE,
                    joined.filter("id IS NULL").drop("id"),
                    append=not is_retry,
                )
            )
        return outputs

    if PENDING_MATCHES_TABLE in tables.names and (
        retry_outputs := build_outputs(
            tables.read(PENDING_MATCHES_TABLE), is_retry=True
        )
    ):
        tables.publish(*retry_outputs)
    sightings = stream_table(spark, data_dir, "listing_sightings", pace)
    matches = alerts.keyword_matches(sightings, alerts.parse_keywords(keywords)).select(
        "keyword", *LISTING_KEY
    )
    run_stream("keyword_alerts", matches.dropDuplicates(), tables, build_outputs, pace)
    return (
        read_alerts_with_origin(tables)
        .filter("origin = 'stream'")
        .select(*NEW_ALERT_COLUMNS)
    )


def stream_urgency_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise at most one high-severity alert per distressed listing in 24 hours, and record suppressed alerts."""
    tables = Workspace(spark, data_dir, output_dir)
    fired_table = KeyedTable(tables, "urgency_alerts", LISTING_KEY, ["sighting_id"])
    suppressed_table = KeyedTable(
        tables, "suppressed_urgency_alerts", LISTING_KEY, ["sighting_id"]
    )

    def build_outputs(sightings: DataFrame) -> list[Output]:
        min_alerted_at = F.min("alerted_at").cast("string")
        urgent, stats = checkpoint_and_measure(
            alerts.urgent_sightings(sightings), earliest=min_alerted_at
        )
        if stats["earliest"] is None:
            return []
        # Alerts before the lookback window cannot suppress or duplicate any alert in this batch.
        in_lookback = F.col("alerted_at") > moment(
            datetime.fromisoformat(stats["earliest"]) - URGENCY_ALERT_COOLDOWN
        )
        fired, suppressed = run_concurrently(
            spark,
            [
                partial(table.lookup, urgent)
                for table in (fired_table, suppressed_table)
            ],
        )
        existing = fired.withColumn("has_fired", F.lit(True)).unionByName(
            suppressed.withColumn("has_fired", F.lit(False))
        )
        existing = checkpoint(existing.filter(in_lookback))

        new_alerts = filter_new_rows(urgent, existing, ["sighting_id"])
        start_times = new_alerts.groupBy(*LISTING_KEY).agg(
            F.min("alerted_at").alias("open_from")
        )
        needs_recompute = F.col("alerted_at") >= F.col("open_from")
        existing = checkpoint(
            join_skew_aware(existing, start_times, LISTING_KEY, salt="sighting_id")
        )
        invalidated = existing.filter(needs_recompute).select(*new_alerts.columns)
        cooldown_end = (F.max("alerted_at") + F.lit(URGENCY_ALERT_COOLDOWN)).alias(
            "silent_until"
        )
        cooldowns = (
            existing.filter(F.col("has_fired") & ~needs_recompute)
            .groupBy(*LISTING_KEY)
            .agg(cooldown_end)
        )

        candidates = new_alerts.union(invalidated)
        eligible = join_skew_aware(
            candidates, cooldowns, LISTING_KEY, "left", salt="sighting_id"
        ).filter("silent_until IS NULL OR alerted_at >= silent_until")
        to_fire = checkpoint(
            alerts.throttle(
                eligible,
                LISTING_KEY,
                "alerted_at",
                "sighting_id",
                URGENCY_ALERT_COOLDOWN,
            )
        )
        return [
            fired_table.changed(
                candidates.join(to_fire, "sighting_id", "left_semi"), invalidated
            ),
            suppressed_table.changed(
                candidates.join(to_fire, "sighting_id", "left_anti"), invalidated
            ),
        ]

    run_stream(
        "urgency_alerts",
        stream_table(spark, data_dir, "listing_sightings", pace),
        tables,
        build_outputs,
        pace,
    )
    return tables.table_or_empty("urgency_alerts")


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert users, at most once a day, when a listing matching a saved search drops in price by their threshold.

    A listing with late-arriving sightings is recomputed from its partition of ``priced_sightings``.
    """
    tables = Workspace(spark, data_dir, output_dir)
    input_bytes = tables.table_bytes("listing_sightings")
    history_table = KeyedTable(tables, "priced_sightings", LISTING_KEY, (), input_bytes)
    prices_table = KeyedTable(
        tables, "last_listing_prices", LISTING_KEY, LISTING_KEY, input_bytes
    )
    alerts_table = KeyedTable(tables, "price_drop_alerts", LISTING_KEY, PRICE_DROP_KEY)

    def build_outputs(batch_df: DataFrame) -> list[Output]:
        sightings = incoming = batch_df.filter("price > 0")
        first_arrivals = incoming.groupBy(*LISTING_KEY).agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first_arrival")
        )
        prior_prices, prior_alerts = run_concurrently(
            spark,
            [partial(table.lookup, incoming) for table in (prices_table, alerts_table)],
        )
        is_late = F.expr("(first_arrival <= last_arrival) IS NOT FALSE")
        prior_prices, stats = checkpoint_and_measure(
            prior_prices.join(first_arrivals, list(LISTING_KEY)),
            late=F.count_if(is_late),
        )

        invalidated = None
        if stats["late"]:
            late_listings = prior_prices.filter(is_late)
            sightings = checkpoint(
                incoming.unionByName(history_table.lookup(late_listings))
            )
            invalidated = filter_by_batch_keys(prior_alerts, late_listings, LISTING_KEY)
            prior_alerts = filter_new_rows(prior_alerts, late_listings, LISTING_KEY)
        prior_prices = prior_prices.filter(~is_late).drop("first_arrival")
        price_drops = alerts.price_drop_alerts(
            sightings,
            prior_prices,
            alerts.prepare_searches(tables.table("saved_searches")),
        )
        return [
            alerts_table.changed(
                filter_new_rows(price_drops, prior_alerts, PRICE_DROP_KEY), invalidated
            ),
            prices_table.changed(alerts.latest_prices(sightings, prior_prices)),
            history_table.changed(incoming),
        ]

    run_stream(
        "price_drop_alerts",
        stream_table(spark, data_dir, "listing_sightings", pace),
        tables,
        build_outputs,
        pace,
    )
    return tables.table_or_empty("price_drop_alerts")
