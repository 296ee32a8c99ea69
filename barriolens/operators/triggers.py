"""Evaluate saved-search alert rules against delivered listings and schedule the notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import labels_where, lookup
from barriolens.functions.listings import listing_text
from barriolens.functions.text import has_phrase
from barriolens.operators.alerts import (
    SEVERITIES,
    URGENCY_PHRASES,
    match_searches,
    prepare_searches,
)
from barriolens.operators.joins import filter_by_batch_keys
from barriolens.operators.normalizing import DELIVERY_ORDER
from barriolens.operators.ordering import previous_row, slice_in_order, with_measures
from barriolens.runtime import checkpoint
from barriolens.schemas import LISTING_KEY

# Quiet hours: alerts raised from EVENING_HOUR onward are deferred until MORNING_HOUR.
EVENING_HOUR, MORNING_HOUR = 20, 8

ALERT_KEY = ("delivery_id", "user_id", *LISTING_KEY, "rule_type")
DIGEST_KEY = ("user_id", "deliver_at")

# Maps each rule type to its count column in the digest.
DIGEST_COUNT_COLUMNS = {
    "NEW_LISTING": "new_listings",
    "PRICE_DROP": "price_drops",
    "URGENCY_KEYWORD": "urgent_sales",
}


def with_previous_price(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``is_new`` and ``old_price``, the key's price just before the record is merged, to incoming listings."""
    records = incoming.select(
        *LISTING_KEY,
        *DELIVERY_ORDER,
        "price",
        "municipality",
        "property_type",
        "title",
        "description",
    )
    # Stored prices have null delivery columns, so they sort before all incoming records.
    stored_prices = (
        filter_by_batch_keys(stored, records, LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(F.max_by("price", "id").alias("price"))
    )
    history = slice_in_order(
        records.unionByName(stored_prices, allowMissingColumns=True),
        LISTING_KEY,
        DELIVERY_ORDER,
    )
    return (
        with_measures(history, LISTING_KEY, earlier=previous_row("price"))
        .filter("delivery_id IS NOT NULL")
        .selectExpr(
            *records.columns, "earlier.price AS old_price", "earlier IS NULL AS is_new"
        )
    )


def evaluate_triggers(records: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return one row per ``with_previous_price`` record, matching saved search and triggered ``rule_type``."""
    rules = {
        "NEW_LISTING": F.col("is_new"),
        "PRICE_DROP": F.expr(
            "price > 0 AND (old_price - price) * 100 >= old_price * drop_percent"
        ),
        "URGENCY_KEYWORD": F.col("is_urgent"),
    }
    flagged = records.withColumn(
        "is_urgent", has_phrase(listing_text(), URGENCY_PHRASES)
    )
    matches = match_searches(flagged, prepare_searches(saved_searches), "delivered_at")
    return matches.withColumn("rule_type", F.explode(labels_where(rules)))


def deduplicate_triggers(triggers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate triggers by alert key, keeping the lowest ``search_id``. Return the alerts and the duplicates."""
    search_ids = F.sort_array(F.collect_list("search_id")).alias("search_ids")
    grouped = checkpoint(
        triggers.groupBy(*ALERT_KEY, "delivered_at", "old_price", "price").agg(
            search_ids
        )
    )
    is_night = (
        f"hour(delivered_at) >= {EVENING_HOUR} OR hour(delivered_at) < {MORNING_HOUR}"
    )
    digest_date = f"date(delivered_at + INTERVAL {24 - EVENING_HOUR} HOURS)"
    alerts = grouped.withColumn("severity", lookup(SEVERITIES, "rule_type")).selectExpr(
        *ALERT_KEY,
        "severity",
        "search_ids[0] AS search_id",
        "old_price",
        "price",
        f"IF({is_night}, CAST({digest_date} AS TIMESTAMP_NTZ) + INTERVAL {MORNING_HOUR} HOURS, delivered_at) AS deliver_at",
        f"{is_night} AS held_overnight",
    )
    return alerts, grouped.selectExpr(
        *ALERT_KEY, "explode(slice(search_ids, 2, size(search_ids))) AS search_id"
    )


def morning_digests(alerts: DataFrame, existing_digests: DataFrame) -> DataFrame:
    """Count alerts deferred overnight per user and morning, and add the counts to ``existing_digests``."""
    counts = [
        F.count_if(F.col("rule_type") == rule).alias(name)
        for rule, name in DIGEST_COUNT_COLUMNS.items()
    ]
    new_digests = (
        alerts.filter("held_overnight")
        .groupBy(*DIGEST_KEY)
        .agg(F.count("*").alias("alerts"), *counts)
    )
    totals = (F.sum(name).alias(name) for name in new_digests.drop(*DIGEST_KEY).columns)
    return checkpoint(
        new_digests.unionByName(existing_digests).groupBy(*DIGEST_KEY).agg(*totals)
    )
