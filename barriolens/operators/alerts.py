"""Alert rules on listings and sightings: watched keywords, saved searches, urgency and price drops."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import labels_where
from barriolens.functions.dates import day_of
from barriolens.functions.listings import listing_text
from barriolens.functions.text import WHITE_SPACE, or_empty
from barriolens.operators.graphs import find_roots
from barriolens.operators.joins import (
    MAX_CONFIG_TABLE_BYTES,
    broadcast_if_small,
    join_null_safe,
)
from barriolens.operators.ordering import (
    first_per_key,
    max_before,
    slice_in_order,
    with_measures,
)
from barriolens.runtime import checkpoint
from barriolens.schemas import LISTING_KEY

# The severity of each alert rule.
SEVERITIES = {
    "NEW_LISTING": "LOW",
    "COMPETITIVE_LISTING": "LOW",
    "PRICE_DROP": "MEDIUM",
    "PORTFOLIO_TRANSACTION": "MEDIUM",
    "DEV_ZONING_SIGNAL": "MEDIUM",
    "BROKER_NETWORK_MOVE": "MEDIUM",
    "URGENCY_KEYWORD": "HIGH",
    "INSTITUTIONAL_BUYER": "HIGH",
}

WATCHED_KEYWORDS = "Venta urgente, Reducción de precio"
URGENCY_PHRASES = ("liquidación", "remate", "venta urgente")
DEFAULT_DROP_PERCENT = 10

KEYWORD_ALERT_KEY = ("keyword", "property_id")
PRICE_DROP_KEY = ("user_id", *LISTING_KEY, "alert_date")
ARRIVAL_ORDER = ("arrived_at", "sighting_id")


def rule_columns(rule_type: str) -> list[Column]:
    return [
        F.lit(rule_type).alias("rule_type"),
        F.lit(SEVERITIES[rule_type]).alias("severity"),
    ]


def parse_keywords(text: str) -> list[str]:
    """Parse a comma-separated list into distinct, trimmed, non-empty keywords."""
    return list(
        dict.fromkeys(
            filter(None, (part.strip(WHITE_SPACE) for part in text.split(",")))
        )
    )


def keyword_pattern(keyword: Column) -> Column:
    """Build a LIKE pattern that finds a keyword in lowercased text.

    Consecutive '%' wildcards are collapsed to avoid quadratic matching time.
    """
    escaped = F.replace(F.lower(keyword), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.concat(F.lit("%"), escaped, F.lit("%")), "%+", "%")


def keyword_matches(listings: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return one row per listing and matching ``keyword``, using a single scan for all keywords.

    Matching is case-insensitive. In a keyword, '_' matches any character, '%' matches any sequence of characters,
    and a backslash is literal.
    """
    matched = labels_where(
        {
            keyword: F.like("_text", keyword_pattern(F.lit(keyword)))
            for keyword in keywords
        }
    )
    return (
        listings.withColumn("_text", listing_text())
        .withColumn("keyword", F.explode(matched))
        .drop("_text")
    )


def prepare_searches(saved_searches: DataFrame) -> DataFrame:
    """Normalize saved searches for ``match_searches``, adding a broadcast hint if the table is small."""
    return broadcast_if_small(
        saved_searches.select(
            "search_id",
            "user_id",
            F.lower("municipality").alias("wanted_municipality"),
            F.lower("property_type").alias("wanted_property_type"),
            "min_price",
            "max_price",
            F.array_remove(
                F.transform("keywords", lambda word: F.lower(or_empty(word))), ""
            ).alias("keywords"),
            F.coalesce("price_drop_percent", F.lit(DEFAULT_DROP_PERCENT)).alias(
                "drop_percent"
            ),
            F.col("created_at").alias("saved_at"),
        ),
        MAX_CONFIG_TABLE_BYTES,
    )


def match_searches(
    listings: DataFrame, searches: DataFrame, time_col: str
) -> DataFrame:
    """Join each listing to the searches that it fully matches and that were saved at or before its ``time_col``.

    Each listing is exploded over its own municipality and type plus null (meaning 'any'), so this is an equi-join.
    """
    join_keys = {f"wanted_{name}": name for name in ("municipality", "property_type")}
    exploded = listings.withColumn("_text", listing_text())
    for key, name in join_keys.items():
        exploded = exploded.withColumn(
            key, F.explode(F.array_distinct(F.array(F.lower(name), F.lit(None))))
        )
    return join_null_safe(exploded, searches, list(join_keys)).filter(
        f"""{time_col} >= saved_at
            AND (min_price IS NULL OR price >= min_price)
            AND (max_price IS NULL OR price <= max_price)
            AND (keywords IS NULL OR forall(keywords, word -> contains(_text, word)))"""
    )


def new_listing_alerts(listings: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Return one alert per user and listing that matches a search the user had saved when the listing was created."""
    detail_cols = ("price", "square_meters", "source_url")
    return (
        match_searches(listings, prepare_searches(saved_searches), "created_at")
        .groupBy("user_id", F.col("id").alias("property_id"), *detail_cols)
        .agg(
            F.min("search_id").alias("search_id"),
            F.count("*").alias("matching_searches"),
        )
        .select(
            "user_id",
            "property_id",
            "search_id",
            "matching_searches",
            *detail_cols,
            *rule_columns("NEW_LISTING"),
        )
    )


def urgent_sightings(
    sightings: DataFrame, phrases: Sequence[str] = URGENCY_PHRASES
) -> DataFrame:
    """Return a candidate alert for each distinct sighting that contains an urgency phrase."""
    matched = labels_where(
        {phrase: F.col("_text").contains(phrase.lower()) for phrase in phrases}
    )
    # The explode ensures the text is lowercased only once; a plain filter would repeat that for every phrase.
    return (
        sightings.withColumn("_text", F.explode(F.array(listing_text())))
        .select(
            "sighting_id",
            *LISTING_KEY,
            F.col("arrived_at").alias("alerted_at"),
            matched.alias("keywords_matched"),
        )
        .filter(F.size("keywords_matched") > 0)
        .distinct()
        .select("*", *rule_columns("URGENCY_KEYWORD"))
    )


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    cooldown: timedelta,
) -> DataFrame:
    """Return the IDs of the events that fire, where each firing suppresses its key for ``cooldown``.

    The rule is sequential, but does not require scanning all of a key's events in one task. Each event is linked
    to the latest one at least ``cooldown`` earlier. Its chain length then equals the number of firings up to
    that point, so the earliest event at each chain length fires.
    """
    deduplicated = events.groupBy(*keys, F.col(time_col).alias("time")).agg(
        F.min(id_col).alias("node")
    )
    time_points = F.array(
        F.struct(F.col("time").alias("at"), F.lit(False).alias("looks_back")),
        F.struct(
            (F.col("time") - F.lit(cooldown)).alias("at"),
            F.lit(True).alias("looks_back"),
        ),
    )
    sliced = slice_in_order(
        deduplicated.select("*", F.inline(time_points)), keys, ["at", "looks_back"]
    )
    previous_event = max_before(F.when(~F.col("looks_back"), F.struct("time", "node")))
    with_parents = checkpoint(
        with_measures(sliced, keys, passed=previous_event)
        .filter("looks_back")
        .select(*keys, "time", "node", F.col("passed.node").alias("parent"))
    )
    chains = find_roots(with_parents.select("node", "parent").dropna())
    return (
        with_parents.join(chains, "node", "left")
        .groupBy(*keys, "depth")
        .agg(F.min_by("node", "time").alias(id_col))
        .select(id_col)
    )


def latest_prices(sightings: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Return each listing's price from its latest priced sighting, breaking ties by latest arrival.

    ``known_prices`` is the result for earlier arrivals. ``last_arrival`` is the listing's high-water mark.
    """
    arrivals = sightings.filter("price > 0").withColumn(
        "last_arrival", F.struct(*ARRIVAL_ORDER)
    )
    latest = F.max(F.struct("seen_at", *ARRIVAL_ORDER, "price")).alias("latest")
    return (
        arrivals.select(*known_prices.columns)
        .union(known_prices)
        .groupBy(*LISTING_KEY)
        .agg(latest, F.max("last_arrival").alias("last_arrival"))
        .select(*LISTING_KEY, "latest.*", "last_arrival")
    )


def price_drop_alerts(
    sightings: DataFrame, known_prices: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the first alert per user, listing and day for sightings that drop below the previously known price.

    ``known_prices`` is the output of ``latest_prices`` for earlier arrivals. Sightings older than the known price
    are stale and are ignored.
    """
    priced_sightings = sightings.filter("price > 0")
    previous_prices = known_prices.drop("last_arrival")
    price_history = (
        priced_sightings.select(*previous_prices.columns)
        .union(previous_prices)
        .distinct()
    )
    last_known = max_before(F.struct("seen_at", *ARRIVAL_ORDER, "price"))
    scaled_drop = (F.col("old_price") - F.col("new_price")) * 100
    price_drops = (
        with_measures(
            slice_in_order(price_history, LISTING_KEY, ARRIVAL_ORDER),
            LISTING_KEY,
            known=last_known,
        )
        .filter("seen_at >= known.seen_at")
        .selectExpr("sighting_id", "known.price AS old_price", "price AS new_price")
        .filter(
            scaled_drop
            >= F.col("old_price") * searches.agg(F.min("drop_percent")).scalar()
        )
    )
    candidate_alerts = (
        match_searches(
            priced_sightings.join(broadcast_if_small(price_drops), "sighting_id"),
            searches,
            "arrived_at",
        )
        .filter(scaled_drop >= F.col("old_price") * F.col("drop_percent"))
        .withColumn("alert_date", day_of("arrived_at"))
        .select(*PRICE_DROP_KEY, *ARRIVAL_ORDER, "search_id", "old_price", "new_price")
    )
    first_alerts = first_per_key(
        candidate_alerts, PRICE_DROP_KEY, [*ARRIVAL_ORDER, "search_id"]
    )
    return first_alerts.drop("arrived_at").select("*", *rule_columns("PRICE_DROP"))
