"""Alert jobs. Appends to alert tables are idempotent: existing alerts are skipped, so a rerun adds nothing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.dates import Period
from barriolens.functions.text import WHITE_SPACE, normalize_label
from barriolens.operators import alerts, signals
from barriolens.operators.ordering import number_rows
from barriolens.operators.watchlists import match_watchlist
from barriolens.plans.alerts.keywords import (
    NEW_ALERT_COLUMNS,
    create_keyword_alerts,
    read_alerts_with_origin,
)
from barriolens.plans.defaults import REPORT_DATE, RUN_TIME
from barriolens.runtime import checkpoint, new_results_folder
from barriolens.sources.tables import Workspace, read_table
from barriolens.streaming.alerts import stream_keyword_alerts

# The default watchlist, as raw user input.
SAVED_KEYWORDS = (
    "Venta urgente, Reducción de precio, ,liquidaci_n,patio%cita, Venta urgente"
)


def keyword_alert_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    keywords: str = SAVED_KEYWORDS,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Scan all listings for comma-separated keywords, and append an alert for each new (keyword, listing) pair.

    In a keyword, '_' matches any character and '%' matches any sequence. Returns the new alerts.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    matches = alerts.keyword_matches(
        workspace.table("listings"), alerts.parse_keywords(keywords)
    )
    new_alerts, outputs = create_keyword_alerts(workspace, matches, "scan", run_at)
    workspace.publish(*outputs)
    return new_alerts.select(*NEW_ALERT_COLUMNS)


def watchlist_alert_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Scan all listings against a keyword table of any size, and append an alert for each new (keyword, listing) pair.

    Uses the ``watched_keywords`` table if it exists. Otherwise, falls back to the keywords of saved searches and
    existing alerts, plus the programmes, lenders and entities that posts are tagged with.
    Keyword syntax is the same as in ``keyword_alert_scan``. Returns the new alerts.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if workspace.has("watched_keywords"):
        keywords = workspace.table("watched_keywords")
    else:
        tags = F.array_compact(
            F.array(
                "housing_program_references",
                "financing_references",
                "relevant_entities",
            )
        )
        keywords = (
            workspace.table_or_empty("monitoring_alerts")
            .select("keyword")
            .union(workspace.table("saved_searches").select(F.explode("keywords")))
            .union(
                workspace.table("community_content").select(F.explode(F.flatten(tags)))
            )
        )
    new_alerts, outputs = create_keyword_alerts(
        workspace,
        match_watchlist(workspace.table("listings"), keywords),
        "scan",
        run_at,
    )
    workspace.publish(*outputs)
    return new_alerts.select(*NEW_ALERT_COLUMNS)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all monitoring alerts by ``created_at`` descending, nulls first."""
    return number_rows(
        read_table(spark, data_dir, "monitoring_alerts"),
        [F.desc_nulls_first("created_at"), "id"],
    )


def unified_alert_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_at: datetime = RUN_TIME,
    scan_after_minutes: int = 60,
) -> DataFrame:
    """Process the keyword stream's backlog, run the keyword scan, and list every alert with its origin.

    Both deduplicate against and append to ``monitoring_alerts``, so each (keyword, listing) pair alerts only once.
    """
    output_dir = output_dir or new_results_folder(spark)
    stream_keyword_alerts(spark, data_dir, output_dir=output_dir, run_at=run_at)
    keyword_alert_scan(
        spark,
        data_dir,
        output_dir=output_dir,
        run_at=run_at + timedelta(minutes=scan_after_minutes),
    )
    feed = read_alerts_with_origin(Workspace(spark, data_dir, output_dir)).selectExpr(
        "origin",
        "IF(origin = 'stored', id, NULL) AS stored_id",
        "* EXCEPT (id, origin)",
    )
    order = [
        F.desc_nulls_first("created_at"),
        F.asc_nulls_last("stored_id"),
        *alerts.KEYWORD_ALERT_KEY,
    ]
    return number_rows(feed, order)


def saved_search_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Alert users to new listings that meet every criterion of one of their saved searches."""
    workspace = Workspace(spark, data_dir, output_dir)
    matches = checkpoint(
        alerts.new_listing_alerts(
            workspace.table("listings"), workspace.table("saved_searches")
        )
    )
    workspace.publish(
        workspace.logged("new_listing_alerts", matches, ["user_id", "property_id"])
    )
    return matches


def portfolio_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect brokers who put several properties on the market in one municipality within 30 days."""
    return signals.portfolio_signals(read_table(spark, data_dir, "listings"))


def development_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on local news about developments, zoning, infrastructure and permits, and flag bursts of coverage."""
    return signals.development_signals(read_table(spark, data_dir, "community_content"))


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies in each municipality's post volume, share of negative posts or median price."""
    listings, posts = (
        read_table(spark, data_dir, name) for name in ("listings", "community_content")
    )
    return signals.detect_anomalies(signals.daily_series(listings, posts))


def competitor_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    days: int = 30,
    zones: Sequence[str] = (),
    own_brokers: Sequence[str] = (),
) -> DataFrame:
    """Alert a developer to competitors' new listings, brokers entering or leaving, and bulk buying.

    ``zones`` are the target municipalities (all by default). Signals about ``own_brokers`` are excluded.
    """
    listings, sightings = (
        read_table(spark, data_dir, name) for name in ("listings", "listing_sightings")
    )
    activity = signals.competitor_signals(
        listings, sightings, Period.days_before(as_of, days)
    )
    if zones:
        activity = activity.filter(
            normalize_label("municipality").isin(_normalize_names(zones))
        )
    if own_brokers:
        activity = activity.filter(
            F.col("broker").isNull()
            | ~F.col("broker").isin(_normalize_names(own_brokers))
        )
    return activity


def subscriber_signals(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Report competitor and bulk buyer activity in the municipalities each developer subscribes to.

    Extends ``competitor_signals`` with buyers of multiple properties, identified from recorded sales.
    """
    table_names = (
        "listings",
        "listing_sightings",
        "property_sales",
        "competitor_subscriptions",
    )
    listings, sightings, sales, subscriptions = (
        read_table(spark, data_dir, name) for name in table_names
    )
    period = Period.days_before(as_of, days)
    activity = signals.competitor_signals(listings, sightings, period)
    purchases = signals.bulk_buyers(sales, listings, period)
    return signals.match_subscribers(
        activity.unionByName(purchases, allowMissingColumns=True), subscriptions
    )


def _normalize_names(names: Sequence[str]) -> list[str]:
    return [name.strip(WHITE_SPACE).lower() for name in names]
