"""Market signals: portfolios listed for sale, development news, anomalies and competitor activity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.dates import Period, day_of, moment, week_of
from barriolens.functions.listings import (
    SOLD_STATUSES,
    low_confidence,
    positive_price,
    status_label,
)
from barriolens.functions.numbers import percent, ratio
from barriolens.functions.text import has_text, normalize_label, match_lexicon
from barriolens.operators.alerts import rule_columns
from barriolens.operators.joins import (
    MAX_CONFIG_TABLE_BYTES,
    join_skew_aware,
    broadcast_if_small,
)
from barriolens.operators.ordering import with_range_sums
from barriolens.operators.quantiles import exact_quantiles
from barriolens.runtime import checkpoint
from barriolens.schemas import LISTING_KEY

PORTFOLIO_SPAN = timedelta(days=30)
MIN_PORTFOLIO_SIZE = 2

# Keywords that identify each development news topic.
DEVELOPMENT_TOPICS = {
    "development": ("desarrollo", "preventa", "torres"),
    "zoning": ("zonificación",),
    "infrastructure": (
        "infraestructura",
        "autopista",
        "puente",
        "drenaje",
        "transporte",
    ),
    "permit": ("permiso",),
}
DIGEST_SPAN = timedelta(days=7)
MIN_DIGEST_ALERTS = 3

BASELINE_DAYS = 28
MIN_BASELINE_VALUES = 7
ANOMALY_DEVIATIONS = 3

# Prevents floating-point error from flagging a value that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9

# Minimum number of prior listings for a broker to count as established in a municipality.
ESTABLISHED_LISTINGS = 3

# A week counts as bulk buying if its sales reach both this minimum and this multiple of the weekly baseline.
MIN_BULK_SALES = 3
BULK_SALES_FACTOR = 2
USUAL_SALES_WEEKS = 8


def _with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    lookback: timedelta,
    **measures: Column,
) -> DataFrame:
    return with_range_sums(
        df,
        keys,
        time_column,
        F.col(time_column) - F.lit(lookback),
        F.col(time_column),
        **measures,
    )


def _listings_with_broker(listings: DataFrame) -> DataFrame:
    valid_listings = listings.filter(
        F.col("created_at").isNotNull() & has_text("broker_name", "municipality")
    )
    return valid_listings.withColumns(
        {"broker": normalize_label("broker_name"), "low_confidence": low_confidence()}
    )


def portfolio_signals(listings: DataFrame) -> DataFrame:
    """Return a signal for each listing whose broker has several in that municipality in the trailing 30 days."""
    portfolios = _with_trailing_sums(
        _listings_with_broker(listings),
        ["broker", "municipality"],
        "created_at",
        PORTFOLIO_SPAN,
        portfolio_size=F.lit(1),
        portfolio_value=positive_price(),
    )
    return portfolios.filter(F.col("portfolio_size") >= MIN_PORTFOLIO_SIZE).select(
        "id",
        "broker",
        "municipality",
        "created_at",
        "portfolio_size",
        F.col("portfolio_value").cast("decimal(28,2)"),
        *rule_columns("PORTFOLIO_TRANSACTION"),
        "low_confidence",
    )


def development_signals(
    posts: DataFrame, topics: Mapping[str, Sequence[str]] = DEVELOPMENT_TOPICS
) -> DataFrame:
    """Return one alert per local news article and topic, flagging bursts within a week for the digest."""
    articles = posts.filter(
        "source_type = 'local_news' AND content_type = 'articles' AND published_at IS NOT NULL"
    ).filter(has_text("municipality"))
    alerts = checkpoint(
        articles.select(
            "id",
            F.explode(match_lexicon(post.post_text(), topics)).alias("topic"),
            "municipality",
            "published_at",
            *rule_columns("DEV_ZONING_SIGNAL"),
            low_confidence().alias("low_confidence"),
        )
    )
    counted = _with_trailing_sums(
        alerts,
        ["municipality", "topic"],
        "published_at",
        DIGEST_SPAN,
        week_alerts=F.lit(1),
    )
    return counted.withColumn("digest", F.col("week_alerts") >= MIN_DIGEST_ALERTS)


def daily_series(listings: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute daily post volume, negative share and median asking price per municipality, in long format."""
    group_keys = ["municipality", "metric_date"]

    def with_metric_date(df: DataFrame, time: str) -> DataFrame:
        return df.filter(has_text("municipality") & F.col(time).isNotNull()).withColumn(
            "metric_date", day_of(time)
        )

    grouped_posts = with_metric_date(posts, "published_at").groupBy(group_keys)
    activity = grouped_posts.agg(
        F.count("*").cast("double").alias("post_volume"),
        percent(F.count_if(post.polarity() == -1), F.count("*")).alias(
            "negative_share"
        ),
    )
    prices = exact_quantiles(
        with_metric_date(listings, "created_at"),
        group_keys,
        positive_price(),
        median_price=0.5,
    )
    return activity.unpivot(group_keys, None, "metric", "metric_value").union(
        prices.unpivot(group_keys, None, "metric", "metric_value")
    )


def detect_anomalies(series: DataFrame) -> DataFrame:
    """Return the ``daily_series`` values that are z-score outliers against their trailing four-week baseline."""
    # Each window partition has at most one row per calendar day.
    baseline = (
        Window.partitionBy("municipality", "metric")
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    value = F.col("metric_value")
    return (
        series.select(
            "municipality",
            "metric",
            "metric_date",
            value,
            F.count(value).over(baseline).cast("int").alias("baseline_days"),
            F.avg(value).over(baseline).alias("baseline_mean"),
            F.stddev_samp(value).over(baseline).alias("baseline_stddev"),
            (F.min(value).over(baseline) < F.max(value).over(baseline)).alias("varies"),
        )
        .withColumn("z_score", ratio(value - F.col("baseline_mean"), "baseline_stddev"))
        .filter(F.col("varies") & (F.col("baseline_days") >= MIN_BASELINE_VALUES))
        .filter(F.abs("z_score") > ANOMALY_DEVIATIONS + _ROUNDING_TOLERANCE)
        .drop("varies")
    )


def competitor_signals(
    listings: DataFrame, sightings: DataFrame, period: Period
) -> DataFrame:
    """Detect competitor activity in each municipality during the period, returning one row per signal.

    COMPETITIVE_LISTING: a broker established in the municipality lists another property.
    BROKER_NETWORK_MOVE: a broker with prior listings elsewhere enters it, or an established one becomes inactive.
    INSTITUTIONAL_BUYER: weekly sales spike far above the baseline. Sightings do not identify the buyer, so this
    pattern only suggests bulk buying and is always flagged as low confidence.
    """
    broker_listings = _listings_with_broker(listings).filter(
        F.col("created_at") < moment(period.end)
    )
    is_new = period.holds("created_at")
    broker_activity = checkpoint(
        broker_listings.groupBy("broker", "municipality").agg(
            F.count_if(~is_new).alias("earlier"),
            F.count_if(is_new).alias("recent"),
            F.min("created_at").alias("entered_at"),
            F.max(F.greatest("created_at", "last_seen_at")).alias("last_active_at"),
            F.every("low_confidence").alias("unverified"),
        )
    )
    established_brokers = broker_activity.filter(
        F.col("earlier") >= ESTABLISHED_LISTINGS
    )
    existing_brokers = broker_activity.filter("earlier > 0").select("broker").distinct()

    new_listings = _signal_rows(
        join_skew_aware(
            broker_listings.filter(is_new),
            established_brokers,
            ["broker", "municipality"],
            salt="id",
        ),
        "COMPETITIVE_LISTING",
        F.format_string(
            "new listing by a broker with %d earlier listings here", "earlier"
        ),
        signal_at=F.col("created_at"),
        property_id=F.col("id"),
        listings=F.lit(1),
        total_value=positive_price(),
        low_confidence=F.col("low_confidence"),
    )
    entries = _signal_rows(
        broker_activity.filter("earlier = 0").join(
            existing_brokers, "broker", "left_semi"
        ),
        "BROKER_NETWORK_MOVE",
        F.lit("entered this municipality after listing only elsewhere"),
        signal_at=F.col("entered_at"),
        listings=F.col("recent"),
        low_confidence=F.col("unverified"),
    )
    exits = _signal_rows(
        established_brokers.filter(period.previous.holds("last_active_at")),
        "BROKER_NETWORK_MOVE",
        F.lit(
            f"left this municipality: no listing seen in the past {period.days} days"
        ),
        signal_at=F.col("last_active_at"),
        listings=F.col("earlier"),
        low_confidence=F.col("unverified"),
    )
    bulk_buying = _signal_rows(
        _sales_bursts(sightings, period).withColumn(
            "broker", F.lit(None).cast("string")
        ),
        "INSTITUTIONAL_BUYER",
        F.format_string(
            "%d sales in one week, against %s in a usual one",
            "sales",
            F.round("usual", 1),
        ),
        signal_at=F.col("last_sale_at"),
        listings=F.col("sales"),
        total_value=F.col("value"),
        low_confidence=F.lit(True),
    )
    return new_listings.union(entries).union(exits).union(bulk_buying)


def bulk_buyers(sales: DataFrame, listings: DataFrame, period: Period) -> DataFrame:
    """Return an INSTITUTIONAL_BUYER signal per ``buyer`` of several properties in one municipality during the period.

    Rejected sales are excluded. Sales are deduplicated by property and buyer, keeping the latest record.
    """
    latest_sale = F.max(F.struct("sold_at", "sale_id", "sale_price")).alias("sale")
    purchases = (
        sales.filter(
            period.holds("sold_at")
            & has_text("buyer_name")
            & ~F.col("legal_status").eqNullSafe("rejected")
        )
        .groupBy(
            F.col("property_id").alias("id"),
            normalize_label("buyer_name").alias("buyer"),
        )
        .agg(latest_sale, F.every(low_confidence()).alias("unverified"))
        .join(listings.filter(has_text("municipality")), "id")
        .groupBy(normalize_label("municipality").alias("municipality"), "buyer")
        .agg(
            F.count("*").alias("properties"),
            F.expr("sum(sale.sale_price) FILTER (WHERE sale.sale_price > 0) AS paid"),
            F.max("sale.sold_at").alias("last_sale_at"),
            F.count_if(~F.col("unverified")).alias("verified"),
        )
    )
    return _signal_rows(
        purchases.filter(F.col("properties") >= MIN_BULK_SALES).withColumn(
            "broker", F.lit(None).cast("string")
        ),
        "INSTITUTIONAL_BUYER",
        F.format_string(
            f"%s bought %d properties in {period.days} days", "buyer", "properties"
        ),
        "buyer",
        signal_at=F.col("last_sale_at"),
        listings=F.col("properties"),
        total_value=F.col("paid"),
        low_confidence=F.col("verified") < MIN_BULK_SALES,
    )


def match_subscribers(signals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per signal and user subscribed to its municipality, excluding the user's own brokers.

    A user's own brokers are collected from all of their subscriptions. Names are normalized before matching.
    """
    subscribers = subscriptions.select(
        "user_id", normalize_label("municipality").alias("place")
    ).distinct()
    raw_brokers = subscriptions.select(
        "user_id", F.explode("own_brokers").alias("broker")
    )
    own_brokers = raw_brokers.withColumn("broker", normalize_label("broker")).distinct()
    return (
        join_skew_aware(
            signals.withColumn("place", normalize_label("municipality")),
            subscribers.dropna(),
            ["place"],
            salt="detail",
        )
        .join(
            broadcast_if_small(own_brokers, MAX_CONFIG_TABLE_BYTES),
            ["user_id", "broker"],
            "left_anti",
        )
        .select("user_id", *signals.columns)
    )


def _signal_rows(
    df: DataFrame, rule_type: str, detail: Column, *extra: str, **values: Column
) -> DataFrame:
    schema = {
        "signal_at": "timestamp_ntz",
        "property_id": "bigint",
        "listings": "bigint",
        "total_value": "decimal(28,2)",
        "low_confidence": "boolean",
    }
    typed_columns = (
        values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in schema.items()
    )
    return df.select(
        *rule_columns(rule_type),
        "municipality",
        "broker",
        *typed_columns,
        detail.alias("detail"),
        *extra,
    )


def _sales_bursts(sightings: DataFrame, period: Period) -> DataFrame:
    """Find weeks with a spike in sales. A sale is dated by the listing's first sighting with a sold status."""
    first_sold = F.min(
        F.struct(
            "seen_at", "sighting_id", "municipality", positive_price().alias("price")
        )
    )
    weekly_sales = (
        sightings.filter(
            (F.col("seen_at") < moment(period.end))
            & status_label().isin(*SOLD_STATUSES)
        )
        .groupBy(*LISTING_KEY)
        .agg(first_sold.alias("sale"))
        .select("sale.*")
        .filter(has_text("municipality"))
        .groupBy("municipality", F.unix_date(week_of("seen_at")).alias("week"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("price").alias("value"),
            F.max("seen_at").alias("last_sale_at"),
        )
    )
    # Each window partition has at most one row per calendar week.
    baseline_window = (
        Window.partitionBy("municipality")
        .orderBy("week")
        .rangeBetween(-7 * USUAL_SALES_WEEKS, -1)
    )
    baseline_sales = (
        F.coalesce(F.sum("sales").over(baseline_window), F.lit(0)) / USUAL_SALES_WEEKS
    )
    is_spike = F.col("sales") >= F.greatest(
        F.lit(MIN_BULK_SALES), F.col("usual") * BULK_SALES_FACTOR
    )
    return weekly_sales.withColumn("usual", baseline_sales).filter(
        period.holds("last_sale_at") & is_spike
    )
