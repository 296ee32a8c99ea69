"""Territory jobs. Neighbourhoods are keyed on exact, non-blank state, municipality and colonia values."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barriolens.functions.dates import Period, moment
from barriolens.operators import places, pricing, supply
from barriolens.operators.joins import filter_new_rows
from barriolens.plans.defaults import REPORT_DATE, RUN_TIME
from barriolens.runtime import checkpoint
from barriolens.schemas import AREA_KEY
from barriolens.sources.formats import CSV
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def price_histogram(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute each neighbourhood's price histogram, with its range, median and a low-sample warning."""
    return pricing.price_histogram(_listings(spark, data_dir), bins)


def price_per_m2_heatmap(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 7
) -> DataFrame:
    """Compute each neighbourhood's inventory, median price per square metre, and the trend of that median."""
    return pricing.price_per_m2(
        _listings(spark, data_dir), Period.days_before(as_of, days).start
    )


def local_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with similar listings in its neighbourhood."""
    return pricing.local_comparables(_listings(spark, data_dir))


def active_inventory(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, weeks: int = 13
) -> DataFrame:
    """Count active listings per week, municipality and property type."""
    return supply.compute_active_inventory(
        _listings(spark, data_dir), Period.weeks_before(as_of, weeks)
    )


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for days on market per municipality and property type."""
    return supply.days_on_market(_listings(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings whose days on market are unusually high for their neighbourhood."""
    return supply.find_stale_listings(_listings(spark, data_dir))


def absorption_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
    weeks: int = 13,
) -> DataFrame:
    """Write a CSV report of weekly sales versus new listings per municipality, flagging cooling markets."""
    rates = checkpoint(
        supply.absorption_rate(
            _listings(spark, data_dir), Period.weeks_before(as_of, weeks)
        )
    )
    report = Output(
        "absorption_rate", rates.orderBy("state", "municipality", "week_start"), CSV
    )
    Workspace(spark, data_dir, output_dir).publish(report)
    return rates


def territory_dossier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_at: datetime = RUN_TIME,
    days: int = 14,
) -> DataFrame:
    """Refresh each neighbourhood's profile of prices, market velocity, recent sentiment and housing programmes.

    A neighbourhood that no longer has listings retains its previous profile and ``updated_at`` timestamp.
    """
    tables = Workspace(spark, data_dir, output_dir)
    period = Period.days_before(run_at.date(), days)
    profiles = checkpoint(
        places.territory_dossier(
            tables.table("listings"), tables.table("community_content"), period
        )
    )
    refreshed = profiles.withColumn("updated_at", moment(run_at))
    unchanged = filter_new_rows(
        tables.table_or_empty("territory_dossiers", refreshed.schema),
        refreshed,
        AREA_KEY,
    )
    tables.publish(Output("territory_dossiers", refreshed.unionByName(unchanged)))
    return profiles


def neighborhood_profiles(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Score each neighbourhood's recent sentiment on safety, amenities, development and gentrification."""
    posts = read_table(spark, data_dir, "community_content")
    return places.neighborhood_profiles(posts, Period.days_before(as_of, days))


def insight_attribution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Attribute each municipality's sentiment to platforms and posts, and log posts that have no source."""
    tables = Workspace(spark, data_dir, output_dir)
    posts = tables.table("community_content")
    tables.publish(Output("unattributed_posts", places.unattributed_posts(posts)))
    return places.insight_attribution(posts)


def map_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listing coordinates into contiguous clusters, so a map can show one marker per cluster."""
    return places.map_clusters(_listings(spark, data_dir))
