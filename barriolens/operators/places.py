"""Neighbourhood and municipality profiles aggregated from listings and posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions import posts as post
from barriolens.functions.columns import any_of, labels_where
from barriolens.functions.dates import Period
from barriolens.functions.listings import (
    PRICE_BANDS,
    days_listed,
    has_valid_coordinates,
    price_band,
    positive_price,
)
from barriolens.functions.numbers import percent, ratio, rounded_mean
from barriolens.functions.text import has_text, match_lexicon
from barriolens.operators.graphs import connected_components
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.quantiles import exact_quantiles, histogram_quantiles
from barriolens.runtime import checkpoint
from barriolens.schemas import AREA_KEY, DEGREES

# Keywords that identify each aspect of living in a neighbourhood.
ASPECTS = {
    "safety": ("seguridad", "robos", "vigilancia"),
    "amenities": ("amenidades", "escuelas", "parques"),
    "development": ("desarrollo", "infraestructura", "obra"),
    "gentrification": ("gentrificación", "plusvalía"),
}

CELLS_PER_DEGREE = 100
DENSE_CELL_LISTINGS = 3

# Exceeds the number of cells around the globe, so neighbour lookups never wrap from one grid row to the next.
_GRID_WIDTH = 1000 * CELLS_PER_DEGREE


def _posts_with_area(posts_df: DataFrame) -> DataFrame:
    return posts_df.withColumnRenamed("neighborhood", "colonia").filter(
        has_text(*AREA_KEY)
    )


def territory_dossier(
    listings_df: DataFrame, posts_df: DataFrame, period: Period
) -> DataFrame:
    """Summarise prices, days listed and the period's community activity for each neighbourhood with listings."""
    area_keys = list(AREA_KEY)
    banded_df = listings_df.filter(has_text(*area_keys)).withColumn(
        "band", F.when(F.col("price") > 0, price_band())
    )
    supply_df = banded_df.groupBy(area_keys).agg(
        F.count("*").alias("listings"),
        F.array(
            *(F.count_if(F.col("band") == label) for label, _, _ in PRICE_BANDS)
        ).alias("band_counts"),
    )
    period_posts_df = _posts_with_area(
        posts_df.filter(period.holds("published_at"))
    ).withColumn("polarity", post.polarity())
    activity_df = period_posts_df.groupBy(area_keys).agg(
        F.count("*").alias("posts"), *post.sentiment_counts()
    )
    programs_df = (
        period_posts_df.select(
            *area_keys, F.explode("housing_program_references").alias("program")
        )
        .filter(has_text("program"))
        .groupBy(area_keys)
        .agg(F.array_sort(F.collect_set("program")).alias("programs"))
    )
    return (
        supply_df.join(
            exact_quantiles(banded_df, area_keys, positive_price(), median_price=0.5),
            area_keys,
            "left",
        )
        .join(
            histogram_quantiles(banded_df, area_keys, days_listed(), median_days=0.5),
            area_keys,
            "left",
        )
        .join(activity_df.drop("neutral_posts"), area_keys, "left")
        .join(programs_df, area_keys, "left")
        .withColumn("programs", F.coalesce("programs", F.array()))
        .withColumn(
            "note",
            F.when(
                F.col("posts").isNull(),
                f"No community activity in past {period.days} days",
            ),
        )
        .fillna(0, ["posts", "positive_posts", "negative_posts"])
    )


def neighborhood_profiles(
    posts_df: DataFrame, period: Period, aspects: Mapping[str, Sequence[str]] = ASPECTS
) -> DataFrame:
    """Compute sentiment per aspect for each neighbourhood with posts in the period."""
    area_keys = ["state", "municipality", "neighborhood"]

    def aggregate_aspect(aspect: str) -> Column:
        is_mentioned = F.array_contains("aspects", aspect)
        net_polarity = F.sum(F.when(is_mentioned, F.col("polarity"))).alias("balance")
        return F.struct(
            F.lit(aspect).alias("aspect"),
            F.count_if(is_mentioned).alias("mentions"),
            net_polarity,
        )

    net_polarity = F.col("balance")
    sentiment = (
        F.when(net_polarity > 0, "positive")
        .when(net_polarity < 0, "negative")
        .when(net_polarity == 0, "neutral")
    )
    return (
        posts_df.filter(period.holds("published_at") & has_text(*area_keys))
        .withColumns(
            {
                "aspects": match_lexicon(post.post_text(), aspects),
                "polarity": post.polarity(),
            }
        )
        .groupBy(area_keys)
        .agg(F.array(*map(aggregate_aspect, aspects)).alias("tallies"))
        .select(*area_keys, F.inline("tallies"))
        .withColumns(
            {
                "net_sentiment": percent(net_polarity, "mentions"),
                "gauge": sentiment.otherwise("insufficient data"),
            }
        )
        .drop("balance")
    )


def _attribution_gaps() -> dict[str, Column]:
    blank_checks = {
        name: ~has_text(name)
        for name in ("source_url", "author_display_name", "platform")
    }
    return {"published_at": F.col("published_at").isNull(), **blank_checks}


def unattributed_posts(posts_df: DataFrame) -> DataFrame:
    """Return the posts that lack fields required for attribution, listing them in ``missing_fields``."""
    missing_checks = _attribution_gaps()
    incomplete_df = posts_df.filter(any_of(missing_checks.values()))
    return incomplete_df.select(
        "id",
        "source_name",
        "content_id",
        labels_where(missing_checks).alias("missing_fields"),
    )


def insight_attribution(posts_df: DataFrame) -> DataFrame:
    """Compute each municipality's net sentiment from fully attributed posts, with the latest post per platform."""
    latest_post = F.max_by(
        F.struct("published_at", "source_url", "author_display_name"),
        F.struct("published_at", F.bitwise_not("id")),
    )
    platform_stats_df = checkpoint(
        posts_df.filter(
            has_text("municipality") & ~any_of(_attribution_gaps().values())
        )
        .groupBy("municipality", "platform")
        .agg(
            F.count("*").alias("posts"),
            F.sum(post.polarity()).alias("balance"),
            latest_post.alias("newest"),
        )
    )
    totals_df = platform_stats_df.groupBy("municipality").agg(
        F.sum("posts").alias("total_posts"),
        percent(F.sum("balance"), F.sum("posts")).alias("net_sentiment"),
    )
    return join_skew_aware(
        platform_stats_df, totals_df, ["municipality"], salt="platform"
    ).selectExpr(
        "* EXCEPT (balance, newest)",
        "newest.published_at AS last_published_at",
        "newest.source_url AS latest_url",
        "newest.author_display_name AS latest_author",
    )


def area_features(listings_df: DataFrame, posts_df: DataFrame) -> DataFrame:
    """Build a GeoJSON point per neighbourhood at the centroid of its listings, with listing and mention counts."""
    centroid_cols = [
        rounded_mean(F.sum(axis), F.count("*"), DEGREES).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    centroids_df = (
        listings_df.filter(has_text(*AREA_KEY) & has_valid_coordinates())
        .groupBy(*AREA_KEY)
        .agg(F.count("*").alias("listings"), *centroid_cols)
    )
    mentions_df = (
        _posts_with_area(posts_df)
        .groupBy(*AREA_KEY)
        .agg(F.count("*").alias("mentions"))
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        F.struct(*AREA_KEY, "listings", "mentions").alias("properties"),
    )
    return (
        centroids_df.join(mentions_df, list(AREA_KEY), "left")
        .fillna(0, ["mentions"])
        .select(
            *AREA_KEY,
            "listings",
            "mentions",
            "latitude",
            "longitude",
            F.to_json(feature).alias("feature"),
        )
    )


def map_clusters(listings_df: DataFrame) -> DataFrame:
    """Merge adjacent dense grid cells into clusters, each identified by the cell with the lowest node ID."""
    dense_cells_df = checkpoint(
        listings_df.filter(has_valid_coordinates())
        .groupBy(
            F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
            F.floor(F.col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        )
        .agg(
            F.count("*").alias("listings"),
            *(F.sum(axis).alias(axis) for axis in ("latitude", "longitude")),
        )
        .filter(F.col("listings") >= DENSE_CELL_LISTINGS)
        .withColumn(
            "node", F.col("cell_y").cast("long") * _GRID_WIDTH + F.col("cell_x")
        )
    )
    # Checking the eastern and three northern neighbours finds each adjacent pair exactly once.
    offsets = (1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)
    node = F.col("node")
    candidates_df = dense_cells_df.select(
        node.alias("a"),
        F.explode(F.array(*(node + offset for offset in offsets))).alias("b"),
    )
    edges_df = candidates_df.join(
        dense_cells_df.select(node.alias("b")), "b", "left_semi"
    )
    return (
        dense_cells_df.join(connected_components(edges_df), "node", "left")
        .groupBy(F.coalesce("component", node).alias("cluster"))
        .agg(
            F.min_by("cell_y", node).alias("cell_y"),
            F.min_by("cell_x", node).alias("cell_x"),
            F.count("*").alias("cells"),
            F.sum("listings").alias("listings"),
            *(
                ratio(F.sum(axis), F.sum("listings")).alias(axis)
                for axis in ("latitude", "longitude")
            ),
        )
        .drop("cluster")
    )
