"""Neighbourhood price statistics: distribution, price per square metre, and comparables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import labels_where
from barriolens.functions.dates import moment
from barriolens.functions.numbers import quotient, ratio
from barriolens.functions.text import has_text
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.ordering import with_range_sums
from barriolens.operators.quantiles import exact_quantiles
from barriolens.schemas import AREA_KEY

# Statistics based on fewer listings than this are flagged as low-sample.
MIN_SAMPLE = 5

# Comparable homes have from 80 to 120 percent of a listing's built area.
SMALLEST_COMPARABLE = Decimal("0.8")
LARGEST_COMPARABLE = Decimal("1.2")


def price_histogram(listings_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Build an equal-width histogram of positive prices per neighbourhood, including empty bins."""
    priced_df = listings_df.filter(has_text(*AREA_KEY) & (F.col("price") > 0))
    ranges_df = priced_df.groupBy(*AREA_KEY).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    min_price = F.col("min_price")
    price_range = F.col("max_price") - min_price
    price_bin = F.least(
        F.coalesce(
            quotient((F.col("price") - min_price) * num_bins, price_range), F.lit(0)
        ),
        F.lit(num_bins - 1),
    )
    counts_df = (
        join_skew_aware(priced_df, ranges_df, AREA_KEY, salt="id")
        .withColumn("place", price_bin)
        .groupBy(*ranges_df.columns)
        .agg(
            F.count("*").alias("area_listings"),
            F.array(
                *(
                    F.count_if(F.col("place") == bin_index)
                    for bin_index in range(num_bins)
                )
            ).alias("per_bin"),
        )
    )
    area_stats_df = counts_df.join(
        exact_quantiles(priced_df, AREA_KEY, "price", median_price=0.5), list(AREA_KEY)
    )
    bin_index = F.col("index")
    return area_stats_df.select(
        "*", F.posexplode("per_bin").alias("index", "listings")
    ).select(
        *AREA_KEY,
        (bin_index + 1).alias("bin_no"),
        ratio(min_price * num_bins + price_range * bin_index, F.lit(num_bins)).alias(
            "bin_low"
        ),
        ratio(
            min_price * num_bins + price_range * (bin_index + 1), F.lit(num_bins)
        ).alias("bin_high"),
        "listings",
        "area_listings",
        "min_price",
        "max_price",
        "median_price",
        (F.col("area_listings") < MIN_SAMPLE).alias("low_sample"),
    )


def _with_price_per_m2(listings_df: DataFrame) -> DataFrame:
    valid_df = listings_df.filter(
        has_text(*AREA_KEY) & (F.col("price") > 0) & (F.col("square_meters") > 0)
    )
    return valid_df.withColumn("price_m2", ratio("price", "square_meters"))


def price_per_m2(listings_df: DataFrame, baseline_date: date) -> DataFrame:
    """Compute each neighbourhood's median price per m2 and its ratio to that of listings created before a date."""
    unit_prices_df = _with_price_per_m2(listings_df)
    period_labels = labels_where(
        {"now": F.lit(True), "before": F.col("created_at") < moment(baseline_date)}
    )
    medians_df = exact_quantiles(
        unit_prices_df.withColumn("view", F.explode(period_labels)),
        [*AREA_KEY, "view"],
        "price_m2",
        median=0.5,
    )
    pivoted_df = medians_df.groupBy(*AREA_KEY).agg(
        F.expr("max(median) FILTER (WHERE view = 'now') AS median_price_m2"),
        F.expr("max(median) FILTER (WHERE view = 'before') AS previous_price_m2"),
    )
    return (
        unit_prices_df.groupBy(*AREA_KEY)
        .agg(F.count("*").alias("listings"))
        .join(pivoted_df, list(AREA_KEY))
        .withColumn("trend_ratio", ratio("median_price_m2", "previous_price_m2"))
    )


def local_comparables(listings_df: DataFrame) -> DataFrame:
    """Compare each listing's price per m2 with the pooled price per m2 of its comparables.

    Comparables are the other listings of similar size with the same neighbourhood and property type.
    """
    group_keys = [*AREA_KEY, "property_type"]
    built_area = F.col("square_meters")
    unit_prices_df = _with_price_per_m2(
        listings_df.filter(has_text("property_type"))
    ).select("id", *group_keys, "price", built_area, "price_m2")
    range_sums_df = with_range_sums(
        unit_prices_df,
        group_keys,
        "square_meters",
        built_area * SMALLEST_COMPARABLE,
        built_area * LARGEST_COMPARABLE,
        homes=F.lit(1),
        prices=F.col("price"),
        areas=built_area,
    )
    comparable_count = F.col("homes") - 1
    comparable_price_m2 = ratio(
        F.col("prices") - F.col("price"), F.col("areas") - built_area
    )
    return range_sums_df.select(
        "id",
        "price_m2",
        comparable_count.alias("comparables"),
        comparable_price_m2.alias("comparable_price_m2"),
        ratio("price_m2", comparable_price_m2).alias("price_ratio"),
        (comparable_count < MIN_SAMPLE).alias("low_sample"),
    )
