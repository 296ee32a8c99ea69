"""Supply metrics: active inventory, days on market and absorption rate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.dates import Period, day_of, moment
from barriolens.functions.listings import (
    NEW_BUILD_STATUSES,
    SOLD_STATUSES,
    days_listed,
    status_label,
)
from barriolens.functions.numbers import growth_percent, mean, ratio, whole
from barriolens.functions.text import has_text
from barriolens.operators.joins import join_skew_aware, join_null_safe
from barriolens.operators.quantiles import histogram_quantiles
from barriolens.schemas import AREA_KEY

SEGMENT_KEY = ("state", "municipality", "property_type")

# A market is cooling when sales stay below this percentage of new listings for two consecutive weeks.
COOLING_THRESHOLD_PERCENT = 30


def _week_index(time_column: str, period: Period) -> Column:
    """Return the zero-based week index of a timestamp, relative to the start of ``period``."""
    return F.floor(F.datediff(day_of(time_column), F.lit(period.start)) / 7)


def _count_per_week(period: Period, predicate: Callable[[int], Column]) -> Column:
    """Aggregate into an array of weekly counts, which avoids exploding each listing into one row per week."""
    return F.array(
        *(F.count_if(predicate(week_no)) for week_no in range(len(period.weeks)))
    )


def _explode_weeks(df: DataFrame, period: Period) -> DataFrame:
    week_starts = F.lit([week.start for week in period.weeks])
    return df.select("*", F.posexplode(week_starts).alias("week_no", "week_start"))


def _current_and_previous_week_counts(counts_column: str) -> tuple[Column, Column]:
    return F.get(counts_column, F.col("week_no")), F.get(
        counts_column, F.col("week_no") - 1
    )


def compute_active_inventory(listings: DataFrame, period: Period) -> DataFrame:
    """Count, per segment and week, the listings whose interval from creation to last sighting overlaps the week."""
    created = F.col("created_at")
    last_seen = F.col("last_seen_at")
    active_counts = _count_per_week(
        period, lambda week_no: F.lit(week_no).between(F.col("first"), F.col("last"))
    )
    segments = (
        listings.filter(
            (created <= last_seen)
            & (created < moment(period.end))
            & (last_seen >= moment(period.start))
        )
        .withColumns(
            {
                "first": _week_index("created_at", period),
                "last": _week_index("last_seen_at", period),
            }
        )
        .groupBy(*SEGMENT_KEY)
        .agg(active_counts.alias("active"))
    )
    curr, prev = _current_and_previous_week_counts("active")
    return _explode_weeks(segments, period).select(
        *SEGMENT_KEY,
        "week_start",
        curr.alias("active_listings"),
        growth_percent(curr, prev).alias("change_percent"),
    )


def absorption_rate(listings: DataFrame, period: Period) -> DataFrame:
    """Compute the ratio of sales to new listings per municipality and week. A sale is dated by its last sighting."""
    is_sold = F.col("status").isin(*SOLD_STATUSES)
    listed_week = _week_index("created_at", period)
    event_weeks = {
        "listed": listed_week,
        "resale": F.when(~F.col("status").isin(*NEW_BUILD_STATUSES), listed_week),
        "sold": F.when(is_sold, _week_index("last_seen_at", period)),
    }
    markets = (
        listings.withColumn("status", status_label())
        .filter(period.holds("created_at") | (period.holds("last_seen_at") & is_sold))
        .withColumns(event_weeks)
        .groupBy("state", "municipality")
        .agg(
            *(
                _count_per_week(period, F.col(name).eqNullSafe).alias(name)
                for name in event_weeks
            )
        )
    )
    (new, prev_new), (sales, prev_sales) = _current_and_previous_week_counts(
        "listed"
    ), _current_and_previous_week_counts("sold")
    is_cooling = (sales * 100 < new * COOLING_THRESHOLD_PERCENT) & (
        prev_sales * 100 < prev_new * COOLING_THRESHOLD_PERCENT
    )
    return _explode_weeks(markets, period).select(
        "state",
        "municipality",
        "week_start",
        new.alias("new_listings"),
        F.get("resale", "week_no").alias("resale_listings"),
        sales.alias("sold_listings"),
        ratio(sales, new).alias("absorption_rate"),
        is_cooling.eqNullSafe(True).alias("cooling"),
    )


def _with_days_on_market(listings: DataFrame) -> DataFrame:
    return listings.withColumn("days", days_listed()).filter(F.col("days").isNotNull())


def days_on_market(listings: DataFrame) -> DataFrame:
    """Compute the count, range, quartiles and mean of days on market per segment."""
    with_days = _with_days_on_market(listings)
    segment_stats = with_days.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("listings"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        mean("days").alias("avg_days"),
    )
    quartiles = histogram_quantiles(
        with_days, SEGMENT_KEY, "days", q1_days=0.25, median_days=0.5, q3_days=0.75
    )
    return join_null_safe(segment_stats, quartiles, SEGMENT_KEY).select(
        *SEGMENT_KEY,
        "listings",
        "min_days",
        "q1_days",
        "median_days",
        "q3_days",
        "max_days",
        "avg_days",
    )


def find_stale_listings(listings: DataFrame) -> DataFrame:
    """Return listings more than two standard deviations above their neighbourhood's median days on market."""
    with_days = _with_days_on_market(listings.filter(has_text(*AREA_KEY)))
    days = F.col("days").cast("long")
    count = whole(F.count("*"))
    total = whole(F.sum(days))
    # The sample variance is spread / pairs. Both are integers, so the comparison is exact at the threshold.
    moments = with_days.groupBy(*AREA_KEY).agg(
        (count * F.sum(whole(days * days)) - total * total).alias("spread"),
        (count * (count - 1)).alias("pairs"),
    )
    area_stats = moments.join(
        histogram_quantiles(with_days, AREA_KEY, "days", median_days=0.5),
        list(AREA_KEY),
    )
    twice_excess = whole(2 * (days - F.col("median_days")))
    is_stale = (twice_excess > 0) & (
        twice_excess * twice_excess * F.col("pairs") > 16 * F.col("spread")
    )
    return (
        join_skew_aware(with_days, area_stats, AREA_KEY, salt="id")
        .filter(is_stale)
        .select(
            "id",
            *AREA_KEY,
            F.col("days").alias("days_on_market"),
            "median_days",
            F.sqrt(ratio("spread", "pairs")).alias("stddev_days"),
        )
    )
