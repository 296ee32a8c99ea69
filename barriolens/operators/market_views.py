"""Incremental maintenance of market views from listing changes, avoiding a full recompute.

A change is a pair of signed rows: one retracts the listing's old values, and the other adds its new ones. Counts and
sums are additive. Min, median and max prices are not, since the current value may be retracted. So each group stores
a two-level histogram: a few log-scale *buckets*, and the distinct *prices* within each. A refresh
reads the buckets of the changed groups, and the prices of at most four buckets per group and day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.columns import any_of, struct_of
from barriolens.functions.listings import needs_legal_review, price_band
from barriolens.functions.numbers import rounded_mean
from barriolens.operators.market import MARKET_REPORTS
from barriolens.operators.quantiles import log_bucket
from barriolens.runtime import checkpoint
from barriolens.schemas import AREA_KEY, LISTING_KEY, MARKET_GROUP_SCHEMA, MONEY

# Grouping columns for each view.
VIEWS = {"source": ("source_name",), "colonia": AREA_KEY, **MARKET_REPORTS}
METRIC_COLUMNS = (
    "total_listings",
    "legal_review_count",
    "avg_price",
    "min_price",
    "median_price",
    "max_price",
)

# Non-key listing columns that the views depend on.
_INPUT_COLUMNS = ("price", "legal_status", *AREA_KEY, "property_type")


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Return the view input columns from the row with the highest id per listing key, with a null ``day``."""
    latest = listings.groupBy(*LISTING_KEY).agg(
        F.max_by(struct_of(_INPUT_COLUMNS), "id").alias("row")
    )
    return latest.select(*LISTING_KEY, "row.*", F.lit(None).cast("date").alias("day"))


def signed_changes(
    stored: DataFrame, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the changelog per ``day`` for merging ``incoming``. ``sign`` is -1 for old values and 1 for new ones."""
    daily = incoming.groupBy(*LISTING_KEY, "day").agg(
        F.max_by(struct_of(_INPUT_COLUMNS), struct_of(order_by)).alias("row")
    )
    versions = deduplicate_listings(stored).unionByName(
        daily.select(*LISTING_KEY, "row.*", "day")
    )
    # Each key has at most one row per day.
    intervals = versions.withColumn(
        "ended", F.lead("day").over(Window.partitionBy(*LISTING_KEY).orderBy("day"))
    )
    changelog = intervals.selectExpr(
        *LISTING_KEY, *_INPUT_COLUMNS, "stack(2, day, 1, ended, -1) AS (day, sign)"
    )
    return changelog.filter("day IS NOT NULL")


def price_counts(changelog: DataFrame) -> DataFrame:
    """Compute the net change in the ``listings`` and ``unreviewed`` counts per view ``group``, price and day."""

    def build_group_key(name: str, keys: Sequence[str]) -> Column:
        values = (
            F.col(key) if key in keys else F.lit(None)
            for key in MARKET_GROUP_SCHEMA.names[1:]
        )
        return F.struct(F.lit(name), *values).cast(MARKET_GROUP_SCHEMA)

    unreviewed_delta = F.when(needs_legal_review(), F.col("sign")).otherwise(0)
    return (
        changelog.withColumn("price_band", price_band())
        .withColumn(
            "group",
            F.explode(
                F.array(*(build_group_key(name, keys) for name, keys in VIEWS.items()))
            ),
        )
        .groupBy("group", "price", "day")
        .agg(
            F.sum("sign").alias("listings"), F.sum(unreviewed_delta).alias("unreviewed")
        )
        .filter("listings <> 0 OR unreviewed <> 0")
        .withColumn("bucket", log_bucket(F.col("price")))
    )


def bucket_counts(prices: DataFrame) -> DataFrame:
    """Roll up ``price_counts`` by bucket, summing prices into ``total``. Unpriced listings have a null bucket."""
    return _sum_bucket_counts(
        prices.withColumn("total", F.col("price") * F.col("listings"))
    )


def daily_metrics(
    changes: DataFrame,
    buckets: DataFrame,
    fetch_prices: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute metrics per ``group`` as of each ``day`` on which ``changes`` (from ``price_counts``) alter them.

    ``buckets`` holds these groups' stored counts; ``fetch_prices`` loads price counts for given groups and buckets.
    Changes with a null day are applied first. ``is_latest`` marks each group's last row.
    """
    days = changes.groupBy("group").agg(
        F.array_append(F.collect_set("day"), F.lit(None)).alias("days")
    )
    target_buckets = checkpoint(
        _quantile_buckets(
            _with_effective_day(bucket_counts(changes), buckets).join(days, "group")
        )
    )

    bucket_window = Window.partitionBy("group", "day", "bucket").orderBy("price")
    prices = _with_effective_day(changes, fetch_prices(target_buckets)).filter(
        "price IS NOT NULL"
    )
    join_condition = F.expr(
        "cell = struct(group, bucket) AND (since IS NULL OR since <= day)"
    )
    ranked = (
        target_buckets.join(
            prices.selectExpr(
                "struct(group, bucket) AS cell", "since", "price", "listings"
            ),
            join_condition,
            "left",
        )
        .groupBy(*target_buckets.columns, "price")
        .agg(F.sum("listings").alias("held"))
        .withColumn(
            "below", F.col("below") + F.sum("held").over(bucket_window) - F.col("held")
        )
    )
    min_price, median_low, median_high, max_price = (
        F.max(F.when(covers_rank, F.col("price")))
        for covers_rank in _covers_target_ranks()
    )
    median = ((median_low + median_high) / 2).cast("double")
    metrics = ranked.groupBy(
        "group", "day", "total_listings", "legal_review_count", "avg_price"
    ).agg(
        min_price.alias("min_price"),
        median.alias("median_price"),
        max_price.alias("max_price"),
    )

    group_window = Window.partitionBy("group").orderBy("day")
    has_changed = ~struct_of(METRIC_COLUMNS).eqNullSafe(
        F.lag(struct_of(METRIC_COLUMNS)).over(group_window)
    )
    changed = (
        metrics.withColumn("has_changed", has_changed)
        .filter("has_changed")
        .drop("has_changed")
    )
    return changed.withColumn("is_latest", F.lead("group").over(group_window).isNull())


def _sum_bucket_counts(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("listings", "unreviewed", "total"))
    return counts.groupBy("group", "bucket", "day").agg(*totals)


def _with_effective_day(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Union changes with stored counts. ``since`` is the effective date, and is null for stored rows."""
    return changes.withColumnRenamed("day", "since").unionByName(
        stored, allowMissingColumns=True
    )


def _quantile_buckets(counts: DataFrame) -> DataFrame:
    """Return the totals and target-rank buckets per group and day, always keeping the first bucket as a fallback."""
    window = Window.partitionBy("group", "day")
    histogram = _sum_bucket_counts(
        counts.withColumn("day", F.explode("days")).filter(
            "since IS NULL OR since <= day"
        )
    )
    price_count = F.expr("IF(bucket IS NULL, 0, listings)")
    bucket_stats = histogram.select(
        "group",
        "day",
        "bucket",
        price_count.alias("held"),
        (F.sum(price_count).over(window.orderBy("bucket")) - price_count).alias(
            "below"
        ),
        F.sum(price_count).over(window).alias("priced"),
        F.sum("listings").over(window).alias("total_listings"),
        F.sum("unreviewed").over(window).alias("legal_review_count"),
        rounded_mean(
            F.sum("total").over(window), F.sum(price_count).over(window), MONEY
        ).alias("avg_price"),
        (F.row_number().over(window.orderBy("bucket")) == 1).alias("is_first"),
    )
    return bucket_stats.filter(F.col("is_first") | any_of(_covers_target_ranks())).drop(
        "held", "is_first"
    )


def _covers_target_ranks() -> list[Column]:
    """Return a predicate per target rank (min, low and high median, max): is it in ``[below, below + held)``?"""
    ranks = ("0", "(priced - 1) div 2", "priced div 2", "priced - 1")
    return [F.expr(f"below <= {rank} AND {rank} < below + held") for rank in ranks]
