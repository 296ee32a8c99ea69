"""Filters, price statistics and review priority scoring for listings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import all_of, labels_where, lookup
from barriolens.functions.dates import day_of, week_of
from barriolens.functions.listings import PRICE_BANDS, needs_legal_review, price_band
from barriolens.functions.numbers import mean, rounded_mean, rounded_quotient, whole
from barriolens.functions.text import equals_ignoring_case, first_non_empty
from barriolens.operators.grouping import aggregate_grouping_sets
from barriolens.operators.joins import join_null_safe
from barriolens.operators.ordering import (
    filter_top_candidates,
    number_rows,
    page_number,
    get_page,
    top_rows,
)
from barriolens.operators.quantiles import approx_quantiles, exact_quantiles
from barriolens.runtime import checkpoint, run_concurrently
from barriolens.schemas import AREA_KEY, LISTING_FIELDS, MONEY, REVIEW_STATES, TIME

PAGE_SIZE = 50
FACETS = ("state", "property_type", "source_name")

# Grouping columns for each market report.
MARKET_REPORTS = {
    "city": ("state", "municipality"),
    "property_type": ("property_type",),
    "state_and_price_band": ("state", "price_band"),
}
PRICE_STATISTICS = ("total_listings", "avg_price", "min_price", "max_price")

PERIOD_BREAKDOWNS = {
    "all": (),
    "state": ("state",),
    "municipality": ("state", "municipality"),
    "colonia": AREA_KEY,
    "source": ("source_name",),
}

# Priority points by source key, and the statuses that earn points.
SOURCE_POINTS = {
    "catastro_zumareno": 22,
    "tianguis_predial": 18,
    "moradiza.example": 18,
    "eumbral.example": 15,
    "aldaba_nueva": 12,
    "lotes_y_llavines": 8,
    "nidario_norte": 6,
    "avisos_dintel": 5,
}
OTHER_SOURCE_POINTS = 10
AVAILABLE_STATUSES = ("nuevo", "new", "active", "available", "disponible")
CLEAR_TITLE_STATUSES = ("libre", "clear", "sin gravamen", "sin carga")

# Maximum raw points per listing, and the bounds of the scaled score.
MAX_PRIORITY_SCORE = 142
LOWEST_SCORE, HIGHEST_SCORE = 15, 99


@dataclass(frozen=True)
class ListingFilter:
    """Filter criteria for listings. Text matching is case-insensitive, and unset criteria are ignored.

    A price range excludes its upper bound so that adjacent ranges do not overlap. The bound is inclusive if
    ``min_price`` is unset or ``include_max`` is true. ``review_status`` requires listings with that column.
    """

    state: str | None = None
    property_type: str | None = None
    source_name: str | None = None
    min_price: float | None = None
    max_price: float | None = None
    include_max: bool = False
    review_status: str | None = None

    def __post_init__(self) -> None:
        bounds = [
            bound for bound in (self.min_price, self.max_price) if bound is not None
        ]
        if not all(0 <= bound < math.inf for bound in bounds):
            raise ValueError("A price bound must be finite and not negative.")
        if bounds != sorted(bounds):
            raise ValueError("The minimum price must not be above the maximum.")
        if self.state is not None and (self.state == "" or self.state.isspace()):
            raise ValueError("The state must not be blank.")
        if self.review_status not in (None, *REVIEW_STATES):
            raise ValueError(
                f"The review status must be one of {', '.join(REVIEW_STATES)}."
            )

    def condition(self) -> Column:
        criteria = {name: getattr(self, name) for name in (*FACETS, "review_status")}
        predicates = [
            equals_ignoring_case(name, value)
            for name, value in criteria.items()
            if value
        ]
        price = F.col("price")
        if self.min_price is not None:
            predicates.append(price >= _decimal_literal(self.min_price))
        if self.max_price is not None:
            inclusive = self.include_max or self.min_price is None
            predicates.append(
                price <= _decimal_literal(self.max_price)
                if inclusive
                else price < _decimal_literal(self.max_price)
            )
        return all_of(predicates)


def _decimal_literal(amount: float) -> Column:
    """Build a decimal literal. A double would make Spark cast the price, preventing predicate pushdown."""
    return F.expr(f"{min(amount, 10**MONEY.precision):.6f}BD")


BAND_FILTERS = {
    label: ListingFilter(min_price=low, max_price=high)
    for label, low, high in PRICE_BANDS
}
PRICE_PRESETS = {
    "all": ListingFilter(),
    **BAND_FILTERS,
    "max 5M": ListingFilter(max_price=5_000_000),
}


def price_statistics() -> list[Column]:
    """Return aggregate expressions for the listing count and the mean (rounded to cents), min and max price."""
    return [
        F.count("*").alias("total_listings"),
        rounded_mean(F.sum("price"), F.count("price"), MONEY).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def price_statistics_by(listings: DataFrame, *keys: str) -> DataFrame:
    """Compute price statistics per group, numbering rows by descending listing count."""
    stats = listings.groupBy(*keys).agg(*price_statistics())
    return number_rows(stats, [F.desc("total_listings"), *map(F.asc_nulls_last, keys)])


def market_reports(listings: DataFrame) -> DataFrame:
    """Build all three reports in a single scan. Price bands sort by label, other groups by listing count."""
    keys = ("state", "municipality", "property_type", "price_band")
    banded = listings.withColumn("price_band", price_band())
    stats = aggregate_grouping_sets(
        banded, "report", MARKET_REPORTS, price_statistics()
    )
    group_size = F.when(
        F.col("report") != "state_and_price_band", F.col("total_listings")
    )
    numbered = number_rows(
        stats, [group_size.desc(), *map(F.asc_nulls_last, keys)], ["report"]
    )
    return numbered.select("report", "row_no", *keys, *PRICE_STATISTICS)


def period_metrics(listings: DataFrame) -> DataFrame:
    """Compute price statistics by creation day, week and month for every breakdown.

    Listings are pre-aggregated by day, area and source, so only the aggregated rows are
    expanded into the fifteen combinations of grain and breakdown.
    """
    daily_stats = (
        listings.filter(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"), *AREA_KEY, "source_name")
        .agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.sum("price").alias("total"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    starts = F.create_map(
        F.lit("day"),
        "day",
        F.lit("week"),
        week_of("day"),
        F.lit("month"),
        F.trunc("day", "month"),
    )
    agg_exprs = [
        F.sum("listings").alias("total_listings"),
        rounded_mean(F.sum("total"), F.sum("priced"), MONEY).alias("avg_price"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
    ]
    periods = daily_stats.select("*", F.explode(starts).alias("grain", "period_start"))
    return aggregate_grouping_sets(
        periods,
        "breakdown",
        PERIOD_BREAKDOWNS,
        agg_exprs,
        within=["grain", "period_start"],
    )


def listing_mix(
    listings: DataFrame, dimensions: Sequence[str] = ("source_name", "property_type")
) -> DataFrame:
    """Compute the listing count and unrounded mean price per dimension value, numbered by descending count."""
    stats = (
        listings.unpivot("price", list(dimensions), "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(F.count("*").alias("listings"), mean("price").alias("avg_price"))
    )
    numbered = number_rows(
        stats, [F.desc("listings"), F.asc_nulls_last("group_value")], ["dimension"]
    )
    return numbered.select(
        "dimension", "row_no", "group_value", "listings", "avg_price"
    )


def listing_facets(listings: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the distinct non-null values of each facet column, numbered in code point order."""
    if not facets or not set(facets) <= set(FACETS):
        raise ValueError(f"A facet must be one of {', '.join(FACETS)}.")
    facet_values = (
        listings.unpivot([], list(facets), "facet", "facet_value").dropna().distinct()
    )
    return number_rows(facet_values, ["facet_value"], ["facet"]).select(
        "facet", "facet_value", "row_no"
    )


def approx_quartiles(listings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate price quartiles overall, by state and by source, with relative rank error at most 1/``accuracy``."""
    groups = F.expr("map('all', NULL, 'state', state, 'source_name', source_name)")
    keys = ["dimension", "group_value"]
    prices = listings.filter("price IS NOT NULL").select(
        F.col("price").cast("double"), F.explode(groups).alias(*keys)
    )
    quartiles = approx_quantiles(
        prices, keys, "price", accuracy, q1_price=0.25, median_price=0.5, q3_price=0.75
    )
    return quartiles.withColumnRenamed("count", "listings")


def _preaggregate_by_price(listings: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate listings by price and ``group_cols`` to reduce the row count before exploding by filter."""
    counts = (
        F.count("*").alias("listings"),
        F.count_if(needs_legal_review()).alias("unreviewed"),
    )
    return checkpoint(listings.groupBy("price", *group_cols).agg(*counts))


def _summary(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the listing count, legal review count and exact median price per group."""
    counts = histogram.groupBy(*keys).agg(
        F.sum("listings").alias("total_count"),
        F.sum("unreviewed").alias("legal_review_count"),
    )
    return join_null_safe(
        counts,
        exact_quantiles(histogram, keys, "price", "listings", median_price=0.5),
        keys,
        "left",
    )


def summary_per_preset(listings: DataFrame) -> DataFrame:
    """Return the summary and page count for each price preset, including presets with no matches."""
    matched_presets = labels_where(
        {name: preset.condition() for name, preset in PRICE_PRESETS.items()}
    )
    summaries = _summary(
        _preaggregate_by_price(listings).withColumn(
            "price_filter", F.explode(matched_presets)
        ),
        ["price_filter"],
    )
    return (
        listings.sparkSession.tvf.explode(F.lit(list(PRICE_PRESETS)))
        .toDF("price_filter")
        .join(summaries, "price_filter", "left")
        .fillna(0, ["total_count", "legal_review_count"])
        .withColumn(
            "page_count", F.greatest(F.ceil(F.col("total_count") / PAGE_SIZE), F.lit(1))
        )
    )


def summary_cube(listings: DataFrame) -> DataFrame:
    """Return the summary for every filter combination that matches a listing. Null means the filter is unset."""
    band = F.get(
        labels_where({label: band.condition() for label, band in BAND_FILTERS.items()}),
        0,
    )
    histogram = _preaggregate_by_price(
        listings,
        *(F.lower(first_non_empty(name)).alias(name) for name in FACETS),
        band.alias("price_band"),
    )
    filter_cols = [*FACETS, "price_band"]
    for name in filter_cols:
        histogram = histogram.withColumn(
            name,
            F.expr(f"explode(IF({name} IS NULL, array({name}), array({name}, NULL)))"),
        )
    return _summary(histogram, filter_cols)


def with_priority_score(
    listings: DataFrame,
    source_points: Mapping[str, int] = SOURCE_POINTS,
    within: str | None = None,
) -> DataFrame:
    """Add ``average_price`` and the ``priority_score`` used to rank listings for review.

    A listing earns 55 to 90 points for its price's proximity to the mean of ``listings`` (50 without a usable
    price), points for its source, 15 if available (else 5), 10 for a clear title and 5 for a non-blank
    state. Scores near a rounding boundary are recomputed with exact arithmetic.
    If ``within`` is set, the mean is computed per value of that column, which must be low-cardinality and non-null.
    """
    cents = whole(F.col("price") * 100)
    agg_exprs = {
        "total": whole(F.sum("price") * 100),
        "prices": F.count("price"),
        "average": mean("price"),
    }
    summary = F.struct(*(expr.alias(name) for name, expr in agg_exprs.items()))
    if within:
        stats_by_group = (
            listings.groupBy(within)
            .agg(summary)
            .agg(F.map_from_entries(F.collect_list(F.struct("*"))))
        )
        market_stats = F.element_at(stats_by_group.scalar(), F.col(within))
    else:
        market_stats = listings.agg(summary).scalar()
    total, price_count, average = (F.col(f"_market.{name}") for name in agg_exprs)

    source_key = F.replace(F.lower("source_name"), F.lit(" "), F.lit("_"))
    is_comparable = F.col("price").isNotNull() & (average > 0)
    base_points = (
        F.when(is_comparable, 55).otherwise(50)
        + F.coalesce(lookup(source_points, source_key), F.lit(OTHER_SOURCE_POINTS))
        + F.when(F.lower("listing_status").isin(*AVAILABLE_STATUSES), 15).otherwise(5)
        + F.when(F.lower("legal_status").isin(*CLEAR_TITLE_STATUSES), 10).otherwise(0)
        + F.when(F.trim("state") != "", 5).otherwise(0)
    )
    points = F.col("_points")
    proximity = F.greatest(
        F.when(is_comparable, 1 - F.abs(F.col("price") - average) / average), F.lit(0)
    )
    scaled = (points + 35 * proximity) * HIGHEST_SCORE / MAX_PRIORITY_SCORE

    points_times_total = points * total + 35 * F.greatest(
        total - F.abs(cents * price_count - total), F.lit(0)
    )
    exact_score = rounded_quotient(
        points_times_total * HIGHEST_SCORE, total * MAX_PRIORITY_SCORE
    )
    score = F.when(
        is_comparable & (F.abs(scaled % 1 - 0.5) < 1e-9), exact_score
    ).otherwise(F.floor(scaled + 0.5))
    clamped_score = F.least(
        F.greatest(score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    ).cast("int")
    return (
        listings.withColumn("_market", market_stats)
        .withColumn("_points", base_points)
        .withColumns({"average_price": average, "priority_score": clamped_score})
        .drop("_market", "_points")
    )


def with_max_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "max_priority_score", scored.agg(F.max("priority_score")).scalar()
    )


def top_priority(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top listings to review, by descending score then ascending price. The first row has the max score."""
    output_cols = (
        "id",
        "title",
        "state",
        "price",
        "property_type",
        "source_name",
        "source_url",
        "priority_score",
    )
    order_by = [F.desc("priority_score"), F.asc_nulls_last("price"), "id"]
    top_listings = top_rows(scored.select(*output_cols), order_by, limit)
    return top_listings.selectExpr(
        "*", "max(priority_score) OVER () AS max_priority_score"
    )


def _page_rows(listings: DataFrame) -> tuple[DataFrame, list[Column]]:
    columns = [name for name, data_type in LISTING_FIELDS.items() if data_type != TIME]
    return listings.select("id", *columns, price_band().alias("price_band")), [
        F.desc_nulls_last("price"),
        F.asc("id"),
    ]


def listing_pages(listings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign page and row numbers to all listings by descending price."""
    return number_rows(*_page_rows(listings)).select(
        page_number(page_size).alias("page_no"), "*"
    )


def listing_page(
    listings: DataFrame, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of listings by descending price, avoiding a full sort."""
    return get_page(
        *_page_rows(filter_top_candidates(listings, "price", limit + offset)),
        limit,
        offset,
    )


def dashboard(
    listings: DataFrame,
    source_points: Mapping[str, int] = SOURCE_POINTS,
    top_n: int = 5,
) -> DataFrame:
    """Return the rows of every widget, with columns ``widget``, ``row_no``, ``label``, ``listings`` and ``figure``.

    ``figure`` is the median price for 'summary', the mean price for the 'source_name' and
    'property_type' breakdowns, the score for 'priority', and the price for 'pages'.
    """

    def build_summary() -> DataFrame:
        histogram = _preaggregate_by_price(listings)
        median = exact_quantiles(
            histogram.withColumn("all", F.lit(0)),
            ["all"],
            "price",
            "listings",
            median=0.5,
        )
        totals = histogram.selectExpr(
            "coalesce(sum(listings), 0) AS total",
            "coalesce(sum(unreviewed), 0) AS unreviewed",
        )
        stack_sql = (
            "stack(2, 1L, 'total', total, median, 2L, 'legal_review', unreviewed, NULL)"
        )
        return totals.withColumn(
            "median", median.agg(F.max("median")).scalar()
        ).selectExpr(
            "'summary' AS widget", f"{stack_sql} AS (row_no, label, listings, figure)"
        )

    build_pages = partial(
        number_rows, listings.select("id", "price"), _page_rows(listings)[1]
    )
    totals, mix, pages = run_concurrently(
        listings.sparkSession,
        [build_summary, partial(listing_mix, listings), build_pages],
    )
    top_listings = top_priority(with_priority_score(listings, source_points), top_n)
    listing_widgets = (
        top_listings.selectExpr(
            "'priority'", "row_no", "string(id)", "1", "double(priority_score)"
        ),
        pages.selectExpr("'pages'", "row_no", "string(id)", "1", "double(price)"),
    )
    return reduce(DataFrame.union, (totals, mix, *listing_widgets))
