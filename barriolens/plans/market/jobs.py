"""Market jobs. Filter arguments default to the dashboard's saved view; pass None to disable a filter."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.dates import day_of
from barriolens.operators import market, reviews, staging
from barriolens.operators.coercion import accepted
from barriolens.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    filter_new_rows,
)
from barriolens.operators.market import MARKET_REPORTS, PRICE_STATISTICS, ListingFilter
from barriolens.operators.market_views import VIEWS
from barriolens.operators.staging import STAGED_LISTINGS
from barriolens.plans.defaults import RUN_TIME
from barriolens.plans.market.views import CHANGE_LOG_TABLE, MarketViews
from barriolens.runtime import checkpoint, checkpoint_and_measure
from barriolens.sources.formats import CSV
from barriolens.sources.naming import market_report_name
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output

logger = logging.getLogger(__name__)


def _listings(
    spark: SparkSession, data_dir: str, listing_filter: ListingFilter | None = None
) -> DataFrame:
    listings = read_table(spark, data_dir, "listings")
    if listing_filter and listing_filter.review_status:
        listings = reviews.with_review_state(
            listings, Workspace(spark, data_dir).table_or_empty("review_history")
        )
    return listings.filter(listing_filter.condition()) if listing_filter else listings


def source_summary_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the listing count and price statistics per source to the 'property_summary' CSV report."""
    summary = checkpoint(
        market.price_statistics_by(_listings(spark, data_dir), "source_name")
    )
    report = Output("property_summary", summary.orderBy("row_no").drop("row_no"), CSV)
    Workspace(spark, data_dir, output_dir).publish(report)
    return summary


def market_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
) -> DataFrame:
    """Write price statistics by city, by property type, and by state and price band as three CSV reports.

    Both price bounds are inclusive. Report names include any active filters.
    """
    listing_filter = ListingFilter(
        state=state, min_price=min_price, max_price=max_price, include_max=True
    )
    listings = _listings(spark, data_dir, listing_filter)
    report_rows, metrics = checkpoint_and_measure(
        market.market_reports(listings), rows=F.count("*")
    )
    if not metrics["rows"]:
        logger.warning(
            "No listing matches %s, so the reports hold only their headers.",
            listing_filter,
        )
    reports = [
        Output(
            market_report_name(report, state, min_price, max_price),
            report_rows.filter(F.col("report") == report)
            .orderBy("row_no")
            .select(*keys, *PRICE_STATISTICS),
            CSV,
        )
        for report, keys in MARKET_REPORTS.items()
    ]
    Workspace(spark, data_dir, output_dir).publish(*reports)
    return report_rows


def market_report_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state: str | None = "SIERRA AÑIL",
    min_price: float | None = 3_000_000,
    max_price: float | None = 15_000_000,
) -> DataFrame:
    """Write the three market reports for one state and price range."""
    return market_report(
        spark,
        data_dir,
        output_dir=output_dir,
        state=state,
        min_price=min_price,
        max_price=max_price,
    )


def market_view_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_at: datetime = RUN_TIME,
    days_per_batch: int = 7,
) -> DataFrame:
    """Upsert staged listings in date order and incrementally refresh the five materialized market views.

    Listings, views and the loaded-file log are published together in batches of up to ``days_per_batch`` days, so an
    interrupted run can resume and each file is applied exactly once. Changes merged by other jobs are applied first.
    Returns the groups from the initial build, with a null date, and the groups whose metrics changed on each day.
    """
    tables = Workspace(spark, data_dir, output_dir)
    views = MarketViews(tables, run_at)
    views.catch_up()

    files = tables.table("staged_files").filter(
        F.col("file_name") == STAGED_LISTINGS.name
    )
    digests = files.select("file_id", "staged_at", F.sha2("body", 256).alias("digest"))
    pending = broadcast_if_small(
        filter_new_rows(
            digests, tables.table_or_empty("loaded_listing_files"), digests.columns
        )
    )
    days = sorted(
        day for (day,) in pending.select(day_of("staged_at")).distinct().collect()
    )
    rows = staging.read_staged(
        files.join(pending, "file_id", "left_semi"), STAGED_LISTINGS
    )
    rows = checkpoint(
        staging.nullify_valid_raw_lines(rows).withColumn("day", day_of("staged_at"))
    )
    for batch in batched(days, days_per_batch):
        in_batch = day_of("staged_at").isin(*batch)
        tables.publish(
            *views.merged(accepted(rows.filter(in_batch))),
            tables.quarantined(
                "quarantined_listings",
                staging.rejected_rows(rows.filter(in_batch)),
                staging.LINEAGE_COLUMNS,
            ),
            tables.appended("loaded_listing_files", pending.filter(in_batch)),
        )
    return tables.read(CHANGE_LOG_TABLE)


def market_view(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    view: str = "city",
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Return a materialized market view without scanning listings, flagged as stale if refreshed over an hour ago.

    Views are read from ``output_dir`` if given, otherwise from ``data_dir``. They are built if they do not exist yet.
    """
    if view not in VIEWS:
        raise ValueError(f"The view must be one of {', '.join(VIEWS)}.")
    views = MarketViews(Workspace(spark, data_dir, output_dir or data_dir), run_at)
    if not views.exist:
        views = MarketViews(Workspace(spark, data_dir, output_dir), run_at)
        views.catch_up()
    return views.served(view)


def listing_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = "sierra añil",
    property_type: str | None = "HOUSE",
    source_name: str | None = "techoria",
    min_price: float | None = None,
    max_price: float | None = None,
    review_status: str | None = None,
) -> DataFrame:
    """Summarize the filtered listings per price preset: total count, count needing legal review and median price."""
    listing_filter = ListingFilter(
        state,
        property_type,
        source_name,
        min_price,
        max_price,
        review_status=review_status,
    )
    return market.summary_per_preset(_listings(spark, data_dir, listing_filter))


def overview_all_filters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Materialize the overview for every combination of the four filters, so a dashboard only needs a lookup."""
    tables = Workspace(spark, data_dir, output_dir)
    tables.publish(
        Output("listing_overviews", market.summary_cube(_listings(spark, data_dir)))
    )
    return tables.read("listing_overviews")


def priority_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = "sierra añil",
    property_type: str | None = None,
    source_name: str | None = None,
    min_price: float | None = 2_000_000,
    max_price: float | None = 5_000_000,
    review_status: str | None = None,
    limit: int = 5,
    source_points: Mapping[str, int] = market.SOURCE_POINTS,
) -> DataFrame:
    """Return the top filtered listings by review priority, scored against the mean price of the filtered set."""
    listing_filter = ListingFilter(
        state,
        property_type,
        source_name,
        min_price,
        max_price,
        review_status=review_status,
    )
    return market.top_priority(
        market.with_priority_score(
            _listings(spark, data_dir, listing_filter), source_points
        ),
        limit,
    )


def priority_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    source_points: Mapping[str, int] = market.SOURCE_POINTS,
) -> DataFrame:
    """Score every listing for review priority from its price, source, statuses and location."""
    scored = market.with_priority_score(_listings(spark, data_dir), source_points)
    return market.with_max_score(scored.select("id", "average_price", "priority_score"))


def listing_review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source_points: Mapping[str, int] = market.SOURCE_POINTS,
) -> DataFrame:
    """Track each listing's review state transitions and return a priority-ordered queue per review state.

    Decisions come from ``review_decisions`` if that table exists, otherwise from the follow-up forms. Valid decisions
    persist across runs and are applied in event-time order, even if they arrive late. They reference listing ids,
    which are stable across loads.
    """
    tables = Workspace(spark, data_dir, output_dir)
    listings = tables.table("listings")
    if tables.has("review_decisions"):
        submitted = tables.table("review_decisions").distinct()
    else:
        submitted = reviews.followup_decisions(tables.table("form_entries"))
    validated = checkpoint(reviews.validate_decisions(submitted, listings))

    def exclude_existing(name: str, rows: DataFrame) -> DataFrame:
        return join_null_safe(
            rows, tables.table_or_empty(name, rows.schema), rows.columns, "left_anti"
        )

    new_valid = exclude_existing(
        "applied_review_decisions", validated.filter("reason IS NULL").drop("reason")
    )
    new_rejected = exclude_existing(
        "quarantined_review_decisions", validated.filter("reason IS NOT NULL")
    )
    applied = tables.table_or_empty(
        "applied_review_decisions", new_valid.schema
    ).unionByName(new_valid)
    changes = checkpoint(reviews.state_changes(applied))
    listings_with_status = reviews.with_review_state(listings, changes)
    tables.publish(
        Output(
            "reviewed_listings",
            listings_with_status.select(*listings.columns, "review_status"),
        ),
        Output("review_history", changes),
        tables.appended("applied_review_decisions", new_valid),
        tables.appended("quarantined_review_decisions", new_rejected),
    )
    return reviews.review_queues(listings_with_status, source_points)


def listing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    property_type: str | None = "Apartment",
    source_name: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    review_status: str | None = None,
    page_size: int = market.PAGE_SIZE,
) -> DataFrame:
    """Paginate the filtered listings by descending price and add each listing's price band."""
    listing_filter = ListingFilter(
        state,
        property_type,
        source_name,
        min_price,
        max_price,
        review_status=review_status,
    )
    return market.listing_pages(_listings(spark, data_dir, listing_filter), page_size)


def listing_page(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    property_type: str | None = "Apartment",
    source_name: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    review_status: str | None = None,
    limit: int = market.PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the filtered listings by limit and offset, without numbering the full result set."""
    listing_filter = ListingFilter(
        state,
        property_type,
        source_name,
        min_price,
        max_price,
        review_status=review_status,
    )
    return market.listing_page(
        _listings(spark, data_dir, listing_filter), limit, offset
    )


def listing_facets(
    spark: SparkSession, data_dir: str, *, facets: Sequence[str] = market.FACETS
) -> DataFrame:
    """List the available values for the state, property type and source filters."""
    return market.listing_facets(_listings(spark, data_dir), facets)


def listing_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    property_type: str | None = None,
    source_name: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    review_status: str | None = None,
) -> DataFrame:
    """Compute counts and mean prices of the filtered listings by source and by property type."""
    listing_filter = ListingFilter(
        state,
        property_type,
        source_name,
        min_price,
        max_price,
        review_status=review_status,
    )
    return market.listing_mix(_listings(spark, data_dir, listing_filter))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = "Sierra Añil",
    property_type: str | None = None,
    source_name: str | None = None,
    min_price: float | None = 2_000_000,
    max_price: float | None = 5_000_000,
    review_status: str | None = None,
    source_points: Mapping[str, int] = market.SOURCE_POINTS,
) -> DataFrame:
    """Compute the dashboard's summary, mix, priority list and pages from a single filtered snapshot."""
    listing_filter = ListingFilter(
        state,
        property_type,
        source_name,
        min_price,
        max_price,
        review_status=review_status,
    )
    return market.dashboard(_listings(spark, data_dir, listing_filter), source_points)


def market_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly counts and price metrics, overall and by location and source."""
    return market.period_metrics(_listings(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles overall, per state and per source in a single pass."""
    return market.approx_quartiles(_listings(spark, data_dir))
