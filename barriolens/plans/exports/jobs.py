"""Export jobs. An export is recorded in ``export_history`` only after all of its files have been published."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.functions.dates import moment
from barriolens.operators import places, sections
from barriolens.operators.community import DiscussionFilter
from barriolens.operators.joins import join_skew_aware, filter_new_rows
from barriolens.operators.merging import highest_id
from barriolens.operators.ordering import top_rows
from barriolens.plans.defaults import RUN_TIME
from barriolens.plans.exports.inventory import (
    get_completed_exports,
    inventory_table_name,
    write_inventories,
)
from barriolens.runtime import checkpoint
from barriolens.sources.formats import CSV, GEOJSON, JSON, SPREADSHEET_CSV
from barriolens.sources.naming import export_name
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output

# Default filters from the analyst's saved view.
SAVED_DAYS = 90
SAVED_LOCATION = "Villa Zúmara"
SAVED_SENTIMENT = "Neutral"

WEEKLY_EXPORT_TIME = RUN_TIME.replace(hour=8)


def _build_export_history_output(
    tables: Workspace,
    report_type: str,
    file_format: str,
    exports: Mapping[str, Sequence[DataFrame]],
    filters: Mapping[str, str],
    run_at: datetime,
) -> Output:
    """Build one ``export_history`` row per filename in ``exports``, with the total row count of its DataFrames."""
    max_id = highest_id(tables.table_or_empty("export_history"))
    entry_dfs = [
        reduce(DataFrame.union, (df.select(F.lit(1)) for df in dfs))
        .agg(F.count("*").alias("row_count"))
        .select(
            (max_id + offset).alias("id"),
            moment(run_at).alias("created_at"),
            F.lit(report_type).alias("report_type"),
            F.lit(file_format).alias("format"),
            F.lit(filename).alias("filename"),
            F.lit(json.dumps(filters, ensure_ascii=False)).alias("filters"),
            F.lit("completed").alias("status"),
            "row_count",
        )
        for offset, (filename, dfs) in enumerate(exports.items(), start=1)
    ]
    return tables.appended("export_history", reduce(DataFrame.union, entry_dfs))


def discussions_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    section: str = "Discussions",
    days: int | None = SAVED_DAYS,
    location: str | None = SAVED_LOCATION,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = SAVED_SENTIMENT,
    search: str | None = None,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Export the filtered discussions, or another analytics ``section``, as spreadsheet-compatible CSV.

    Returns the rows read back from the exported file.
    """
    post_filter = DiscussionFilter.of_last(
        days, run_at.date(), location, source, intent, sentiment, search
    )
    tables = Workspace(spark, data_dir, output_dir)
    section_df = sections.analytics_section(
        section, tables.table("community_content"), post_filter, run_at
    ).rows
    filename = f"{export_name(section, post_filter.labels())}.csv"
    tables.publish(Output(filename, section_df, SPREADSHEET_CSV))
    exported_df = tables.read(filename)
    tables.publish(
        _build_export_history_output(
            tables,
            section,
            "CSV",
            {filename: [exported_df]},
            post_filter.labels(),
            run_at,
        )
    )
    return exported_df


def analytics_json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days: int | None = SAVED_DAYS,
    location: str | None = SAVED_LOCATION,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = SAVED_SENTIMENT,
    search: str | None = None,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Export the filters and the eight analytics sections as one bundle of JSON records.

    The bundle is a directory with one subdirectory per section, so a section can span multiple files.
    Returns the record count and the sum of the primary metric for each exported section.
    """
    post_filter = DiscussionFilter.of_last(
        days, run_at.date(), location, source, intent, sentiment, search
    )
    tables = Workspace(spark, data_dir, output_dir)
    report_sections = sections.analytics_sections(
        tables.table("community_content"), post_filter, run_at
    )
    bundle_name = f"{export_name('analytics', post_filter.labels())}.json"
    metadata = {"exported_at": run_at.isoformat(), **post_filter.labels()}
    filters_df = (
        spark.range(1)
        .coalesce(1)
        .select(*(F.lit(value).alias(name) for name, value in metadata.items()))
    )
    tables.publish(
        Output(f"{bundle_name}/filters", filters_df, JSON),
        *(
            Output(f"{bundle_name}/{name}", section.rows, JSON)
            for name, section in report_sections.items()
        ),
    )
    exported_dfs = {
        name: tables.read(f"{bundle_name}/{name}") for name in report_sections
    }
    tables.publish(
        _build_export_history_output(
            tables,
            "Analytics",
            "JSON",
            {bundle_name: list(exported_dfs.values())},
            post_filter.labels(),
            run_at,
        )
    )
    summary_dfs = (
        exported_dfs[name].agg(
            F.lit(name).alias("section_name"),
            F.count("*").alias("records"),
            F.coalesce(F.sum(section.amount), F.lit(0)).alias("total"),
        )
        for name, section in report_sections.items()
    )
    return reduce(DataFrame.union, summary_dfs)


def analytics_report_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days: int | None = SAVED_DAYS,
    location: str | None = SAVED_LOCATION,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = SAVED_SENTIMENT,
    search: str | None = None,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Write the ten workbook tables, and a short preview of each for the printed report.

    Returns the exported executive summary.
    """
    post_filter = DiscussionFilter.of_last(
        days, run_at.date(), location, source, intent, sentiment, search
    )
    tables = Workspace(spark, data_dir, output_dir)
    posts_df = tables.table("community_content")
    report_sections = {
        "Executive Summary": sections.executive_summary(posts_df, post_filter, run_at),
        **sections.analytics_sections(posts_df, post_filter, run_at),
    }
    report_name = export_name("analytics report", post_filter.labels())
    tables.publish(
        *(
            Output(f"{report_name}/{name}", section.rows)
            for name, section in report_sections.items()
        )
    )

    exported_dfs = {
        name: tables.read(f"{report_name}/{name}") for name in report_sections
    }
    preview_dfs = {
        name: sections.preview(exported_dfs[name], section.order)
        for name, section in report_sections.items()
    }
    exported_dfs["Raw Data"], preview_dfs["Raw Data"] = (
        exported_dfs["Discussions"],
        preview_dfs["Discussions"],
    )
    tables.publish(
        Output(f"{report_name}/Raw Data", exported_dfs["Raw Data"]),
        *(
            Output(f"{report_name}/previews/{name}", df)
            for name, df in preview_dfs.items()
        ),
        _build_export_history_output(
            tables,
            "Analytics report",
            "Parquet",
            {report_name: list(exported_dfs.values())},
            post_filter.labels(),
            run_at,
        ),
    )
    return exported_dfs["Executive Summary"]


def analytics_view_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days: int | None = 30,
    location: str | None = None,
    source: str | None = None,
    intent: str | None = None,
    sentiment: str | None = None,
    search: str | None = " CRÉDITO ",
    topic: str | None = None,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the search filters to every analytics widget and export each as spreadsheet-compatible CSV.

    Blank or unset filters are ignored. Returns one row per exported record, labelled with its widget.
    """
    raw_criteria = (location, source, intent, sentiment, search, topic)
    criteria = (value if value and value.strip() else None for value in raw_criteria)
    post_filter = DiscussionFilter.of_last(days, run_at.date(), *criteria)
    tables = Workspace(spark, data_dir, output_dir)
    widget_dfs = sections.view_widgets(
        tables.table("community_content"), post_filter, run_at.date()
    )
    dfs_by_filename = {
        f"{export_name(widget, post_filter.labels())}.csv": df
        for widget, df in widget_dfs.items()
    }
    tables.publish(
        *(
            Output(name, df.drop("row_no", "entry"), SPREADSHEET_CSV)
            for name, df in dfs_by_filename.items()
        )
    )
    exports = {name: [df] for name, df in dfs_by_filename.items()}
    tables.publish(
        _build_export_history_output(
            tables, "Analytics view", "CSV", exports, post_filter.labels(), run_at
        )
    )
    entry_dfs = (
        df.select(F.lit(widget).alias("widget"), "row_no", "entry.*")
        for widget, df in widget_dfs.items()
    )
    return reduce(DataFrame.union, entry_dfs)


def minimized_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Export listings and posts as CSV with phone numbers redacted, flagging records that need review.

    Returns each record's attribution columns, read back from the exported files.
    """
    tables = Workspace(spark, data_dir, output_dir)
    listings_file = "listings-minimized.csv"
    posts_file = "community-content-minimized.csv"
    dfs_by_filename = {
        listings_file: tables.table("listings"),
        posts_file: tables.table("community_content"),
    }
    tables.publish(
        *(
            Output(name, sections.redact_records(df), CSV)
            for name, df in dfs_by_filename.items()
        )
    )
    exports = {name: [df] for name, df in dfs_by_filename.items()}
    tables.publish(
        _build_export_history_output(
            tables, "Minimized records", "CSV", exports, {}, run_at
        )
    )

    common_columns = ("id", "source_name", "source_url", "title")
    listings_df = tables.read(listings_file).selectExpr(
        "'listing' AS kind",
        *common_columns,
        "broker_name AS display_name",
        "price",
        "review_status",
    )
    posts_df = tables.read(posts_file).selectExpr(
        "'community' AS kind",
        *common_columns,
        "author_display_name AS display_name",
        "asking_price AS price",
        "review_status",
    )
    return listings_df.unionByName(posts_df)


def scheduled_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_at: datetime = WEEKLY_EXPORT_TIME,
) -> DataFrame:
    """Export each saved search's matching listings as CSV with phone numbers redacted, and write audit records.

    Searches with a completed export for ``run_at`` are skipped. The audit table records when each export expires;
    deleting expired files is left to the storage lifecycle policy. Returns the listings read back from the exported
    files, plus one row with null listing columns for each search with no matches.
    """
    tables = Workspace(spark, data_dir, output_dir)
    searches_df = tables.table("saved_searches").filter(
        F.col("created_at") <= moment(run_at)
    )
    pending_df = checkpoint(
        filter_new_rows(
            searches_df, get_completed_exports(tables, run_at), ["search_id"]
        )
    )
    if not pending_df.isEmpty():
        write_inventories(tables, pending_df, run_at)

    schema = sections.redact_records(
        tables.table("listings").withColumn("export_name", F.lit(""))
    ).schema
    completed_df = get_completed_exports(tables, run_at).select(
        "export_name", "search_id", "user_id", "row_count"
    )
    inventory_df = join_skew_aware(
        tables.table_or_empty(inventory_table_name(run_at), schema),
        completed_df,
        ["export_name"],
        salt="id",
    )
    return inventory_df.unionByName(
        completed_df.filter("row_count = 0"), allowMissingColumns=True
    ).selectExpr(
        "search_id",
        "id AS property_id",
        "user_id",
        "row_count",
        "source_name",
        "source_url",
        "title",
        "broker_name AS display_name",
        "price",
        "review_status",
    )


def geojson_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export each neighbourhood's activity as a GeoJSON point, in one FeatureCollection per municipality."""
    tables = Workspace(spark, data_dir, output_dir)
    areas_df = checkpoint(
        places.area_features(
            tables.table("listings"), tables.table("community_content")
        )
    )
    tables.publish(
        Output(
            "neighborhood_activity",
            areas_df.select("state", "municipality", "feature"),
            GEOJSON,
        )
    )
    return areas_df


def recent_exports(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Return the latest export history entries, with null timestamps first."""
    history_df = read_table(spark, data_dir, "export_history").drop("row_count")
    return top_rows(history_df, [F.desc_nulls_first("created_at"), "id"], limit)
