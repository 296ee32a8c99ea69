"""Inventory exports for saved searches, with audit logging."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.dates import moment
from barriolens.operators.alerts import match_searches, prepare_searches
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.sections import redact_records
from barriolens.sources.formats import file_label, partitioned_csv
from barriolens.sources.tables import Workspace
from barriolens.sources.warehouse import Output

AUDIT_TABLE = "export_audit"

# Intended retention period for exported files.
RETENTION = timedelta(days=7)

SEARCH_CRITERIA = (
    "municipality",
    "property_type",
    "min_price",
    "max_price",
    "keywords",
)


def inventory_table_name(run_at: datetime) -> str:
    return f"inventory-{run_at:%Y%m%dT%H%M%S}.csv"


def get_completed_exports(tables: Workspace, run_at: datetime) -> DataFrame:
    return tables.table_or_empty(AUDIT_TABLE).filter(
        (F.col("run_at") == moment(run_at)) & (F.col("status") == "completed")
    )


def write_inventories(
    tables: Workspace, searches_df: DataFrame, run_at: datetime
) -> None:
    """Export each search's matches to its own subdirectory in one scan of the listings, and write audit records.

    Files and audit records are published together. On error, the exports are logged as failed and the error is re-raised.
    """
    named_searches_df = searches_df.withColumn(
        "export_name", file_label(["search_name", "search_id"])
    )
    listings_df = tables.table("listings")
    matches_df = match_searches(
        listings_df.withColumn("run_at", moment(run_at)),
        prepare_searches(searches_df),
        "run_at",
    )
    joined_df = join_skew_aware(
        matches_df,
        named_searches_df.select("search_id", "export_name"),
        ["search_id"],
        salt="id",
    )
    redacted_df = redact_records(joined_df.select(*listings_df.columns, "export_name"))
    file_format = partitioned_csv(named_searches_df.select("export_name"))

    def build_audit_output(status: str, search_counts_df: DataFrame) -> Output:
        audit_df = search_counts_df.select(
            "search_id",
            "user_id",
            moment(run_at).alias("run_at"),
            "export_name",
            F.to_json(F.struct(*SEARCH_CRITERIA)).alias("filters"),
            "row_count",
            F.lit("CSV").alias("format"),
            F.lit(status).alias("status"),
            moment(run_at + RETENTION).alias("expires_at"),
        )
        return tables.appended(AUDIT_TABLE, audit_df)

    counts_df = matches_df.groupBy("search_id").agg(F.count("*").alias("row_count"))
    try:
        tables.publish(
            Output(inventory_table_name(run_at), redacted_df, file_format, append=True),
            build_audit_output(
                "completed",
                named_searches_df.join(counts_df, "search_id", "left").fillna(
                    0, ["row_count"]
                ),
            ),
        )
    except Exception:
        tables.publish(
            build_audit_output(
                "failed",
                named_searches_df.withColumn("row_count", F.lit(None).cast("long")),
            )
        )
        raise
