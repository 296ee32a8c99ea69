"""Jobs that validate and store form submissions and build views over them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriolens.operators import forms
from barriolens.operators.joins import filter_new_rows
from barriolens.operators.merging import (
    KPI_MERGE,
    highest_id,
    net_changes,
    upsert,
    assign_new_ids,
)
from barriolens.plans.defaults import REPORT_DATE
from barriolens.runtime import checkpoint
from barriolens.sources.tables import Workspace, read_table
from barriolens.sources.warehouse import Output

# Tracks form entries already stored as follow-ups. Published together with the follow-ups to keep appends idempotent.
APPENDED_ENTRIES_TABLE = "appended_followup_entries"


def append_followups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate submitted follow-up notes, append the valid ones with new ids and quarantine the rest."""
    tables = Workspace(spark, data_dir, output_dir)
    existing = tables.table("property_followups")
    validated = checkpoint(
        forms.validate_followups(tables.table("form_entries"), tables.table("listings"))
    )
    appended_ids = tables.table_or_empty(
        APPENDED_ENTRIES_TABLE, validated.select("entry_id").schema
    )
    new_followups = filter_new_rows(
        validated.filter("outcome = 'appended'"), appended_ids, ["entry_id"]
    )
    new_followups = assign_new_ids(new_followups, highest_id(existing), ["entry_id"])
    tables.publish(
        tables.appended("property_followups", new_followups.select(*existing.columns)),
        tables.appended(APPENDED_ENTRIES_TABLE, new_followups.select("entry_id")),
        Output(
            "quarantined_followups",
            validated.filter("outcome <> 'appended'").withColumnRenamed(
                "outcome", "reason"
            ),
        ),
    )
    return validated


def contact_directory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store submitted business contacts, quarantine incomplete ones, and return the directory ordered by name."""
    tables = Workspace(spark, data_dir, output_dir)
    validated = forms.validate_contacts(tables.table("form_entries"))
    valid = validated.filter("reason IS NULL").drop("reason")
    tables.publish(
        tables.appended(
            "alliance_contacts",
            filter_new_rows(
                valid, tables.table_or_empty("alliance_contacts"), ["entry_id"]
            ),
        ),
        Output("quarantined_contacts", validated.filter("reason IS NOT NULL")),
    )
    return forms.contact_directory(tables.read("alliance_contacts"))


def upsert_kpis(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert submitted KPIs into a table with one row per day, keeping the latest entry for each day."""
    tables = Workspace(spark, data_dir, output_dir)
    validated = forms.validate_kpis(tables.table("form_entries"))
    existing = tables.table_or_empty(KPI_MERGE.table)
    merged = upsert(
        existing, validated.filter("reason IS NULL"), KPI_MERGE, forms.ENTRY_ORDER
    )
    tables.publish(
        Output(KPI_MERGE.table, merged.drop("outcome")),
        Output("quarantined_kpis", validated.filter("reason IS NOT NULL")),
    )
    return tables.read(KPI_MERGE.table)


def kpi_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Return recent daily KPIs, with total appointments and mean listings added versus target."""
    entries = forms.validate_kpis(read_table(spark, data_dir, "form_entries")).filter(
        "reason IS NULL"
    )
    return forms.kpi_scorecard(
        net_changes(entries, KPI_MERGE, forms.ENTRY_ORDER), as_of, days
    )


def listing_followups(
    spark: SparkSession, data_dir: str, *, ids: Sequence[int] = ()
) -> DataFrame:
    """Return each listing's details with its follow-up notes, newest first, optionally filtered by ``ids``."""
    listings = read_table(spark, data_dir, "listings")
    followups = read_table(spark, data_dir, "property_followups")
    if ids:
        listings = listings.filter(F.col("id").isin(*ids))
        followups = followups.filter(F.col("property_id").isin(*ids))
    return forms.followup_sheets(listings, followups)
