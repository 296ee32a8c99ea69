"""Validation and reporting for manually entered follow-up notes, business contacts and daily KPIs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriolens.functions.text import first_non_empty, or_empty, trimmed
from barriolens.operators.joins import (
    join_skew_aware,
    join_salted,
    missing_keys,
    filter_new_rows,
)
from barriolens.operators.ordering import number_rows

FOLLOWUP_STATUSES = ("open", "contacted", "scheduled", "closed")

# Entries are applied in this order, so the latest entry for a day takes precedence.
ENTRY_ORDER = ("created_at", "entry_id")

# The team's KPI targets.
DAILY_PROPERTIES_TARGET = 20
WEEKLY_APPOINTMENTS_TARGET = 10


def _trim_or_empty(col_name: str) -> Column:
    return trimmed(or_empty(col_name))


def _select_form_entries(entries: DataFrame, form: str, **columns: Column) -> DataFrame:
    return entries.filter(F.col("form") == form).select(
        "entry_id",
        *(column.alias(name) for name, column in columns.items()),
        F.col("submitted_at").alias("created_at"),
    )


def validate_followups(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Return follow-up entries with an ``outcome`` of 'appended' or the first validation error."""
    followups = _select_form_entries(
        entries,
        "followup",
        property_id=F.col("property_id"),
        note=_trim_or_empty("notes"),
        status=F.coalesce("status", F.lit("open")),
        next_follow_up=F.col("next_follow_up"),
    )
    outcome = (
        F.when(F.col("note") == "", "blank_note")
        .when(~F.col("status").isin(*FOLLOWUP_STATUSES), "bad_status")
        .when(F.col("unknown"), "unknown_listing")
        .otherwise("appended")
    )
    unknown_ids = missing_keys(followups, "property_id", listings, "id").withColumn(
        "unknown", F.lit(True)
    )
    flagged = join_skew_aware(
        followups, unknown_ids, ["property_id"], "left", salt="entry_id"
    )
    return flagged.select(*followups.columns, outcome.alias("outcome"))


def validate_contacts(entries: DataFrame) -> DataFrame:
    """Map contact entries to the contact table schema, adding a ``reason`` for rejected rows."""
    contacts = _select_form_entries(
        entries,
        "contact",
        name=_trim_or_empty("contact_name"),
        role=F.col("contact_role"),
        company=_trim_or_empty("company"),
        phone=_trim_or_empty("phone"),
        email=_trim_or_empty("email"),
        state=_trim_or_empty("contact_location"),
        notes=_trim_or_empty("notes"),
    )
    reason = F.when(F.col("name") == "", "blank_name").when(
        F.col("role").isNull(), "missing_role"
    )
    return contacts.withColumn("reason", reason)


def validate_kpis(entries: DataFrame) -> DataFrame:
    """Return KPI entries with a ``reason`` for rejected rows. Null counters default to 0."""
    kpis = _select_form_entries(
        entries,
        "kpi",
        metric_date=F.col("metric_date"),
        properties_added=F.coalesce("properties_added", F.lit(0)),
        appointments=F.coalesce("appointments", F.lit(0)),
        notes=_trim_or_empty("notes"),
    )
    has_negative_counter = F.least("properties_added", "appointments") < 0
    reason = F.when(F.col("metric_date").isNull(), "missing_date").when(
        has_negative_counter, "negative_counter"
    )
    return kpis.withColumn("reason", reason)


def contact_directory(contacts: DataFrame) -> DataFrame:
    """Return the stored contacts with row numbers ordered by name."""
    directory = contacts.drop("created_at").withColumnRenamed("state", "location")
    return number_rows(directory, ["name", "entry_id"])


def kpi_scorecard(daily_kpis: DataFrame, as_of: date, lookback_days: int) -> DataFrame:
    """Return daily KPIs since ``lookback_days`` before ``as_of``, newest first, with totals and targets."""
    # There is one row per calendar day, so the unpartitioned window stays small.
    date_desc_window = Window.orderBy(F.desc("metric_date"))
    unbounded_window = date_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_kpis.filter(
        F.col("metric_date") >= as_of - timedelta(days=lookback_days)
    ).select(
        F.row_number().over(date_desc_window).alias("row_no"),
        "metric_date",
        "properties_added",
        "appointments",
        F.sum("appointments").over(unbounded_window).alias("total_appointments"),
        F.avg("properties_added").over(unbounded_window).alias("avg_properties_added"),
        F.lit(DAILY_PROPERTIES_TARGET).alias("daily_properties_target"),
        F.lit(WEEKLY_APPOINTMENTS_TARGET).alias("weekly_appointments_target"),
    )


def listing_details(listings: DataFrame) -> DataFrame:
    """Select each listing's sheet header fields. ``place`` is the address, falling back to the municipality."""
    return listings.select(
        F.col("id").alias("property_id"),
        first_non_empty("title", default="Untitled listing").alias("title"),
        first_non_empty("address", "municipality", default="").alias("place"),
        "price",
    )


def followup_sheets(listings: DataFrame, followups: DataFrame) -> DataFrame:
    """Join listings to their notes, numbered newest first. A listing without notes gets one row with ``note_no`` 0."""
    details = listing_details(listings)
    notes = followups.withColumnRenamed("id", "followup_id")
    numbered_notes = number_rows(
        notes,
        [F.desc_nulls_first("created_at"), "followup_id"],
        ["property_id"],
        "note_no",
    )
    # Union these separately, because an outer join could not split a skewed listing across tasks.
    without_notes = filter_new_rows(details, notes, ["property_id"]).withColumn(
        "note_no", F.lit(0)
    )
    return (
        join_salted(
            numbered_notes, details, ["property_id"], "inner", salt="followup_id"
        )
        .unionByName(without_notes, allowMissingColumns=True)
        .select(
            "property_id",
            "note_no",
            "title",
            "place",
            "price",
            *notes.drop("property_id").columns,
        )
    )
