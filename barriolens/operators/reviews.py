"""Manual review workflow for listings: decisions, state transitions and review queues."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import lookup
from barriolens.operators.joins import join_skew_aware, missing_keys
from barriolens.operators.market import SOURCE_POINTS, with_priority_score
from barriolens.operators.ordering import (
    number_rows,
    previous_row,
    slice_in_order,
    with_measures,
)
from barriolens.schemas import REVIEW_STATES

INITIAL_STATE = REVIEW_STATES[0]

# Maps each follow-up form status to a review state.
FOLLOWUP_STATES = {
    "open": "new",
    "contacted": "reviewed",
    "scheduled": "approved",
    "perdido": "rejected",
    "closed": "archived",
}

DECISION_ORDER = ("decided_at", "entry_id")


def followup_decisions(form_entries_df: DataFrame) -> DataFrame:
    """Convert follow-up forms to decisions: ``entry_id``, ``property_id``, ``review_status`` and ``decided_at``."""
    return form_entries_df.filter("form = 'followup'").select(
        "entry_id",
        "property_id",
        lookup(FOLLOWUP_STATES, "status").alias("review_status"),
        F.col("submitted_at").alias("decided_at"),
    )


def validate_decisions(decisions_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid decisions."""
    unmatched_keys_df = missing_keys(
        decisions_df, "property_id", listings_df, "id"
    ).withColumn("is_unknown", F.lit(True))
    reason = (
        F.when(
            ~F.coalesce(F.col("review_status").isin(*REVIEW_STATES), F.lit(False)),
            "unknown_state",
        )
        .when(F.col("is_unknown"), "unknown_listing")
        .when(F.col("decided_at").isNull() | F.col("entry_id").isNull(), "incomplete")
    )
    flagged_df = join_skew_aware(
        decisions_df, unmatched_keys_df, ["property_id"], "left", salt="entry_id"
    )
    return flagged_df.select(*decisions_df.columns, reason.alias("reason"))


def state_changes(decisions_df: DataFrame) -> DataFrame:
    """Filter valid decisions to those that change their listing's state, adding ``previous_status``."""
    sliced_df = slice_in_order(decisions_df, ["property_id"], DECISION_ORDER)
    return (
        with_measures(sliced_df, ["property_id"], earlier=previous_row("review_status"))
        .withColumn(
            "previous_status", F.coalesce("earlier.review_status", F.lit(INITIAL_STATE))
        )
        .filter("review_status <> previous_status")
        .selectExpr(
            "property_id",
            "previous_status",
            "review_status",
            "decided_at AS changed_at",
            "entry_id",
        )
    )


def with_review_state(listings_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add each listing's current ``review_status``, its number of ``changes``, and details of the latest change."""
    latest_change = F.max(
        F.struct("changed_at", "entry_id", "previous_status", "review_status")
    ).alias("last")
    states_df = changes_df.groupBy(F.col("property_id").alias("id")).agg(
        F.count("*").alias("changes"), latest_change
    )
    joined_df = listings_df.join(states_df, "id", "left").select(
        *listings_df.columns, "changes", "last.*"
    )
    return joined_df.fillna({"review_status": INITIAL_STATE, "changes": 0})


def review_queues(
    listing_states_df: DataFrame, source_points: Mapping[str, int] = SOURCE_POINTS
) -> DataFrame:
    """Rank listings by priority within each review state, scoring them against that state's mean price."""
    output_cols = (
        "id",
        "review_status",
        "changes",
        "previous_status",
        "changed_at",
        "entry_id",
        "priority_score",
    )
    scored_df = with_priority_score(
        listing_states_df, source_points, within="review_status"
    ).select(*output_cols, "price")
    order = [F.desc("priority_score"), F.asc_nulls_last("price"), "id"]
    return number_rows(scored_df, order, ["review_status"]).select(
        *output_cols, "row_no"
    )
