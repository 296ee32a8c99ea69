"""Review decisions apply in event-time order regardless of arrival order, and review states persist across loads."""

import json
from datetime import datetime

import pytest
from barriolens.plans.market.jobs import listing_pages, listing_review_queue
from barriolens.schemas import TABLE_SCHEMAS
from barriolens.sources.tables import read_table
from tests.support import collect_sorted_values, write_tables

LISTINGS = [
    {"source_name": "S", "listing_id": key, "price": price}
    for key, price in zip("ABC", (100, 300, None))
]


def make_review_decision(
    entry_id: int, property_id: int | None, state: str | None, day: int
) -> dict:
    return dict(
        zip(
            TABLE_SCHEMAS["review_decisions"].names,
            (entry_id, property_id, state, datetime(2025, 6, day)),
        )
    )


def test_late_decisions_apply_in_event_time_order_and_invalid_ones_are_quarantined(
    spark, tmp_path, out
):
    orphan_decision = make_review_decision(8, 9, "new", 1)
    batches = [
        [
            make_review_decision(5, 1, "approved", 3),
            make_review_decision(6, 1, "approved", 4),
            make_review_decision(7, 2, "new", 1),
            orphan_decision,
        ],
        [
            make_review_decision(9, 1, "rejected", 2),
            make_review_decision(4, 1, "reviewed", 3),
            make_review_decision(3, 2, "Approved", 5),
        ],
        [
            make_review_decision(9, 1, "rejected", 2),
            make_review_decision(2, None, "new", 1),
            make_review_decision(1, 3, None, 1),
            orphan_decision,
        ],
    ]
    for decisions in batches:
        data_dir = write_tables(
            tmp_path / "data", listings=LISTINGS, review_decisions=decisions
        )
        queue_df = listing_review_queue(spark, data_dir, output_dir=out)
    # Each priced listing is at its state's mean and scores (90 + 10 + 5) * 99 / 142, vs. (50 + 10 + 5) * 99 / 142 if unpriced.
    assert collect_sorted_values(queue_df, *queue_df.columns) == [
        (1, "approved", 3, "reviewed", datetime(2025, 6, 3), 5, 73, 1),
        (2, "new", 0, None, None, None, 73, 1),
        (3, "new", 0, None, None, None, 45, 2),
    ]
    history = collect_sorted_values(
        read_table(spark, out, "review_history"),
        "entry_id",
        "previous_status",
        "review_status",
    )
    assert history == [
        (4, "rejected", "reviewed"),
        (5, "reviewed", "approved"),
        (9, "new", "rejected"),
    ]
    quarantined = collect_sorted_values(
        read_table(spark, out, "quarantined_review_decisions"), "entry_id", "reason"
    )
    assert quarantined == [
        (1, "unknown_state"),
        (2, "unknown_listing"),
        (3, "unknown_state"),
        (8, "unknown_listing"),
    ]
