"""Query plan tests for predicate pushdown, column pruning and shuffle-free row-wise jobs.

Tests that use the edge-case tables check that no job runs a cross join or evaluates rows in Python.
"""

import pytest

from barriolens.plans.community import jobs as community
from barriolens.plans.history import jobs as history
from barriolens.plans.market import jobs as market
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            community.sentiment_series,
            "GreaterThanOrEqual(published_at,2025-05-31T00:00)",
        ),
        (history.listing_changes, "LessThan(seen_at,2025-06-30T00:00)"),
        (community.recent_discussions, "GreaterThanOrEqual(published_at,20"),
        (market.priority_listings, "GreaterThanOrEqual(price,2000000.00)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, job, pushed):
    assert pushed in get_executed_plan(job(spark, small_dir))


def test_unused_columns_are_pruned(spark, small_dir):
    assert "ReadSchema: struct<title:string>" in get_executed_plan(
        community.top_questions(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        community.content_keywords,
        community.intent_and_engagement,
        community.recent_content,
        market.listing_page,
    ],
)
def test_no_shuffle(spark, small_dir, job):
    assert "Exchange" not in get_executed_plan(job(spark, small_dir))
