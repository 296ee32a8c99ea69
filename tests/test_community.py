"""Test community metric edge cases, search, pagination and reach estimates."""

from datetime import datetime, timedelta

import pytest

from barriolens.plans.community import jobs
from barriolens.sources.tables import TableError
from tests.support import (
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
    write_tables,
)


@pytest.mark.parametrize(
    ("sentiments", "expected"),
    [
        (["Negative", "negative", "Positive", "Neutral-Negative"], (-25.0, "neutral")),
        (["Positive"] + [None] * 15, (6.2, "positive")),
        (["Positive"] * 3 + [" Positive"] * 13, (18.8, "positive")),
        (["Positive"] + ["Neutral"] * 1999, (0.0, "neutral")),
    ],
)
def test_net_sentiment_rounds_half_to_even_and_is_never_labelled_negative(
    spark, tmp_path, sentiments, expected
):
    data_dir = write_tables(
        tmp_path, community_content=[{"sentiment": label} for label in sentiments]
    )
    assert collect_sorted_values(
        jobs.community_overview(spark, data_dir), "net_sentiment", "sentiment_label"
    ) == [expected]


def test_overview_raises_on_unreadable_table(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "community_content.parquet").write_text("this is not a Parquet file")
    with pytest.raises(TableError) as exc_info:
        jobs.community_overview(spark, str(tmp_path))
    assert exc_info.value.__cause__ is not None


def test_blank_search_without_filters_returns_all_posts(spark, awkward_dir):
    results_df = jobs.discussion_search(
        spark, awkward_dir, search=" \t", source=None, intent=None
    )
    assert results_df.count() == 3 * len(
        read_stored_rows(awkward_dir, "community_content")
    )


def test_search_treats_wildcards_as_literals(spark, tmp_path):
    posts = [{"title": "a b"}, {"title": "A_B"}, {"title": "a", "content": "_b"}]
    data_dir = write_tables(tmp_path, community_content=posts)
    assert collect_sorted_values(
        jobs.discussion_page(spark, data_dir, search="a_b"), "id"
    ) == [2]


def test_single_page_matches_same_page_of_full_search_results(spark, awkward_dir):
    filters = {
        "search": None,
        "source": "Foro Ladrillar",
        "intent": None,
        "sentiment": "Neutral",
    }
    results_df = jobs.discussion_search(spark, awkward_dir, **filters).filter(
        "page_no = 2"
    )
    for sort_by in ("recent", "engagement", "location"):
        page_df = jobs.discussion_page(
            spark, awkward_dir, sort_by=sort_by, page_no=2, **filters
        )
        assert collect_rows(page_df) == collect_rows(
            results_df.filter(results_df.sort_by == sort_by)
            .orderBy("row_no")
            .select(page_df.columns)
        )


def test_topic_pivot_rejects_column_name_collisions(spark, awkward_dir):
    with pytest.raises(ValueError):
        jobs.topic_pivot(spark, awkward_dir, topics=["crédito", "credito"])


def test_reach_estimates_are_within_five_percent(spark, any_dir):
    today, posts_by_group = datetime(2025, 6, 30), {}
    for post in read_stored_rows(any_dir, "community_content"):
        age = today - (post["published_at"] or today)
        periods = [
            "all",
            *(
                f"{days}d"
                for days in (7, 30, 90)
                if timedelta(0) < age <= timedelta(days)
            ),
        ]
        for group_key in (
            (period, source)
            for period in periods
            for source in (post["source_name"], None)
        ):
            posts_by_group.setdefault(group_key, []).append(post)
    estimates = collect_rows(jobs.approx_community_reach(spark, any_dir))
    assert len(estimates) == len(posts_by_group)
    for row in estimates:
        posts = posts_by_group[row["period"], row["source_name"]]
        distinct_values = {
            "authors": {
                (post["source_name"], post["author_display_name"]) for post in posts
            },
            "discussions": {
                (post["source_name"], post["discussion_id"]) for post in posts
            },
            "questions": {(None, post["title"]) for post in posts},
        }
        assert row["posts"] == len(posts)
        for metric, values in distinct_values.items():
            exact_count = sum(bool(value) for _, value in values)
            assert abs(row[metric] - exact_count) <= max(2, 0.05 * exact_count) and (
                row[metric] == 0
            ) == (exact_count == 0)
