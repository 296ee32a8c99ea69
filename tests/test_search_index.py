"""Test that the trigram index matches a full scan for queries of any length and prunes partitions."""

import json

import pyarrow.parquet as pq
import pytest

from barriolens.operators.community import DiscussionFilter
from barriolens.plans.community.jobs import discussion_search, indexed_discussion_search
from barriolens.plans.community.search_index import SearchIndex
from barriolens.plans.upkeep.jobs import consolidate_tables
from barriolens.sources.tables import Workspace
from tests.support import (
    list_published_files,
    read_stored_rows,
    unreadable,
    collect_sorted_values,
    write_tables,
)

EDGE_CASE_POSTS = [
    {
        "id": -1,
        "source_name": "S",
        "content_id": "a",
        "title": "Xochiquetzal 100%_🌞",
        "content": "ends in Ж",
    },
    {"id": -2, "source_name": "S", "content_id": "b"},
]


@pytest.fixture(scope="module")
def indexed(spark, sample_dir, tmp_path_factory):
    posts = read_stored_rows(sample_dir, "community_content") + EDGE_CASE_POSTS
    data_dir = write_tables(tmp_path_factory.mktemp("posts"), community_content=posts)
    workspace = Workspace(spark, data_dir, data_dir)
    SearchIndex(workspace).catch_up()
    return workspace, posts


@pytest.mark.parametrize(
    "search",
    ["", "ж", "🌞", "n ж", "ñ", "a ", "%_", "lo de", "discussion no", "aaaaaa", "zzzq"],
)
def test_indexed_search_matches_full_scan(indexed, search):
    workspace, posts = indexed
    display_fields = {
        row["id"]: (row.get("title") or "Untitled discussion", row.get("content"))
        for row in posts
    }
    texts = {
        post_id: f"{title} {content or 'No summary available.'}".lower()
        for post_id, (title, content) in display_fields.items()
    }
    search_filter = DiscussionFilter(search=search)
    hits = (
        SearchIndex(workspace)
        .candidates(search_filter.search_text)
        .filter(search_filter.condition())
    )
    assert collect_sorted_values(hits, "id") == sorted(
        post_id for post_id, text in texts.items() if search.strip() in text
    )


def test_rare_term_reads_one_post_from_one_partition(spark, indexed):
    workspace, _ = indexed
    files = list_published_files(spark, workspace.root, "community_content")
    with unreadable(
        file for file in files if -1 not in pq.read_table(file)["id"].to_pylist()
    ):
        assert collect_sorted_values(
            SearchIndex(workspace).candidates("xochiquetzal"), "id"
        ) == [-1]
