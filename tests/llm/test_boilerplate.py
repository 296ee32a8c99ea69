"""Tests that boilerplate removal applies the distinct-site threshold exactly, regardless of sketch precision."""

from collections import defaultdict

import duckdb
import pytest

from barriolens.catalog import equivalent_sql
from barriolens.llm.boilerplate import BLANKS, remove_boilerplate
from barriolens.llm.queries import documents_without_boilerplate
from tests.conftest import scalable_plans_only
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows

OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def expected_rows(docs: list[dict], min_sites: int) -> list[dict]:
    lines_by_doc = [
        [] if row["text"] is None else row["text"].split("\n") for row in docs
    ]
    sites_by_line = defaultdict(set)
    for row, lines in zip(docs, lines_by_doc):
        for line in filter(None, (line.strip(BLANKS) for line in lines)):
            sites_by_line[line] |= {row["source"]} - {None}
    cleaned_by_doc = [
        [line for line in lines if len(sites_by_line[line.strip(BLANKS)]) < min_sites]
        for lines in lines_by_doc
    ]
    return [
        dict(
            zip(
                OUTPUT_COLUMNS,
                (
                    row["doc_id"],
                    "\n".join(cleaned) if lines else None,
                    len(lines),
                    len(lines) - len(cleaned),
                ),
            )
        )
        for row, lines, cleaned in zip(docs, lines_by_doc, cleaned_by_doc)
    ]


def test_cleans_sample_documents_without_python_udfs(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        sql_rows = connection.sql(
            equivalent_sql(documents_without_boilerplate)
        ).fetchall()
    expected = expected_rows(read_stored_rows(sample_dir, "documents"), 5)
    assert_same_rows([dict(zip(OUTPUT_COLUMNS, row)) for row in sql_rows], expected)
    with scalable_plans_only(spark):
        assert_same_rows(documents_without_boilerplate(spark, sample_dir), expected)
    assert 100 < sum(row["n_removed"] > 0 for row in expected) < 600


def test_counts_distinct_sites_not_occurrences(spark, many_tasks):
    docs = [
        make_doc(1, "Menu\r\nown\n\nMenu\ntwo sites", "a"),
        make_doc(2, " Menu \n\ntwo sites", "b"),
        make_doc(3, "Menu", ""),
        make_doc(None, "two sites\nMenu\nmenu", None),
        *[make_doc(4, "one site\nMenu")] * 9,
        make_doc(4, "Menu\nother text"),
        make_doc(5, "\n".join(["Menu", "kept"] * 20_000)),
        *make_edge_case_docs(),
    ]
    expected = expected_rows(docs, 3)
    assert [row["text"] for row in expected[:4]] == [
        "own\n\ntwo sites",
        "\ntwo sites",
        "",
        "two sites\nmenu",
    ]
    assert_same_rows(
        remove_boilerplate(with_conflicting_columns(documents(spark, docs)), 3).select(
            *OUTPUT_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("sketch_bits", [4, 9])
def test_lines_near_threshold_are_counted_exactly(spark, sketch_bits):
    site_counts = [*range(285, 315), 2, 900]
    texts = (
        "\n".join(f"on {n_sites} sites" for n_sites in site_counts if site < n_sites)
        for site in range(900)
    )
    docs = [make_doc(site, text, f"site {site}") for site, text in enumerate(texts)]
    cleaned_df = remove_boilerplate(documents(spark, docs), 300, sketch_bits)
    assert_same_rows(cleaned_df.select(*OUTPUT_COLUMNS), expected_rows(docs, 300))


def test_filtering_text_with_many_lines_takes_linear_time(spark):
    docs = [make_doc(1, "Menu\n" + "kept\n" * 300_000), make_doc(2, "Menu", "b")]
    cleaned_df = remove_boilerplate(documents(spark, docs), 2).filter(
        "trim(text) <> ''"
    )
    assert [
        tuple(row) for row in cleaned_df.select("doc_id", "n_removed").collect()
    ] == [(1, 1)]


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
