"""Test that each pipeline stage removes the injected records it targets and preserves clean documents."""

from collections import Counter

import pytest

import corpus_pipeline
from barriolens.runtime import scratch_table
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

FOOTER = generate_text("footer", 60)
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    make_doc(doc_id, generate_text(doc_id, 200), f"site {doc_id % 6}")
    for doc_id in range(36)
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_rows(spark, data_dir):
    long_text = generate_text("near", 4000)
    injected_docs = [
        make_doc(100, "1234 5678"),
        make_doc(101, FOOTER, "site 1"),
        make_doc(102, long_text),
        make_doc(103, f"{long_text} th"),
        make_doc(104, CLEAN_DOCS[0]["text"]),
        make_doc(105, f"{generate_text('leak', 100)} {BENCHMARK_ITEM}"),
        make_doc(106, FOOTER, "site 2"),
    ]
    with_footers = [row | {"text": f"{row['text']}\n{FOOTER}"} for row in CLEAN_DOCS]
    docs = scratch_table(
        with_conflicting_columns(
            documents(spark, [*with_footers, *injected_docs, *make_edge_case_docs()])
        )
    )
    schema = docs.schema
    input_ids = Counter(row["doc_id"] for row in collect_rows(docs))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, data_dir))
        output_ids = Counter(row["doc_id"] for row in collect_rows(docs))
        dropped_ids.append(set(input_ids - output_ids))
        input_ids = output_ids
        assert docs.schema == schema
    assert dropped_ids == [
        {100, 9000, 9001, 9002, None},
        {106},
        {103, 104, 9006},
        {105},
    ]
    assert (
        collect_rows(
            docs.filter("doc_id BETWEEN 0 AND 99")
            .orderBy("doc_id")
            .select(*CLEAN_DOCS[0])
        )
        == CLEAN_DOCS
    )

    mixed = corpus_pipeline.mix_sources(
        spark, docs.filter("doc_id BETWEEN 0 AND 99"), data_dir
    )
    assert Counter(row["source"] for row in collect_rows(mixed)) == {
        f"site {n}": 3 * (n % 3 + 1) for n in range(6)
    }


def test_keeps_one_intact_copy_of_document_shared_by_five_sources(spark, data_dir):
    copies = [
        make_doc(
            9 - site,
            f"{generate_text('first', 30)}\n\n{generate_text('second', 30)}",
            f"site {site}",
        )
        for site in range(5)
    ]
    docs = documents(spark, [*copies, copies[0] | {"doc_id": None}])
    assert collect_rows(corpus_pipeline.remove_shared_lines(spark, docs, data_dir)) == [
        copies[-1]
    ]


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.identify_language, [None, 9000, 9001, 9002]),
        (corpus_pipeline.remove_shared_lines, []),
        (corpus_pipeline.remove_near_duplicates, [None, 9001, 9002, 9006]),
        (corpus_pipeline.decontaminate, []),
    ],
)
def test_each_filter_handles_edge_cases(spark, data_dir, stage, lost):
    output_rows = collect_rows(
        stage(spark, documents(spark, make_edge_case_docs()), data_dir)
    )
    assert Counter(row["doc_id"] for row in output_rows) + Counter(lost) == Counter(
        row["doc_id"] for row in make_edge_case_docs()
    )


def test_mixing_handles_edge_cases(spark, data_dir):
    docs = with_conflicting_columns(
        documents(spark, [row | {"source": None} for row in make_edge_case_docs()])
    )
    mixed_counts = Counter(
        row["text"]
        for row in collect_rows(corpus_pipeline.mix_sources(spark, docs, data_dir))
    )
    non_blank_counts = Counter(
        row["text"] for row in make_edge_case_docs() if (row["text"] or "").strip()
    )
    assert {text: mixed_counts[text] for text in non_blank_counts} == non_blank_counts


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.isEmpty() and mixed.columns == [*CLEAN_DOCS[0], "copy_no"]
