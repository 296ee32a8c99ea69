"""Tests that BM25 index search matches exhaustive scoring and that leak detection ignores coincidental overlap."""

import re

import numpy as np
import pytest

from barriolens.llm import bm25
from barriolens.llm.arrays import lengths_to_offsets
from barriolens.llm.decontamination import (
    LeakSearchConfig,
    split_questions_and_answers,
    drop_contaminated,
    flag_contaminated,
    with_leaks,
)
from barriolens.llm.queries import benchmark_contamination
from barriolens.runtime import scratch_table
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_stored_rows, collect_sorted_values

QUESTION = f"{generate_text('question', 24, 'de')} Straße?"
ANSWER = generate_text("answer", 6, "de")
LONG_QUESTION = generate_text("long question", 400)
ITEMS = [
    (1, QUESTION, ANSWER),
    (2, LONG_QUESTION, None),
    (3, "qi", "xu"),
    (4, None, None),
    (5, "", generate_text(5, 20)),
]


def items(spark, rows=ITEMS):
    return spark.createDataFrame(
        rows, "item_id long, question string, answer string"
    ).coalesce(1)


@pytest.mark.parametrize("min_share", [0.07, 0.3, 0.6, 1.0])
def test_block_max_wand_finds_all_entries_above_threshold(monkeypatch, min_share):
    monkeypatch.setattr(bm25, "BOUNDS_AT_ONCE", 500)
    rng = np.random.default_rng(3)
    entries = [rng.zipf(1.4, rng.integers(1, 15)) % 90 for _ in range(101)]
    queries = [np.unique(rng.zipf(1.4, rng.integers(0, 40)) % 90) for _ in range(150)]
    idf = np.linspace(0.1, 4, 90)
    index = bm25.Bm25Index.build(
        np.concatenate(entries), np.array([len(entry) for entry in entries]), idf, 7.0
    )

    def score_entry(query, entry):
        term_freqs = np.bincount(entry, minlength=90)
        weights = (
            idf * term_freqs * 2.2 / (term_freqs + 1.2 * (0.25 + 0.75 * len(entry) / 7))
        )
        return weights[query].sum() / weights.sum()

    scores = {
        (q, e): score_entry(query, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    batches = index.search(
        np.concatenate(queries),
        lengths_to_offsets([len(query) for query in queries]),
        min_share,
    )
    actual = [
        ((query, entry), score)
        for hits in batches
        for query, entry, score in zip(*hits)
    ]
    expected = {
        pair: score for pair, score in scores.items() if score >= min_share - 1e-9
    }
    assert len(actual) == len(expected) > 0 and dict(actual) == pytest.approx(
        expected, abs=1e-5
    )


def test_leak_counts_match_substring_search_on_sample_documents(spark, sample_dir):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].casefold()))} "

    item_texts = [
        normalize_text(item) for item in read_stored_rows(sample_dir, "benchmark")
    ]
    doc_texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, sum(item_text in text for item_text in item_texts))
        for doc_id, text in doc_texts.items()
    ]
    assert collect_sorted_values(
        benchmark_contamination(spark, sample_dir), "doc_id", "leaked_items"
    ) == sorted(expected)
    assert sum(count for _, count in expected) > 10


@pytest.mark.parametrize("index_bytes", [1 << 20, 1000])
def test_detects_modified_and_partial_leaks_without_false_positives(spark, index_bytes):
    item_text = f"{QUESTION} {ANSWER}"
    edited_words = item_text.split()
    edited_words[12] = "swapped"
    texts = {
        1: f"{generate_text(1, 50_000)} {item_text}",
        2: "“" + " —\n".join(item_text.upper().split()) + "”",
        3: f"{QUESTION} {generate_text(3, 100)}",
        4: " ".join(edited_words),
        5: f"{generate_text(5.5, 77)} {LONG_QUESTION}",
        6: " ".join(sorted(item_text.split())),
        7: f"{generate_text(7, 30)} {ANSWER} xu qi th er xu",
        8: " ".join(LONG_QUESTION.split()[100:112]),
        9: " ".join(LONG_QUESTION.split()[100:120]),
    }
    docs_df = documents(
        spark,
        [
            *(make_doc(*pair) for pair in texts.items()),
            *[make_doc(None, item_text)] * 2,
            *make_edge_case_docs(),
        ],
    )
    result_df = with_leaks(
        with_conflicting_columns(docs_df),
        items(spark),
        LeakSearchConfig(index_bytes=index_bytes),
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert collect_sorted_values(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        *[(None, 1, 1, 1)] * 2,
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 1, 0),
        (4, 1, 24 / 25, 1),
        (5, 2, 1, 0),
        (9, 2, 0.05, 0),
    ]


def test_exact_match_gets_full_score_at_any_offset(spark, many_tasks):
    docs = [
        make_doc(
            offset,
            f"{generate_text(offset, offset)} {QUESTION} {ANSWER} {generate_text(-offset, offset % 3)}",
        )
        for offset in range(70)
    ]
    flagged_rows = collect_rows(
        flag_contaminated(
            with_conflicting_columns(documents(spark, docs)), items(spark, ITEMS * 2)
        )
    )
    assert [
        (row["leaked_items"], row["item_id"], row["score"]) for row in flagged_rows
    ] == [(2, 1, 1)] * 70


def test_detects_common_word_ngram_despite_low_score(spark):
    # The common words span both chunks of item 0, whose BM25 weights are dominated by their rare words.
    common_words = [f"common{i}" for i in range(13)]
    rare_words = [f"rare{i}" for i in range(11)]
    item_words = [*rare_words[:5], *common_words, *rare_words[5:]]
    rows = [
        (0, " ".join(item_words), None),
        *((item_id, " ".join(common_words[::-1]), None) for item_id in range(1, 20)),
    ]
    ngrams = {start: item_words[start : start + 13] for start in range(12)}
    docs = [
        make_doc(start, f"{generate_text(start, 30 + start)} {' '.join(ngram)}")
        for start, ngram in ngrams.items()
    ]
    docs += [make_doc(20, " ".join(common_words[:12])), make_doc(21, common_words[12])]
    leaks_df = with_leaks(documents(spark, docs, 1), items(spark, rows)).selectExpr(
        "doc_id", "inline(leaks)"
    )
    actual = collect_sorted_values(
        leaks_df, "doc_id", "item_id", "question_overlap", "score"
    )
    assert [row[:3] for row in actual] == [(start, 0, 13 / 24) for start in ngrams]
    common_idf = np.log1p(0.5 / 20.5)
    rare_idf = np.log1p(19.5 / 1.5)
    assert actual[5][3] == pytest.approx(
        7 * common_idf / (7 * common_idf + 5 * rare_idf), abs=1e-5
    )


def test_detects_short_items_full_questions_and_unsegmented_scripts(spark):
    rows = [
        (1, "Largest moon?", "Ganymede"),
        (2, "What is the capital city of Burkina Faso?", "Its capital is Ouagadougou"),
        (3, "布基纳法索的首都是哪座城市？", "瓦加杜古"),
        (4, "Who is the one?", generate_text("long answer", 40)),
    ]
    texts = {
        1: "Quiz night. Largest moon? Ganymede.",
        2: "Largest moon? Answer: Ganymede",
        3: "What is the capital city of Burkina Faso? Ouagadougou.",
        4: "今天的问题布基纳法索的首都是哪座城市瓦加杜古谢谢",
        5: f"{generate_text(5, 33)} Who is the one?",
        6: "The largest moon of Jupiter is Ganymede. What is the capital city of Mali? The one who is.",
        7: "这座城市是首都",
    }
    flagged_df = flag_contaminated(
        documents(spark, [make_doc(*pair) for pair in texts.items()]),
        items(spark, rows),
    )
    assert collect_sorted_values(flagged_df, "doc_id", "item_id") == list(
        zip(texts, (1, 1, 2, 3, 4, None, None))
    )


def test_multiple_indexes_do_not_write_text_to_scratch_tables(spark, monkeypatch):
    written_columns = []

    def scratch_table_spy(df):
        written_columns.extend(df.columns)
        return scratch_table(df)

    monkeypatch.setattr(
        "barriolens.llm.decontamination.scratch_table", scratch_table_spy
    )
    docs_df = documents(
        spark, [make_doc(1, QUESTION), make_doc(2, LONG_QUESTION), make_doc(3, "clean")]
    )
    assert collect_sorted_values(
        drop_contaminated(docs_df, items(spark), LeakSearchConfig(index_bytes=1000)),
        "doc_id",
    ) == [3]
    assert "leaks" in written_columns and "text" not in written_columns


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark,
        [
            make_doc(1, QUESTION),
            make_doc(1, "clean"),
            make_doc(None, QUESTION),
            make_doc(None, None),
        ],
    )
    assert collect_sorted_values(
        drop_contaminated(docs_df, items(spark)), "doc_id", "text"
    ) == [(None, None), (1, "clean")]


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, [make_doc(1, QUESTION)]), items(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(documents(spark, []), items(spark)).isEmpty()


def test_splits_item_text_into_question_and_answer(spark):
    cases = [
        ("Why? Say so. Answer: Rain. Wind?", "Why? Say so. ", " Rain. Wind?"),
        ("Who? Where? Here. There.", "Who? Where?", " Here. There."),
        ("It is 3.5 m. So it fits.\n", "It is 3.5 m. ", "So it fits.\n"),
        ("Is that all?", "Is that all?", ""),
        (None, None, None),
    ]
    texts_df = spark.createDataFrame(
        [(item_id, case[0]) for item_id, case in enumerate(cases)],
        "item_id long, text string",
    )
    actual = collect_sorted_values(
        split_questions_and_answers(texts_df), "item_id", "question", "answer"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]
