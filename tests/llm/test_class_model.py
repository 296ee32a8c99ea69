"""Tests that class-based language model scores match a per-token reference and beat a unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barriolens.llm.class_model import (
    ClassModel,
    learn_lexicon,
    score_texts,
    transition_probabilities,
)
from barriolens.llm.exchange import (
    END,
    RARE,
    RESERVED_CLASSES,
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
)
from barriolens.llm.queries import language_model_scores
from tests.llm.corpus import (
    whitespace_tokenize,
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    collect_sorted_values,
)


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch):
    monkeypatch.setattr("barriolens.llm.word_tallies.BUCKET_BYTES", 1 << 15)
    monkeypatch.setattr("barriolens.llm.class_model.TOKENS_PER_BUCKET", 1 << 11)


def tokenize_doc(row: dict) -> list[bytes | None]:
    return [*whitespace_tokenize(row["text"]), None]


def expected_unigram_stats(row: dict, counts: Counter, total: int) -> dict:
    tokens = tokenize_doc(row)
    return {
        "doc_id": row["doc_id"],
        "n_tokens": len(tokens),
        "n_known": sum(token in counts for token in tokens),
        "train_tokens": total,
        "unigram_score": math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        ),
    }


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    held_out_ids = {
        row["doc_id"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for row in docs
        if row["doc_id"] not in held_out_ids
        for token in tokenize_doc(row)
    )
    scores = collect_rows(
        language_model_scores(spark, sample_dir).withColumnRenamed(
            "base_score", "unigram_score"
        )
    )
    expected = [expected_unigram_stats(row, counts, counts.total()) for row in docs]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scores], expected
    )
    held_out_rows = [row for row in scores if row["held_out"]]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert sum(
        row["score"] > row["unigram_score"] for row in held_out_rows
    ) > 0.9 * len(held_out_rows)


def test_scores_match_reference_regardless_of_lexicon_partitioning(
    spark, configure, many_tasks
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = [
        make_doc(i, generate_text(i, 150, ("en", "es")[i % 2])) for i in range(60)
    ] + make_edge_case_docs()
    train_docs = [
        row for row in docs if row["doc_id"] is not None and row["doc_id"] >= 10
    ]
    model = ClassModel(classes=6, core_words=20, shared_words=50)
    lexicon = learn_lexicon(
        documents(spark, train_docs[::-1], 1).select("text"), model
    ).collect()
    counts = Counter(token for row in train_docs for token in tokenize_doc(row))
    assert sorted((bytes(word), count) for word, count, _ in lexicon) == sorted(
        pair for pair in counts.items() if pair[0] is not None
    )

    classes = {bytes(word): class_id for word, _, class_id in lexicon} | {None: END}

    def get_class_trigrams(row):
        sequence = [
            END,
            END,
            *(classes.get(token, RARE) for token in tokenize_doc(row)),
        ]
        return zip(sequence, sequence[1:], sequence[2:])

    trigram_counts = np.zeros((6, 6, 6))
    for row in train_docs:
        for trigram in get_class_trigrams(row):
            trigram_counts[trigram] += 1
    probs = transition_probabilities(trigram_counts)
    class_counts = trigram_counts.sum(axis=(0, 1)) + (np.arange(6) == RARE)
    assert probs.sum(axis=2) == pytest.approx(1)

    def score_doc(row):
        token_trigrams = zip(tokenize_doc(row), get_class_trigrams(row))
        return math.fsum(
            math.log10(
                probs[trigram] * max(counts[token], 1) / class_counts[trigram[2]]
            )
            for token, trigram in token_trigrams
        )

    scored_df = score_texts(
        with_conflicting_columns(documents(spark, docs)), F.col("doc_id") >= 10, model
    )
    expected = [
        expected_unigram_stats(row, counts, counts.total()) | {"score": score_doc(row)}
        for row in docs
    ]
    assert_same_rows(scored_df.drop("is_training", "perplexity"), expected)


def test_non_core_words_are_clustered_by_context(spark):
    rng = np.random.default_rng(0)
    text = " ".join(
        f"{pos}{rng.zipf(1.5) % 12}"
        for _ in range(3000)
        for pos in ("article", "noun", "verb")
    )
    lexicon_df = learn_lexicon(
        documents(spark, [make_doc(1, text)]).select("text"),
        ClassModel(classes=5, core_words=9),
    )
    pos_class_pairs = {
        (bytes(word).rstrip(b"0123456789"), class_id)
        for word, _, class_id in lexicon_df.collect()
    }
    assert (
        len(pos_class_pairs) == len({class_id for _, class_id in pos_class_pairs}) == 3
    )


def test_words_with_only_non_core_neighbours_are_clustered_correctly(spark, many_tasks):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(
            f"{pos}{rng.zipf(1.5) % 12}"
            for _ in range(1000)
            for pos in ("article", "noun", "verb")
        )
        + " article1 noun1 verb1 article90 noun90 verb90 article1 noun91 verb91 article91 noun1 verb1"
        for _ in range(3)
    ]
    docs_df = documents(
        spark, [make_doc(*pair) for pair in enumerate(texts)]
    ).repartition(3)
    lexicon_df = learn_lexicon(
        docs_df.select("text"), ClassModel(classes=5, core_words=9)
    )
    pos_class_pairs = {
        (bytes(word).rstrip(b"0123456789"), class_id)
        for word, _, class_id in lexicon_df.collect()
    }
    assert (
        len(pos_class_pairs) == len({class_id for _, class_id in pos_class_pairs}) == 3
    )


def test_core_words_are_reassigned_after_clustering_non_core_words(spark):
    # Only the non-core words distinguish "link-left" from "link-right".
    rng = np.random.default_rng(0)
    lines = [
        f"{side} {side}{rng.integers(20)} link-{side}"
        for side in ("left", "right")
        for _ in range(400)
    ]
    texts_df = documents(spark, [make_doc(*pair) for pair in enumerate(lines)]).select(
        "text"
    )
    classes = {
        bytes(word): class_id
        for word, _, class_id in learn_lexicon(
            texts_df, ClassModel(8, core_words=4)
        ).collect()
    }
    vocabulary = [None, *classes]
    bigram_counts = np.zeros((len(classes) + 1,) * 2)
    for line in lines:
        token_ids = [0, *map(vocabulary.index, line.encode().split()), 0]
        np.add.at(bigram_counts, (token_ids[:-1], token_ids[1:]), 1)

    def compute_log_likelihood(moves: dict) -> float:
        return log_likelihood(
            count_class_bigrams(
                bigram_counts, np.array([END, *(classes | moves).values()]), 8
            )
        )

    core_words = (b"left", b"right", b"link-left", b"link-right")
    assert (
        max(
            compute_log_likelihood({word: target})
            for word in core_words
            for target in range(RESERVED_CLASSES, 8)
        )
        < compute_log_likelihood({}) + 1e-2
    )


def test_transition_probabilities_use_witten_bell_interpolation():
    trigram_counts = (
        np.random.default_rng(2).integers(0, 4, (4, 4, 4))
        * (np.arange(4) != 2)[:, None]
    )

    def compute_probability(history: tuple[int, ...], next_class: int) -> float:
        counts = [
            trigram_counts[..., *history, class_id].sum() for class_id in range(4)
        ]
        if not history:
            return (counts[next_class] + (next_class < RESERVED_CLASSES)) / (
                sum(counts) + RESERVED_CLASSES
            )
        n_types = sum(count > 0 for count in counts)
        backoff_prob = compute_probability(history[1:], next_class)
        return (
            (counts[next_class] + n_types * backoff_prob) / (sum(counts) + n_types)
            if n_types
            else backoff_prob
        )

    assert transition_probabilities(trigram_counts).ravel() == pytest.approx(
        [
            compute_probability(trigram[:2], trigram[2])
            for trigram in np.ndindex(4, 4, 4)
        ]
    )


def test_exchange_clustering_converges_to_local_optimum():
    token_ids = np.random.default_rng(1).zipf(1.3, 4000) % 14
    bigram_counts = np.zeros((14, 14), int)
    np.add.at(bigram_counts, (token_ids, np.roll(token_ids, -1)), 1)

    def compute_log_likelihood(classes):
        class_bigrams = count_class_bigrams(bigram_counts, classes, 5)
        return sum(n * math.log(n) for n in class_bigrams.flat if n) - 2 * sum(
            n * math.log(n) for n in class_bigrams.sum(1) if n
        )

    assignments = exchange_classes(bigram_counts, 5, 50)
    for word in range(RESERVED_CLASSES, 14):
        for target in range(RESERVED_CLASSES, 5):
            assert (
                compute_log_likelihood(
                    np.where(np.arange(14) == word, target, assignments)
                )
                <= compute_log_likelihood(assignments) + 1e-2
            )


def test_handles_empty_training_set(spark):
    scored_df = score_texts(documents(spark, [make_doc(1, "two words")]), F.lit(False))
    assert collect_sorted_values(
        scored_df, "n_known", "train_tokens", "unigram_score", "perplexity"
    ) == [(0, 0, 0, pytest.approx(2))]
    assert score_texts(documents(spark, []), F.lit(True)).isEmpty()
