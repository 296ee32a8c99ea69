"""Test that the label model recovers known accuracies and the scorer agrees with held-out labels."""

import math
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from barriolens.llm.label_model import ABSTAIN, BAD, GOOD, PRIOR_VOTES, LabelModel
from barriolens.llm.quality import fit_quality_model, score_quality
from barriolens.llm.quality_signals import LABELLERS, Tokens
from barriolens.llm.queries import document_quality
from tests.llm.corpus import (
    make_doc,
    documents,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_stored_rows, collect_sorted_values

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda text: " ".join(f"{word}###" for word in text.split()),
    lambda text: " | ".join(text.split()),
    lambda text: " ".join(f"{word}!!" for word in text.upper().split()),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(20)),
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    coverage = np.array([0.5, 0.9, 0.7, 1.0, 1.0])
    y_true = (rng.random(40_000) < 0.7).astype(int)[:, None]
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, 1 - y_true)
    votes[rng.random((40_000, 5)) > coverage] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true[:, 0])
        > np.mean(majority == y_true[:, 0]) + 0.03
    )


def test_short_texts_in_clean_corpus_are_not_classified_as_bad():
    patterns = np.array([[GOOD] * 11, [GOOD] * 6 + [ABSTAIN] * 5])
    assert (
        LabelModel.fit(patterns, np.array([100_000, 300])).posterior(patterns).min()
        > 0.99
    )


def test_document_quality_agrees_with_manual_labels(spark, sample_dir):
    keep_by_id = dict(
        collect_sorted_values(document_quality(spark, sample_dir), "doc_id", "keep")
    )
    labels = read_stored_rows(sample_dir, "labels")
    assert len(keep_by_id) == len(read_stored_rows(sample_dir, "documents"))
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"]]) > 0.98
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        < 0.05
    )


def test_random_letters_and_shuffled_words_are_rejected(spark, sample_dir):
    model = fit_quality_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    rng = random.Random(0)
    good_ids = {
        row["doc_id"]
        for row in read_stored_rows(sample_dir, "labels")
        if row["quality"]
    }
    texts = [
        row["text"].split()
        for row in read_stored_rows(sample_dir, "documents")
        if row["doc_id"] in good_ids
    ]
    # Both variants are deliberately corrupted for the test.
    shuffled = [rng.sample(words, len(words)) for words in texts if len(words) > 50]
    random_letters = [
        ["".join(rng.choices(ascii_lowercase, k=len(word))) for word in words]
        for words in shuffled
    ]
    for corrupted, max_keep_rate in ((shuffled, 0.02), (random_letters, 0)):
        scored_df = score_quality(
            documents(spark, [make_doc(0, " ".join(words)) for words in corrupted]),
            model,
        )
        assert np.mean(collect_sorted_values(scored_df, "keep")) <= max_keep_rate


def reference_posteriors(votes: list[list[int]]) -> list[float]:
    def joint_likelihood(row: list[int], label: int) -> float:
        weights = [prob if label == GOOD else 1 - prob for prob in posteriors]
        likelihood = sum(weights) + 1
        for labeller, vote in enumerate(row):
            counts = [
                sum(
                    weight
                    for weight, other in zip(weights, votes)
                    if other[labeller] == v
                )
                for v in (BAD, GOOD)
            ]
            likelihood *= (
                1
                if vote == ABSTAIN
                else (counts[vote] + PRIOR_VOTES[label, vote]) / (sum(counts) + 1)
            )
        return likelihood

    posteriors = [0.25 ** row.count(BAD) for row in votes]
    for _ in range(60):
        posteriors = [
            joint_likelihood(row, GOOD)
            / (joint_likelihood(row, GOOD) + joint_likelihood(row, BAD))
            for row in votes
        ]
    return posteriors


def test_scorer_minimizes_loss_on_reference_posteriors(spark, monkeypatch):
    monkeypatch.setattr("barriolens.llm.quality.EXAMPLES_PER_DECOY", 1 << 60)
    texts = [
        (
            TEXT_CORRUPTIONS[n % 12](generate_text(n, 40))
            if n % 12 < 4
            else generate_text(n, 40)
        )
        for n in range(36)
    ]
    docs_df = documents(spark, [make_doc(*pair) for pair in enumerate(texts)])
    tokens = [Tokens(pa.array([t])) for t in texts]
    model = fit_quality_model(docs_df, regularization=0.1)
    labels = reference_posteriors(
        [
            [rule.votes(doc_tokens)[0] for rule in LABELLERS.values()]
            for doc_tokens in tokens
        ]
    )

    scores, gradient = [], 0.1 * model.weights
    for doc_tokens, label in zip(tokens, labels):
        buckets, word_count = (
            np.concatenate(doc_tokens.features(16)).tolist(),
            doc_tokens.counts[0],
        )
        scores.append(
            1
            / (
                1
                + math.exp(
                    -sum(model.weights[bucket] for bucket in buckets) / word_count
                )
            )
        )
        for bucket in buckets:
            gradient[bucket] += (scores[-1] - label) / word_count / len(texts)
    assert np.abs(gradient).max() < 1e-5
    assert [
        row[1]
        for row in collect_sorted_values(
            score_quality(docs_df, model), "doc_id", "quality_score"
        )
    ] == pytest.approx(scores)


def test_sampled_model_is_partition_invariant_and_scores_unseen_and_edge_case_texts(
    spark,
):
    texts = [
        (
            TEXT_CORRUPTIONS[n % 16](generate_text(n, 80))
            if n % 16 < 4
            else generate_text(n, 80)
        )
        for n in range(600)
    ]
    docs = [*(make_doc(*pair) for pair in enumerate(texts)), *make_edge_case_docs()]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, docs)), training_rows=300
    )
    assert np.array_equal(
        model.weights,
        fit_quality_model(documents(spark, docs[::-1], 1), training_rows=300).weights,
    )

    new_text = generate_text("new", 60, "es")
    unseen_docs = [
        make_doc(0, new_text),
        *(
            make_doc(-i, corrupt(new_text))
            for i, corrupt in enumerate(TEXT_CORRUPTIONS, 1)
        ),
        *make_edge_case_docs(),
    ]
    scored_rows = collect_rows(
        score_quality(with_conflicting_columns(documents(spark, unseen_docs)), model)
    )
    assert [row["text"] for row in scored_rows] == [row["text"] for row in unseen_docs]
    assert [row["keep"] for row in scored_rows[:9]] == [True, *[False] * 7, True]
    assert [row["quality_score"] for row in scored_rows[5:8]] == [0, 0, 0]


def test_empty_corpus(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert collect_sorted_values(
        score_quality(documents(spark, [make_doc(1, "word")]), model), "quality_score"
    ) == [0.5]
