"""A document quality classifier trained with weak supervision.

Heuristic labellers vote on every document. A label model estimates their accuracies from their agreement and
converts the votes into the probability that a document is good. These soft labels train a logistic regression on
hashed features, which also scores documents on which the labellers abstain or disagree.

The classifier only learns defects seen in training, so corrupted copies of some examples are added as negatives.
"""

from __future__ import annotations

import random
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriolens.llm import arrays
from barriolens.llm.frames import (
    count_cells,
    map_chunks,
    map_texts,
    row_key,
    expand_struct,
)
from barriolens.llm.label_model import LabelModel, logistic
from barriolens.llm.quality_signals import LABELLERS, Labeller, Tokens, is_gibberish

# Vote patterns are counted in a dense array of 3 ** len(labellers) cells.
MAX_LABELLERS = 14

ROWS_PER_SHARD = 2000
GRADIENT_STEPS = 200

# One in this many examples also yields a negative sample with shuffled words, and another one with random letters.
EXAMPLES_PER_DECOY = 32


@dataclass(frozen=True)
class QualityModel:
    """The classifier's ``weights`` by feature bucket, and each labeller's estimated accuracy."""

    weights: np.ndarray
    accuracies: Mapping[str, float]


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    *,
    training_rows: int = 20_000,
    feature_bits: int = 16,
    regularization: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model to the votes on all documents, and the classifier to about ``training_rows`` of them.

    Rows are sampled and sharded by a hash of id and text. Each shard is fitted in its own task, and
    the weights are averaged, so the model does not depend on how the documents are partitioned.

    Texts are never truncated. Null and blank texts are ignored. Duplicate rows all count towards the votes but are
    deduplicated in the sample. If the input has no words, the weights are 0 and the model scores every text 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be from 1 to {MAX_LABELLERS} labellers.")
    hashed_df = docs.select(
        F.col(text_column).alias("text"),
        F.xxhash64(row_key(id_column, text_column)).alias("draw"),
    )
    shape = (3,) * len(labellers)

    def encode_vote_patterns(batch: pa.RecordBatch) -> np.ndarray:
        tokens = Tokens(batch["text"])
        return np.ravel_multi_index(_votes(tokens, labellers).T, shape)[
            tokens.counts > 0
        ]

    pattern_counts = count_cells(hashed_df.select("text"), encode_vote_patterns, shape)
    label_model = LabelModel.fit(
        np.argwhere(pattern_counts), pattern_counts[pattern_counts > 0]
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))

    sample_df = hashed_df.filter(
        F.pmod("draw", F.lit(max(1, int(pattern_counts.sum())))) < training_rows
    )
    examples = map_chunks(
        sample_df,
        partial(
            _build_training_examples,
            labellers=labellers,
            label_model=label_model,
            bits=feature_bits,
        ),
        "draw long, good double, buckets array<int>, shares array<float>",
    )
    num_shards = 1 + min(training_rows, int(pattern_counts.sum())) // ROWS_PER_SHARD
    examples = examples.filter("size(buckets) > 0").dropDuplicates(["draw"])
    return QualityModel(
        _fit_averaged_weights(examples, num_shards, 1 << feature_bits, regularization),
        accuracies,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality_score``, the probability that a text is good, and ``keep``, whether it meets the threshold.

    Existing columns with these names are overwritten; other columns and all rows are preserved. No shuffle is
    needed. A score depends only on the row's full text. A null or blank text scores 0.
    """
    weights = model.weights
    bits = len(model.weights).bit_length() - 1

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        margins = tokens.mean(
            sum(weights[buckets] for buckets in tokens.features(bits))
        )
        scores = logistic(margins) * (tokens.counts > 0)
        return arrays.struct_array(quality_score=scores, keep=scores >= threshold)

    return expand_struct(
        docs,
        map_texts(
            score_batch, F.col(text_column), "quality_score double, keep boolean"
        ),
    )


def _votes(tokens: Tokens, labellers: Mapping[str, Labeller]) -> np.ndarray:
    return np.column_stack([labeller.votes(tokens) for labeller in labellers.values()])


def _build_training_examples(
    batch: pa.RecordBatch,
    labellers: Mapping[str, Labeller],
    label_model: LabelModel,
    bits: int,
) -> pa.RecordBatch:
    """Compute each text's soft label and the fraction of its words in each feature bucket.

    Synthetic negative samples are included only if detected as gibberish, which very short ones never are.
    """
    num_original = len(batch)
    batch = pa.concat_batches([batch, _generate_negative_samples(batch)])
    tokens = Tokens(batch["text"])
    is_original = np.arange(len(batch)) < num_original
    text_indices = arrays.run_indices(tokens.counts) << bits
    packed_keys, counts = np.unique(
        [text_indices | buckets for buckets in tokens.features(bits)],
        return_counts=True,
    )
    text_indices, buckets = np.divmod(packed_keys, 1 << bits)
    offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "draw": batch["draw"],
            "good": label_model.posterior(_votes(tokens, labellers)) * is_original,
            "buckets": arrays.list_array(buckets.astype(np.int32), offsets),
            "shares": arrays.list_array(
                (counts / tokens.counts[text_indices]).astype(np.float32), offsets
            ),
        }
    ).filter(is_original | is_gibberish(tokens))


def _generate_negative_samples(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return corrupted copies of some texts. Each text's ``draw`` hash seeds both its selection and its corruption."""
    negatives = []
    for text, seed in zip(batch["text"], batch["draw"].to_pylist()):
        rng = random.Random(seed)
        if text.is_valid and (corruption_type := rng.randrange(EXAMPLES_PER_DECOY)) < 2:
            words = text.as_py().split()
            if corruption_type:
                words = [
                    re.sub(r"[^\W\d]", lambda _: rng.choice(ascii_lowercase), word)
                    for word in words
                ]
            negatives.append(
                {"text": " ".join(rng.sample(words, len(words))), "draw": ~seed}
            )
    return pa.RecordBatch.from_pylist(negatives, batch.schema)


def _fit_averaged_weights(
    examples: DataFrame, num_shards: int, num_buckets: int, regularization: float
) -> np.ndarray:
    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(
            shard.sort_by("draw").combine_chunks().to_batches()[0],
            num_buckets,
            regularization,
        )
        return pa.table({"rows": [len(shard)], "weights": [weights.tobytes()]})

    sharded_df = examples.withColumn(
        "shard", F.pmod(F.xxhash64("draw"), F.lit(num_shards))
    )
    shard_models = sorted(
        sharded_df.groupBy("shard")
        .applyInArrow(fit, "rows long, weights binary")
        .collect()
    )
    weighted_sum = sum(
        (model.rows * np.frombuffer(model.weights) for model in shard_models),
        np.zeros(num_buckets),
    )
    return weighted_sum / max(1, sum(model.rows for model in shard_models))


def _fit_shard(
    examples: pa.RecordBatch, num_buckets: int, regularization: float
) -> np.ndarray:
    """Minimise the cross-entropy with the soft labels by Nesterov accelerated gradient descent.

    The values in each feature family sum to 1, so the model needs no separate bias term.
    """
    labels = examples["good"].to_numpy()
    lengths = examples["buckets"].value_lengths().to_numpy()
    indices = examples["buckets"].flatten().to_numpy().astype(np.intp)
    values = examples["shares"].flatten().to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    curvature = (
        arrays.reduce_runs(values**2, offsets, np.float64).mean() / 4 + regularization
    )
    weights = lookahead = np.zeros(num_buckets)
    for step in range(GRADIENT_STEPS):
        errors = (
            logistic(
                arrays.reduce_runs(lookahead[indices] * values, offsets, np.float64)
            )
            - labels
        )
        gradient = np.bincount(
            indices, np.repeat(errors, lengths) * values, num_buckets
        ) / len(labels)
        prev_weights = weights
        weights = lookahead - (gradient + regularization * lookahead) / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
