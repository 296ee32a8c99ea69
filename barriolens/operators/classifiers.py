"""Train a classifier on source-provided labels and predict a label for every post.

The model is naive Bayes over discriminative terms. Training takes one aggregation and scoring takes
one join. Weights are integers, so results do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import lookup
from barriolens.functions.numbers import ratio
from barriolens.functions.posts import post_text
from barriolens.functions.text import normalize_label, words
from barriolens.operators.joins import join_skew_aware
from barriolens.runtime import checkpoint, checkpoint_and_measure

# Mappings from source labels to model classes.
INTENT_CLASSES = {
    "compra": "buy",
    "venta": "sell",
    "renta": "rent",
    "financiamiento": "finance",
    "legal": "legal",
}
SENTIMENT_CLASSES = {
    "neutral": "neutral",
    "positive": "positive",
    "negative": "negative",
}

# Labelled posts whose id is divisible by this value are held out for evaluation.
HOLD_OUT_DIVISOR = 5

# Per-class chi-square threshold for feature selection; one term in hundreds reaches it by chance.
# The top MIN_TERMS terms are always selected, so very small training sets still yield features.
MIN_CHI_SQUARE_PER_CLASS = 4
MIN_TERMS = 50

# Smoothing pseudo-count: each class gains this many posts containing every term at its overall rate.
SMOOTHING_POSTS = 10

WEIGHT_UNIT = 1e-6

# Naive Bayes is overconfident, so scores are divided by the temperature that best fits the training set.
TEMPERATURES = (1, 2, 3, 5, 8, 12, 20, 32, 50)

MODEL_DESCRIPTION = (
    "Bernoulli naive Bayes on the words and word pairs of title and content that pass a chi-square test, "
    "calibrated by temperature scaling"
)

_IS_TRAINING = "label IS NOT NULL AND NOT held_out"


def classify(
    posts: DataFrame, label_column: str, classes: Mapping[str, str]
) -> DataFrame:
    """Return each post's source ``label``, ``held_out`` flag, ``predicted`` class and ``confidence``."""
    labelled = posts.select(
        "id",
        "title",
        "content",
        lookup(classes, normalize_label(label_column)).alias("label"),
    )
    labelled = labelled.withColumn(
        "held_out", F.col("label").isNotNull() & (F.col("id") % HOLD_OUT_DIVISOR == 0)
    )
    class_sizes = dict(
        sorted(
            labelled.filter(_IS_TRAINING).groupBy("label").count().take(len(classes))
        )
    )
    if len(class_sizes) < 2:
        default_prediction = F.lit([*class_sizes, *classes.values()][0]).alias(
            "predicted"
        )
        return labelled.select(
            "id",
            "label",
            "held_out",
            default_prediction,
            F.lit(1 / len(classes)).alias("confidence"),
        )

    class_names = list(class_sizes)
    scored = checkpoint(_score_posts(labelled, class_sizes))
    temperature = _best_temperature(scored.filter(_IS_TRAINING), class_names)
    max_score = F.greatest(*class_names)
    return scored.select(
        "id",
        "label",
        "held_out",
        F.coalesce(
            *(F.when(F.col(name) == max_score, name) for name in class_names)
        ).alias("predicted"),
        F.exp(_log_softmax(max_score, class_names, temperature)).alias("confidence"),
    )


def _terms(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct hashed unigram or bigram. Posts without words get a null term."""
    unigrams_sql = "transform(words, word -> xxhash64(word))"
    bigrams_sql = (
        "transform(words, (word, place) -> xxhash64(word, ' ', get(words, place + 1)))"
    )
    return posts.withColumn("words", words(post_text())).selectExpr(
        "id",
        "label",
        "held_out",
        f"explode_outer(array_union({unigrams_sql}, {bigrams_sql})) AS term",
    )


def _fit_term_weights(
    training_posts: DataFrame, class_sizes: Mapping[str, int]
) -> DataFrame:
    """Return selected terms with per-class log probabilities of presence (``having``) and absence (``lacking``)."""
    per_class_counts = [
        F.count_if(F.col("label") == name).alias(name) for name in class_sizes
    ]
    overall_rate = (F.count("*") / sum(class_sizes.values())).alias("rate")
    term_counts = (
        _terms(training_posts)
        .dropna()
        .groupBy("term")
        .agg(*per_class_counts, overall_rate)
    )
    rate = F.col("rate")
    deviations = sum(
        (F.col(name) - rate * size) ** 2 / size for name, size in class_sizes.items()
    )
    term_probs = {
        name: (F.col(name) + rate * SMOOTHING_POSTS) / (size + SMOOTHING_POSTS)
        for name, size in class_sizes.items()
    }

    def to_log_weight(prob: Column) -> Column:
        return F.round(F.log(prob) / WEIGHT_UNIT).cast("long")

    term_stats = checkpoint(
        term_counts.filter(rate < 1).withColumn(
            "chi_square", deviations / (rate * (1 - rate))
        )
    )
    is_significant = F.col("chi_square") >= MIN_CHI_SQUARE_PER_CLASS * len(class_sizes)
    return (
        term_stats.filter(is_significant)
        .union(
            term_stats.orderBy(F.desc("chi_square"), "term")
            .limit(MIN_TERMS)
            .filter(~is_significant)
        )
        .select(
            "term",
            F.struct(
                *(to_log_weight(prob).alias(name) for name, prob in term_probs.items())
            ).alias("having"),
            F.struct(
                *(
                    to_log_weight(1 - prob).alias(name)
                    for name, prob in term_probs.items()
                )
            ).alias("lacking"),
        )
    )


def _score_posts(labelled: DataFrame, class_sizes: Mapping[str, int]) -> DataFrame:
    """Compute each post's per-class log-likelihood: an all-terms-absent baseline, adjusted for the terms present."""
    weights, absence_totals = checkpoint_and_measure(
        _fit_term_weights(labelled.filter(_IS_TRAINING), class_sizes),
        **{name: F.sum(f"lacking.{name}") for name in class_sizes},
    )

    def score_class(name: str) -> Column:
        baseline = round(math.log(class_sizes[name]) / WEIGHT_UNIT) + (
            absence_totals[name] or 0
        )
        return baseline + F.coalesce(
            F.sum(F.col(f"having.{name}") - F.col(f"lacking.{name}")), F.lit(0)
        )

    weighted_terms = join_skew_aware(
        _terms(labelled), weights, ["term"], "left", salt="id"
    )
    return weighted_terms.groupBy("id", "label", "held_out").agg(
        *(score_class(name).alias(name) for name in class_sizes)
    )


def _best_temperature(training_scores: DataFrame, class_names: Sequence[str]) -> int:
    """Return the temperature that maximizes the log-likelihood of the training labels."""
    label_score = F.coalesce(
        *(F.when(F.col("label") == name, F.col(name)) for name in class_names)
    )
    log_likelihoods = training_scores.agg(
        *(
            F.sum(_log_softmax(label_score, class_names, temperature))
            for temperature in TEMPERATURES
        )
    ).first()
    return TEMPERATURES[log_likelihoods.index(max(log_likelihoods))]


def _log_softmax(score: Column, class_names: Sequence[str], temperature: int) -> Column:
    """Compute the temperature-scaled log-softmax of ``score`` over all class scores."""
    max_score_sql = f"greatest({', '.join(class_names)})"
    scale = WEIGHT_UNIT / temperature
    sum_exp_sql = " + ".join(
        f"exp(({name} - {max_score_sql}) * {scale}D)" for name in class_names
    )
    return (score - F.expr(max_score_sql)) * scale - F.expr(f"ln({sum_exp_sql})")


def model_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the model description, held-out accuracy and majority-class baseline."""
    label_counts = (
        predictions.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            F.expr("count_if(NOT held_out) AS trained"),
            F.expr("count_if(held_out) AS tested"),
            F.expr("count_if(held_out AND predicted = label) AS correct"),
        )
    )
    return label_counts.agg(
        F.lit(MODEL_DESCRIPTION).alias("model"),
        F.sum("trained").alias("training_posts"),
        F.sum("tested").alias("held_out_posts"),
        ratio(F.sum("correct"), F.sum("tested")).alias("accuracy"),
        ratio(F.max("tested"), F.sum("tested")).alias("commonest_label_share"),
    ).fillna(0, ["training_posts", "held_out_posts"])
