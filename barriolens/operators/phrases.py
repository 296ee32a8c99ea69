"""Phrase matching over tokenised texts, for any number of phrases of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barriolens.operators.joins import (
    MAX_CONFIG_TABLE_BYTES,
    join_skew_aware,
    broadcast_if_small,
)
from barriolens.runtime import checkpoint

_FIRST_TOKEN_SLOTS = 1 << 16


def find_phrases(
    texts_df: DataFrame, phrases_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Find every occurrence of a phrase's ``tokens`` within a text's ``tokens``.

    Returns the text's ``id``, the 0-based ``start``, the ``length``, the phrase's columns, and ``extra_exprs``,
    which are SQL expressions over the text's columns, ``start`` and ``length``. N-grams are only built where
    a phrase of that length could start, which keeps the join input small.
    """
    phrases_df = checkpoint(phrases_df)
    bucket_expr = f"pmod(xxhash64(token), {_FIRST_TOKEN_SLOTS}) AS slot"
    # One row per first-token hash bucket and phrase length, regardless of the number of phrases.
    prefilter_df = (
        phrases_df.selectExpr("tokens", "tokens[0] AS token")
        .selectExpr(bucket_expr, "size(tokens) AS length")
        .distinct()
    )
    ngrams_df = (
        texts_df.selectExpr("*", "posexplode_outer(tokens) AS (start, token)")
        .selectExpr("*", bucket_expr)
        .join(broadcast_if_small(prefilter_df, MAX_CONFIG_TABLE_BYTES), "slot")
        .filter("start + length <= size(tokens)")
        .selectExpr(
            "id",
            "start",
            "length",
            "slice(tokens, start + 1, length) AS tokens",
            *extra_exprs,
        )
    )
    return join_skew_aware(ngrams_df, phrases_df, ["tokens"], salt="id")


def drop_nested_matches(matches_df: DataFrame) -> DataFrame:
    """Drop ``find_phrases`` matches contained in a longer match. Each window partition holds one text's matches."""
    sort_key = F.expr("shiftleft(bigint(start), 32) - length")
    end = F.col("start") + F.col("length")
    preceding_window = (
        Window.partitionBy("id")
        .orderBy(sort_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = matches_df.withColumn("covered_to", F.max(end).over(preceding_window))
    return coverage_df.filter(
        F.col("covered_to").isNull() | (end > F.col("covered_to"))
    ).drop("covered_to")
