"""Matching listings against a table of keywords of any size, without trying every keyword on every listing.

A keyword can only match a text that has every run of its literal characters. So each keyword is filed under one such
n-gram, its *anchor*: the one that the fewest listings have. The listings' n-grams are joined to the anchors, and only
the pairs that meet there are tested with LIKE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.listings import listing_text
from barriolens.functions.text import character_ngrams, trimmed
from barriolens.operators.alerts import keyword_pattern
from barriolens.operators.joins import (
    broadcast_if_small,
    checkpoint_and_check_size,
    join_salted,
)
from barriolens.runtime import checkpoint_and_measure

# A keyword's anchor has the greatest of these lengths that its literal runs allow. Each length in use costs a pass over
# the texts' characters, and a longer anchor lets fewer listings through. Without any literal, the anchor is ''.
ANCHOR_LENGTHS = (16, 12, 8, 6, 4, 3, 2, 1, 0)


def match_watchlist(listings: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per ``keyword`` and listing whose text has it, with the listing's ``id`` and ``source_name``.

    The rules are those of ``alerts.keyword_matches``: case is ignored, '_' stands for any character and '%' for any
    run, and a backslash is literal. Keywords are trimmed; null and blank ones are skipped, and repeats count once.
    """
    return (
        candidates(listings, keywords)
        .filter(_is_match())
        .select("keyword", "id", "source_name")
    )


def candidates(listings: DataFrame, keywords: DataFrame) -> DataFrame:
    """The pairs that are worth testing: each ``keyword`` and the listings whose ``text`` has its anchor."""
    # Behind a generator the text is lower-cased once, and not again for each length.
    texts = listings.select(
        "id", "source_name", F.explode(F.array(listing_text())).alias("text")
    )
    choices, lengths = _build_anchor_candidates(keywords)
    grams = texts.withColumn("gram", F.explode(_extract_ngrams(F.col("text"), lengths)))

    wanted = broadcast_if_small(choices.select("gram").distinct())
    spread = grams.join(wanted, "gram", "left_semi").groupBy("gram").count()
    rarest = F.min_by("gram", F.struct(F.coalesce("count", F.lit(0)), "gram")).alias(
        "gram"
    )
    anchors, are_few = checkpoint_and_check_size(
        choices.join(spread, "gram", "left").groupBy("keyword").agg(rarest)
    )
    if are_few:
        return grams.join(F.broadcast(anchors), "gram").drop("gram")
    pairs = join_salted(
        grams.select("id", "gram"), anchors, ["gram"], "inner", salt="id"
    )
    return texts.join(pairs.drop("gram"), "id")


def _build_anchor_candidates(keywords: DataFrame) -> tuple[DataFrame, list[int]]:
    """Every ``gram`` that a ``keyword`` could be filed under, and the lengths that occur among them."""
    usable = (
        keywords.select(trimmed("keyword").alias("keyword"))
        .filter("keyword <> ''")
        .distinct()
    )
    runs = F.split(F.lower("keyword"), "[%_]")
    longest = F.array_max(F.transform(runs, F.length))

    def grams_of(length: int) -> Column:
        return F.flatten(F.transform(runs, lambda run: _extract_ngrams(run, [length])))

    grams = F.coalesce(
        *(F.when(longest >= length, grams_of(length)) for length in ANCHOR_LENGTHS)
    )
    choices = usable.withColumn("gram", F.explode(F.array_distinct(grams)))
    choices, measured = checkpoint_and_measure(
        choices, lengths=F.expr("bit_or(shiftleft(1, length(gram)))")
    )
    return choices, [
        length for length in ANCHOR_LENGTHS if (measured["lengths"] or 1) >> length & 1
    ]


def _extract_ngrams(text: Column, lengths: Sequence[int]) -> Column:
    return F.concat(
        *(
            character_ngrams(text, length) if length else F.array(F.lit(""))
            for length in lengths
        )
    )


def _is_match() -> Column:
    """A pattern that comes from a column is compiled for each row, so plain keywords are simply looked for."""
    keyword, text = F.col("keyword"), F.col("text")
    has_wildcard = keyword.contains("%") | keyword.contains("_")
    return F.when(has_wildcard, F.like(text, keyword_pattern(keyword))).otherwise(
        text.contains(F.lower(keyword))
    )
