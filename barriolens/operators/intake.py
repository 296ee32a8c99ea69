"""Extraction of places, property types and price bounds from brokers' questions.

Questions have the columns ``question_id``, ``question`` and ``asker_municipality``. Known places come from listings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.amounts import PriceBoundKeywords, with_price_bounds
from barriolens.functions.text import (
    WORD,
    normalize_name,
    has_text,
    match_lexicon,
    collapse_whitespace,
    words,
)
from barriolens.operators.joins import join_skew_aware
from barriolens.operators.phrases import find_phrases, drop_nested_matches
from barriolens.runtime import checkpoint

# Keywords that identify each property type in a question.
PROPERTY_WORDS = {
    "house": ("casa", "casas"),
    "apartment": ("departamento", "departamentos", "depa", "depas"),
    "lot": ("terreno", "terrenos", "lote", "lotes"),
    "loft": ("loft", "lofts"),
    "penthouse": ("penthouse", "penthouses"),
    "commercial": ("local", "locales"),
}


def parse_questions(questions: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per non-blank question, zone and property type, with exact price bounds.

    Uses the municipalities mentioned in the question, falling back to the asker's own. Each yields one zone per
    mentioned colonia within it, or a single zone with a null colonia if there are none. ``place_found`` is true if
    the municipality or colonia was mentioned. Place names are trimmed, lower-cased and single-spaced for both
    matching and output.
    """
    levels = ("municipality", "colonia")
    raw_places = listings.select(*levels).distinct()
    places = checkpoint(
        raw_places.select(
            *(normalize_name(level).alias(level) for level in levels)
        ).distinct()
    )
    tagged = with_named_places(questions, places, levels, F.lower).withColumn(
        "home", normalize_name("asker_municipality")
    )
    return with_search_criteria(explode_zones(tagged, places)).select(
        "question_id",
        *levels,
        "property_type",
        "min_price",
        "max_price",
        "place_found",
        "price_unclear",
    )


def with_named_places(
    questions: DataFrame,
    places: DataFrame,
    levels: Sequence[str],
    normalize: Callable[[Column], Column],
) -> DataFrame:
    """Drop blank questions and add a ``named_<level>`` array of the places mentioned at each level.

    A match must align with word boundaries and not be nested in a longer match. Single-word colonias must be
    capitalized. ``normalize`` converts a question token to the form used in ``places``.
    """

    def tokenize(text: Column | str) -> Column:
        return F.regexp_extract_all(text, F.lit(f"(?s){WORD}|."), 0)

    non_blank = questions.filter(has_text("question"))
    texts = non_blank.select(
        F.col("question_id").alias("id"),
        tokenize(collapse_whitespace("question")).alias("written"),
    )
    names = (
        places.unpivot([], list(levels), "level", "name")
        .dropna()
        .distinct()
        .withColumn("tokens", tokenize("name"))
    )
    matches = find_phrases(
        texts.withColumn("tokens", F.transform("written", normalize)),
        names,
        "written[start] AS opening",
    )
    is_place_name = (
        (F.col("level") != "colonia")
        | (F.size(words("name")) != 1)
        | F.col("opening").rlike(r"^\p{Lu}")
    )
    aggregates = {
        f"named_{level}": F.collect_set(F.when(F.col("level") == level, F.col("name")))
        for level in levels
    }
    grouped = (
        drop_nested_matches(matches)
        .filter(is_place_name)
        .groupBy(F.col("id").alias("question_id"))
    )
    joined = non_blank.join(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())),
        "question_id",
        "left",
    )
    return checkpoint(
        joined.withColumns({name: F.coalesce(name, F.array()) for name in aggregates})
    )


def explode_zones(questions: DataFrame, places: DataFrame) -> DataFrame:
    """Explode ``with_named_places`` output into one row per question, ``municipality`` and ``colonia``.

    The input must also have a ``home`` column with the asker's municipality, used when none is mentioned.
    """
    has_municipality = F.size("named_municipality") > 0
    municipalities = F.when(has_municipality, F.col("named_municipality")).otherwise(
        F.array("home")
    )
    candidates = questions.select(
        "*", F.explode(municipalities).alias("municipality")
    ).withColumn("colonia", F.explode_outer("named_colonia"))
    known_zones = (
        places.select("municipality", "colonia", F.lit(True).alias("is_placed"))
        .dropna()
        .distinct()
    )
    return (
        join_skew_aware(
            candidates,
            known_zones,
            ["municipality", "colonia"],
            "left",
            salt="question_id",
        )
        .groupBy(*questions.columns, "municipality")
        .agg(F.expr("collect_list(colonia) FILTER (WHERE is_placed) AS colonias"))
        .select(
            *questions.columns,
            "municipality",
            F.explode_outer("colonias").alias("colonia"),
        )
        .withColumn("place_found", has_municipality | F.col("colonia").isNotNull())
    )


def with_search_criteria(
    questions: DataFrame, price_keywords: PriceBoundKeywords = PriceBoundKeywords()
) -> DataFrame:
    """Add price bounds and explode into one row per requested ``property_type``, null if none is requested."""
    text = normalize_name("question")
    with_bounds = with_price_bounds(questions, text, price_keywords)
    return with_bounds.withColumn(
        "property_type", F.explode_outer(match_lexicon(text, PROPERTY_WORDS))
    )
