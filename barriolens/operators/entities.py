"""Named entity extraction for places, housing programmes, lenders and firms in free text.

The gazetteer is built from the data: source-provided fields and tags, and capitalised names that follow
a cue word. Matching is case- and accent-insensitive, and does not cross field, sentence or clause
boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.text import strip_accents, words
from barriolens.operators.phrases import find_phrases, drop_nested_matches

PLACE_KINDS = ("state", "municipality", "neighborhood")

# Placeholder values that sources use for an unspecified place.
PLACEHOLDERS = ("all", "unknown")

# Prefixes of lender and firm names.
LENDER_CUES = ("Banco", "Caja", "Financiera", "Hipotecaria", "Sofom")
FIRM_CUES = ("Constructora", "Desarrolladora", "Grupo", "Inmobiliaria", "Notaría")

# Cue words signalling that a place name follows, even if it is a lowercase common word such as 'centro'.
PLACE_CUES = ("barrio", "col", "colonia", "en", "fraccionamiento", "municipio", "zona")

# Matches a raw token and its trailing separators.
_WRITTEN_WORD = r"[\p{L}\p{N}][\p{L}\p{N}\u0301\u0303\u0308]*+[^\p{L}\p{N}]*+"

# Matches a sentence or clause boundary followed by another word.
_BREAK = r"[.,;:!?¡¿|\n][^\p{L}\p{N}]*+[\p{L}\p{N}]"


def normalized_tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words for name matching."""
    return words(strip_accents(F.lower(text)))


def name_key(text: Column | str) -> Column:
    """Return a name's normalized match key, or null for a blank name or placeholder."""
    key = F.array_join(normalized_tokens(text), " ")
    return F.get(F.array_except(F.array(key), F.lit(["", *PLACEHOLDERS])), 0)


def build_gazetteer(df: DataFrame, names_by_kind: Mapping[str, Column]) -> DataFrame:
    """Return one row per normalized name (``tokens``) with its most frequent ``kind`` and spelling (``entity``).

    ``names_by_kind`` maps each entity kind to an array column of names.
    """
    spelling_counts = (
        df.unpivot(
            [],
            [
                names.cast("array<string>").alias(kind)
                for kind, names in names_by_kind.items()
            ],
            "kind",
            "found",
        )
        .select("kind", F.explode_outer("found").alias("entity"))
        .groupBy("kind", "entity")
        .count()
    )
    # Unlike a filter, a generator is not pushed below the aggregation, so each spelling is normalized only once.
    keyed = spelling_counts.withColumn(
        "phrase", F.explode(F.array_compact(F.array(name_key("entity"))))
    )
    return (
        keyed.groupBy("phrase")
        .agg(F.min(F.struct(-F.col("count"), "kind", "entity")).alias("usual"))
        .selectExpr("split(phrase, ' ') AS tokens", "usual.kind", "usual.entity")
    )


def build_post_gazetteer(posts: DataFrame) -> DataFrame:
    """Build a gazetteer from the posts' place fields, tags and text."""

    def extract_prefixed_names(prefixes: tuple[str, ...]) -> Column:
        pattern = (
            rf"\b(?:{'|'.join(prefixes)})(?: (?:del? )?\p{{Lu}}[\p{{L}}\p{{M}}]++)++"
        )
        return F.regexp_extract_all(
            F.concat_ws("\n", "title", "content"), F.lit(pattern), 0
        )

    def get_tags(column: str) -> Column:
        return F.coalesce(column, F.array())

    # Financing tags also include payment methods, so keep only those with a lender prefix.
    lenders = F.filter(
        get_tags("financing_references"),
        lambda tag: tag.rlike(rf"(?i)^(?:{'|'.join(LENDER_CUES)}) "),
    )
    return build_gazetteer(
        posts,
        {
            **{kind: F.array(kind) for kind in PLACE_KINDS},
            "program": get_tags("housing_program_references"),
            "lender": F.concat(lenders, extract_prefixed_names(LENDER_CUES)),
            "firm": F.concat(
                get_tags("relevant_entities"), extract_prefixed_names(FIRM_CUES)
            ),
        },
    )


def find_names(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find all gazetteer matches in ``(id, text)`` rows, excluding those nested in a longer match.

    A match may contain no more clause boundaries than its canonical spelling. A single-word place needs two of three
    signals: a preceding cue word, an initial capital, and no common-noun continuation as in 'Centro de salud'.
    """
    raw_tokens = F.regexp_extract_all("text", F.lit(_WRITTEN_WORD), 0)
    matches = find_phrases(
        texts.select(
            "id", normalized_tokens("text").alias("tokens"), raw_tokens.alias("written")
        ),
        gazetteer,
        "array_join(slice(written, start + 1, length), '') AS spelling",
        "array_join(slice(written, start + 1, 3), '') AS onward",
        "get(tokens, start - 1) AS previous",
    )
    is_within_clause = F.regexp_count("spelling", F.lit(_BREAK)) <= F.regexp_count(
        "entity", F.lit(_BREAK)
    )
    place_signals = (
        F.col("previous").isin(*PLACE_CUES).eqNullSafe(True),
        F.col("spelling").rlike(r"^\p{Lu}"),
        ~F.col("onward").rlike(r"^[\p{L}\p{M}]+ de \p{Ll}"),
    )
    is_entity = (
        (F.col("length") > 1)
        | ~F.col("kind").isin(*PLACE_KINDS)
        | (sum(signal.cast("int") for signal in place_signals) > 1)
    )
    return drop_nested_matches(matches.filter(is_within_clause & is_entity)).select(
        "id", "start", "kind", "entity"
    )


def extract_entities(posts: DataFrame) -> DataFrame:
    """Return one row per post and entity in its title or content, with the mention count and first word position."""
    texts = posts.select("id", F.concat_ws("\n", "title", "content").alias("text"))
    matches = find_names(texts, build_post_gazetteer(posts))
    is_place = F.col("kind").isin(*PLACE_KINDS)
    return matches.groupBy(
        "id",
        F.when(is_place, "place").otherwise(F.col("kind")).alias("entity_type"),
        "entity",
        F.when(is_place, F.col("kind")).alias("place_level"),
    ).agg(F.count("*").alias("mentions"), (F.min("start") + 1).alias("first_word_no"))
