"""Parse peso amounts and price bounds from Spanish text.

An amount is a number with a '$' prefix, a unit suffix, or both. A range is an amount or bare number followed by a
separator and an amount, as in 'de 2 a 3 millones'. Outside a range, an amount is a bound if a keyword precedes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriolens.functions.columns import lookup
from barriolens.schemas import MONEY

# Base-10 exponent for each amount unit.
UNIT_EXPONENTS = {
    "m": 6,
    "mdp": 6,
    "millón": 6,
    "millon": 6,
    "millones": 6,
    "k": 3,
    "mil": 3,
    "pesos": 0,
    "mxn": 0,
}

# A unitless range start below this threshold inherits the unit of the range end, as in '$4-6M'.
UNIT_INHERITANCE_THRESHOLD = 1000


@dataclass(frozen=True)
class PriceBoundKeywords:
    """Keywords that mark the following amount as a lower or upper bound.

    A keyword up to three words after one of the ``negations`` sets no bound, and the price is flagged as unclear.
    """

    lower: tuple[str, ...] = ("desde", "a partir de", "mínimo")
    upper: tuple[str, ...] = ("hasta", "máximo")
    negations: tuple[str, ...] = ()


_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NUMBER = _WORD_START + r"(?>\d{1,3}(?:,\d{3})+(?!\d)|\d+)(?:\.\d+)?+"
_UNIT = f"(?:{'|'.join(UNIT_EXPONENTS)}){_WORD_END}"
_IS_AMOUNT = rf"(?=\$|{_NUMBER} ?{_UNIT})"

# Captures a number and its optional unit. Only an amount can take an additional 'pesos' suffix.
_AMOUNT = (
    rf"(?:\$ ?)?({_NUMBER})(?: ?({_UNIT}))?(?: ?{_WORD_START}(?:de )?pesos{_WORD_END})?"
)
_RANGE_SEPARATOR = f" ?(?:{_WORD_START}(?:a|y|hasta){_WORD_END}|[-–]) ?"
_NEGATION, _CUE, _FIRST_NUMBER, _FIRST_UNIT, _LAST_NUMBER, _LAST_UNIT = range(1, 7)


def with_price_bounds(
    df: DataFrame, text: Column, keywords: PriceBoundKeywords = PriceBoundKeywords()
) -> DataFrame:
    """Add ``min_price`` and ``max_price`` from the first lower and upper bounds in lowercase, single-spaced text.

    Bounds are exact to the cent, and null if missing or on overflow. ``price_unclear`` flags text that contains
    an amount that is not a bound, or a minimum greater than its maximum.
    """
    negation_pattern = (
        rf"((?:{'|'.join(keywords.negations) or '(?!)'}) (?:\p{{L}}+ ){{0,3}}?)??"
    )
    keyword_pattern = f"{_WORD_START}{negation_pattern}({'|'.join((*keywords.lower, *keywords.upper))}){_WORD_END} ?"
    # Also match bare numbers so that the regex search does not resume in the middle of one.
    pattern = f"(?:{keyword_pattern})?(?:{_AMOUNT}{_RANGE_SEPARATOR})?{_IS_AMOUNT}{_AMOUNT}|{_NUMBER}"

    def parse_phrase(phrase: Column) -> Column:
        def extract(group: int) -> Column:
            return F.regexp_extract(phrase, pattern, group)

        def get_number(group: int) -> Column:
            return F.replace(extract(group), F.lit(","))

        def to_pesos(number: Column, unit: Column) -> Column:
            exponent = F.coalesce(lookup(UNIT_EXPONENTS, unit), F.lit(0))
            return F.concat(number, F.lit("e"), exponent).try_cast(MONEY)

        is_range = extract(_FIRST_NUMBER) != ""
        last_amount = to_pesos(get_number(_LAST_NUMBER), extract(_LAST_UNIT))
        inherits_unit = (extract(_FIRST_UNIT) == "") & (
            get_number(_FIRST_NUMBER).try_cast("double") < UNIT_INHERITANCE_THRESHOLD
        )
        first_amount = to_pesos(
            get_number(_FIRST_NUMBER),
            F.when(inherits_unit, extract(_LAST_UNIT)).otherwise(extract(_FIRST_UNIT)),
        )
        not_negated = extract(_NEGATION) == ""
        return F.struct(
            (not_negated & (is_range | extract(_CUE).isin(*keywords.lower))).alias(
                "has_low"
            ),
            F.when(is_range, first_amount).otherwise(last_amount).alias("low"),
            (not_negated & (is_range | extract(_CUE).isin(*keywords.upper))).alias(
                "has_high"
            ),
            last_amount.alias("high"),
            (extract(_LAST_NUMBER) != "").alias("has_amount"),
        )

    phrases_df = df.withColumn(
        "_phrases",
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), parse_phrase),
    )
    bounds_df = phrases_df.selectExpr(
        "*",
        "get(filter(_phrases, phrase -> phrase.has_low), 0).low AS min_price",
        "get(filter(_phrases, phrase -> phrase.has_high), 0).high AS max_price",
    )
    has_ambiguous_amount = "exists(_phrases, phrase -> phrase.has_amount AND NOT (phrase.has_low OR phrase.has_high))"
    return bounds_df.selectExpr(
        "* EXCEPT (_phrases)",
        f"{has_ambiguous_amount} OR (min_price > max_price) IS TRUE AS price_unclear",
    )
