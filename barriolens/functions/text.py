"""Text expressions. Unless noted otherwise, functions are accent-sensitive and apply no Unicode normalization."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from barriolens.functions.columns import any_of, column, lookup

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word is a maximal run of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"
OUTSIDE_WORD = r"[^\p{L}\p{N}]"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def first_non_empty(*cols: Column | str, default: str | None = None) -> Column:
    """Return the first value in ``cols`` that is neither null nor '', falling back to ``default``."""
    return F.coalesce(
        *(F.when(text != "", text) for text in map(column, cols)), F.lit(default)
    )


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison."""
    return F.lower(trimmed(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and replace each run of whitespace with a single space."""
    return F.regexp_replace(trimmed(text), f"[{WHITE_SPACE}]+", " ")


def normalize_name(text: Column | str) -> Column:
    """Lowercase a user-entered name and collapse its whitespace for comparison; null if blank."""
    return F.nullif(F.lower(collapse_whitespace(text)), F.lit(""))


def has_text(*col_names: str) -> Column:
    """Return true if every named column contains a non-whitespace character; never null."""
    # Fast path: most values start with a visible ASCII character, which a comparison detects without a string copy.
    predicate_template = "{0} IS NOT NULL AND ({0} >= '!' AND {0} < '~' OR trim(LEADING '{1}' FROM {0}) <> '')"
    return F.expr(
        " AND ".join(predicate_template.format(name, WHITE_SPACE) for name in col_names)
    )


def equals_ignoring_case(text: Column | str, expected: str) -> Column:
    return F.lower(text) == expected.lower()


def words(text: Column | str) -> Column:
    """Tokenize the text into words, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def character_ngrams(text: Column | str, length: int) -> Column:
    """Extract the distinct character n-grams of size ``length`` in a single pass, regardless of text length."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length:d}}}))."), 1)
    )


def has_phrase(text: Column | str, phrases: Iterable[str]) -> Column:
    """Return true if any of ``phrases`` is a literal substring of the text, ignoring word boundaries."""
    return any_of(column(text).contains(phrase) for phrase in phrases)


def match_lexicon(text: Column | str, lexicon: Mapping[str, Iterable[str]]) -> Column:
    """Return the labels with a whole-word match in the text, in lexicon order. The text is scanned once."""
    label_by_word = {
        word: label for label, keywords in lexicon.items() for word in keywords
    }
    alternation = "|".join(rf"\Q{word}\E" for word in label_by_word)
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?:^|{OUTSIDE_WORD})({alternation})(?!{WORD})"), 1
    )
    return F.array_intersect(
        F.lit(list(lexicon)),
        F.transform(matches, lambda word: lookup(label_by_word, word)),
    )


def strip_accents(lower_text: Column | str) -> Column:
    """Remove precomposed and combining accents from lowercase Spanish text."""
    return F.translate(lower_text, "áéíóúüñ\u0301\u0303\u0308", "aeiouun")
