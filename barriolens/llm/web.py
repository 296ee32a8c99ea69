"""Column expressions for parsing HTML pages and URLs. Null input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unclosed scripts, styles and comments extend to the end of the page.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>|&#?\w++;"

# Patterns for a page's language declaration, in order of precedence.
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)""",
)

# Second-level labels that form a public suffix with a country-code TLD, as in co.uk.
_REGISTRY_LABELS = "ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org"


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def visible_text(html: Column) -> Column:
    """Replace every tag, script, style, comment and character reference with a space."""
    return F.regexp_replace(html, _MARKUP, " ")


def declared_language(html: Column) -> Column:
    return F.coalesce(*(_extract_or_null(html, pattern) for pattern in _DECLARATIONS))


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as 'pt-BR', or null if the tag is invalid."""
    return F.lower(_extract_or_null(tag, r"^\s*([A-Za-z]{2,3})(?:[-_]|\s*$)"))


def host_of(address: Column) -> Column:
    """Extract the lowercase host from a URL. The scheme is optional."""
    return F.lower(
        _extract_or_null(
            address,
            r"^\s*+(?:(?:[A-Za-z][\w+.-]*:)?//)?+(?:[^/?#@\s]*@)?+([^/?#:\s]*[^/?#:\s.])",
        )
    )


def suffix_of(host: Column) -> Column:
    """Extract the top-level domain (TLD), or null for a single-label host or an IP address."""
    return _extract_or_null(host, r"\.([a-z][\w-]*)$")


def domain_of(host: Column) -> Column:
    """Extract the registered domain, falling back to the host itself if it has no TLD."""
    return F.coalesce(
        _extract_or_null(
            host,
            rf"(?:^|\.)([^.]+\.(?:(?:{_REGISTRY_LABELS})\.[a-z]{{2}}|[a-z][\w-]*))$",
        ),
        host,
    )
