"""Build report and export names that reflect the applied filters."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

# Suffixes used to abbreviate round prices in names, largest unit first.
PRICE_UNITS = {"m": 1_000_000, "k": 1_000}


def slugify(text: str) -> str:
    """Convert text to lowercase ASCII words joined by '_': 'Sierra Añil' becomes 'sierra_anil'."""
    ascii_text = "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
    return "_".join(_tokenize_name(ascii_text))


def market_report_name(
    report: str, state: str | None, min_price: float | None, max_price: float | None
) -> str:
    """Build a report name such as 'market_dashboard_by_city' or 'market_dashboard_sierra_anil_3m_any_by_city'."""
    filter_parts = [
        slugify(state or "all states"),
        _abbreviate_price(min_price),
        _abbreviate_price(max_price),
    ]
    has_filters = any(value is not None for value in (state, min_price, max_price))
    return "_".join(
        ["market_dashboard", *(filter_parts if has_filters else []), "by", report]
    )


def export_name(prefix: str, filters: Mapping[str, str]) -> str:
    """Build '<prefix>-<location>-<period>' in lowercase, collapsing runs of characters outside a-z and 0-9 to '-'."""
    parts = (
        prefix,
        filters.get("location", "all locations"),
        filters.get("date_range", "current view"),
    )
    return "-".join(token for part in parts for token in _tokenize_name(part))


def _tokenize_name(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower()) or ["all"]


def _abbreviate_price(price: float | None) -> str:
    if price is None:
        return "any"
    for suffix, unit in PRICE_UNITS.items():
        quotient, remainder = divmod(price, unit)
        if quotient and not remainder:
            return f"{quotient:.0f}{suffix}"
    return slugify(repr(float(price)))
