"""Column expressions for listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barriolens.functions.dates import day_of
from barriolens.functions.text import normalize_label, or_empty

# Price bands in pesos: (label, inclusive lower bound, exclusive upper bound).
PRICE_BANDS = (
    ("<2M", 0, 2_000_000),
    ("2M-5M", 2_000_000, 5_000_000),
    ("5M-10M", 5_000_000, 10_000_000),
    ("10M-20M", 10_000_000, 20_000_000),
    ("20M+", 20_000_000, None),
)

# Legal statuses that still require review.
UNREVIEWED_STATUSES = ("", "manual_review", "pending", "unknown")

# Listing statuses for completed sales and new builds.
SOLD_STATUSES = ("sold", "vendido")
NEW_BUILD_STATUSES = ("nuevo", "new")


def price_band() -> Column:
    """Return the label of the first band whose upper bound exceeds the price. Null prices fall into the last band."""
    *bounded_bands, (top_label, _, _) = PRICE_BANDS
    return F.coalesce(
        *(F.when(F.col("price") < upper, label) for label, _, upper in bounded_bands),
        F.lit(top_label),
    )


def needs_legal_review() -> Column:
    return F.lower(F.trim(or_empty("legal_status"))).isin(*UNREVIEWED_STATUSES)


def low_confidence() -> Column:
    """Return true for records awaiting manual review, whose alerts need verification."""
    return F.col("legal_status").eqNullSafe("manual_review")


def status_label() -> Column:
    return normalize_label(or_empty("listing_status"))


def listing_text() -> Column:
    """Return the lowercased title and description, joined by a space, for keyword search."""
    return F.lower(F.concat(or_empty("title"), F.lit(" "), or_empty("description")))


def has_valid_coordinates() -> Column:
    """Return true for in-range coordinates other than (0, 0), which sources use as a placeholder for 'unknown'."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def days_listed() -> Column:
    """Return the calendar days from ``created_at`` to ``last_seen_at``; null if unknown or negative."""
    days = F.datediff(day_of("last_seen_at"), day_of("created_at"))
    return F.when(days >= 0, days)


def positive_price() -> Column:
    """Return the price if positive, otherwise null. Load jobs store missing prices as 0."""
    return F.when(F.col("price") > 0, F.col("price"))
