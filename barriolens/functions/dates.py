"""Date ranges and calendar helpers. Timestamps are timezone-naive, so the session time zone does not affect results."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barriolens.functions.columns import column


def moment(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is converted to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def days_before(cls, end: date, days: int) -> Period:
        if days < 1:
            raise ValueError("A period must have at least one day.")
        return cls(end - timedelta(days=days), end)

    @classmethod
    def weeks_before(cls, as_of: date, weeks: int) -> Period:
        """Return the period covering the last ``weeks`` complete Monday-to-Sunday weeks before ``as_of``."""
        return cls.days_before(as_of - timedelta(days=as_of.weekday()), 7 * weeks)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def previous(self) -> Period:
        """The immediately preceding period of the same length."""
        return Period.days_before(self.start, self.days)

    @property
    def with_previous(self) -> Period:
        return Period(self.previous.start, self.end)

    @property
    def weeks(self) -> list[Period]:
        week_starts = (
            self.start + timedelta(days=offset) for offset in range(0, self.days, 7)
        )
        return [Period(start, start + timedelta(days=7)) for start in week_starts]

    def holds(self, timestamp: Column | str) -> Column:
        """Return a range predicate that can be pushed down to Parquet scans; null for a null timestamp."""
        return (column(timestamp) >= moment(self.start)) & (
            column(timestamp) < moment(self.end)
        )


def day_of(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS', with six fractional digits unless they are all zero."""
    text = column(timestamp).cast("string")
    microseconds = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.concat_ws(
        ".", F.substring_index(text, ".", 1), F.when(text.contains("."), microseconds)
    )
