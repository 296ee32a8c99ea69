"""Ratios and means. Any rounding is applied once, to the exact value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barriolens.functions.columns import column

# Maximum absolute percentage change that counts as stable.
STABLE_PERCENT = 5


def whole(number: Column | str) -> Column:
    """Cast to ``decimal(38,0)``, for products that would overflow a bigint."""
    return column(number).cast("decimal(38,0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return ratio(numerator, denominator) * 100


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    return percent(column(current) - column(previous), previous)


def direction(current: Column | str, previous: Column | str) -> Column:
    """Classify the trend between two counts as 'new', 'stable', 'up' or 'down', without rounding."""
    current = column(current)
    previous = column(previous)
    return (
        F.when(previous == 0, "new")
        .when(F.abs(current - previous) * 100 <= previous * STABLE_PERCENT, "stable")
        .when(current > previous, "up")
        .otherwise("down")
    )


def quotient(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder; null unless the divisor is positive."""
    return F.when(divisor > 0, F.call_function("div", dividend, divisor))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return quotient(dividend * 2 + rounding_offset, divisor * 2)


def half_even_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half to even."""
    rounded = rounded_quotient(dividend, divisor)
    is_odd_tie = (rounded % 2 != 0) & (
        F.abs(F.try_mod(dividend, divisor)) * 2 == divisor
    )
    return F.when(is_odd_tie, quotient(dividend, divisor)).otherwise(rounded)


def rounded_mean(
    total: Column | str, count: Column | str, data_type: DecimalType
) -> Column:
    """Compute a decimal mean from a sum and count, rounded to the scale of ``data_type``.

    Rounding Spark's built-in decimal average would cause double rounding and occasional one-cent errors.
    """
    scale_factor = 10**data_type.scale
    scaled_mean = rounded_quotient(whole(column(total) * scale_factor), column(count))
    return (scaled_mean.cast("decimal(20,0)") / scale_factor).cast(data_type)


def mean(value: Column | str) -> Column:
    """Aggregate exact numeric values into an unrounded mean that does not depend on partitioning."""
    return ratio(F.sum(value), F.count(value))
