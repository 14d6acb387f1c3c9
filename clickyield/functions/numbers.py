"""Rates and other arithmetic that safely handle empty groups and very large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow or precision loss when multiplying two counts."""
    return count.cast("decimal(19,0)")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def percent_to_two_places(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from two counts, rounded half to even at two decimal places.

    Rounding uses integer arithmetic, because a double cannot distinguish an exact tie from a
    value very close to it.
    """
    scaled = to_decimal(numerator) * 10_000
    hundredths = F.call_function("div", scaled, to_decimal(denominator))
    midpoint_offset = 2 * (scaled % to_decimal(denominator)) - to_decimal(denominator)
    round_up = (midpoint_offset > 0) | ((midpoint_offset == 0) & (hundredths % 2 == 1))
    return F.when(denominator > 0, (hundredths + round_up.cast("int")) / 100)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def log_count(count: Column) -> Column:
    """Return ln(1 + count), or null if the count is null or negative."""
    return F.when(count >= 0, F.log1p(count))
