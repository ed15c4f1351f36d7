"""Ratios computed in decimal arithmetic to avoid floating-point error when rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(
    numerator: Column | str,
    denominator: Column | str,
    places: int = 1,
    *,
    half_even: bool = False
) -> Column:
    """Return the ratio as a percentage, rounded half up by default; null if ``denominator`` is zero."""
    unrounded = F.try_divide(F.try_multiply(numerator, F.expr("100BD")), denominator)
    rounded = F.bround(unrounded, places) if half_even else F.round(unrounded, places)
    return rounded.cast("double")


def mean(total: Column | str, count: Column | str, places: int | None = None) -> Column:
    """Divide a decimal total by a count, rounding once if ``places`` is given; null if there are no values.

    ``avg`` already rounds decimal results, so rounding its output can cause a double-rounding error.
    """
    # Narrow the precision first: a sum of sums has so many integer digits that Spark would cut the result scale to 6.
    unrounded = F.try_divide(
        (F.col(total) if isinstance(total, str) else total).cast("decimal(24,6)"), count
    )
    return (unrounded if places is None else F.round(unrounded, places)).cast("double")


def overflows_decimal(value: Column, decimal_type: str) -> Column:
    """Check whether ``value`` overflows ``decimal_type`` after rounding. Returns false for null and NaN."""
    return value.isNotNull() & ~F.isnan(value) & value.try_cast(decimal_type).isNull()
