"""Rounded ratios and minutes, computed from integers.

Floating-point sums depend on summation order, so a mean near a rounding boundary could change
between runs. Integer sums are deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint, sqrt, try_divide

from spokewise.functions.columns import ColumnOrName, as_column


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two integers and round half-up; null if the denominator is 0."""
    quotient = try_divide(as_column(numerator).cast("decimal(20,0)"), denominator)
    return F.round(quotient, places).cast("double")


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-up to 2 decimal places."""
    return rounded_ratio(as_column(part) * 100, total)


def _minute_hundredths(seconds: ColumnOrName) -> Column:
    # The exact value is a multiple of 1/3, so rint never has to break a tie.
    return rint(as_column(seconds) / 0.6)


def minutes(seconds: ColumnOrName) -> Column:
    """Convert integer seconds to minutes, rounded to 2 decimal places."""
    return _minute_hundredths(seconds) / 100


def mean_minutes(seconds: ColumnOrName, weight_col: str) -> Column:
    """Aggregate :func:`minutes` to a mean weighted by ``weight_col``, to 2 decimal places."""
    total = F.sum(_minute_hundredths(seconds).cast("bigint") * col(weight_col))
    return rounded_ratio(total, F.sum(weight_col) * 100)


def stddev_minutes(seconds: ColumnOrName, weight_col: str) -> Column:
    """Aggregate :func:`minutes` to a frequency-weighted sample stddev; null for a single value."""
    value = _minute_hundredths(seconds)
    count = F.sum(weight_col)
    weighted = value * col(weight_col)
    sum_sq_dev = greatest(
        F.sum(weighted * value) - F.pow(F.sum(weighted), 2) / count, lit(0.0)
    )
    return F.round(sqrt(try_divide(sum_sq_dev, count - 1)) / 100, 2)
