"""Division and comparison helpers that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide 64-bit integers, truncating toward zero. Return null for a zero divisor."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def floor_quotient(dividend: Column, divisor: int) -> Column:
    """Floor-divide a 64-bit integer by a positive constant."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide floating-point values, returning signed infinity for x/0 and NaN for 0/0."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def ceil_percent(count: Column, percent: int) -> Column:
    """Compute ``ceil(count * percent / 100)`` using exact integer arithmetic."""
    return F.call_function("div", count * percent + 99, F.lit(100))


def percent_difference(baseline: Column, other: Column) -> Column:
    """Compute ``100 * |baseline - other| / |baseline|``.

    Return null if the baseline is zero or either value is not finite.
    """
    baseline = baseline.cast("double")
    other = other.cast("double")
    is_comparable = is_finite(baseline) & is_finite(other) & (baseline != 0)
    return F.when(is_comparable, 100 * F.abs(baseline - other) / F.abs(baseline))


def linear_log_band(value: Column, bin_width: float, num_linear_bins: int) -> Column:
    """Return the bin index of ``value`` on a linear-then-logarithmic scale.

    The first ``num_linear_bins`` bins start at 0 and are ``bin_width`` wide. They are followed by
    an unbounded number of logarithmic bins, each about 10% as wide as its values. Negative values
    use mirrored indices from -1 down. NaN and infinities go into bins beyond all finite values.
    """
    scaled = F.abs(value) / bin_width
    bin_index = F.floor(
        F.when(scaled < num_linear_bins, scaled)
        .when(is_finite(scaled), num_linear_bins + 10 * F.ln(scaled / num_linear_bins))
        .when(scaled.isNotNull(), 2**31)
    )
    return F.when(value < 0, -1 - bin_index).otherwise(bin_index)
