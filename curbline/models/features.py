"""Feature expressions shared by several models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions.clock import day_of_week
from curbline.functions.trips import pickup_date

_SATURDAY = 6


def is_weekend() -> Column:
    """Return whether the pickup was on a Saturday or Sunday."""
    return day_of_week(pickup_date()) >= _SATURDAY


def log_band(value: Column, per_doubling: int) -> Column:
    """Return the value's log-scale bucket index, or null if the value is not positive."""
    return F.floor(F.ln(F.nanvl(value, F.lit(0.0))) * (per_doubling / math.log(2)))


def quantize(value: Column, step: float, limit: float) -> Column:
    """Clamp to ``[-limit, limit]`` and round to the nearest multiple of ``step``.

    NaN is treated as ``limit``.
    """
    clamped = F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
    return F.rint(clamped / step) * step
