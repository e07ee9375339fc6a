"""Derived columns and predicates for individual trip records."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import ieee_divide
from curbline.schema import (
    DROPOFF_TIME,
    FARE,
    PICKUP_TIME,
    REQUIRED_COLUMNS,
    SURCHARGES,
    TOTAL,
)

MIN_PLAUSIBLE_SECONDS = 60
MAX_PLAUSIBLE_SECONDS = 3 * clock.SECONDS_PER_HOUR
MAX_PLAUSIBLE_MILES = 100


def pickup_hour() -> Column:
    """Return the pickup hour (0-23) as ``hour``."""
    return clock.hour_of(F.col(PICKUP_TIME)).alias("hour")


def pickup_date() -> Column:
    """Return the pickup date as ``pickup_date``."""
    return clock.date_of(F.col(PICKUP_TIME)).alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month as ``pickup_month``."""
    return clock.month_start(pickup_date()).alias("pickup_month")


def pickup_month_number() -> Column:
    """Return the pickup month (1-12) as ``month_number``."""
    return F.month(pickup_date()).alias("month_number")


def pickup_year() -> Column:
    """Return the pickup year as ``pickup_year``."""
    return F.year(pickup_date()).alias("pickup_year")


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds. Faulty meters can make it zero or negative."""
    return clock.seconds_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))


def start_and_end() -> list[Column]:
    """Return the trip's ``start`` and ``end`` in epoch microseconds for cheap, exact arithmetic."""
    columns = {"start": PICKUP_TIME, "end": DROPOFF_TIME}
    return [
        clock.epoch_micros(F.col(column)).alias(name)
        for name, column in columns.items()
    ]


def speed(miles: Column, seconds: Column) -> Column:
    """Return speed in mph. Zero duration gives signed infinity, or NaN if distance is also zero."""
    return ieee_divide(miles, seconds / clock.SECONDS_PER_HOUR)


def sum_of_amounts(columns: Sequence[str]) -> Column:
    """Sum the given amount columns, treating nulls as 0."""
    return functools.reduce(operator.add, map(F.zeroifnull, columns))


def implied_tip() -> Column:
    """Derive the tip as the total minus the fare and surcharges, or null if any input is null."""
    return functools.reduce(operator.sub, map(F.col, [TOTAL, FARE, *SURCHARGES]))


def all_present(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns))


def first_missing_column() -> Column:
    """Return the name of the first required column that is null, or null if there is none."""
    return F.coalesce(*(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS))


def is_plausible_duration(seconds: Column) -> Column:
    """Return whether the duration is between one minute and three hours, inclusive."""
    return seconds.between(MIN_PLAUSIBLE_SECONDS, MAX_PLAUSIBLE_SECONDS)


def is_plausible_distance(miles: Column) -> Column:
    """Return whether the distance is positive and at most 100 miles."""
    return (miles > 0) & (miles <= MAX_PLAUSIBLE_MILES)
