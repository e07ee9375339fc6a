"""Trip validation filters applied at the start of most jobs."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.trips import (
    all_present,
    duration_seconds,
    first_missing_column,
    is_plausible_distance,
    is_plausible_duration,
)
from curbline.schema import DISTANCE, DURATION, REQUIRED_COLUMNS, ROUTE

NullPolicy = Literal["strict", "drop"]


def filter_usable_trips(trips: DataFrame, nulls: NullPolicy = "drop") -> DataFrame:
    """Return trips with non-null timestamps, zones, distance and tip, plausible or not.

    Incomplete trips are filtered out under ``"drop"`` and fail the job under ``"strict"``. The
    strict check runs as part of the scan, so it needs no extra pass.
    """
    is_complete = all_present(*REQUIRED_COLUMNS)
    if nulls == "drop":
        return trips.filter(is_complete)
    if nulls == "strict":
        error_expr = F.raise_error(
            F.concat(F.lit("A trip has no "), first_missing_column())
        )
        return trips.filter(F.when(is_complete, True).otherwise(error_expr))
    raise ValueError(f"nulls must be 'strict' or 'drop', not {nulls!r}")


def find_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return incomplete trips, naming the first null required column in ``missing_column``."""
    incomplete_trips = trips.filter(~all_present(*REQUIRED_COLUMNS))
    return incomplete_trips.withColumn("missing_column", first_missing_column())


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and keep trips with a plausible distance and duration."""
    is_plausible = is_plausible_distance(F.col(DISTANCE)) & is_plausible_duration(
        F.col(DURATION)
    )
    return trips.withColumn(DURATION, duration_seconds()).filter(is_plausible)


def filter_trips_with_zone_ids(trips: DataFrame) -> DataFrame:
    """Return trips with both zone IDs present, whether or not they exist in the lookup."""
    return trips.filter(all_present(*ROUTE))
