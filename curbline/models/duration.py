"""Predict trip duration from features known at pickup: distance, zones and time.

Congestion has a multiplicative effect on travel time, so the model is additive in log seconds per
mile. Exponentiating the prediction estimates the median, which minimises absolute error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import HOURS_PER_DAY
from curbline.functions.trips import (
    MAX_PLAUSIBLE_SECONDS,
    MIN_PLAUSIBLE_SECONDS,
    pickup_hour,
)
from curbline.models.additive import AdditiveModel
from curbline.models.features import is_weekend, log_band
from curbline.schema import DISTANCE, DURATION, ROUTE

# Ridge penalty, equivalent to this many trips with zero effect. Limits overfitting to rare zones.
_PRIOR_TRIPS = 5


def fit_duration_model(trips: DataFrame) -> AdditiveModel | None:
    """Fit on plausible trips in a single scan. Return ``None`` if there are no trips."""
    log_pace = F.ln(DURATION) - F.ln(DISTANCE)
    return AdditiveModel.fit(trips, _features(), log_pace, _PRIOR_TRIPS)


def predict_durations(model: AdditiveModel | None, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to trips with a positive distance.

    Returns no rows if ``model`` is ``None``.
    """
    if model is None:
        return trips.withColumn("predicted_seconds", F.lit(None).cast("double")).filter(
            F.lit(False)
        )
    seconds = F.greatest(
        F.exp("estimate") * F.col(DISTANCE), F.lit(MIN_PLAUSIBLE_SECONDS)
    )
    seconds = F.least(seconds, F.lit(MAX_PLAUSIBLE_SECONDS)).alias("predicted_seconds")
    return model.predict(trips, _features()).select(*trips.columns, seconds)


def _features() -> list[Column]:
    time_of_week = pickup_hour() + is_weekend().cast("int") * HOURS_PER_DAY
    return [log_band(F.col(DISTANCE), per_doubling=4), time_of_week, *map(F.col, ROUTE)]
