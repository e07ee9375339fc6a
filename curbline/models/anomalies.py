"""Score trips for anomalous combinations of route, time, distance and charges.

Each *signal* is compared with trips in the same context: distance by route, duration by distance
and hour, and so on. Baselines are estimated from quartiles, which are robust to outliers in the
training data.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.trips import duration_seconds, implied_tip, pickup_hour
from curbline.models.backoff import BackoffModel, quantile
from curbline.models.features import is_weekend, log_band, quantize
from curbline.schema import DISTANCE, FARE, PICKUP_ZONE, ROUTE, TIP, TOTAL

ANOMALY_THRESHOLD = 6.0

_CONTEXTS = {
    "distance": [ROUTE, [PICKUP_ZONE]],
    "duration": [["distance_band", "hour", "weekend"], ["distance_band"]],
    "fare": [
        ["ratecodeid", "distance_band", "duration_band"],
        ["ratecodeid", "distance_band"],
    ],
    "tip": [["payment_type"]],
    "total": [],
}
_MIN_EXAMPLES = 20
_GRID_STEP = 0.025
_MAX_SIGNAL = 20.0

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349

# Lower bound on every signal's spread, since flat fares and exact totals have zero variance.
_MIN_SPREAD = 0.1


def fit_anomaly_model(trips: DataFrame) -> BackoffModel:
    """Estimate the median and spread of each signal per context in a single scan."""
    quartiles = quantile([0.25, 0.5, 0.75])
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA, F.lit(_MIN_SPREAD)
    )
    estimates = {"median": quartiles[1], "spread": spread}
    quantized_signals = {
        name: quantize(F.col(name), _GRID_STEP, _MAX_SIGNAL) for name in _CONTEXTS
    }
    examples = _with_signals(trips).withColumns(quantized_signals)
    return BackoffModel.fit(examples, _CONTEXTS, estimates, _MIN_EXAMPLES)


def score_anomalies(model: BackoffModel, trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``main_signal``, the score's top contributor.

    The score is the Euclidean norm of the signals' robust z-scores. A signal derived from a
    missing value contributes zero.
    """
    deviations = {f"{signal}_deviation": _deviation(signal) for signal in _CONTEXTS}
    columns = [F.col(name) for name in deviations]
    score = F.col("anomaly_score")
    l2_norm = F.sqrt(
        functools.reduce(operator.add, (column * column for column in columns))
    )
    argmax = F.array_position(F.array(*columns), F.greatest(*columns)).cast("int")
    return (
        model.predict(_with_signals(trips))
        .withColumns(deviations)
        .withColumn("anomaly_score", l2_norm)
        .select(
            *trips.columns,
            score,
            (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
            F.when(score > 0, F.element_at(F.lit(list(_CONTEXTS)), argmax)).alias(
                "main_signal"
            ),
        )
    )


def _deviation(signal: str) -> Column:
    median = F.col(f"{signal}_median")
    spread = F.col(f"{signal}_spread")
    deviation = F.zeroifnull(F.try_divide(F.abs(F.col(signal) - median), spread))
    # Spark orders NaN above every number, so the cap applies to both NaN and infinity.
    return F.least(deviation, F.lit(_MAX_SIGNAL / _MIN_SPREAD))


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add the signal columns and the features that define each trip's contexts."""
    miles, seconds, fare, tip = map(F.col, (DISTANCE, "seconds", FARE, TIP))
    # Scale each signal so that differences below one unit are negligible. Above that, asinh acts
    # like a logarithm, but it is also defined for zero and negative values, which remain outliers.
    scaled_signals = {
        "distance": miles * 100,
        "duration": seconds,
        "fare": fare * 10,
        "tip": F.try_divide(tip, F.col(TOTAL) - tip),
        "total": (implied_tip() - tip) * 10,
    }
    return trips.withColumn("seconds", duration_seconds().cast("double")).withColumns(
        {
            **{name: F.asinh(value) for name, value in scaled_signals.items()},
            "hour": pickup_hour(),
            "weekend": is_weekend(),
            "distance_band": log_band(miles, per_doubling=4),
            "duration_band": log_band(seconds, per_doubling=2),
        }
    )
