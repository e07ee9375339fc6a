"""Impute missing values in trips that the reports reject, using each record's other fields.

A missing tip is derived exactly from the total and the other charges. Unreported charges are
estimated from the route's median, and without a total the median tip is used. A missing distance
is the median for the route or fare band, and a missing timestamp is derived from the median
duration. Zones cannot be imputed reliably, so trips with a missing zone stay rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import is_finite
from curbline.functions.trips import all_present, implied_tip, sum_of_amounts
from curbline.models.backoff import BackoffModel, quantile
from curbline.models.features import log_band
from curbline.operators.validation import filter_plausible_trips, find_rejected_trips
from curbline.schema import (
    DISTANCE,
    DROPOFF_TIME,
    DURATION,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    REQUIRED_COLUMNS,
    ROUTE,
    SURCHARGES,
    TIP,
    TOTAL,
)

_CONTEXTS = {
    "log_miles": [ROUTE, ["fare_band"]],
    "log_seconds": [["distance_band", "fare_band"], ["fare_band"], ["distance_band"]],
    "log_tip": [["payment_type", "fare_band"], ["payment_type"]],
    "local_charges": [ROUTE, [PICKUP_ZONE]],
}
_MIN_EXAMPLES = 5

# Location-dependent charges that some meters do not report.
_LOCAL_CHARGES = ["congestion_surcharge", "airport_fee"]


def fit_repair_model(trips: DataFrame) -> BackoffModel:
    """Fit median distances, durations, charges and tips on plausible trips in a single scan."""
    log_targets = {
        "log_miles": F.ln(DISTANCE),
        "log_seconds": F.ln(DURATION),
        "log_tip": F.log1p(F.abs(TIP)),
    }
    targets = {
        name: F.when(is_finite(col), F.rint(col * 50) / 50)
        for name, col in log_targets.items()
    }
    local_charges = F.abs(sum_of_amounts(_LOCAL_CHARGES))
    is_reported = all_present(*_LOCAL_CHARGES) & is_finite(local_charges)
    targets["local_charges"] = F.when(is_reported, F.round(local_charges, 2))
    examples = _with_features(filter_plausible_trips(trips)).withColumns(targets)
    return BackoffModel.fit(
        examples, _CONTEXTS, {"median": quantile(0.5)}, _MIN_EXAMPLES
    )


def repair_trips(model: BackoffModel, trips: DataFrame) -> DataFrame:
    """Return all rejected trips, with missing values imputed where possible.

    ``status`` is ``repaired`` if no required column is null afterwards, and ``rejected`` otherwise.
    ``repaired_columns`` lists the imputed columns and ``missing_columns`` lists those still null.
    """
    missing_columns = F.array_compact(
        F.array(*(F.when(F.isnull(c), c) for c in REQUIRED_COLUMNS))
    )
    pickup = F.col(PICKUP_TIME)
    dropoff = F.col(DROPOFF_TIME)
    duration = F.rint(F.exp("log_seconds_median")) * clock.seconds(1)
    estimates = {
        PICKUP_TIME: dropoff - duration,
        DROPOFF_TIME: pickup + duration,
        DISTANCE: F.round(F.exp("log_miles_median"), 2),
        TIP: F.round(_estimated_tip(), 2),
    }
    imputed = (
        model.predict(_with_features(find_rejected_trips(trips)))
        .withColumn("gaps", missing_columns)
        .withColumns(
            {name: F.coalesce(name, estimate) for name, estimate in estimates.items()}
        )
    )
    return imputed.select(
        *trips.columns,
        F.when(F.size(missing_columns) == 0, "repaired")
        .otherwise("rejected")
        .alias("status"),
        F.array_join(F.array_except("gaps", missing_columns), ",").alias(
            "repaired_columns"
        ),
        F.array_join(missing_columns, ",").alias("missing_columns"),
    )


def _estimated_tip() -> Column:
    sign = F.when(F.coalesce(TOTAL, FARE) < 0, -1).otherwise(1)
    exact_tip = implied_tip()
    unreported = F.col("local_charges_median") - F.abs(sum_of_amounts(_LOCAL_CHARGES))
    unreported = F.greatest(F.when(~all_present(*_LOCAL_CHARGES), unreported), F.lit(0))
    remainder = (
        sign * (F.col(TOTAL) - F.col(FARE) - sum_of_amounts(SURCHARGES)) - unreported
    )
    return (
        F.when(is_finite(exact_tip), exact_tip)
        .when(is_finite(remainder), sign * F.greatest(remainder, F.lit(0)))
        .otherwise(sign * F.expm1("log_tip_median"))
    )


def _with_features(trips: DataFrame) -> DataFrame:
    # Reversals have negative fares, so use the absolute value.
    return trips.withColumns(
        {
            "distance_band": log_band(F.col(DISTANCE), per_doubling=8),
            "fare_band": log_band(F.abs(FARE), per_doubling=8),
        }
    )
