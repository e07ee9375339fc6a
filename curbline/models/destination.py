"""Infer a trip's destination borough without its drop-off zone.

The pickup location and trip distance limit the possible destinations, while tolls and the
congestion surcharge indicate which bridges and areas the trip crossed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.models.backoff import BackoffModel, most_frequent
from curbline.models.features import log_band
from curbline.schema import DISTANCE, PICKUP_ZONE

_CHARGES = ["congested", "toll_band"]
_CONTEXTS = [
    [PICKUP_ZONE, *_CHARGES, "fine_distance"],
    [PICKUP_ZONE, *_CHARGES, "coarse_distance"],
    ["pickup_borough", *_CHARGES, "fine_distance"],
    ["pickup_borough", *_CHARGES, "coarse_distance"],
    ["pickup_borough", *_CHARGES],
    ["pickup_borough"],
]
_MIN_EXAMPLES = 8


def fit_destination_model(trips: DataFrame) -> BackoffModel:
    """Fit on trips with a known destination. ``trips`` must have both borough columns."""
    contexts = {"destination_borough": _CONTEXTS}
    estimates = {"guess": most_frequent()}
    return BackoffModel.fit(_with_features(trips), contexts, estimates, _MIN_EXAMPLES)


def predict_destinations(model: BackoffModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_borough``. Return no rows if the model had no training data."""
    prediction = F.col("destination_borough_guess")
    predicted_trips = model.predict(_with_features(trips)).filter(
        prediction.isNotNull()
    )
    return predicted_trips.select(*trips.columns, prediction.alias("predicted_borough"))


def _with_features(trips: DataFrame) -> DataFrame:
    # Reversals negate the charges, so use absolute values.
    return trips.withColumns(
        {
            "congested": F.col("congestion_surcharge") != 0,
            "toll_band": log_band(F.abs("tolls_amount"), per_doubling=4),
            "fine_distance": log_band(F.abs(DISTANCE), per_doubling=4),
            "coarse_distance": log_band(F.abs(DISTANCE), per_doubling=1),
        }
    )
