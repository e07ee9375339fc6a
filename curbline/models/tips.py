"""Predict tips for trips paid by card.

Card terminals suggest percentages of the bill, so the model learns the median tip rate rather than
an amount. Rates are grouped by bill size and by fare per mile. The latter isolates mistyped fares,
where the tip reflects the true price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.numeric import is_finite
from curbline.functions.trips import sum_of_amounts
from curbline.models.backoff import BackoffModel, quantile
from curbline.models.features import log_band, quantize
from curbline.schema import CARD_PAYMENT, DISTANCE, FARE, SURCHARGES, TIP

MAX_AMOUNT = 500

_CONTEXTS = [["bill_band", "price_band", "vendorid"], ["bill_band", "price_band"]]
_MIN_EXAMPLES = 20


def filter_valid_card_trips(trips: DataFrame) -> DataFrame:
    """Return card trips whose fare and tip are in the valid range. Cash tips are not recorded."""
    fare, tip = F.col(FARE), F.col(TIP)
    has_valid_amounts = (fare > 0) & (fare <= MAX_AMOUNT) & tip.between(0, MAX_AMOUNT)
    return trips.filter((F.col("payment_type") == CARD_PAYMENT) & has_valid_amounts)


def fit_tip_model(trips: DataFrame) -> BackoffModel:
    """Fit median tip rates on card trips."""
    rate = quantize(F.col(TIP) / F.col("bill"), step=0.005, limit=10.0)
    examples = _with_features(trips).withColumn("rate", rate)
    return BackoffModel.fit(
        examples, {"rate": _CONTEXTS}, {"median": quantile(0.5)}, _MIN_EXAMPLES
    )


def predict_tips(model: BackoffModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_tip`` to card trips. Return no rows if the model is empty."""
    tip = F.least(
        F.rint(F.col("rate_median") * F.col("bill") * 100) / 100, F.lit(MAX_AMOUNT)
    )
    predictions = model.predict(_with_features(trips)).filter(
        F.isnotnull("rate_median")
    )
    return predictions.select(*trips.columns, tip.alias("predicted_tip"))


def _with_features(trips: DataFrame) -> DataFrame:
    fare = F.col(FARE)
    surcharges = sum_of_amounts(SURCHARGES)
    bill = fare + F.when(
        is_finite(surcharges) & (surcharges > 0), surcharges
    ).otherwise(0)
    return trips.withColumn("bill", bill).withColumns(
        {
            "bill_band": log_band(F.col("bill"), per_doubling=1),
            "price_band": log_band(fare / (F.abs(DISTANCE) + 1), per_doubling=1),
        }
    )
