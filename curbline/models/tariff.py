"""Estimate the meter tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.validation import filter_plausible_trips
from curbline.schema import DISTANCE, DURATION, FARE, FILE_MONTH

METERED_RATE = 1
MAX_METERED_FARE = 200

# Miles and minutes are treated as collinear when 1 - r^2 is at or below this threshold.
_COLLINEARITY_LIMIT = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of fare on miles and minutes for each year's metered trips.

    Means and covariances for all years are aggregated in one pass, and the normal equations are
    solved in closed form. The coefficients and RMSE are null if miles and minutes are collinear.
    """
    is_metered = (F.col("ratecodeid") == METERED_RATE) & (F.col(FARE) > 0)
    miles = F.col(DISTANCE)
    minutes = F.col(DURATION) / 60
    fare = F.col(FARE)
    moments = (
        filter_plausible_trips(trips.filter(is_metered & (fare <= MAX_METERED_FARE)))
        .groupBy(F.year(FILE_MONTH).alias("file_year"))
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(miles).alias("miles"),
            F.avg(minutes).alias("minutes"),
            F.avg(fare).alias("fare"),
            F.var_pop(miles).alias("xx"),
            F.var_pop(minutes).alias("tt"),
            F.var_pop(fare).alias("ff"),
            F.covar_pop(miles, minutes).alias("xt"),
            F.covar_pop(miles, fare).alias("xf"),
            F.covar_pop(minutes, fare).alias("tf"),
        )
    )
    xx, tt, ff, xt, xf, tf = map(F.col, ("xx", "tt", "ff", "xt", "xf", "tf"))
    determinant = xx * tt - xt * xt
    is_full_rank = determinant > _COLLINEARITY_LIMIT * xx * tt
    slopes = {
        "per_mile": F.when(is_full_rank, (xf * tt - tf * xt) / determinant),
        "per_minute": F.when(is_full_rank, (tf * xx - xf * xt) / determinant),
    }
    per_mile, per_minute = map(F.col, slopes)
    base_fare = (
        F.col("fare") - per_mile * F.col("miles") - per_minute * F.col("minutes")
    )
    residual_var = ff - per_mile * xf - per_minute * tf
    return moments.withColumns(slopes).select(
        "file_year",
        "trip_count",
        base_fare.alias("base_fare"),
        per_mile,
        per_minute,
        # For a perfect fit, the residual variance is floating-point noise and may be negative.
        F.when(residual_var < 1e-14 * ff, 0.0)
        .otherwise(F.sqrt(residual_var))
        .alias("rmse"),
    )
