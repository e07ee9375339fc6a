"""Forecast each zone's daily pickups.

Most zones have too few trips to estimate their own trend, so the forecast is top-down: the recent
citywide weekly level is seasonally adjusted using the same weeks of the previous year, then
allocated by each zone's long-run share for each weekday.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.clock import DAYS_PER_WEEK
from curbline.functions.trips import all_present, pickup_date
from curbline.operators.totals import count_trips
from curbline.schema import PICKUP_TIME, PICKUP_ZONE
from curbline.workspace import checkpoint

HORIZON_DAYS = 28

_LEVEL_DAYS = 8 * DAYS_PER_WEEK
_YEAR_DAYS = 52 * DAYS_PER_WEEK
_SHARE_HALF_LIFE_DAYS = 180

# Pseudo-count that shrinks each zone's weekday distribution toward the citywide distribution,
# and the seasonal factor toward 1.
_PRIOR_TRIPS = 200

# Minimum share of last year's comparison dates with trips; sparse data can't show seasonality.
_MIN_COVERAGE = 0.9


def forecast_pickups(
    trips: DataFrame, cutoff: date | None, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual pickups per zone for ``horizon`` days starting at ``cutoff``.

    The forecast uses only pickups before the cutoff. Zones without any are excluded.
    """
    start = F.lit(cutoff).cast("date")
    day = F.datediff(pickup_date(), start).alias("day")
    pickups = trips.filter(all_present(PICKUP_TIME, PICKUP_ZONE))
    daily_counts = checkpoint(count_trips(pickups, PICKUP_ZONE, day))
    history = daily_counts.filter(F.col("day") < 0)

    share = F.get("shares", F.col("day") % DAYS_PER_WEEK)
    return (
        _weekday_shares(history)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(daily_counts, [PICKUP_ZONE, "day"], "left")
        .select(
            PICKUP_ZONE,
            F.date_add(start, "day").alias("pickup_date"),
            F.zeroifnull("trip_count").alias("actual_trips"),
            (share * _weekly_level(history, horizon)).alias("forecast_trips"),
        )
    )


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Compute each zone's ``shares`` of citywide weekly trips by weekday offset from the cutoff."""
    # Floor the decay weight so it can't underflow to zero for zones with only centuries-old dates.
    recency = F.greatest(F.pow(2.0, F.col("day") / _SHARE_HALF_LIFE_DAYS), F.lit(1e-12))
    weekday = F.pmod("day", F.lit(DAYS_PER_WEEK))
    weight = F.col("trip_count") * recency
    weekday_weights = F.array(
        *(
            F.sum(F.when(weekday == offset, weight).otherwise(0))
            for offset in range(DAYS_PER_WEEK)
        )
    )
    weight_aggs = [weekday_weights.alias("week"), F.sum(weight).alias("total")]
    zone_weights = history.groupBy(PICKUP_ZONE).agg(*weight_aggs)
    city_weights = history.agg(F.struct(*weight_aggs)).scalar()

    def smoothed_share(zone_weight: Column, city_weight: Column) -> Column:
        prior = _PRIOR_TRIPS * city_weight / F.col("city.total")
        weekday_share = (zone_weight + prior) / (F.col("total") + _PRIOR_TRIPS)
        return weekday_share * F.col("total") / F.col("city.total")

    return zone_weights.withColumn("city", city_weights).select(
        PICKUP_ZONE, F.zip_with("week", "city.week", smoothed_share).alias("shares")
    )


def _weekly_level(history: DataFrame, horizon: int) -> Column:
    """Estimate the citywide trips per week over the forecast horizon."""
    day, trips = F.col("day"), F.col("trips")
    daily_totals = history.groupBy("day").agg(F.sum("trip_count").alias("trips"))

    def sum_trips(in_period: Column) -> Column:
        return F.sum(F.when(in_period, trips).otherwise(0))

    observed_days = F.least(-F.min(day), F.lit(_LEVEL_DAYS))
    level = sum_trips(day >= -_LEVEL_DAYS) / observed_days * DAYS_PER_WEEK

    in_baseline = (day + _YEAR_DAYS).between(-_LEVEL_DAYS, -1)
    in_horizon = (day + _YEAR_DAYS).between(0, horizon - 1)
    has_coverage = F.count_if(in_baseline | in_horizon) >= _MIN_COVERAGE * (
        _LEVEL_DAYS + horizon
    )
    baseline_trips = sum_trips(in_baseline) * horizon / _LEVEL_DAYS
    seasonal_factor = (sum_trips(in_horizon) + _PRIOR_TRIPS) / (
        baseline_trips + _PRIOR_TRIPS
    )
    return daily_totals.agg(
        level * F.when(has_coverage, seasonal_factor).otherwise(1)
    ).scalar()
