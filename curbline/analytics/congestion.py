"""Congestion metrics that compare each route against its own baseline.

Average speed also depends on the route mix, such as airport trips at dawn. Controlling for the
route separates slower traffic from a change in that mix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import SECONDS_PER_HOUR, SECONDS_PER_MINUTE, month_start
from curbline.functions.trips import pickup_hour, pickup_month
from curbline.operators.totals import average_speed, merge_totals, aggregate_totals
from curbline.operators.validation import (
    filter_plausible_trips,
    filter_trips_with_zone_ids,
)
from curbline.operators.zones import with_borough
from curbline.schema import CONGESTION_FEE, FILE_MONTH, PICKUP_ZONE, ROUTE

NIGHT_END_HOUR = 6


def delay_by_hour(
    trips: DataFrame, zones: DataFrame, min_night_trips: int = 5
) -> DataFrame:
    """Compare travel times with each route's night-time baseline, by pickup borough and hour.

    A ``travel_time_index`` of 1.5 means 50% longer than the baseline. All plausible trips with both
    zone ids are included; unmapped zones get a null borough. Routes with fewer than
    ``min_night_trips`` night trips fall back to the borough pair's night pace, then to the citywide
    one, and the last two columns count the trips that use each fallback. If there are no night
    trips at all, the index and the delay are null.
    """
    borough_cols = ["borough", "destination_borough"]
    measures = ["trip_count", "miles", "seconds"]

    def estimate_baseline_seconds(keys: list[str], min_trips: int) -> Column:
        sums = (
            F.sum(F.when(F.col("hour") < NIGHT_END_HOUR, F.col(name)))
            for name in measures
        )
        count, miles, seconds = (
            total.over(Window.partitionBy(*keys)) for total in sums
        )
        return F.when(count >= min_trips, F.col("miles") * seconds / miles)

    by_route = aggregate_totals(
        filter_plausible_trips(filter_trips_with_zone_ids(trips)), *ROUTE, pickup_hour()
    )
    by_route = by_route.withColumn(
        "by_route", estimate_baseline_seconds(ROUTE, min_night_trips)
    )
    for zone_col, borough_col in zip(ROUTE, borough_cols):
        by_route = with_borough(by_route, zones, zone_col, borough_col, how="left")

    no_route_baseline = F.isnull("by_route")
    no_pair_baseline = F.isnull("by_pair")
    seconds = F.sum("seconds")
    baseline = F.sum(F.coalesce("by_route", "by_pair", "by_city"))

    def count_trips_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("trip_count")).otherwise(0))

    # The unpartitioned citywide window is small: at most two rows per borough pair and hour.
    return (
        by_route.groupBy(*borough_cols, "hour", no_route_baseline.alias("falls_back"))
        .agg(*(F.sum(name).alias(name) for name in (*measures, "by_route")))
        .withColumn("by_pair", estimate_baseline_seconds(borough_cols, min_night_trips))
        .withColumn("by_city", estimate_baseline_seconds([], min_trips=1))
        .groupBy("borough", "hour")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            (seconds / baseline).alias("travel_time_index"),
            ((seconds - baseline) / SECONDS_PER_HOUR).alias("delay_hours"),
            count_trips_where(no_route_baseline & ~no_pair_baseline).alias(
                "borough_pace_trips"
            ),
            count_trips_where(no_route_baseline & no_pair_baseline).alias(
                "city_pace_trips"
            ),
        )
    )


def yearly_pace_change(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in minutes per mile for each pickup borough and year.

    Only the ``months`` with a monthly file in both years are compared, so seasonality and a few
    misdated records do not show up as a change. ``trip_count`` and ``trips_before`` cover only
    those months.

    ``traffic_effect`` is the change relative to the same routes in the prior year. ``mix_effect``
    is the residual, caused by routes that appeared, disappeared or changed in volume.
    """
    file_months = trips.select(month_start(F.col(FILE_MONTH))).distinct()
    available = {month for (month,) in file_months.collect()}
    matched_months = [
        month for month in available if month.replace(year=month.year - 1) in available
    ]

    # Emit each month's totals twice: for their own year and as the next year's baseline.
    by_month = aggregate_totals(
        filter_plausible_trips(filter_trips_with_zone_ids(trips)),
        *ROUTE,
        pickup_month()
    )
    exploded = by_month.withColumn("years_back", F.explode(F.lit([0, 1])))
    exploded = exploded.withColumn(
        "month", F.add_months("pickup_month", 12 * F.col("years_back"))
    )
    sums = {
        measure
        + suffix: F.sum(F.when(F.col("years_back") == years_back, F.col(measure)))
        for years_back, suffix in enumerate(["", "_before"])
        for measure in ("trip_count", "miles", "seconds")
    }
    pace = F.col("seconds") / SECONDS_PER_MINUTE / F.col("miles")
    pace_change = pace - F.col("seconds_before") / SECONDS_PER_MINUTE / F.col(
        "miles_before"
    )
    by_route = (
        exploded.filter(F.col("month").isin(matched_months))
        .groupBy(*ROUTE, F.year("month").alias("pickup_year"))
        .agg(*(total.alias(name) for name, total in sums.items()))
        .withColumn("minutes_lost", F.zeroifnull(F.col("miles") * pace_change))
    )
    years = F.lit([month.year for month in matched_months]).cast("array<int>")
    traffic_effect = F.col("minutes_lost") / F.col("miles")
    return (
        with_borough(by_route, zones, PICKUP_ZONE)
        .groupBy("borough", "pickup_year")
        .agg(*(F.sum(name).alias(name) for name in (*sums, "minutes_lost")))
        .filter(pace_change.isNotNull())
        .select(
            "borough",
            "pickup_year",
            F.size(F.filter(years, lambda year: year == F.col("pickup_year"))).alias(
                "months"
            ),
            "trip_count",
            F.col("trip_count_before").alias("trips_before"),
            pace.alias("minutes_per_mile"),
            pace_change.alias("pace_change"),
            traffic_effect.alias("traffic_effect"),
            (pace_change - traffic_effect).alias("mix_effect"),
        )
    )


def fee_effect(pre_fee: DataFrame, post_fee: DataFrame) -> DataFrame:
    """Estimate the congestion fee's effect on the count, distance and speed of plausible trips.

    The monthly files in ``post_fee`` are compared with those in ``pre_fee`` from a year earlier. A
    zone is *charged* if most of its pickups pay the fee. ``effect_pct`` is the change in charged
    zones relative to the change in all other zones. This difference-in-differences estimate is
    causal only under the parallel trends assumption.
    """
    months = (
        post_fee.select(FILE_MONTH)
        .distinct()
        .select(F.add_months(FILE_MONTH, -12))
        .collect()
    )
    prior_year_trips = pre_fee.filter(
        F.col(FILE_MONTH).isin([month for (month,) in months])
    )

    def aggregate_by_zone(trips: DataFrame, period: str, paid: Column) -> DataFrame:
        valid_trips = filter_plausible_trips(trips).filter(F.isnotnull(PICKUP_ZONE))
        return aggregate_totals(
            valid_trips, PICKUP_ZONE, paid.alias("paid"), F.lit(period).alias("period")
        )

    net_paid = F.when(F.col("paid"), F.col("trip_count")).when(
        ~F.col("paid"), -F.col("trip_count")
    )
    is_charged = F.sum(net_paid).over(Window.partitionBy(PICKUP_ZONE)) > 0
    cohort = F.concat_ws(
        "_", F.when(is_charged, "charged").otherwise("other"), "period"
    )
    zone_totals = aggregate_by_zone(
        post_fee, "after", F.col(CONGESTION_FEE) != 0
    ).unionByName(
        aggregate_by_zone(prior_year_trips, "before", F.lit(None).cast("boolean"))
    )

    measures = [
        F.col("trip_count").cast("double").alias("trip_count"),
        (F.col("miles") / F.col("trip_count")).alias("avg_miles"),
        average_speed(),
    ]
    cohorts = ["charged_before", "charged_after", "other_before", "other_after"]
    charged_before, charged_after, other_before, other_after = map(F.col, cohorts)
    relative_change = charged_after / charged_before / (other_after / other_before)
    return (
        merge_totals(zone_totals.withColumn("cohort", cohort), "cohort")
        .unpivot("cohort", measures, "measure", "figure")
        .groupBy("measure")
        .pivot("cohort", cohorts)
        .max("figure")
        .withColumn("effect_pct", 100 * (relative_change - 1))
    )
