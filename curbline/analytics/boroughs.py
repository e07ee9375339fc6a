"""Trips, speed and tips by borough. Trips are pre-aggregated by zone id before the lookup join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.numeric import is_finite, linear_log_band
from curbline.functions.trips import pickup_hour, pickup_month, pickup_month_number
from curbline.operators.lookup import Lookup
from curbline.operators.totals import (
    average_speed,
    average_tip,
    merge_totals,
    merged_measures,
    aggregate_totals,
)
from curbline.operators.zones import build_borough_history, with_borough
from curbline.schema import (
    CARD_PAYMENT,
    CASH_PAYMENT,
    DROPOFF_ZONE,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    ROUTE,
    TIP,
    ZONE_ID,
)

_FARE_BAND_WIDTH = 10
_EQUAL_FARE_BANDS = 10


def _trip_share_by_borough(borough_col: str) -> Column:
    return F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy(borough_col)
    )


def month_hour_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate usable trips by pickup borough, month and hour, with all subtotals.

    The ``by_`` flags distinguish subtotal rows from trips with a null borough. The cube runs on
    pre-aggregated totals to avoid expanding individual trip rows.
    """
    flag_to_key = {
        "by_borough": "borough",
        "by_month": "month_number",
        "by_hour": "hour",
    }
    grouping_flags = [
        (F.grouping(key) == 0).alias(flag) for flag, key in flag_to_key.items()
    ]
    totals = aggregate_totals(trips, PICKUP_ZONE, pickup_month_number(), pickup_hour())
    return (
        with_borough(totals, zones, PICKUP_ZONE, how="left")
        .cube(*flag_to_key.values())
        .agg(*grouping_flags, *merged_measures())
        .select(
            *flag_to_key,
            *flag_to_key.values(),
            "trip_count",
            average_speed(),
            average_tip(),
        )
    )


def flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return usable trip counts, speed and tips for each origin-destination borough pair."""
    borough_cols = ["pickup_borough", "destination_borough"]
    totals = aggregate_totals(trips, *ROUTE)
    for zone_col, borough_col in zip(ROUTE, borough_cols):
        totals = with_borough(totals, zones, zone_col, borough_col)
    return merge_totals(totals, *borough_cols).select(
        *borough_cols,
        "trip_count",
        _trip_share_by_borough("pickup_borough").alias("origin_share"),
        average_speed(),
        average_tip(),
    )


def _filter_valid_fares_and_tips(trips: DataFrame) -> DataFrame:
    fare, tip = F.col(FARE), F.col(TIP)
    return trips.filter((fare > 0) & (tip >= 0) & is_finite(fare) & is_finite(tip))


def tips_by_payment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate tips by destination borough and payment type, as meters do not record cash tips."""
    fare, tip = F.col(FARE), F.col(TIP)
    by_zone = (
        _filter_valid_fares_and_tips(trips)
        .groupBy(DROPOFF_ZONE, "payment_type")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(tip > 0).alias("tipped"),
            F.sum(tip).alias("tips"),
            F.sum(fare).alias("fares"),
        )
    )
    keys = ["destination_borough", "payment_type"]
    return (
        with_borough(by_zone, zones, DROPOFF_ZONE, "destination_borough")
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trip_count", "tipped", "tips", "fares")
            )
        )
        .select(
            *keys,
            "trip_count",
            _trip_share_by_borough("destination_borough").alias("borough_share"),
            (F.col("tipped") / F.col("trip_count")).alias("tipped_share"),
            average_tip(),
            (100 * F.col("tips") / F.col("fares")).alias("tip_pct"),
        )
    )


def tips_including_cash(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the mean tip by destination borough, both as recorded and with cash tips imputed.

    Cash trips with no recorded tip are imputed from the tip rate of card trips with the same
    destination borough and fare band, falling back to the borough's overall card tip rate.
    """
    fare = F.col(FARE)
    tip = F.col(TIP)
    payment = F.col("payment_type")
    is_card = payment == CARD_PAYMENT
    is_unrecorded = (payment == CASH_PAYMENT) & (tip == 0)
    measures = {
        "trip_count": F.lit(1),
        "tips": tip,
        "card_tips": F.when(is_card, tip),
        "card_fares": F.when(is_card, fare),
        "unrecorded_tips": F.when(is_unrecorded, 1).otherwise(0),
        "cash_fares": F.when(is_unrecorded, fare),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    band = linear_log_band(fare, _FARE_BAND_WIDTH, _EQUAL_FARE_BANDS).alias("band")
    by_zone = (
        _filter_valid_fares_and_tips(trips)
        .withColumns(measures)
        .groupBy(DROPOFF_ZONE, band)
        .agg(*sums)
    )

    borough_window = Window.partitionBy("destination_borough")
    card_tip_rate = F.coalesce(
        F.col("card_tips") / F.col("card_fares"),
        F.sum("card_tips").over(borough_window)
        / F.sum("card_fares").over(borough_window),
    )
    estimated_avg_tip = (F.col("tips") + F.zeroifnull("cash_tips")) / F.col(
        "trip_count"
    )
    return (
        with_borough(by_zone, zones, DROPOFF_ZONE, "destination_borough")
        .groupBy("destination_borough", "band")
        .agg(*sums)
        .withColumn("cash_tips", F.col("cash_fares") * card_tip_rate)
        .groupBy("destination_borough")
        .agg(*sums, F.sum("cash_tips").alias("cash_tips"))
        .select(
            "destination_borough",
            "trip_count",
            "unrecorded_tips",
            average_tip(),
            estimated_avg_tip.alias("est_avg_tips"),
        )
    )


def monthly_trips_as_of(
    trips: DataFrame, zones: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly trips and tips by the pickup zone's borough as of the pickup time.

    A zone's validity periods do not overlap, so the point-in-time join matches at most one period
    per trip and each trip is counted exactly once.
    """
    pickup = F.col(PICKUP_TIME)
    started = F.isnull("valid_from") | (F.col("valid_from") <= pickup)
    not_ended = F.isnull("valid_until") | (pickup < F.col("valid_until"))
    periods = Lookup.of(build_borough_history(zones, updates)).renamed(
        {ZONE_ID: PICKUP_ZONE}
    )
    return (
        periods.join_to(
            trips.filter(pickup.isNotNull()), [PICKUP_ZONE], "left", started & not_ended
        )
        .groupBy(pickup_month(), "borough")
        .agg(F.count("*").alias("trip_count"), F.avg(TIP).alias("avg_tips"))
    )
