"""Modelling jobs that run on the tables in a data directory.

Prediction jobs hold out the three latest monthly files for prediction and train on the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.models import (
    anomalies,
    destination,
    duration,
    forecast,
    repairs,
    tariff,
    tips,
    zone_profiles,
)
from curbline.models.holdout import held_out
from curbline.operators.validation import filter_plausible_trips
from curbline.operators.zones import with_trip_boroughs
from curbline.schema import (
    DECLARED_COLUMNS,
    DISTANCE,
    DURATION,
    FARE,
    FILE_MONTH,
    PICKUP_TIME,
    ROUTE,
    TIP,
)
from curbline.sources.tables import read_trips, read_zones


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's base fare, price per mile and price per minute from the trips."""
    return tariff.fit_tariffs(read_trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of holdout trips from their distance, zones and pickup time."""
    trips = read_trips(spark, data_dir)
    in_holdout = held_out(trips)
    plausible_trips = filter_plausible_trips(trips)
    model = duration.fit_duration_model(plausible_trips.filter(~in_holdout))
    test_trips = plausible_trips.filter(in_holdout).select(
        PICKUP_TIME, *ROUTE, DISTANCE, DURATION
    )
    return duration.predict_durations(model, test_trips)


def predict_card_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for holdout trips paid by card."""
    trips = read_trips(spark, data_dir)
    in_holdout = held_out(trips)
    card_trips = tips.filter_valid_card_trips(trips)
    predictions = tips.predict_tips(
        tips.fit_tip_model(card_trips.filter(~in_holdout)),
        card_trips.filter(in_holdout),
    )
    return predictions.select(PICKUP_TIME, *ROUTE, FARE, TIP, "predicted_tip")


def predict_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination borough for holdout trips and all trips where it is missing."""
    trips = read_trips(spark, data_dir)
    in_holdout = held_out(trips)
    labelled = with_trip_boroughs(trips, read_zones(spark, data_dir))
    label = F.col("destination_borough")
    model = destination.fit_destination_model(labelled.filter(~in_holdout))
    return destination.predict_destinations(
        model, labelled.filter(in_holdout | label.isNull())
    ).select(
        FILE_MONTH,
        PICKUP_TIME,
        *ROUTE,
        label.alias("true_borough"),
        "predicted_borough"
    )


def repair_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing times, distances and tips for trips that the reports reject."""
    trips = read_trips(spark, data_dir)
    repaired = repairs.repair_trips(repairs.fit_repair_model(trips), trips)
    audit_columns = ["status", "repaired_columns", "missing_columns"]
    return repaired.select(FILE_MONTH, *DECLARED_COLUMNS, *audit_columns)


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily pickups for the first four weeks of the latest monthly file."""
    trips = read_trips(spark, data_dir)
    return forecast.forecast_pickups(
        trips, cutoff=trips.agg(F.max(FILE_MONTH)).first()[0]
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    profiles = zone_profiles.hourly_profiles(read_trips(spark, data_dir))
    return zone_profiles.cluster_profiles(profiles)


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for anomalous combinations of route, time, distance and charges."""
    trips = read_trips(spark, data_dir)
    scored = anomalies.score_anomalies(anomalies.fit_anomaly_model(trips), trips)
    return scored.select(
        FILE_MONTH, *DECLARED_COLUMNS, "anomaly_score", "is_anomaly", "main_signal"
    )
