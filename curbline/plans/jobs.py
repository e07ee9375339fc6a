"""Standalone jobs that run each core report on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.trips import pickup_date, pickup_hour, pickup_month_number
from curbline.operators.ordering import sort_and_number
from curbline.operators.totals import count_trips, aggregate_totals
from curbline.operators.validation import filter_usable_trips
from curbline.operators.zones import deduplicate_zone_labels
from curbline.plans import reports
from curbline.plans.runs import preview_reports
from curbline.plans.sync import sync_csv_folder
from curbline.schema import DROPOFF_ZONE, PICKUP_ZONE, ROUTE
from curbline.sources.csv_files import FILE_NAME, publish_csv, read_csv
from curbline.sources.filesystem import Storage, join_path
from curbline.sources.tables import (
    empty_table,
    read_table,
    read_trips,
    read_zones,
    table_path,
)
from curbline.warehouse.reissues import plan_replacement
from curbline.workspace import unique_temp_path


def _load_trip_totals(
    spark: SparkSession, data_dir: str, *keys: Column | str
) -> DataFrame:
    return aggregate_totals(filter_usable_trips(read_trips(spark, data_dir)), *keys)


def trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trips per day by pickup borough, counted once per matching lookup row."""
    zone_totals = _load_trip_totals(spark, data_dir, PICKUP_ZONE)
    return reports.build_borough_demand_report(zone_totals, read_zones(spark, data_dir))


def trips_per_borough_unique_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trips per day by pickup borough, using a deduplicated zone lookup."""
    zone_totals = _load_trip_totals(spark, data_dir, PICKUP_ZONE)
    return reports.build_borough_demand_report(
        zone_totals, deduplicate_zone_labels(read_zones(spark, data_dir))
    )


def trips_and_speed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trips per day and average speed by pickup hour."""
    return reports.build_hourly_report(
        _load_trip_totals(spark, data_dir, pickup_hour())
    ).drop("trip_count")


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per day by pickup hour."""
    return trips_and_speed_per_hour(spark, data_dir).select("hour", "trips")


def speed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed by pickup hour, as total distance divided by total time."""
    return trips_and_speed_per_hour(spark, data_dir).select("hour", "avg_speed")


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trips per year by month of the year, in calendar order."""
    monthly_totals = _load_trip_totals(spark, data_dir, pickup_month_number())
    return reports.build_monthly_demand_report(monthly_totals).orderBy("month_number")


def tips_by_destination_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tip by destination borough, counted once per matching lookup row."""
    zone_totals = _load_trip_totals(spark, data_dir, DROPOFF_ZONE)
    return reports.build_borough_tips_report(zone_totals, read_zones(spark, data_dir))


def tips_by_borough_unique_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average tip by destination borough, using a deduplicated zone lookup."""
    zone_totals = _load_trip_totals(spark, data_dir, DROPOFF_ZONE)
    return reports.build_borough_tips_report(
        zone_totals, deduplicate_zone_labels(read_zones(spark, data_dir))
    )


def explore_both_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both plans' reports on the latest trip files, read with their source column types."""
    recent_trips_path = table_path(data_dir, "trips_recent")
    return preview_reports(
        spark, recent_trips_path, read_zones(spark, data_dir), nulls="drop"
    )


def observation_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span used as the rate denominator, with and without out-of-month pickups."""
    return reports.compute_observation_spans(
        filter_usable_trips(read_trips(spark, data_dir))
    )


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's hour, month, duration and speed."""
    return reports.extract_time_features(read_trips(spark, data_dir))


def publish_zone_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish speed by pickup zone and hour as zone_speed.csv, and return the file's contents."""
    path = join_path(
        output_dir or unique_temp_path(spark, "zone-report"), "zone_speed.csv"
    )
    totals = _load_trip_totals(spark, data_dir, PICKUP_ZONE, pickup_hour())
    report = reports.build_zone_speed_report(totals, read_zones(spark, data_dir))
    publish_csv(report, path, order_by=[PICKUP_ZONE, "hour"])
    return read_csv(spark, path, report.schema)


def sync_reports_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily zone demand as monthly CSV files, then rewrite those changed by reissues.

    Returns the stored rows, with ``edition`` identifying the sync run that last wrote each file.
    """
    target_dir = output_dir or unique_temp_path(spark, "zone-demand")
    trips = read_trips(spark, data_dir)
    unchanged_df, _, reissued_df = plan_replacement(
        trips, read_table(spark, data_dir, "trip_reissues")
    )
    file_name = F.concat(F.date_format("pickup_date", "yyyy-MM"), F.lit(".csv")).alias(
        FILE_NAME
    )
    for snapshot_df in (trips, unchanged_df.union(reissued_df)):
        daily_counts = count_trips(
            filter_usable_trips(snapshot_df), pickup_date(), PICKUP_ZONE
        )
        export_df = daily_counts.select(file_name, "*")
        changes = sync_csv_folder(
            export_df, target_dir, order_by=["pickup_date", PICKUP_ZONE]
        )

    if files := Storage(spark, target_dir).find(target_dir, "*.csv"):
        stored_df = read_csv(spark, files, daily_counts.schema).select(
            "_metadata.file_name", "*"
        )
    else:
        stored_df = empty_table(spark, export_df.schema)
    return stored_df.withColumn(
        "edition", F.col(FILE_NAME).isin(changes.written).cast("int") + 1
    )


def sort_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per route, sorted by date and route, with row numbers."""
    daily_counts = count_trips(read_trips(spark, data_dir), pickup_date(), *ROUTE)
    return sort_and_number(daily_counts, ["pickup_date", *ROUTE], "row_position")
