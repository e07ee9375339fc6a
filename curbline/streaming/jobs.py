"""Streaming jobs that process all available files of a trip table and return the result.

Calls that reuse an ``output_dir`` are incremental and process only new files. Without an
``output_dir``, each call starts from scratch in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.sources.tables import read_trips, read_zones, table_path
from curbline.streaming import ingest, reports, spells, traffic
from curbline.streaming.runtime import read_trip_stream
from curbline.workspace import unique_temp_path


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "trips"
) -> DataFrame:
    return read_trip_stream(spark, table_path(data_dir, table))


def stream_ingest_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming trip files into a validated, deduplicated table."""
    target_dir = output_dir or unique_temp_path(spark, "ingest")
    ingest.start_ingest(
        _read_table_stream(spark, data_dir), target_dir
    ).awaitTermination()
    return ingest.read_ingested(spark, target_dir)


def stream_hourly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily demand and average speed by pickup hour as a CSV file."""
    target_dir = output_dir or unique_temp_path(spark, "hourly-report")
    reports.start_hourly_report(
        _read_table_stream(spark, data_dir), target_dir
    ).awaitTermination()
    return reports.read_hourly_report(spark, target_dir)


def stream_borough_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily pickups and average destination tips per borough."""
    target_dir = output_dir or unique_temp_path(spark, "borough-report")
    trips_df = _read_table_stream(spark, data_dir)
    zones_df = read_zones(spark, data_dir)
    reports.start_borough_report(trips_df, zones_df, target_dir).awaitTermination()
    return reports.read_borough_report(spark, target_dir)


def stream_sliding_speed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor speed per pickup borough in one-hour windows that slide by 15 minutes."""
    target_dir = output_dir or unique_temp_path(spark, "sliding-speed")
    trips_df = _read_table_stream(spark, data_dir)
    zones_df = read_zones(spark, data_dir)
    traffic.start_sliding_speed(trips_df, zones_df, target_dir).awaitTermination()
    return traffic.read_sliding_speed(spark, target_dir)


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find periods of continuous demand in each zone."""
    target_dir = output_dir or unique_temp_path(spark, "busy-spells")
    spells.start_busy_spells(
        _read_table_stream(spark, data_dir), target_dir
    ).awaitTermination()
    return spells.read_busy_spells(spark, target_dir)


def stream_slow_trip_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag recent trips that take more than twice their route's typical duration."""
    target_dir = output_dir or unique_temp_path(spark, "slow-trips")
    trips_df = _read_table_stream(spark, data_dir, "trips_recent")
    history_df = read_trips(spark, data_dir)
    traffic.start_slow_trip_alerts(trips_df, history_df, target_dir).awaitTermination()
    return traffic.read_slow_trip_alerts(spark, target_dir)
