"""Maintain the hourly and borough reports from a stream of trips.

The state is one row of totals per hour or zone. Every batch republishes the whole report, because
a longer date range changes the daily rate in every row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from curbline.functions.trips import pickup_hour
from curbline.operators.totals import aggregate_totals, trips_per_day
from curbline.operators.validation import filter_usable_trips
from curbline.operators.zones import with_borough
from curbline.plans.reports import build_hourly_report
from curbline.schema import (
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    TIP,
    ZONE_ID,
    build_schema,
)
from curbline.sources.csv_files import publish_csv, read_csv
from curbline.sources.filesystem import Storage, join_path
from curbline.sources.tables import empty_table
from curbline.streaming.runtime import BatchTable, start, limit_state_partitions

HOURLY_FILE = "hourly_report.csv"
BOROUGH_TABLE = "borough_report"

_STATE_PARTITIONS = 4

_HOURLY_SCHEMA = build_schema(
    {
        "hour": IntegerType(),
        "trip_count": LongType(),
        "trips": LongType(),
        "avg_speed": DoubleType(),
    }
)
_BOROUGH_SCHEMA = build_schema(
    {
        "borough": StringType(),
        "pickups": LongType(),
        "dropoffs": LongType(),
        "trips": LongType(),
        "avg_tips": DoubleType(),
    }
)


def _start_publishing_query(
    totals_df: DataFrame,
    publish_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = limit_state_partitions(
        totals_df, _STATE_PARTITIONS
    ).writeStream.outputMode("complete")
    return start(writer.foreachBatch(publish_fn), output_dir, trigger_interval)


def start_hourly_report(
    trips_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain daily demand and average speed by pickup hour in ``hourly_report.csv``."""

    def publish_report(hourly_totals_df: DataFrame, _batch_id: int) -> None:
        publish_csv(
            build_hourly_report(hourly_totals_df),
            join_path(output_dir, HOURLY_FILE),
            order_by=["hour"],
        )

    totals_df = aggregate_totals(filter_usable_trips(trips_df), pickup_hour())
    return _start_publishing_query(
        totals_df, publish_report, output_dir, trigger_interval
    )


def read_hourly_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published hourly report, which is empty until the first file is processed."""
    path = join_path(output_dir, HOURLY_FILE)
    if not Storage(spark, path).exists(path):
        return empty_table(spark, _HOURLY_SCHEMA)
    return read_csv(spark, path, _HOURLY_SCHEMA)


def start_borough_report(
    trips_df: DataFrame,
    zones_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily pickups and average destination tips per borough in ``borough_report``.

    Each batch writes a new version, so the previous one stays readable until the next is complete.
    """

    def publish_report(zone_totals_df: DataFrame, batch_id: int) -> None:
        _borough_report_table(zone_totals_df.sparkSession, output_dir).write(
            _build_borough_report(zone_totals_df, zones_df), batch_id
        )

    pickup_time = F.col(PICKUP_TIME)
    stacked_endpoints = F.stack(
        F.lit(2),
        *(F.col(PICKUP_ZONE), F.lit(1), F.lit(0), F.lit(0.0)),
        *(F.col(DROPOFF_ZONE), F.lit(0), F.lit(1), F.col(TIP)),
    )
    endpoints_df = filter_usable_trips(trips_df).select(
        stacked_endpoints.alias(ZONE_ID, "pickups", "dropoffs", "tips"),
        pickup_time.alias("first_pickup"),
        pickup_time.alias("last_pickup"),
    )
    totals_df = _aggregate_endpoint_totals(endpoints_df, ZONE_ID)
    return _start_publishing_query(
        totals_df, publish_report, output_dir, trigger_interval
    )


def _borough_report_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, join_path(output_dir, BOROUGH_TABLE), _BOROUGH_SCHEMA)


def _aggregate_endpoint_totals(endpoints_df: DataFrame, group_key: str) -> DataFrame:
    return endpoints_df.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in ("pickups", "dropoffs", "tips")),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def _build_borough_report(zone_totals_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    # Zones without a borough count toward the date range, so drop them after computing the rate.
    borough_totals_df = _aggregate_endpoint_totals(
        with_borough(zone_totals_df, zones_df, ZONE_ID, how="left"), "borough"
    )
    return borough_totals_df.select(
        "borough",
        "pickups",
        "dropoffs",
        trips_per_day(count="pickups"),
        F.try_divide("tips", "dropoffs").alias("avg_tips"),
    ).filter(F.isnotnull("borough"))


def read_borough_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest borough report, which is empty until the first file is processed."""
    return _borough_report_table(spark, output_dir).read_newest()
