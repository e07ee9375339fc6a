"""Streaming traffic monitoring: sliding-window speeds and alerts for unusually slow trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from curbline.functions import clock
from curbline.functions.numeric import floor_quotient
from curbline.operators.lookup import Lookup
from curbline.operators.totals import average_speed, aggregate_totals
from curbline.operators.validation import (
    filter_plausible_trips,
    filter_trips_with_zone_ids,
)
from curbline.operators.zones import with_borough
from curbline.schema import DURATION, PICKUP_TIME, PICKUP_ZONE, ROUTE, build_schema
from curbline.sources.filesystem import join_path
from curbline.sources.tables import read_table_or_empty
from curbline.streaming.runtime import BatchTable, get_latest_versions, start
from curbline.workspace import materialize

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

MIN_HISTORY_TRIPS = 5
SLOW_FACTOR = 2

_WINDOW_KEYS = ["month", "borough", "window_start"]
_WINDOW_SCHEMA = build_schema(
    {
        "borough": StringType(),
        "window_start": TimestampNTZType(),
        "trip_count": LongType(),
        "miles": DoubleType(),
        "seconds": LongType(),
        "month": DateType(),
    }
)
_ALERT_SCHEMA = build_schema(
    {
        PICKUP_TIME: TimestampNTZType(),
        **dict.fromkeys([*ROUTE, DURATION], LongType()),
        "usual_seconds": DoubleType(),
    }
)


def _windows_table(spark: SparkSession, output_dir: str) -> BatchTable:
    path = join_path(output_dir, "speed_windows")
    return BatchTable(spark, path, _WINDOW_SCHEMA, ["month"], _WINDOW_KEYS)


def start_sliding_speed(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track the speed of plausible trips per pickup borough in one-hour sliding windows.

    Each batch is pre-aggregated into 15-minute buckets before being exploded into windows. The
    results are added to the stored window totals and written as new versions, so a late trip
    updates the four windows that contain its pickup time. The table is the only state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _windows_table(batch_df.sparkSession, output_dir)
        table.compact(before=batch_id)
        totals = _aggregate_window_totals(batch_df, zones)
        if batch_id > 0:
            totals = materialize(totals, "window-totals")
            stored_totals = get_latest_versions(
                versions_of(totals, table.read(before=batch_id)), _WINDOW_KEYS
            )
            totals = _sum_totals(totals.unionByName(stored_totals), *_WINDOW_KEYS)
        table.write(totals, batch_id)

    return start(
        trips.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )


def versions_of(windows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the stored versions of the given windows, pruning all other month partitions."""
    months = [month for (month,) in windows.select("month").distinct().collect()]
    keys = Lookup.of(windows.select(*_WINDOW_KEYS))
    return keys.join_to(
        versions.filter(F.col("month").isin(months)), _WINDOW_KEYS, "left_semi"
    )


def _aggregate_window_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    slide_micros = SLIDE_MINUTES * clock.MICROS_PER_MINUTE
    time_bucket = floor_quotient(
        clock.epoch_micros(F.col(PICKUP_TIME)), slide_micros
    ).alias("quarter")
    zone_totals = aggregate_totals(
        filter_plausible_trips(trips), PICKUP_ZONE, time_bucket
    )
    borough_totals = _sum_totals(
        with_borough(zone_totals, zones, PICKUP_ZONE), "borough", "quarter"
    )
    window_start = clock.from_epoch_micros(
        (F.col("quarter") - F.col("back")) * slide_micros
    )
    windows = (
        borough_totals.withColumn(
            "back", F.explode(F.lit(list(range(WINDOW_MINUTES // SLIDE_MINUTES))))
        )
        .withColumn("window_start", window_start)
        .withColumn("month", clock.month_start(clock.date_of(F.col("window_start"))))
    )
    return _sum_totals(windows, *_WINDOW_KEYS)


def _sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("trip_count", "miles", "seconds")]
    return totals.groupBy(*keys).agg(*sums)


def read_sliding_speed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest trip count and average speed of every window, including open windows."""
    windows = get_latest_versions(
        _windows_table(spark, output_dir).read(), _WINDOW_KEYS
    )
    return windows.select("borough", "window_start", "trip_count", average_speed())


def start_slow_trip_alerts(
    trips: DataFrame,
    history: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` each plausible trip that took over twice its route's historical mean.

    The history is aggregated to one baseline row per route at startup and is not rescanned.
    """
    route_baselines = Lookup.of(
        filter_plausible_trips(filter_trips_with_zone_ids(history))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("trip_count"), F.avg(DURATION).alias("usual_seconds"))
        .filter(F.col("trip_count") >= MIN_HISTORY_TRIPS)
        .drop("trip_count")
    )
    alerts = (
        route_baselines.join_to(filter_plausible_trips(trips), ROUTE)
        .filter(F.col(DURATION) > SLOW_FACTOR * F.col("usual_seconds"))
        .select(*_ALERT_SCHEMA.names)
    )
    writer = alerts.writeStream.format("parquet").option(
        "path", join_path(output_dir, "alerts")
    )
    return start(writer, output_dir, trigger_interval)


def read_slow_trip_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts from all committed batches."""
    return read_table_or_empty(spark, join_path(output_dir, "alerts"), _ALERT_SCHEMA)
