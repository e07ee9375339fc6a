"""Analytics jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import (
    boroughs,
    congestion,
    disclosure,
    fleet,
    pooling,
    previews,
    routes,
    speeds,
    tours,
    trends,
)
from curbline.operators.conform import conform
from curbline.operators.sampling import stratified_sample
from curbline.operators.validation import filter_usable_trips
from curbline.schema import DECLARED_COLUMNS, FEE_SCHEMA, FILE_MONTH
from curbline.sources.tables import (
    read_table,
    read_trips,
    read_zones,
    replace_table,
    table_path,
)
from curbline.workspace import unique_temp_path

DEFAULT_SEED = 42


def borough_month_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, speed and tips by pickup borough, month and hour, with all subtotals."""
    trips = filter_usable_trips(read_trips(spark, data_dir))
    return boroughs.month_hour_cube(trips, read_zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, speed and tips by origin-destination borough pair."""
    trips = filter_usable_trips(read_trips(spark, data_dir))
    return boroughs.flow_matrix(trips, read_zones(spark, data_dir))


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tips and their share of fares by destination borough and payment type."""
    return boroughs.tips_by_payment(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def tips_with_cash_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average tip by destination borough, imputing unrecorded cash tips."""
    return boroughs.tips_including_cash(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_trips_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and tips by the pickup zone's borough as of the pickup time."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return boroughs.monthly_trips_as_of(
        trips, zones, read_table(spark, data_dir, "zone_updates")
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average pickups by zone, day of week and hour."""
    return trends.typical_week(read_trips(spark, data_dir))


def daily_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pickups per borough, with a weekly moving average and an anomaly ratio."""
    return trends.daily_trend(read_trips(spark, data_dir), read_zones(spark, data_dir))


def seasonal_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickups per day of data coverage in each calendar month, so months are comparable."""
    return trends.seasonal_demand(read_trips(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fares, tips and revenue by borough and month, with year-over-year growth."""
    return trends.revenue_growth(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per date, a lower bound on the required fleet size."""
    return fleet.daily_peaks(read_trips(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-offs minus pickups by zone and hour to show taxi surpluses and shortages."""
    return fleet.hourly_net_flow(read_trips(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time from a drop-off to the next pickup in the same zone."""
    return fleet.waits_for_next_pickup(read_trips(spark, data_dir))


def chain_taxi_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain each day's rides into tours that one taxi could drive, and report their idle time."""
    return tours.chain_tours(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that would be saved if small parties on the same route shared a taxi."""
    return pooling.pooling_by_hour(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def speed_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed by hour of day, splitting each trip across the hours it spans."""
    return speeds.speed_by_hour_driven(read_trips(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of trip speed by pickup hour."""
    return speeds.speed_quantiles(read_trips(spark, data_dir))


def clipped_speed_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly speed after removing outliers by iterative sigma clipping."""
    return speeds.clipped_speeds(read_trips(spark, data_dir))


def hourly_speed_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed by pickup hour, with margins of error for judging significance."""
    return speeds.speed_margins(read_trips(spark, data_dir))


def congestion_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic delay by borough and hour, relative to the same routes at night."""
    return congestion.delay_by_hour(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def pace_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's year-over-year pace change into traffic and route mix effects."""
    return congestion.yearly_pace_change(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def congestion_fee_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the congestion fee's effect on trips in charged zones relative to other zones."""
    post_fee = conform(
        read_table(spark, data_dir, "trips_recent"), FEE_SCHEMA, "trips_recent"
    )
    return congestion.fee_effect(read_trips(spark, data_dir), post_fee)


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each pickup borough and year."""
    return routes.busiest_routes(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p95 trip durations for each route."""
    return routes.duration_percentiles(read_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier relative to the route median."""
    return routes.fare_outliers(read_trips(spark, data_dir))


def publishable_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per route for open data, rolling up rare routes to protect privacy."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return disclosure.protected_route_counts(trips, zones)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall."""
    return routes.distinct_routes(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes whose share of all trips meets a minimum threshold."""
    return routes.frequent_routes(read_trips(spark, data_dir))


def sampled_hourly_counts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate hourly demand from a 10% sample, with margins of error."""
    return previews.estimated_hourly_counts(read_trips(spark, data_dir), seed)


def draw_trip_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a random 1% of every monthly file as sample.parquet, the input for local runs."""
    path = table_path(output_dir or unique_temp_path(spark, "trip-sample"), "sample")
    sample = stratified_sample(
        read_trips(spark, data_dir), FILE_MONTH, percent=1, seed=seed
    )
    return replace_table(sample.select(FILE_MONTH, *DECLARED_COLUMNS), path)
