"""Fleet metrics: concurrent trips, net flow between zones, and wait time until the next pickup."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.numeric import floor_quotient
from curbline.functions.trips import all_present, start_and_end
from curbline.operators.as_of import match_next_target
from curbline.operators.lookup import Lookup
from curbline.schema import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    ROUTE,
    ZONE_ID,
)

MAX_WAIT_SECONDS = clock.SECONDS_PER_HOUR

_MINUTES_PER_DAY = clock.MICROS_PER_DAY // clock.MICROS_PER_MINUTE


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent trips and the time it is first reached.

    A trip of at most 24 hours is active from pickup (inclusive) to drop-off (exclusive).
    Per-minute counts prune most of each date, so only the few candidate minutes are sorted. The
    sweep is partitioned by second, which limits the rows per task when events arrive in bursts.
    """
    deltas = _active_trip_deltas(trips)
    candidate_minutes = Lookup.of(_peak_candidate_minutes(deltas))
    by_second = (
        candidate_minutes.join_to(deltas, ["minute"])
        .groupBy("day", "minute", "opening", "moment")
        .agg(F.sum("change").alias("change"))
        .withColumn("second", floor_quotient(F.col("moment"), clock.MICROS_PER_SECOND))
        .withColumn(
            "rise", F.sum("change").over(_cumulative_window("second", "moment"))
        )
        .groupBy("day", "minute", "opening", "second")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            _earliest_peak_time("rise"),
        )
    )
    preceding_delta = F.sum("change").over(
        _cumulative_window("minute", "second")
    ) - F.col("change")
    peak_at = clock.from_epoch_micros(F.col("moment"))
    return (
        by_second.withColumn("peak", F.col("opening") + preceding_delta + F.col("rise"))
        .groupBy("day")
        .agg(F.max("peak").alias("peak_trips"), _earliest_peak_time("peak"))
        .filter(F.col("peak_trips") > 0)
        .select(
            peak_at.cast("date").alias("service_date"),
            "peak_trips",
            peak_at.alias("peak_at"),
        )
    )


def _cumulative_window(partition_col: str, order_col: str) -> WindowSpec:
    window = Window.partitionBy(partition_col).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earliest_peak_time(value_col: str) -> Column:
    """Return the earliest ``moment`` at which ``value_col`` reaches its maximum."""
    return F.min_by("moment", F.struct(-F.col(value_col), "moment")).alias("moment")


def _active_trip_deltas(trips: DataFrame) -> DataFrame:
    """Emit +1/-1 ``change`` events for the active trip count, starting each date from zero."""
    start, end = F.col("start"), F.col("end")
    midnight = end - F.pmod(end, F.lit(clock.MICROS_PER_DAY))
    # The drop-off (position 0) decrements the count; pickup and any midnight crossing increment it.
    times = F.when(midnight > start, F.array(end, start, midnight)).otherwise(
        F.array(end, start)
    )
    has_valid_duration = (end - start).between(1, clock.MICROS_PER_DAY)
    return (
        trips.select(*start_and_end())
        .select(
            F.posexplode(F.when(has_valid_duration, times)).alias("place", "moment")
        )
        .select(
            "moment",
            floor_quotient(F.col("moment"), clock.MICROS_PER_MINUTE).alias("minute"),
            F.when(F.col("place") == 0, -1).otherwise(1).alias("change"),
        )
    )


def _peak_candidate_minutes(deltas: DataFrame) -> DataFrame:
    """Return the minutes that could contain the daily peak, each with its ``opening`` count.

    A minute is pruned if its upper bound (the opening count plus all its increments) is below the
    closing count of another minute on the same date.
    """
    opening = F.col("opening")
    increments = F.col("rises")
    return (
        deltas.groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("rises"),
        )
        .withColumn("day", floor_quotient(F.col("minute"), _MINUTES_PER_DAY))
        .withColumn(
            "closing", F.sum("change").over(_cumulative_window("day", "minute"))
        )
        .withColumn("opening", F.col("closing") - F.col("change"))
        .withColumn("reached", F.max("closing").over(Window.partitionBy("day")))
        .filter((increments > 0) & (opening + increments >= F.col("reached")))
        .select("day", "minute", "opening")
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return drop-offs minus pickups for each zone and all 24 hours, with a running total."""
    stacked_events = F.stack(
        F.lit(2),
        *(F.col(PICKUP_ZONE), clock.hour_of(F.col(PICKUP_TIME)), F.lit(True)),
        *(F.col(DROPOFF_ZONE), clock.hour_of(F.col(DROPOFF_TIME)), F.lit(False)),
    )
    hourly_counts = (
        trips.filter(all_present(PICKUP_TIME, DROPOFF_TIME, *ROUTE))
        .select(stacked_events.alias(ZONE_ID, "hour", "is_pickup"))
        .groupBy(ZONE_ID, "hour")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    # Build a map of at most 24 entries per zone, then look up every hour to zero-fill the gaps.
    entries = F.collect_list(F.struct("hour", F.struct("pickups", "dropoffs")))
    flow = F.try_element_at("day", "hour")
    return (
        hourly_counts.groupBy(ZONE_ID)
        .agg(F.map_from_entries(entries).alias("day"))
        .withColumn("hour", F.explode(clock.hours_of_day()))
        .withColumns(
            {name: F.zeroifnull(flow[name]) for name in ("pickups", "dropoffs")}
        )
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
        .withColumn(
            "running_net", F.sum("net_flow").over(_cumulative_window(ZONE_ID, "hour"))
        )
        .drop("day")
    )


def waits_for_next_pickup(trips: DataFrame) -> DataFrame:
    """Count drop-offs with a pickup within an hour, and the mean wait, by drop-off zone and hour."""
    stacked_events = F.stack(
        F.lit(2),
        *(F.col(PICKUP_ZONE), F.col("start"), F.lit(True)),
        *(F.col(DROPOFF_ZONE), F.col("end"), F.lit(False)),
    )
    events = (
        trips.filter(all_present(*ROUTE) & (F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)))
        .select(*ROUTE, *start_and_end())
        .select(stacked_events.alias(ZONE_ID, "moment", "is_target"))
    )
    wait_seconds = (F.col("next_target") - F.col("moment")) / clock.MICROS_PER_SECOND
    served_count = F.when(wait_seconds <= MAX_WAIT_SECONDS, F.col("copies"))
    return (
        match_next_target(events, ZONE_ID, days_ahead=1)
        .groupBy(ZONE_ID, clock.hour_of_day(F.col("moment")).alias("hour"))
        .agg(
            F.sum("copies").alias("dropoffs"),
            F.zeroifnull(F.sum(served_count)).alias("served"),
            (F.sum(served_count * wait_seconds) / F.sum(served_count)).alias(
                "avg_wait_seconds"
            ),
        )
    )
