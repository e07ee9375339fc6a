"""A forward as-of join that avoids generating row pairs or sorting a whole key in one task.

Both sides form one event timeline, which is scanned in reverse with a running minimum of the target
time. The timeline is split into buckets that are scanned independently, each seeded with the first
target after it. A bucket is one day of a key, or one second if that day is skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND
from curbline.functions.numeric import floor_quotient
from curbline.operators.lookup import Lookup
from curbline.workspace import checkpoint

MAX_EVENTS_PER_BUCKET = 500_000

_AFTER_LAST_SECOND = MICROS_PER_DAY // MICROS_PER_SECOND


def match_next_target(
    events: DataFrame,
    key: str,
    days_ahead: int,
    max_events_per_bucket: int = MAX_EVENTS_PER_BUCKET,
) -> DataFrame:
    """Match each non-target event to the first target with the same key at or after its time.

    ``events`` must have non-null ``key``, ``moment`` (epoch microseconds) and ``is_target``
    columns. The result has ``key``, ``moment``, ``next_target`` and ``copies``, the number of
    events the row represents. The search covers the event's day and the next ``days_ahead`` days;
    ``next_target`` is null if there is no match.
    """
    day = floor_quotient(F.col("moment"), MICROS_PER_DAY)
    events = events.withColumns({"_day": day, "_second": F.lit(0), "copies": F.lit(1)})
    day_buckets = checkpoint(_summarize_buckets(events, key))
    days_back = F.explode(F.lit(list(range(1, days_ahead + 1))).cast("array<int>"))
    boundary_targets = day_buckets.withColumn("_back", days_back).select(
        key, (F.col("_day") - F.col("_back")).alias("_day"), "_second", "moment"
    )

    skewed_days = day_buckets.filter(F.col("copies") > max_events_per_bucket).select(
        key, "_day"
    )
    if not skewed_days.isEmpty():
        events, boundary_targets = _split_skewed_days(
            events, boundary_targets, Lookup.of(skewed_days), key
        )

    targets = boundary_targets.filter(F.isnotnull("moment")).withColumn(
        "is_target", F.lit(True)
    )
    reverse_window = (
        Window.partitionBy("_day", key, "_second")
        .orderBy(F.desc("moment"), F.desc("is_target"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(targets, allowMissingColumns=True)
        .withColumn("next_target", _first_target_time().over(reverse_window))
        .filter(~F.col("is_target"))
        .select(key, "moment", "next_target", "copies")
    )


def _first_target_time() -> Column:
    return F.min(F.when(F.col("is_target"), F.col("moment")))


def _summarize_buckets(events: DataFrame, key: str) -> DataFrame:
    """Return each bucket's first target time (``moment``) and event count (``copies``)."""
    return events.groupBy(key, "_day", "_second").agg(
        _first_target_time().alias("moment"), F.count("*").alias("copies")
    )


def _split_skewed_days(
    events: DataFrame, boundary_targets: DataFrame, skewed_days: Lookup, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split skewed days into one-second buckets and add a boundary target for each.

    Duplicate events are aggregated, so a bucket holds at most two rows per microsecond.
    """
    micros_of_day = F.pmod("moment", F.lit(MICROS_PER_DAY))
    skewed_events = skewed_days.join_to(events, [key, "_day"]).withColumn(
        "_second", floor_quotient(micros_of_day, MICROS_PER_SECOND)
    )
    deduplicated = skewed_events.groupBy(
        key, "_day", "_second", "moment", "is_target"
    ).agg(F.count("*").alias("copies"))
    non_skewed = skewed_days.join_to(events, [key, "_day"], "left_anti")

    later_seconds_window = (
        Window.partitionBy(key, "_day")
        .orderBy(F.desc("_second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_second_targets = (
        _summarize_buckets(skewed_events, key)
        .drop("copies")
        .unionByName(boundary_targets.withColumn("_second", F.lit(_AFTER_LAST_SECOND)))
        .withColumn("moment", F.min("moment").over(later_seconds_window))
    )
    return non_skewed.unionByName(deduplicated), boundary_targets.unionByName(
        per_second_targets
    )
