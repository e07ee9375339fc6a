"""Sessionize pickups into busy spells: per-zone sessions with no gap longer than 15 minutes.

A session window would shuffle all pickups of a zone to one task. Pickups in the same 15-minute
bucket always belong to the same spell, so each batch is pre-aggregated to one partial spell per
zone and bucket. Only the partial spells are sorted, which limits skew from busy zones.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType
from pyspark.sql.streaming import StreamingQuery

from curbline.functions import clock
from curbline.functions.numeric import floor_quotient
from curbline.functions.trips import all_present
from curbline.operators.lookup import Lookup
from curbline.operators.totals import aggregate_totals
from curbline.schema import PICKUP_TIME, PICKUP_ZONE, build_schema
from curbline.sources.filesystem import join_path
from curbline.streaming.runtime import BatchTable, get_latest_versions, start
from curbline.workspace import materialize

MAX_GAP_SECONDS = 15 * 60

_MAX_GAP_MICROS = MAX_GAP_SECONDS * clock.MICROS_PER_SECOND
_SPELL_SCHEMA = build_schema(
    {
        PICKUP_ZONE: LongType(),
        "first_pickup": TimestampNTZType(),
        "last_pickup": TimestampNTZType(),
        "trip_count": LongType(),
    }
)
_KEYS = [PICKUP_ZONE, "first_pickup"]

# Spells are partitioned by start month and end month.
_MONTHS = {"first_month": "first_pickup", "last_month": "last_pickup"}


def _spells_table(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = StructType(
        [*_SPELL_SCHEMA, *build_schema(dict.fromkeys(_MONTHS, DateType()))]
    )
    return BatchTable(
        spark, join_path(output_dir, "spells"), schema, list(_MONTHS), _KEYS
    )


def start_busy_spells(
    trips: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains each zone's spells in the ``spells`` table.

    Each batch writes the spells it created or extended. When a late pickup merges a stored spell
    into one that starts earlier, the stored spell is deleted by a tombstone row with a count of 0.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _spells_table(batch_df.sparkSession, output_dir)
        table.compact(before=batch_id)
        partial_spells = _build_partial_spells(
            batch_df.filter(all_present(PICKUP_TIME, PICKUP_ZONE))
        )
        intervals = partial_spells.withColumn("stored", F.lit(False))
        if batch_id > 0:
            intervals = materialize(intervals, "spell-fragments")
            candidates = _get_current_spells(
                versions_in_reach(intervals, table.read(before=batch_id))
            )
            intervals = intervals.unionByName(
                candidates.withColumn("stored", F.lit(True))
            )
        month_cols = {
            name: _month_of(F.col(time_col)) for name, time_col in _MONTHS.items()
        }
        table.write(_compute_spell_updates(intervals).withColumns(month_cols), batch_id)

    return start(
        trips.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )


def versions_in_reach(partial_spells: DataFrame, versions: DataFrame) -> DataFrame:
    """Return stored spell versions within the max gap of the new pickup range per zone and date.

    Other months are pruned, and other spells are filtered out in the scan stage. Spells only grow,
    so if one version of a spell matches, all later versions match too.
    """
    gap = clock.seconds(MAX_GAP_SECONDS)
    since = F.min("first_pickup") - gap
    until = F.max("last_pickup") + gap
    by_zone_date = partial_spells.groupBy(
        PICKUP_ZONE, clock.date_of(F.col("first_pickup")).alias("date")
    )
    ranges = Lookup.of(by_zone_date.agg(since.alias("since"), until.alias("until")))
    boundary_months = F.explode(
        F.array(_month_of(F.col("since")), _month_of(F.col("until")))
    )
    months = F.lit(
        [month for (month,) in ranges.rows.select(boundary_months).distinct().collect()]
    )
    in_months = F.exists(
        months.cast("array<date>"), lambda m: m.between(*map(F.col, _MONTHS))
    )
    overlaps = (F.col("first_pickup") <= F.col("until")) & (
        F.col("last_pickup") >= F.col("since")
    )
    return ranges.join_to(
        versions.filter(in_months), [PICKUP_ZONE], "left_semi", overlaps
    )


def _month_of(timestamp: Column) -> Column:
    return clock.month_start(clock.date_of(timestamp))


def read_busy_spells(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current spells, including single-pickup spells and those still open."""
    return _get_current_spells(_spells_table(spark, output_dir).read())


def _get_current_spells(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions.drop(*_MONTHS), _KEYS).filter(
        F.col("trip_count") > 0
    )


def _build_partial_spells(pickups: DataFrame) -> DataFrame:
    time_bucket = floor_quotient(
        clock.epoch_micros(F.col(PICKUP_TIME)), _MAX_GAP_MICROS
    )
    return aggregate_totals(pickups, PICKUP_ZONE, time_bucket).select(
        *_SPELL_SCHEMA.names
    )


def _compute_spell_updates(intervals: DataFrame) -> DataFrame:
    """Merge new partial spells with stored spells and return the upserts and tombstones."""
    zone_window = Window.partitionBy(PICKUP_ZONE).orderBy(
        "first_pickup", F.desc("stored")
    )
    prev_max_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        clock.micros_between(prev_max_end, F.col("first_pickup")) <= _MAX_GAP_MICROS
    )
    spell_start = F.max(F.when(F.col("opens"), F.col("first_pickup")))
    running_window = zone_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    spell_window = Window.partitionBy(PICKUP_ZONE, "opened_at")
    is_start = F.col("opens")
    is_stored = F.col("stored")
    is_superseded = is_stored & (F.col("first_pickup") > F.col("opened_at"))
    return (
        intervals.withColumn("opens", ~within_gap.eqNullSafe(True))
        .withColumn("opened_at", spell_start.over(running_window))
        .withColumns(
            {
                "last_pickup": F.max("last_pickup").over(spell_window),
                "trip_count": F.when(
                    is_start, F.sum("trip_count").over(spell_window)
                ).otherwise(0),
                "unchanged": F.bool_and(is_stored).over(spell_window),
            }
        )
        .filter(~F.col("unchanged") & (is_start | is_superseded))
    )
