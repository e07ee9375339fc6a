"""Standard and optimized report suites, each computed from a single scan of the trips.

The *standard* plan has five reports and counts a trip once per matching zone lookup row. The
*optimized* plan has four: it combines hourly demand and speed, and deduplicates the lookup to one
borough per zone. Their metrics differ only when the lookup contains duplicate ids.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from curbline.functions import clock
from curbline.functions.trips import pickup_hour, pickup_month_number
from curbline.operators.conform import union_all
from curbline.operators.totals import (
    average_speed,
    average_tip,
    merge_totals,
    trip_measures,
    trips_per_day,
    trips_per_year,
)
from curbline.operators.zones import deduplicate_zone_labels
from curbline.schema import ROUTE, ZONE_ID, build_schema
from curbline.workspace import checkpoint


@dataclass(frozen=True)
class Report:
    """A report definition: a key column plus an integer rate, an average, or both."""

    name: str
    key: str
    rate: str | None = None
    average: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def schema(self) -> StructType:
        key_type = IntegerType() if self.key == "hour" else StringType()
        types = {self.key: key_type, self.rate: LongType(), self.average: DoubleType()}
        return build_schema(
            {name: data_type for name, data_type in types.items() if name}
        )

    def sort_key(self) -> Column:
        """Return the sort expression: calendar order for months, natural order otherwise."""
        key = F.col(self.key)
        return clock.month_number(key) if self.key == "month" else key


BOROUGH_DEMAND = Report("1_trips_per_borough", "borough", rate="trips")
HOURLY_DEMAND = Report("2_trips_per_hour", "hour", rate="trips")
MONTHLY_DEMAND = Report("3_trips_per_month", "month", rate="trips")
HOURLY_SPEED = Report("4_average_speed", "hour", average="avg_speed")
BOROUGH_TIPS = Report(
    "5_average_tips_by_borough", "destination_borough", average="avg_tips"
)
HOURLY_FUSED = Report(
    "2-4_trips_and_speed_per_hour", "hour", rate="trips", average="avg_speed"
)

STANDARD_REPORTS = [
    BOROUGH_DEMAND,
    HOURLY_DEMAND,
    MONTHLY_DEMAND,
    HOURLY_SPEED,
    BOROUGH_TIPS,
]
OPTIMIZED_REPORTS = [BOROUGH_DEMAND, HOURLY_FUSED, MONTHLY_DEMAND, BOROUGH_TIPS]

Suite = dict[Report, DataFrame]

DIMENSION_KEY = ["dimension", "key"]

# Report grouping dimensions. The ``dimension`` column is an index into this list.
_DIMENSIONS = ["hour", "month", "borough", "destination_borough"]


def get_plan_reports(optimized: bool) -> list[Report]:
    """Return the reports that a plan publishes."""
    return OPTIMIZED_REPORTS if optimized else STANDARD_REPORTS


def aggregate_by_dimension(trips: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate usable trips by ``dimension`` and ``key`` for hour, month and both zone ids.

    All reports can be derived from the resulting few hundred rows. Grouping sets would be
    equivalent, but their null keys bypass Spark's fast aggregation path.
    """
    keys = F.posexplode(F.array(pickup_hour(), pickup_month_number(), *ROUTE))
    exploded = trips.select(*group_cols, keys.alias(*DIMENSION_KEY), *trip_measures())
    return merge_totals(exploded, *group_cols, *DIMENSION_KEY)


def build_suite(totals: DataFrame, zones: DataFrame, optimized: bool = False) -> Suite:
    """Build a plan's reports from a shared checkpoint to avoid rescanning the trips."""
    metrics = checkpoint(
        _compute_report_metrics(totals, _build_borough_lookup(zones, optimized))
    )
    return {
        report: _select_report(metrics, report)
        for report in get_plan_reports(optimized)
    }


def compute_metrics_for_both_plans(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Return both plans' metrics in long format for previewing, without writing output.

    In this result, the standard plan uses month numbers and both plans combine the hourly reports.
    """
    plans = {"standard": False, "optimized": True}
    lookups = union_all(
        _build_borough_lookup(zones, optimized).withColumn("plan_name", F.lit(name))
        for name, optimized in plans.items()
    )
    totals_by_plan = totals.withColumn("plan_name", F.explode(F.lit(list(plans))))
    key = F.col("group_key")
    use_month_number = _has_dimension("month") & (F.col("plan_name") == "standard")
    month_number = clock.month_number(key).cast("string")
    return _compute_report_metrics(totals_by_plan, lookups, "plan_name").select(
        "plan_name",
        F.get(F.lit(["hour", "month", "borough", "tips"]), F.col("dimension")).alias(
            "report"
        ),
        F.when(use_month_number, month_number).otherwise(key).alias("group_key"),
        "trips",
        "average",
    )


def _build_borough_lookup(zones: DataFrame, optimized: bool) -> DataFrame:
    return (
        deduplicate_zone_labels(zones)
        if optimized
        else zones.select(ZONE_ID, "borough")
    )


def _has_dimension(*dimensions: str) -> Column:
    return F.col("dimension").isin([_DIMENSIONS.index(name) for name in dimensions])


def _compute_report_metrics(
    totals: DataFrame, lookup: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute all report rows as ``dimension``, ``group_key``, ``trips`` and ``average``."""
    key = F.col("key")
    by_hour = _has_dimension("hour")
    by_month = _has_dimension("month")
    by_time = by_hour | by_month
    by_destination = _has_dimension("destination_borough")
    joined = totals.withColumn(ZONE_ID, F.when(~by_time, key)).join(
        lookup.withColumn("known", F.lit(True)), [*group_cols, ZONE_ID], "left"
    )
    group_key = (
        F.when(by_hour, key.cast("string"))
        .when(by_month, clock.month_name(key.cast("int")))
        .otherwise(F.col("borough"))
    )
    report_keys = [*group_cols, "dimension"]
    rate = F.when(by_month, trips_per_year(*report_keys)).when(
        ~by_destination, trips_per_day(*report_keys)
    )
    average = F.when(by_hour, average_speed()).when(by_destination, average_tip())
    # Trips in unmatched zones count toward the date range, so compute the rate before filtering.
    return (
        merge_totals(joined, *report_keys, group_key.alias("group_key"), "known")
        .withColumns({"trips": rate, "average": average})
        .filter(by_time | F.col("known"))
        .select(*report_keys, "group_key", "trips", "average")
    )


def _select_report(metrics: DataFrame, report: Report) -> DataFrame:
    source_cols = {
        report.key: "group_key",
        report.rate: "trips",
        report.average: "average",
    }
    columns = [
        F.col(source_cols[field.name]).cast(field.dataType) for field in report.schema
    ]
    return (
        metrics.filter(_has_dimension(report.key))
        .select(*columns)
        .toDF(*report.schema.names)
    )


def stack_reports(suite: Suite) -> DataFrame:
    """Union a suite into long format: ``report``, ``group_key``, ``trips`` and ``average``."""
    return union_all(
        df.select(*stacked_columns(report)) for report, df in suite.items()
    )


def stacked_columns(report: Report) -> list[Column]:
    """Return the expressions that project a report onto the ``stack_reports`` schema."""

    def col_or_null(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None)

    return [
        F.lit(report.name).alias("report"),
        F.col(report.key).cast("string").alias("group_key"),
        col_or_null(report.rate).cast("long").alias("trips"),
        col_or_null(report.average).cast("double").alias("average"),
    ]
