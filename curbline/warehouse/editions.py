"""Incrementally refresh the hourly report, with one cumulative edition per monthly file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import clock
from curbline.functions.trips import all_present, pickup_hour
from curbline.operators.totals import (
    average_speed,
    merge_totals,
    running_measures,
    aggregate_totals,
    trips_per_day,
)
from curbline.schema import FILE_MONTH, REQUIRED_COLUMNS
from curbline.sources.filesystem import join_path
from curbline.sources.tables import (
    read_table_or_empty,
    replace_partitions,
    replace_table,
)


def refresh_editions(trips: DataFrame, output_dir: str) -> DataFrame:
    """Ingest the monthly files in ``trips`` that are not yet loaded and return all editions.

    Each source file is stored as 24 rows of totals in a single Parquet file, so the write is
    atomic. Editions are rebuilt from those totals without rescanning earlier trips.
    """
    spark = trips.sparkSession
    totals_path = join_path(output_dir, "file_totals")
    # Group unusable trips under a null hour, so a file with no usable trips still counts as loaded.
    hour = F.when(all_present(*REQUIRED_COLUMNS), pickup_hour()).alias("hour")
    incoming = aggregate_totals(trips, FILE_MONTH, hour)

    # An IN list of the new months lets the scan skip all other months; a NOT IN list cannot.
    stored_months = read_table_or_empty(spark, totals_path, incoming.schema).select(
        FILE_MONTH
    )
    new_months = (
        trips.select(FILE_MONTH).distinct().join(stored_months, FILE_MONTH, "left_anti")
    )
    is_new = F.col(FILE_MONTH).isin([month for (month,) in new_months.collect()])
    replace_partitions(
        incoming.filter(is_new).repartition(FILE_MONTH), totals_path, [FILE_MONTH]
    )

    editions = _build_cumulative_editions(
        read_table_or_empty(spark, totals_path, incoming.schema)
    )
    return replace_table(editions, join_path(output_dir, "editions"))


def _build_cumulative_editions(file_totals: DataFrame) -> DataFrame:
    # Fill in each file's missing hours so that totals from earlier files carry forward.
    hour_spine = file_totals.select(
        FILE_MONTH, F.explode(clock.hours_of_day()).alias("hour")
    )
    usable_totals = file_totals.filter(F.isnotnull("hour"))
    padded = usable_totals.unionByName(hour_spine, allowMissingColumns=True)
    dense = merge_totals(padded, FILE_MONTH, "hour")
    running_window = Window.partitionBy("hour").orderBy(FILE_MONTH)
    return (
        dense.select(
            F.col(FILE_MONTH).alias("as_of_month"),
            "hour",
            *running_measures(running_window)
        )
        .filter(F.isnotnull("trip_count"))
        .select(
            "as_of_month",
            "hour",
            "trip_count",
            trips_per_day("as_of_month"),
            average_speed(),
        )
    )
