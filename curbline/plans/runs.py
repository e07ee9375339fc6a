"""End-to-end pipelines that read trip files and a zone lookup and write CSV reports."""

from pyspark.sql import DataFrame, SparkSession

from curbline.concurrency import map_concurrently
from curbline.operators.conform import conform
from curbline.operators.totals import merge_totals
from curbline.operators.validation import NullPolicy, filter_usable_trips
from curbline.plans.file_totals import refresh_file_totals
from curbline.plans.suites import (
    DIMENSION_KEY,
    Report,
    Suite,
    compute_metrics_for_both_plans,
    build_suite,
    aggregate_by_dimension,
    get_plan_reports,
)
from curbline.schema import DECLARED_SCHEMA
from curbline.sources.csv_files import publish_csv, read_csv
from curbline.sources.filesystem import join_path
from curbline.sources.trip_files import (
    require_trip_files,
    read_declared_trips,
    read_inferred_trips,
    read_trip_files,
)
from curbline.sources.zone_files import read_zone_csv

# Paths relative to the storage root.
TRIP_FOLDER = "data"
LOOKUP_FILE = "zones.csv"
TOTALS_FOLDER = "file_totals"
DEFAULT_OUTPUT_FOLDER = "out"


def run_local(
    spark: SparkSession,
    trip_path: str,
    lookup_path: str,
    output_dir: str,
    *,
    optimized: bool = False,
    nulls: NullPolicy = "strict",
) -> Suite:
    """Publish a plan's reports for trips with the declared schema, then read them back."""
    trips = filter_usable_trips(read_declared_trips(spark, trip_path), nulls)
    return _build_and_publish_suite(
        aggregate_by_dimension(trips),
        read_zone_csv(spark, lookup_path),
        output_dir,
        optimized,
    )


def run_bucket(
    spark: SparkSession,
    root: str,
    output_folder: str = DEFAULT_OUTPUT_FOLDER,
    *,
    optimized: bool = False,
    nulls: NullPolicy = "strict",
    incremental: bool = False,
) -> Suite:
    """Publish a plan's reports for the full history under a root URI, then read them back.

    The root contains ``zones.csv`` and ``data/*.parquet``, whose column types may vary by file.
    Reports are written to ``output_folder`` under the same root. An ``incremental`` run also stores
    per-file totals under the root, and reads only files added or changed since the last such run.
    """
    files = require_trip_files(spark, join_path(root, TRIP_FOLDER))
    zones = read_zone_csv(spark, join_path(root, LOOKUP_FILE))
    if incremental:
        file_totals = refresh_file_totals(
            spark, files, join_path(root, TOTALS_FOLDER), nulls
        )
        totals = merge_totals(file_totals, *DIMENSION_KEY)
    else:
        totals = aggregate_by_dimension(
            filter_usable_trips(read_trip_files(spark, files), nulls)
        )
    return _build_and_publish_suite(
        totals, zones, join_path(root, output_folder), optimized
    )


def preview_reports(
    spark: SparkSession,
    trip_path: str,
    zones: DataFrame,
    *,
    nulls: NullPolicy = "strict",
) -> DataFrame:
    """Compute both plans' metrics for files that share a schema, without writing output."""
    trips = conform(
        read_inferred_trips(spark, trip_path), DECLARED_SCHEMA, origin=trip_path
    )
    return compute_metrics_for_both_plans(
        aggregate_by_dimension(filter_usable_trips(trips, nulls)), zones
    )


def _build_and_publish_suite(
    totals: DataFrame, zones: DataFrame, output_dir: str, optimized: bool
) -> Suite:
    spark = totals.sparkSession
    publish_suite(spark, build_suite(totals, zones, optimized), output_dir)
    return read_suite(spark, output_dir, optimized)


def publish_suite(spark: SparkSession, suite: Suite, output_dir: str) -> None:
    """Write each report as ``<output_dir>/<name>.csv``, sorted by its key."""

    def publish_report(report: Report) -> None:
        publish_csv(
            suite[report], join_path(output_dir, report.file_name), [report.sort_key()]
        )

    map_concurrently(spark, publish_report, suite)


def read_suite(spark: SparkSession, output_dir: str, optimized: bool = False) -> Suite:
    """Read a plan's published reports using their schemas."""
    return {
        report: read_csv(spark, join_path(output_dir, report.file_name), report.schema)
        for report in get_plan_reports(optimized)
    }
