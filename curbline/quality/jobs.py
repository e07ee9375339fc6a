"""Data quality jobs for the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.clock import month_start
from curbline.functions.numeric import percent_difference
from curbline.operators.comparison import Comparison
from curbline.operators.validation import filter_usable_trips
from curbline.quality import (
    drift,
    duplicates,
    faults,
    lateness,
    profiling,
    reissue_impact,
    zone_coverage,
)
from curbline.sources.tables import TRIP_LAYOUTS, read_table, read_trips, read_zones


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid records per monthly file that the reports silently include or drop."""
    return faults.count_faults_per_file(read_trips(spark, data_dir))


def cleaned_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly speed report with and without invalid meter records."""
    return faults.compare_raw_and_clean_speeds(
        filter_usable_trips(read_trips(spark, data_dir))
    )


def profile_drifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the declared columns in each source schema."""
    tables = {name: read_table(spark, data_dir, name) for name in TRIP_LAYOUTS}
    return profiling.profile_columns(tables)


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in times, zones and amounts between consecutive monthly files."""
    return drift.measure_file_drift(read_trips(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's current trip count and its expected count after late records arrive."""
    return lateness.estimate_monthly_trips(read_trips(spark, data_dir))


def unique_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lookup to one borough per zone id, with lookup row and trip counts."""
    return zone_coverage.summarize_lookup_usage(
        read_zones(spark, data_dir), read_trips(spark, data_dir)
    )


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone ids missing from the lookup and count the trips the borough reports drop."""
    return zone_coverage.find_unmatched_zone_ids(
        read_zones(spark, data_dir), read_trips(spark, data_dir)
    )


def lookup_amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones whose borough is changed by lookup updates and count the affected trips."""
    zones = read_zones(spark, data_dir)
    updates = read_table(spark, data_dir, "zone_updates")
    return zone_coverage.measure_zone_update_impact(
        zones, updates, read_trips(spark, data_dir)
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records."""
    return duplicates.find_duplicate_records(read_trips(spark, data_dir))


def net_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and revenue per monthly file, net of reversed charges."""
    return duplicates.compute_net_totals(read_trips(spark, data_dir))


def reissue_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trip records that each reissued file adds or removes."""
    reissues = read_table(spark, data_dir, "trip_reissues")
    return reissue_impact.find_changed_records(read_trips(spark, data_dir), reissues)


def reissue_corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrected trips per field in each reissued file."""
    return reissue_impact.count_field_corrections(reissue_trip_changes(spark, data_dir))


def _build_reissue_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    reissues = read_table(spark, data_dir, "trip_reissues")
    return reissue_impact.compare_daily_metrics(read_trips(spark, data_dir), reissues)


def reconcile_tables_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month's daily zone metrics are unchanged after the reissues."""
    month = month_start(F.col("pickup_date")).alias("pickup_month")
    return _build_reissue_comparison(spark, data_dir).verdict(month)


def reconcile_tables_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily zone metric's mean absolute percent deviation after the reissues."""
    return _build_reissue_comparison(spark, data_dir).mean_deviations()


def reconcile_tables_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily zone metrics changed by the reissues, with before and after values."""
    differences = _build_reissue_comparison(spark, data_dir).differences()
    pct_diff = percent_difference(
        F.col("baseline_trip_count"), F.col("other_trip_count")
    )
    return differences.withColumn("count_pct_diff", pct_diff)
