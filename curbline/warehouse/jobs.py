"""Load and maintenance jobs for the tables in a data directory.

Each job writes under ``output_dir``, which defaults to a new directory in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.conform import conform, union_all
from curbline.operators.zones import apply_zone_updates, with_trip_boroughs
from curbline.schema import (
    DECLARED_COLUMNS,
    FILE_MONTH,
    DECLARED_SCHEMA_WITH_MONTH,
    ISSUE,
)
from curbline.sources.filesystem import join_path
from curbline.sources.tables import (
    TRIP_LAYOUTS,
    read_table,
    read_trips,
    read_zones,
    replace_table,
    table_path,
)
from curbline.sources.trip_files import read_declared_trips
from curbline.sources.zone_files import publish_zone_csv
from curbline.warehouse import archive, curation, editions, loading, reissues
from curbline.workspace import unique_temp_path


def _split_history_and_latest_file(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    max_month = F.lit(trips.agg(F.max(FILE_MONTH)).first()[0])
    return trips.filter(F.col(FILE_MONTH) < max_month), trips.filter(
        F.col(FILE_MONTH) == max_month
    )


def load_declared_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load trips with the declared schema and quarantine the rows that the reports cannot use."""
    base_dir = output_dir or unique_temp_path(spark, "declared-trips")
    trips = read_declared_trips(spark, table_path(data_dir, "trips"))
    return loading.load_trips(trips, join_path(base_dir, "declared_trips"))


def trips_with_boroughs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich every trip with its pickup and dropoff borough and write the result."""
    base_dir = output_dir or unique_temp_path(spark, "labelled-trips")
    trips = read_trips(spark, data_dir).select(FILE_MONTH, *DECLARED_COLUMNS)
    enriched = with_trip_boroughs(trips, read_zones(spark, data_dir))
    return replace_table(enriched, join_path(base_dir, "trips_with_boroughs"))


def parse_zone_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw zone lookup CSV and quarantine its malformed lines."""
    base_dir = output_dir or unique_temp_path(spark, "zone-lines")
    lines = read_table(spark, data_dir, "zone_csv_lines")
    return loading.load_zone_lines(lines, join_path(base_dir, "quarantined_lines"))


def upsert_zone_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the zone updates into the zone lookup and publish it as zones.csv."""
    base_dir = output_dir or unique_temp_path(spark, "zone-lookup")
    merged = apply_zone_updates(
        read_zones(spark, data_dir), read_table(spark, data_dir, "zone_updates")
    )
    publish_zone_csv(merged, join_path(base_dir, "zones.csv"))
    return merged


def apply_reissued_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trips partitioned by month and overwrite each reissued month with its latest issue."""
    path = join_path(
        output_dir or unique_temp_path(spark, "reissued-trips"), "current_trips"
    )
    originals = read_trips(spark, data_dir).select(FILE_MONTH, *DECLARED_COLUMNS)
    corrections = read_table(spark, data_dir, "trip_reissues")
    reissues.backfill_original_issues(originals, path)
    return reissues.upsert_issues(
        corrections.select(FILE_MONTH, ISSUE, *DECLARED_COLUMNS), path
    )


def curate_trip_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all trip layouts, apply reissues, drop duplicates and reversals, and write a table."""
    base_dir = output_dir or unique_temp_path(spark, "curated-trips")
    history = union_all(
        conform(read_table(spark, data_dir, name), DECLARED_SCHEMA_WITH_MONTH, name)
        for name in TRIP_LAYOUTS
    )
    plan = reissues.plan_replacement(
        history, read_table(spark, data_dir, "trip_reissues")
    )
    current_trips = plan.untouched.unionByName(plan.reissued)
    return replace_table(
        curation.curate_trips(current_trips), join_path(base_dir, "curated_trips")
    )


def archive_by_pickup_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the history by pickup month, add the latest file, and return an archive summary."""
    path = join_path(output_dir or unique_temp_path(spark, "trip-archive"), "archive")
    history, latest_file = _split_history_and_latest_file(read_trips(spark, data_dir))
    archive.add_to_archive(history, path)
    return archive.describe_archive(archive.add_to_archive(latest_file, path))


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the hourly report editions from history, then incrementally add the latest file."""
    base_dir = output_dir or unique_temp_path(spark, "hourly-editions")
    history, latest_file = _split_history_and_latest_file(read_trips(spark, data_dir))
    editions.refresh_editions(history, base_dir)
    return editions.refresh_editions(latest_file, base_dir)
