"""Load trips and zone lookup lines, quarantining invalid records instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.trips import first_missing_column
from curbline.schema import ZONE_ID, ZONE_TEXTS
from curbline.sources.tables import read_table_or_empty, replace_table
from curbline.sources.trip_files import read_drifted_trips
from curbline.sources.zone_files import parse_zone_lines


def load_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``status=accepted`` and ``status=quarantine`` under ``folder`` in a single scan.

    Returns all written rows; ``missing_column`` is the rejection reason, or null if accepted.
    """
    validated = trips.withColumn("missing_column", first_missing_column())
    status = F.when(F.isnull("missing_column"), "accepted").otherwise("quarantine")
    writer = validated.withColumn("status", status).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite", partitionBy="status")
    return read_table_or_empty(trips.sparkSession, folder, validated.schema)


def conform_trip_files(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Conform all trip files in ``folder`` to the declared schema and write them as one table."""
    return replace_table(read_drifted_trips(spark, folder), table_path)


def load_zone_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse raw zone lookup lines into typed rows and quarantine the malformed lines."""
    parsed = parse_zone_lines(lines)
    replace_table(
        parsed.filter(F.isnull(ZONE_ID)).select(*lines.columns), quarantine_path
    )
    return parsed.filter(F.isnotnull(ZONE_ID)).select("line_no", ZONE_ID, *ZONE_TEXTS)
