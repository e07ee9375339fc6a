"""Persist per-file trip totals so incremental runs read only new and changed files."""

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbline.operators.validation import NullPolicy, filter_usable_trips
from curbline.plans.suites import aggregate_by_dimension
from curbline.sources.tables import empty_table, read_table_or_empty, replace_partitions
from curbline.sources.trip_files import (
    SOURCE_TABLE,
    DECLARED_SCHEMA_WITH_SOURCE,
    TripFile,
    read_trip_files,
)

_FILE_VERSION_KEYS = [SOURCE_TABLE, "fingerprint"]


def refresh_file_totals(
    spark: SparkSession, files: list[TripFile], totals_path: str, nulls: NullPolicy
) -> DataFrame:
    """Incrementally refresh the table at ``totals_path`` and return totals for the given files only.

    Stored totals are used only if their file is in ``files`` and its fingerprint still matches, so
    removed or republished files leave no stale data in the reports. Each file's totals are
    written as one Parquet file, so an interrupted run cannot leave them partially stored.

    A subdirectory counts as one file, fingerprinted by the name, size and mtime of every part.
    """
    hashers = defaultdict(hashlib.sha256)
    for file in files:
        hashers[file.source].update(
            f"{file.name} {file.size} {file.modified}\n".encode()
        )
    # Include the null policy so a strict run never reuses totals from a run that dropped trips.
    fingerprints = [f"{hasher.hexdigest()} {nulls}" for hasher in hashers.values()]
    manifest_df = spark.createDataFrame(
        pa.table([list(hashers), fingerprints], names=_FILE_VERSION_KEYS)
    )

    def compute_file_totals(trips: DataFrame) -> DataFrame:
        return aggregate_by_dimension(
            filter_usable_trips(trips, nulls), SOURCE_TABLE
        ).join(manifest_df, SOURCE_TABLE)

    schema = compute_file_totals(empty_table(spark, DECLARED_SCHEMA_WITH_SOURCE)).schema

    def read_current_totals() -> DataFrame:
        return read_table_or_empty(spark, totals_path, schema).join(
            manifest_df, _FILE_VERSION_KEYS, "left_semi"
        )

    processed_sources = {
        name
        for (name,) in read_current_totals().select(SOURCE_TABLE).distinct().collect()
    }
    if pending_files := [
        file for file in files if file.source not in processed_sources
    ]:
        new_totals = compute_file_totals(read_trip_files(spark, pending_files))
        replace_partitions(
            new_totals.repartition(SOURCE_TABLE), totals_path, [SOURCE_TABLE]
        )
    return read_current_totals()
