"""Readers and writers for Parquet input tables and job output tables.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline import schema
from curbline.sources.filesystem import Storage, join_path

# Trip tables ordered by schema version, oldest first.
TRIP_LAYOUTS = ["trips_early", "trips", "trips_recent"]

_KNOWN_SCHEMAS = {
    "trips": schema.TRIP_SCHEMA,
    "trip_reissues": schema.REISSUE_SCHEMA,
    "zones": schema.ZONE_SCHEMA,
    "zone_updates": schema.ZONE_UPDATE_SCHEMA,
    "zone_csv_lines": schema.ZONE_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its known schema, or infer the schema if there is none."""
    reader = (
        spark.read.schema(_KNOWN_SCHEMAS[name])
        if name in _KNOWN_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip records, each with the month of its source file."""
    return read_table(spark, data_dir, "trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table, which may contain duplicate zone IDs."""
    return read_table(spark, data_dir, "zones")


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from a plan."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in table_schema
    ]
    return spark.range(0).filter(F.lit(False)).select(*null_columns)


def read_table_or_empty(
    spark: SparkSession, path: str, table_schema: StructType
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    if not Storage(spark, path).exists(path):
        return empty_table(spark, table_schema)
    return spark.read.schema(table_schema).parquet(path).select(*table_schema.names)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Spark stages the new files and commits them only after every task has succeeded, so the write
    is idempotent: rerunning it, even after an interruption, never duplicates rows.
    """
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
