"""A trip archive partitioned by pickup month rather than only by source file month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.trips import pickup_month
from curbline.schema import DISTANCE, FILE_MONTH, PICKUP_TIME
from curbline.sources.tables import read_table_or_empty, replace_partitions

# Each source file has its own subpartition in every pickup month it covers. Late-arriving rows are
# therefore added without rewriting the month, and a reload overwrites only its own subpartitions.
_PARTITION_COLUMNS = ["pickup_month", FILE_MONTH]

# Salt buckets per month. Spark never splits one map task's output for a single key, and an entire
# input split may belong to one month.
_SLICES_PER_MONTH = 8


def add_to_archive(trips: DataFrame, archive_path: str) -> DataFrame:
    """Add complete monthly files to the archive in a single scan and return the archive.

    Each task sorts its rows by partition before writing, so rows are first rebalanced to Spark's
    advisory partition size, regardless of input split size. The few rows with a pickup outside
    their file month are not salted, to avoid creating many small files.
    """
    df = trips.select("*", pickup_month())
    in_file_month = F.col("pickup_month") == F.col(FILE_MONTH)
    salt = F.when(
        in_file_month, F.pmod(F.xxhash64(PICKUP_TIME), F.lit(_SLICES_PER_MONTH))
    )
    rebalanced = df.withColumn("_slice", salt).hint(
        "rebalance", *_PARTITION_COLUMNS, "_slice"
    )
    replace_partitions(rebalanced.drop("_slice"), archive_path, _PARTITION_COLUMNS)
    return read_table_or_empty(trips.sparkSession, archive_path, df.schema)


def describe_archive(archive: DataFrame) -> DataFrame:
    """Summarize row count, pickup time range and total distance per pickup month and file month."""
    return archive.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        F.sum(DISTANCE).alias("total_distance"),
    )
