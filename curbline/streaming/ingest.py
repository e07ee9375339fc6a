"""Ingest incoming trips into a validated, deduplicated table.

Duplicates can arrive at any time, so deduplicating in the state store would require keeping every
record. Instead, each batch is deduplicated against the table itself, which is partitioned by pickup
month, and only the months present in the batch are read. Partitions that receive only late trips
are filtered during the scan, so a batch never shuffles many more existing records than it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from curbline.functions.trips import pickup_month
from curbline.operators.bloom import bloom_filter_rows
from curbline.operators.validation import find_rejected_trips, filter_usable_trips
from curbline.schema import DECLARED_COLUMNS, DECLARED_SCHEMA
from curbline.sources.filesystem import join_path
from curbline.streaming.runtime import BatchTable, start


def _accepted_table(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = StructType([*DECLARED_SCHEMA, StructField("pickup_month", DateType())])
    return BatchTable(
        spark, join_path(output_dir, "accepted"), schema, ["pickup_month"]
    )


def _quarantine_table(spark: SparkSession, output_dir: str) -> BatchTable:
    schema = StructType([*DECLARED_SCHEMA, StructField("missing_column", StringType())])
    return BatchTable(spark, join_path(output_dir, "quarantine"), schema)


def start_ingest(
    trips: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends new valid rows to ``accepted`` and all invalid ones to ``quarantine``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = _accepted_table(batch_df.sparkSession, output_dir)
        accepted.compact(before=batch_id)
        incoming_df = filter_usable_trips(batch_df).select("*", pickup_month())
        new_df = (
            _filter_new_records(incoming_df, accepted.read(before=batch_id))
            if batch_id
            else incoming_df.distinct()
        )
        accepted.write(new_df, batch_id)
        _quarantine_table(batch_df.sparkSession, output_dir).write(
            find_rejected_trips(batch_df), batch_id
        )

    return start(
        trips.writeStream.foreachBatch(ingest_batch), output_dir, trigger_interval
    )


def _filter_new_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming records that are not already in the table."""
    candidates_df = possible_repeats(incoming_df, existing_df).select(
        *incoming_df.columns, F.lit(True).alias("stored")
    )
    combined_df = incoming_df.withColumn("stored", F.lit(False)).unionByName(
        candidates_df
    )
    deduplicated_df = combined_df.groupBy(*incoming_df.columns).agg(
        F.bool_or("stored").alias("stored")
    )
    return deduplicated_df.filter(~F.col("stored"))


def possible_repeats(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the existing records that are candidate duplicates of the incoming batch.

    For months where the batch has at least as many records as the table, return all of them. For
    the batch's other months, return only those that pass a Bloom filter built from its late trips.
    """
    month = F.col("pickup_month")
    incoming_counts = dict(incoming_df.groupBy(month).count().collect())
    overlapping_df = existing_df.filter(month.isin(list(incoming_counts)))
    late_months = [
        m
        for m, count in overlapping_df.groupBy(month).count().collect()
        if count > incoming_counts[m]
    ]
    if not late_months:
        return overlapping_df
    is_late = month.isin(late_months)
    late_count = sum(map(incoming_counts.get, late_months))
    bloom_matches_df = bloom_filter_rows(
        overlapping_df.filter(is_late),
        incoming_df.filter(is_late),
        DECLARED_COLUMNS,
        late_count,
    )
    return overlapping_df.filter(~is_late).union(bloom_matches_df)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records accepted so far."""
    return _accepted_table(spark, output_dir).read().select(*DECLARED_COLUMNS)


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows rejected so far, each with its rejection reason and batch ID."""
    return _quarantine_table(spark, output_dir).read()
