"""Detect duplicate records and reversed charges, which inflate the reports.

Trips have no id, so both are detected by grouping and counting matching records. Map-side partial
aggregation collapses any number of duplicates, and no self-join is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.numeric import is_finite
from curbline.schema import (
    DECLARED_COLUMNS,
    DROPOFF_TIME,
    FILE_MONTH,
    PICKUP_TIME,
    ROUTE,
    TOTAL,
)


def find_duplicate_records(trips: DataFrame) -> DataFrame:
    """Find duplicates on the declared columns, with their count and first and last file."""
    return (
        trips.groupBy(*DECLARED_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(FILE_MONTH).alias("first_file"),
            F.max(FILE_MONTH).alias("last_file"),
        )
        .filter(F.col("copies") > 1)
    )


def compute_net_totals(trips: DataFrame) -> DataFrame:
    """Compute net trips and revenue per file, with each reversal cancelling one matching charge.

    A reversal has the same file, timestamps and zones as its charge, with the total negated.
    """
    total = F.col(TOTAL)
    transaction_counts = (
        trips.filter(is_finite(total) & (total != 0))
        .groupBy(
            FILE_MONTH, PICKUP_TIME, DROPOFF_TIME, *ROUTE, F.abs(total).alias("amount")
        )
        .agg(
            F.count_if(total > 0).alias("charged"),
            F.count_if(total < 0).alias("reversed"),
        )
    )
    cancelled = F.least("charged", "reversed")
    net_trips = F.col("charged") - cancelled
    return transaction_counts.groupBy(FILE_MONTH).agg(
        F.sum("charged").alias("charges"),
        F.sum("reversed").alias("reversals"),
        F.sum(cancelled).alias("cancelled"),
        F.sum(F.col("reversed") - cancelled).alias("orphan_reversals"),
        F.sum(net_trips).alias("net_trips"),
        F.sum(net_trips * F.col("amount")).alias("net_amount"),
    )
