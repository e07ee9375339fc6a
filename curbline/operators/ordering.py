"""Assign global row numbers to a table of any size."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.workspace import checkpoint


def sort_and_number(
    df: DataFrame, keys: Sequence[str], row_number_col: str
) -> DataFrame:
    """Sort by ``keys``, nulls last, and add a 1-based row number as ``row_number_col``.

    An unpartitioned ``row_number`` would send every row through one task. Instead, rows are
    numbered within each sorted partition and offset by the row count of the preceding partitions.
    Only one count per partition is collected to the driver. The result is sorted.
    """
    sorted_df = checkpoint(
        df.orderBy(*map(F.asc_nulls_last, keys)).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = itertools.accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_id, _), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_id
    offset = F.get(F.lit(offsets), F.col("_partition"))
    return sorted_df.select(*df.columns, (F.col("_id") + offset).alias(row_number_col))
