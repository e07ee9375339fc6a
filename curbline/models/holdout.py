"""Time-based train/test split by file month, so models are evaluated on later trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.schema import FILE_MONTH

HELD_OUT_FILES = 3


def held_out(trips: DataFrame, num_files: int = HELD_OUT_FILES) -> Column:
    """Return a predicate for the latest monthly files. It supports pushdown, even when negated."""
    latest_months = (
        trips.select(FILE_MONTH).distinct().orderBy(F.desc(FILE_MONTH)).take(num_files)
    )
    return F.col(FILE_MONTH) >= latest_months[-1][0] if latest_months else F.lit(False)
