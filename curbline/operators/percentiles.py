"""Compute exact percentiles per group without shuffling all of a group's rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.numeric import ceil_percent


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band: Column | None = None,
) -> DataFrame:
    """Return each group's ``row_count`` n and its nearest-rank percentiles at ``ceil(p * n / 100)``.

    ``percentiles`` maps output column names to p. Keys and values must not be null.

    Rows are first counted by value, reducing each group to its distinct values. For unbounded
    cardinality, pass a non-decreasing bucketing expression of the value as ``band``. The bands
    containing a target rank are found first, and only their values are ranked.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    if band is None:
        ranked_df = _with_cumulative_counts(counts, keys, value_col)
    else:
        # A non-nullable band stops the join from adding a null filter, so both sides share a scan.
        banded_df = counts.withColumn("_band", F.coalesce(band, F.lit(0)))
        ranked_df = _rank_within_bands(banded_df, keys, value_col, percentiles)
    return ranked_df.groupBy(*keys).agg(
        F.max("_total").alias("row_count"),
        *(
            F.min(
                F.when(
                    F.col("_through") >= _percentile_position(percent), F.col(value_col)
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def _percentile_position(percent: int) -> Column:
    return ceil_percent(F.col("_total"), percent)


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add each group's inclusive cumulative row count and total row count."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_through": F.sum("_rows").over(running_window),
            "_total": F.sum("_rows").over(full_window),
        }
    )


def _rank_within_bands(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    bands = counts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_rows"))
    bands = _with_cumulative_counts(bands, keys, "_band")
    bands = bands.withColumn("_below", F.col("_through") - F.col("_rows"))
    contains_percentile = [
        _percentile_position(percent).between(F.col("_below") + 1, F.col("_through"))
        for percent in percentiles.values()
    ]
    target_bands = bands.filter(F.array_contains(F.array(*contains_percentile), True))
    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return counts.join(
        target_bands.drop("_rows", "_through"), [*keys, "_band"]
    ).withColumn("_through", F.col("_below") + F.sum("_rows").over(band_window))
