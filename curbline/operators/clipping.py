"""Sigma clipping: iteratively remove outliers, recomputing statistics on the remaining values.

One scan per pass is too expensive on a large table, so values are aggregated into narrow bins
and all passes are simulated on the bin statistics. The result is exact unless a clipping bound
falls inside a bin, in which case another scan splits the bins near the bounds. Two or three scans
are usually enough, and input rows are never cached or shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.lookup import Lookup
from curbline.workspace import checkpoint

# A bin's initial width is 1/128 of its value. These constants, not the row count, bound the bins
# per group: about a thousand in practice, and under 200,000 for the full range of doubles. Each
# additional scan adds at most 5 * 4096 bins per clipping bound.
_INITIAL_RESOLUTION = 128.0
_MAX_RESOLUTION = 2.0**53
_BINS_PER_SPLIT = 4096
_NEIGHBOUR_BIN_RADIUS = 2

# Bounds are inclusive; this tolerance stops floating-point error from clipping a boundary value.
_BOUND_TOLERANCE = 1e-12

_BIN_KEYS = ["_resolution", "_cell"]


def sigma_clip(
    df: DataFrame,
    group_col: str,
    value_col: str,
    sum_cols: Sequence[str],
    sigmas: float,
    max_passes: int,
) -> DataFrame:
    """Aggregate rows by group and the pass that removes them (null ``removed_in`` if retained).

    Each pass removes values more than ``sigmas`` population standard deviations from their group
    mean. Values must be positive and group keys non-null. The result contains ``group_col``,
    ``removed_in``, ``row_count`` and the sum of each column in ``sum_cols``.
    """
    bin_index = _bin_index(F.col(value_col))
    binned_df = df.withColumn("_resolution", F.lit(_INITIAL_RESOLUTION)).withColumn(
        "_cell", bin_index
    )
    bins = _summarize_bins(binned_df, group_col, value_col, sum_cols)
    while True:
        clipped_bins = checkpoint(
            _simulate_clipping(bins, group_col, sigmas, max_passes)
        )
        if clipped_bins.filter("is_cut").isEmpty():
            totals = [F.sum(name).alias(name) for name in ("row_count", *sum_cols)]
            return clipped_bins.groupBy(group_col, "removed_in").agg(*totals)
        binned_df = (
            Lookup.of(
                clipped_bins.filter("is_near").select(
                    group_col, *_BIN_KEYS, _finer_resolution()
                )
            )
            .join_to(binned_df.drop("_finer"), [group_col, *_BIN_KEYS], "left")
            .withColumn("_resolution", F.coalesce("_finer", "_resolution"))
            .withColumn("_cell", bin_index)
        )
        split_bins = _summarize_bins(
            binned_df.filter(F.isnotnull("_finer")), group_col, value_col, sum_cols
        )
        bins = (
            clipped_bins.filter(~F.col("is_near"))
            .select(*split_bins.columns)
            .union(split_bins)
        )


def _bin_index(value: Column) -> Column:
    return F.rint(F.ln(value) * F.col("_resolution"))


def _finer_resolution() -> Column:
    """Return a bin's next resolution. Small bins are split into one bin per distinct value."""
    next_resolution = F.col("_resolution") * _BINS_PER_SPLIT
    is_small = F.col("row_count") <= _BINS_PER_SPLIT
    return F.when(is_small, _MAX_RESOLUTION).otherwise(next_resolution).alias("_finer")


def _summarize_bins(
    df: DataFrame, group_col: str, value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(group_col, *_BIN_KEYS).agg(
        F.count("*").alias("row_count"),
        F.avg(value_col).alias("mean"),
        F.var_pop(value_col).alias("variance"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def _simulate_clipping(
    bins: DataFrame, group_col: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Simulate all clipping passes, keeping or removing each whole bin based on its mean."""

    def add_pass(acc: Column, _pass_number: Column) -> Column:
        return F.array_append(
            acc, _next_clip_bounds(F.element_at(acc, -1), F.col("cells"), sigmas)
        )

    initial_bounds = F.array(F.lit([-math.inf, math.inf]))
    bounds_by_pass = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_passes)), initial_bounds, add_pass
    )

    bin_min = F.col("least")
    bin_max = F.col("greatest")
    removal_pass = F.size(
        F.filter("ranges", lambda bounds: F.col("mean").between(bounds[0], bounds[1]))
    )
    is_splittable = bin_min < bin_max * (1 - _BOUND_TOLERANCE / 2)
    contains_bound = F.exists("limits", lambda bound: bound.between(bin_min, bin_max))
    is_near_bound = F.exists(
        "limits",
        lambda bound: F.abs(_bin_index(bound) - F.col("_cell"))
        <= _NEIGHBOUR_BIN_RADIUS,
    )
    return (
        bins.groupBy(group_col)
        .agg(F.collect_list(F.struct(*bins.columns)).alias("cells"))
        .withColumn("ranges", bounds_by_pass)
        .withColumn(
            "limits",
            F.filter(F.array_distinct(F.flatten("ranges")), lambda bound: bound > 0),
        )
        .select(F.inline("cells"), "ranges", "limits")
        .select(
            *bins.columns,
            F.when(removal_pass <= max_passes, removal_pass).alias("removed_in"),
            (is_splittable & contains_bound).alias("is_cut"),
            (is_splittable & is_near_bound).alias("is_near"),
        )
    )


def _next_clip_bounds(bounds: Column, bins: Column, sigmas: float) -> Column:
    """Compute the next pass's lower and upper bounds from the bins within the current bounds."""

    def compute_bounds(moments: Column) -> Column:
        mean = moments["mean"]
        margin = sigmas * F.sqrt(moments["variance"]) + _BOUND_TOLERANCE * mean
        new_bounds = F.array(
            F.greatest(bounds[0], mean - margin), F.least(bounds[1], mean + margin)
        )
        return F.when(F.isnan(margin), bounds).otherwise(new_bounds)

    remaining_bins = F.filter(
        bins, lambda stats: stats["mean"].between(bounds[0], bounds[1])
    )
    return F.aggregate(
        remaining_bins,
        _moments_struct(*[F.lit(0.0)] * 3),
        _merge_moments,
        compute_bounds,
    )


def _merge_moments(left: Column, right: Column) -> Column:
    """Return the combined count, mean and variance of two sets of values."""
    count = left["row_count"] + right["row_count"]
    weight = right["row_count"] / count
    delta = right["mean"] - left["mean"]
    variance = (1 - weight) * (
        left["variance"] + weight * delta * delta
    ) + weight * right["variance"]
    return _moments_struct(count, left["mean"] + weight * delta, variance)


def _moments_struct(count: Column, mean: Column, variance: Column) -> Column:
    return F.struct(
        count.alias("row_count"), mean.alias("mean"), variance.alias("variance")
    )
