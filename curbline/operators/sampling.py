"""Reproducible random samples of Parquet tables that depend only on the files and a seed.

``DataFrame.sample`` samples per partition, so its result changes with cluster size. Here each
row's sample key is a hash of its file and row index, so identical rows also get independent keys.
The input must therefore be a Parquet scan, optionally filtered.
"""

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.numeric import ceil_percent
from curbline.operators.lookup import Lookup

_SAMPLE_KEY_BITS = 63

# A sample key bucket's width is its distance from the expected cutoff divided by this factor.
_RESOLUTION = 64


def _sample_key(df: DataFrame, seed: int) -> Column:
    """Return a deterministic sample key, uniformly distributed from 0 to 2**63 - 1.

    File paths are hashed relative to their common parent directory. Files with the same name in
    different directories get different keys, and moving the table does not change them.
    """
    dir_parts = [path.split("/")[:-1] for path in df.inputFiles()]
    depth = max(map(len, dir_parts), default=0) - len(commonprefix(dir_parts)) + 1
    metadata = df.metadataColumn("_metadata")
    path = F.substring_index(metadata["file_path"], "/", -depth)
    row_hash = F.xxhash64(
        F.lit(seed), path, metadata["file_size"], metadata["row_index"]
    )
    return F.shiftrightunsigned(row_hash, 64 - _SAMPLE_KEY_BITS)


def bernoulli_sample(df: DataFrame, probability: float, seed: int) -> DataFrame:
    """Sample each row independently with the given probability."""
    return df.filter(
        _sample_key(df, seed) <= int(probability * 2**_SAMPLE_KEY_BITS) - 1
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, percent: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n * percent / 100)`` of the n rows in each non-null stratum.

    The rows with the lowest sample keys are selected. Instead of sorting a stratum, a first pass
    counts keys per bucket and assigns each bucket a quota, so only the sample is shuffled. Buckets
    narrow toward the expected cutoff key, so the one partially sampled bucket, which needs
    sorting, holds only a few thousand rows even in a trillion-row stratum.
    """
    cutoff_offset = F.col("_lot") - (2**_SAMPLE_KEY_BITS - 1) * percent // 100
    bucket = F.floor(F.signum(cutoff_offset) * F.ln(F.abs(cutoff_offset)) * _RESOLUTION)
    # A nullable join key would add a null filter that recomputes every sample key.
    bucketed_df = df.withColumn("_lot", _sample_key(df, seed)).withColumn(
        "_bucket", F.coalesce(bucket, F.lit(0))
    )
    stratum_window = Window.partitionBy(stratum_col)
    count = F.col("count")
    quota = F.col("_quota")
    sample_size = ceil_percent(F.sum(count).over(stratum_window), percent)
    preceding_count = F.sum(count).over(stratum_window.orderBy("_bucket")) - count
    quotas = (
        bucketed_df.groupBy(stratum_col, "_bucket")
        .count()
        .withColumn("_quota", sample_size - preceding_count)
        .filter(quota > 0)
        .select(stratum_col, "_bucket", quota, (quota >= count).alias("_takes_all"))
    )
    # Rows in fully sampled buckets need no ranking, so each gets its own window partition.
    rank_window = Window.partitionBy(
        stratum_col, F.when(F.col("_takes_all"), F.col("_lot"))
    )
    return (
        Lookup.of(quotas)
        .join_to(bucketed_df, [stratum_col, "_bucket"])
        .withColumn("_place", F.row_number().over(rank_window.orderBy("_lot")))
        .filter(F.col("_place") <= quota)
        .select(*df.columns)
    )
