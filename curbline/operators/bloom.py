"""Prefilter a large table map-side with a Bloom filter before an exact join to a smaller one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MEMBERS_PER_WORD = 2
# A million words take about 50 MB as a broadcast table.
_MAX_WORDS = 2**20
_BITS_PER_MEMBER = 4


def bloom_filter_rows(
    df: DataFrame, members: DataFrame, on: Sequence[str], count: int
) -> DataFrame:
    """Return rows that match ``members`` on the ``on`` columns (null-safe), plus false positives.

    ``count`` is the approximate number of members and sizes the Bloom filter. Each member sets four
    bits of one 64-bit word, for a false positive rate of about 1 in 2,000. The filter size is
    capped, so the rate rises beyond two million members, but there are never false negatives.
    """
    num_words = min(count // _MEMBERS_PER_WORD + 1, _MAX_WORDS)
    digest = F.col("_digest")
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_MEMBER):
        # Only the low six bits of a shift amount are used.
        shift = F.shiftrightunsigned(digest, 58 - 6 * i).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        )

    def with_word_index(table: DataFrame) -> DataFrame:
        hashed = table.withColumn("_digest", F.xxhash64(*on))
        return hashed.withColumn("_word", F.pmod(digest, F.lit(num_words)))

    bloom = with_word_index(members).groupBy("_word").agg(F.bit_or(mask).alias("_bits"))
    candidates = with_word_index(df).join(F.broadcast(bloom), "_word")
    return candidates.filter(F.col("_bits").bitwiseAND(mask) == mask).select(
        *df.columns
    )
