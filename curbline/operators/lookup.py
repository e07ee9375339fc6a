"""Join a large fact table to a lookup table, handling skewed join keys.

Aggregating before a join is cheaper; use this for jobs that output one row per trip.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from curbline.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.curbline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
MIN_SALTS = 32

# These join types evaluate each fact row independently, so the lookup can safely be replicated.
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table that records whether it fits within the broadcast limit."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint ``df`` and estimate its size. Columns must be numeric, datetime or string."""
        lookup_df = checkpoint(df)
        return cls(
            lookup_df,
            estimate_broadcast_bytes(lookup_df) <= get_broadcast_limit(df.sparkSession),
        )

    def renamed(self, column_mapping: dict[str, str]) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, rows=self.rows.withColumnsRenamed(column_mapping))

    def join_to(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join the lookup to ``fact_df`` using the ``on`` keys and an optional ``where`` condition.

        A small lookup is broadcast to avoid shuffling the fact table. A large one is replicated
        once per salt, and each key's fact rows are distributed across the salts.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(
                f"how must be one of {', '.join(_JOIN_TYPES)}, not {how!r}"
            )
        if self.fits_broadcast:
            return _join(fact_df, F.broadcast(self.rows), on, how, where)
        # Use enough salts to spread a key with a third of the rows over a third of the partitions.
        num_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = max(MIN_SALTS, num_partitions // 3)
        # Salting by partition ID also spreads identical rows and is stable across task retries.
        salted_df = fact_df.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return _join(
            salted_df, replicated_df.hint("merge"), [*on, "_salt"], how, where
        ).drop("_salt")


def _join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum size for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of ``df`` in bytes. Nested columns are unsupported."""
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            raise TypeError(
                f"Cannot measure the nested column {field.name} of a lookup"
            )
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
