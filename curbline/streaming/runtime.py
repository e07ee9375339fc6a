"""The file source, trigger setup and idempotent table sink shared by the streaming jobs."""

import itertools
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.operators.conform import union_all
from curbline.schema import DECLARED_SCHEMA
from curbline.sources.filesystem import Storage, join_path
from curbline.sources.tables import empty_table

BATCH_ID = "batch_id"

# A backlog is processed in micro-batches of this size, so a restart reprocesses at most one batch.
DEFAULT_BATCH_BYTES = 256 * 1024**3

# By default, Spark ignores files modified more than a week before the newest file, such as a
# delayed monthly file that is moved into the directory later.
_UNLIMITED_FILE_AGE = "36500d"

# Number of batches, or lower-level compactions, merged at each compaction level.
_COMPACTION_FAN_IN = 8
_SMALL_FILE_BYTES = 32 * 1024**2


def read_trip_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file, with the declared schema."""
    storage = Storage(spark, path)
    if storage.exists(path) and not storage.is_folder(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(DECLARED_SCHEMA).parquet(path)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or with ``availableNow`` if it is unset.

    The checkpoint is stored with the output, because neither is valid without the other.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = join_path(output_dir, "_checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def limit_state_partitions(stream_df: DataFrame, max_partitions: int) -> DataFrame:
    """Return the stream in an isolated session that caps its number of state store partitions.

    A query keeps one state store per shuffle partition, fixed when it first starts, and commits
    all of them in every batch. A partition count sized for trips is far too high for aggregates.
    """
    spark = stream_df.sparkSession
    isolated_spark = stream_df.sparkSession.newSession()
    for key, value in spark.conf.getAll.items() - isolated_spark.conf.getAll.items():
        isolated_spark.conf.set(key, value)
    config_key = "spark.sql.shuffle.partitions"
    isolated_spark.conf.set(
        config_key, min(int(isolated_spark.conf.get(config_key)), max_partitions)
    )

    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_spark.readStream.table(
            f"{isolated_spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one directory per batch, visible to readers only once committed.

    With ``keys``, a row supersedes rows with the same keys from earlier batches.

    Ranges of 8, 64, 512, ... batches are each compacted into one directory under
    ``_merged_<level>``, so reads scan few directories regardless of the stream's age. Nothing is
    deleted, so concurrent readers are safe; ``superseded`` lists directories that can be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, overwriting any partial output from an earlier attempt."""
        if self._is_complete(0, batch_id):
            # A replayed batch has the same rows, but must still be evaluated to commit its state.
            df.write.save(format="noop", mode="overwrite")
        else:
            self._store(df, self._folder(0, batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``, with a ``batch_id`` column.

        Compacted rows have the last batch ID of their compacted range.
        """
        return self._scan(
            self._cover(0, self._next_batch() if before is None else before)
        )

    def read_newest(self) -> DataFrame:
        """Read the latest committed batch."""
        committed_ids = (
            n for n in reversed(range(self._next_batch())) if self._is_complete(0, n)
        )
        latest_dirs = [
            self._folder(0, batch_id) for batch_id in itertools.islice(committed_ids, 1)
        ]
        return self._scan({0: latest_dirs} if latest_dirs else {}).drop(BATCH_ID)

    def compact(self, before: int) -> None:
        """Compact the preceding batches, where worthwhile, if ``before`` is a compaction boundary.

        Those batches are committed and never replayed, so compaction is safe to retry or interrupt.
        """
        level = _max_compaction_level(before, before)
        if not level or self._is_complete(level, before - 1):
            return
        dirs_by_level = self._cover(before - _COMPACTION_FAN_IN**level, before)
        if self.keys:
            latest_df = get_latest_versions(self._scan(dirs_by_level), self.keys)
            self._store(latest_df, self._folder(level, before - 1))
        elif self._has_small_files(dirs_by_level):
            self._store(self._scan(dirs_by_level), self._folder(level, before - 1))

    def superseded(self) -> list[str]:
        """List the directories that have been superseded by compaction."""
        superseded_dirs = []
        for level_dir in self._storage.find(self.path, "_merged_*"):
            level = int(level_dir.rpartition("_")[2])
            range_size = _COMPACTION_FAN_IN**level
            for lower_level in range(level):
                superseded_dirs += [
                    self._folder(lower_level, batch_id)
                    for batch_id in self._batch_ids(lower_level)
                    if self._is_complete(
                        level, batch_id - batch_id % range_size + range_size - 1
                    )
                ]
        return sorted(set(superseded_dirs))

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    def _store(self, df: DataFrame, directory: str) -> None:
        # Rebalance so that each task does not write a small file to every partition it has rows for.
        writer = (
            df.select(*self.schema.names).hint("rebalance", *self.partition_by).write
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(directory, mode="overwrite", partitionBy=list(self.partition_by))

    def _cover(self, start_id: int, end_id: int) -> dict[int, list[str]]:
        """Return the fewest committed directories covering ``[start_id, end_id)``, by level."""
        dirs_by_level = defaultdict(list)
        while end_id > start_id:
            for level in range(
                _max_compaction_level(end_id, end_id - start_id), -1, -1
            ):
                if self._is_complete(level, end_id - 1):
                    dirs_by_level[level].append(self._folder(level, end_id - 1))
                    break
            end_id -= _COMPACTION_FAN_IN**level
        return dirs_by_level

    def _scan(self, dirs_by_level: dict[int, list[str]]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(BATCH_ID, LongType())])
        scans = [
            self.spark.read.schema(read_schema)
            .option("basePath", self._base(level))
            .parquet(*paths)
            for level, paths in dirs_by_level.items()
        ]
        return union_all([empty_table(self.spark, read_schema), *scans])

    def _has_small_files(self, dirs_by_level: dict[int, list[str]]) -> bool:
        paths = itertools.chain(*dirs_by_level.values())
        sizes = [
            f.size for path in paths for f in self._storage.leaf_files(path, ".parquet")
        ]
        return sum(sizes) <= _SMALL_FILE_BYTES * len(sizes)

    def _next_batch(self) -> int:
        return max(self._batch_ids(0), default=-1) + 1

    def _batch_ids(self, level: int) -> list[int]:
        batch_dirs = self._storage.find(self._base(level), f"{BATCH_ID}=*")
        return [int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs]

    def _is_complete(self, level: int, batch_id: int) -> bool:
        return self._storage.exists(
            join_path(self._folder(level, batch_id), "_SUCCESS")
        )

    def _base(self, level: int) -> str:
        return join_path(self.path, f"_merged_{level}" if level else "")

    def _folder(self, level: int, last_batch_id: int) -> str:
        return join_path(self._base(level), f"{BATCH_ID}={last_batch_id}")


def _max_compaction_level(end_id: int, max_batches: int) -> int:
    """Return the highest level with a range of at most ``max_batches`` ending just before ``end_id``."""
    level = 0
    while (
        _COMPACTION_FAN_IN ** (level + 1) <= max_batches
        and end_id % _COMPACTION_FAN_IN ** (level + 1) == 0
    ):
        level += 1
    return level


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, based on ``batch_id``."""
    value_columns = [name for name in df.columns if name not in (*keys, BATCH_ID)]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, BATCH_ID).alias(name) for name in value_columns)
    )
