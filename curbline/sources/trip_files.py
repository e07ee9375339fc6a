"""Read Parquet trip files with the declared schema, an inferred schema or schema drift handling."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbline.concurrency import map_concurrently
from curbline.operators.conform import conform, build_cast_expressions, union_all
from curbline.schema import DECLARED_SCHEMA
from curbline.sources.filesystem import Storage

SOURCE_TABLE = "source_table"
DECLARED_SCHEMA_WITH_SOURCE = StructType(
    [StructField(SOURCE_TABLE, StringType()), *DECLARED_SCHEMA]
)

# Source columns that no report uses: meter details, booking details and extra charges.
UNUSED_COLUMNS = [
    "vendorid",
    "store_and_fwd_flag",
    "ratecodeid",
    "passenger_count",
    "payment_type",
    "trip_type",
    "extra",
    "mta_tax",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

_EXTENSION = ".parquet"
_PARQUET_GLOB = f"[!_.]*{_EXTENSION}"


class UnreadableFileError(OSError):
    """Raised when a trip file is empty, truncated or not valid Parquet."""


@dataclass(frozen=True)
class TripFile:
    """A Parquet trip file. ``name`` is its ``path`` relative to the input directory."""

    name: str
    path: str
    size: int = 0
    modified: int = 0

    @property
    def source(self) -> str:
        """The name of the file or its top-level subdirectory, without the extension."""
        return self.name.partition("/")[0].removesuffix(_EXTENSION)


def read_declared_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight declared columns by name, validating that every file contains them.

    The Parquet reader widens 32-bit numbers and interprets instants as UTC. Use
    ``read_drifted_trips`` for files with string timestamps or floating-point IDs.
    """
    trips_df = spark.read.schema(DECLARED_SCHEMA).parquet(path)
    _group_and_validate_files(
        spark, [TripFile(uri, unquote(uri)) for uri in trips_df.inputFiles()]
    )
    return trips_df


def read_inferred_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read files that share a schema, inferring their types and dropping unused columns."""
    return spark.read.parquet(path).drop(*UNUSED_COLUMNS)


def read_drifted_trips(spark: SparkSession, directory: str) -> DataFrame:
    """Conform the trip files directly in ``directory`` to the declared schema and union them."""
    return read_trip_files(spark, require_trip_files(spark, directory))


def list_trip_files(spark: SparkSession, directory: str) -> list[TripFile]:
    """List the Parquet files directly in ``directory`` or under its ``*.parquet`` subdirectories."""
    storage = Storage(spark, directory)

    def list_part_files(entry: str) -> list[TripFile]:
        name_start = entry.rindex("/") + 1
        return [
            TripFile(f.path[name_start:], *f)
            for f in sorted(storage.leaf_files(entry, _EXTENSION))
        ]

    entries = storage.find(directory, _PARQUET_GLOB)
    return [
        file
        for parts in map_concurrently(spark, list_part_files, entries)
        for file in parts
    ]


def require_trip_files(spark: SparkSession, directory: str) -> list[TripFile]:
    """List trip files, raising if there are none or if a ``*.parquet`` subdirectory has none."""
    files = list_trip_files(spark, directory)
    non_empty_names = {file.name.partition("/")[0] for file in files}
    entries = Storage(spark, directory).find(directory, _PARQUET_GLOB)
    empty_dirs = [
        entry for entry in entries if entry.rpartition("/")[2] not in non_empty_names
    ]
    if empty_dirs or not files:
        raise FileNotFoundError(
            f"No trip file matches *{_EXTENSION} in {[*empty_dirs, directory][0]}"
        )
    return files


def read_trip_files(spark: SparkSession, files: Sequence[TripFile]) -> DataFrame:
    """Conform files from one directory to the declared schema and union them.

    ``source_table`` holds the ``source`` of each row's file. Files with the same schema share a
    scan, so the plan grows with the number of distinct schemas rather than the number of files.
    """
    schema_groups = _group_and_validate_files(spark, files)
    return union_all(
        _read_schema_group(spark, schema, group)
        for schema, group in schema_groups.items()
    )


def group_files_by_schema(
    spark: SparkSession, files: Sequence[TripFile]
) -> dict[StructType | None, dict[TripFile, int]]:
    """Group files, with their row counts, by the names and types of their declared columns.

    Unreadable files are grouped under ``None``. All footers are read concurrently without a Spark
    job; Spark's schema inference runs on only one file per distinct footer schema.
    """
    if not files:
        return {}
    paths = [file.path for file in files]
    footers = map_concurrently(spark, Storage(spark, paths[0]).parquet_footer, paths)
    sample_paths = {
        footer.layout: path for path, footer in zip(paths, footers) if footer
    }
    schemas = map_concurrently(
        spark, lambda path: _read_declared_fields(spark, path), sample_paths.values()
    )
    schema_by_layout = dict(zip(sample_paths, schemas))
    schema_groups = defaultdict(dict)
    for file, footer in zip(files, footers):
        schema_groups[footer and schema_by_layout[footer.layout]][file] = (
            footer.rows if footer else 0
        )
    return schema_groups


def _group_and_validate_files(
    spark: SparkSession, files: Sequence[TripFile]
) -> dict[StructType, dict[TripFile, int]]:
    """Group files by schema, raising with the file path if one is unreadable or lacks a column."""
    schema_groups = group_files_by_schema(spark, files)
    for schema, (sample_file, *_) in schema_groups.items():
        if schema is None:
            raise UnreadableFileError(
                f"{sample_file.path} is not a readable Parquet file"
            )
        build_cast_expressions(schema, DECLARED_SCHEMA, origin=sample_file.path)
    return schema_groups


def _read_declared_fields(spark: SparkSession, path: str) -> StructType | None:
    try:
        schema = spark.read.parquet(path).schema
    except (Py4JJavaError, PySparkException):
        return None
    fields = [field for field in schema if field.name.lower() in DECLARED_SCHEMA.names]
    return StructType(sorted(fields, key=lambda field: field.name))


def _read_schema_group(
    spark: SparkSession, schema: StructType, files: Collection[TripFile]
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        *(f.path for f in files), recursiveFileLookup=True
    )
    return conform(
        df.withColumn(SOURCE_TABLE, _source_table_column(files)),
        DECLARED_SCHEMA_WITH_SOURCE,
    )


def _source_table_column(files: Collection[TripFile]) -> Column:
    """Build a column holding the ``source`` of each row's input file."""
    sample_file, *_ = files
    if all(file.source == sample_file.source for file in files):
        return F.lit(sample_file.source)
    depth = sample_file.path.count("/") - sample_file.name.count("/") + 1
    segment = F.substring_index(
        F.substring_index("_metadata.file_path", "/", depth), "/", -1
    )
    name = F.left(segment, F.length(segment) - len(_EXTENSION))
    decoded_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded_name).otherwise(name)
