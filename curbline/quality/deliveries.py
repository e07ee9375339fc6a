"""Validate a folder of trip files before a run, reporting all problems at once."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.operators.conform import union_all
from curbline.schema import DECLARED_SCHEMA
from curbline.sources.trip_files import TripFile, list_trip_files, group_files_by_schema

_SCHEMA = "path string, status string, row_count long, missing_columns string, retyped_columns string"


def check_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per trip file in ``folder``, with its relative ``path`` and ``status``.

    The first applicable status is used: ``unreadable``, ``incomplete`` (missing declared columns),
    ``drifted`` (mismatched column types) or ``ok``. Each file's schema comes from its own Parquet
    footer. Its declared columns are then read on the executors, and it is also marked unreadable
    if the row count differs from the footer's. The folder is not modified.
    """
    files = list_trip_files(spark, folder)
    files_by_schema = group_files_by_schema(spark, files)
    files_by_schema.pop(None, None)
    rows_read = _count_readable_rows(spark, files_by_schema)
    results = {
        file: _classify_file(schema, expected_rows)
        for schema, footer_counts in files_by_schema.items()
        for file, expected_rows in footer_counts.items()
        if rows_read.get(_normalize_path(file.path), 0) == expected_rows
    }
    unreadable = "unreadable", None, None, None
    return spark.createDataFrame(
        [(f.name, *results.get(f, unreadable)) for f in files], _SCHEMA
    )


def _classify_file(schema: StructType, row_count: int) -> tuple[str, int, str, str]:
    actual_types = {field.name.lower(): field.dataType for field in schema}
    missing = sorted(set(DECLARED_SCHEMA.names) - set(actual_types))
    type_mismatches = sorted(
        name
        for name, data_type in actual_types.items()
        if data_type != DECLARED_SCHEMA[name].dataType
    )
    status = "incomplete" if missing else "drifted" if type_mismatches else "ok"
    return status, row_count, ",".join(missing), ",".join(type_mismatches)


def _count_readable_rows(
    spark: SparkSession, files_by_schema: dict[StructType, dict[TripFile, int]]
) -> dict[str, int]:
    def count_rows_per_file(schema: StructType) -> DataFrame:
        reader = spark.read.options(ignoreCorruptFiles=True, recursiveFileLookup=True)
        df = reader.schema(schema).parquet(
            *(file.path for file in files_by_schema[schema])
        )
        # Count each column's values to force the reader to decode every Parquet page.
        value_count = sum(map(F.count, schema.names), F.lit(0).cast("long")).alias(
            "values"
        )
        return df.groupBy("_metadata.file_path").agg(
            F.count("*").alias("rows"), value_count
        )

    counts = (
        union_all(map(count_rows_per_file, files_by_schema)).collect()
        if files_by_schema
        else []
    )
    return {_normalize_path(unquote(uri)): row_count for uri, row_count, _ in counts}


def _normalize_path(path: str) -> str:
    return re.sub(":/+", ":/", path, count=1)
