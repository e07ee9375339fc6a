"""Publish reports as single, named CSV files and read them back losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.sources.filesystem import Storage

FILE_NAME = "file_name"
MALFORMED_LINE = "malformed_line"

# RFC 4180 with a header: quotes are doubled; backslashes and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is null and a quoted one is an empty string. Spark only distinguishes
# them if nullValue is non-empty, so use a Unicode noncharacter as the sentinel.
_NULL_MARKER = "\ufdd0"


def publish_csv(
    report_df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write or overwrite a single CSV file at ``path``, sorted with nulls last.

    A single task writes the file, so use this for aggregated reports, whose size depends on the
    number of hours and zones rather than trips. Upstream stages still run in parallel.
    """
    output_df = report_df.repartition(1).sortWithinPartitions(
        *map(F.asc_nulls_last, order_by)
    )
    Storage(report_df.sparkSession, path).replace_file(
        path, _build_csv_writer(output_df).csv
    )


def publish_csv_files(
    report_df: DataFrame, directory: str, order_by: Sequence[Column | str]
) -> None:
    """Like ``publish_csv``, but write one file per ``file_name`` value in a single job."""
    output_df = report_df.repartition(FILE_NAME)
    output_df = output_df.sortWithinPartitions(
        FILE_NAME, *map(F.asc_nulls_last, order_by)
    )
    writer = (
        _build_csv_writer(output_df)
        .partitionBy(FILE_NAME)
        .option("partitionOverwriteMode", "static")
    )
    Storage(report_df.sparkSession, directory).replace_files(directory, writer.csv)


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a CSV line in the same format as the published files."""
    return F.to_csv(
        F.struct(*columns), {name: str(value) for name, value in _CSV_OPTIONS.items()}
    )


def _build_csv_writer(df: DataFrame) -> DataFrameWriter:
    # Override any cluster-wide maxRecordsPerFile, which would split the report across files.
    return df.write.mode("overwrite").options(
        compression="none", maxRecordsPerFile=0, **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Read CSV files with a header, as string columns or with a schema that matches the header.

    A malformed value fails the job, or becomes null if ``lenient`` is set. In that case, a trailing
    ``malformed_line`` string column in the schema captures each corrupt record.
    """
    return spark.read.csv(
        path,
        schema=schema,
        enforceSchema=False,
        mode="PERMISSIVE" if lenient else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED_LINE,
        multiLine=True,
        nullValue=_NULL_MARKER,
        **_CSV_OPTIONS,
    )
