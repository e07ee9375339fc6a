"""Sync a folder of CSV files with a report, updating only the files that differ."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.sources.csv_files import FILE_NAME, to_csv_line, publish_csv_files
from curbline.sources.filesystem import Storage
from curbline.workspace import materialize


class SyncResult(NamedTuple):
    """Names of the files that a sync wrote or moved to ``_retired``."""

    written: list[str]
    retired: list[str]


def sync_csv_folder(
    report: DataFrame, folder: str, order_by: Sequence[str]
) -> SyncResult:
    """Sync the report to ``folder``, on any storage backend, as one CSV file per ``file_name``.

    Values must not contain line breaks. Lines are compared with the actual file contents, so there
    is no manifest to go stale: rerunning an interrupted sync writes the missing files, and corrupt
    files are replaced. Files that are no longer in the report are moved to ``_retired``.
    """
    spark = report.sparkSession
    storage = Storage(report.sparkSession, folder)
    report = materialize(report, "edition")
    columns = [name for name in report.columns if name != FILE_NAME]
    file_names = report.select(FILE_NAME).distinct()
    expected_files = {name for (name,) in file_names.collect()}
    existing_files = {
        path.rpartition("/")[2]: path for path in storage.find(folder, "*.csv")
    }

    files_to_write = expected_files
    if existing_files:
        existing_lines = spark.read.text(list(existing_files.values()))
        lines = (
            report.select(
                FILE_NAME, to_csv_line(columns).alias("line"), F.lit(1).alias("balance")
            )
            .union(file_names.select(FILE_NAME, F.lit(",".join(columns)), F.lit(1)))
            .union(existing_lines.select("_metadata.file_name", "value", F.lit(-1)))
        )
        line_deltas = lines.groupBy(FILE_NAME, "line").agg(
            F.sum("balance").alias("balance")
        )
        changed_files = (
            line_deltas.filter(F.col("balance") != 0).select(FILE_NAME).distinct()
        )
        files_to_write = expected_files.intersection(
            name for (name,) in changed_files.collect()
        )

    changes = SyncResult(
        sorted(files_to_write), sorted(existing_files.keys() - expected_files)
    )
    publish_csv_files(
        report.filter(F.col(FILE_NAME).isin(changes.written)), folder, order_by
    )
    storage.retire(folder, changes.retired)
    return changes
