"""Warehouse tables remain correct when loads are rerun, reordered or interrupted."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from curbline.schema import AMOUNTS, DECLARED_COLUMNS, FILE_MONTH, ISSUE, TIP
from curbline.sources.tables import read_trips
from curbline.sources.zone_files import read_zone_csv
from curbline.sql_files import read_job_sql
from curbline.warehouse import jobs
from curbline.warehouse.archive import add_to_archive
from curbline.warehouse.editions import refresh_editions
from curbline.warehouse.loading import load_trips
from curbline.warehouse.reissues import upsert_issues
from tests.assertions import assert_same_table, collect_sorted_rows, run_sql
from tests.datasets import make_df, trip, write_data_dir

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def build_reissue_df(spark, month: date, issue_no: int, *tips: float):
    rows = [trip(tip=tip, file_month=month, issue_no=issue_no) for tip in tips]
    return make_df(spark, rows, "trip_reissues").select(FILE_MONTH, ISSUE, TIP)


def test_out_of_order_upserts_keep_latest_issue_and_preserve_other_partitions(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    upsert_issues(
        build_reissue_df(spark, JANUARY, 1, 1.0).union(
            build_reissue_df(spark, FEBRUARY, 1, 1.0)
        ),
        table_path,
    )
    january_files = list_parquet_files(tmp_path / "table" / f"{FILE_MONTH}={JANUARY}")
    for issue_no in (3, 2, 3, 1):
        stored_df = upsert_issues(
            build_reissue_df(spark, FEBRUARY, issue_no, *[float(issue_no)] * 2),
            table_path,
        )
    assert collect_sorted_rows(stored_df) == [
        (JANUARY, 1, 1.0),
        (FEBRUARY, 3, 3.0),
        (FEBRUARY, 3, 3.0),
    ]
    assert (
        list_parquet_files(tmp_path / "table" / f"{FILE_MONTH}={JANUARY}")
        == january_files
    )


def test_failed_overwrite_preserves_partition_until_rerun_succeeds(spark, tmp_path):
    table_path = str(tmp_path / "table")
    original_rows = collect_sorted_rows(
        upsert_issues(build_reissue_df(spark, JANUARY, 1, 1.0), table_path)
    )
    reissue_df = build_reissue_df(spark, JANUARY, 2, 2.0, 3.0).repartition(2)
    failing_tip = F.when(F.col(TIP) < 3, F.col(TIP)).otherwise(
        F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        upsert_issues(reissue_df.withColumn(TIP, failing_tip), table_path)
    assert (
        collect_sorted_rows(
            spark.read.parquet(table_path).select(FILE_MONTH, ISSUE, TIP)
        )
        == original_rows
    )
    assert collect_sorted_rows(upsert_issues(reissue_df, table_path)) == [
        (JANUARY, 2, 2.0),
        (JANUARY, 2, 3.0),
    ]


def test_rerun_repairs_incomplete_partition_and_skips_complete_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    data_dir = write_data_dir(
        tmp_path / "data",
        trips=[trip(file_month=month) for month in (JANUARY, FEBRUARY, MARCH)] * 2,
        trip_reissues=[trip(tip=5.0, file_month=MARCH, issue_no=2)],
    )
    jobs.apply_reissued_files(spark, data_dir, str(tmp_path))
    table_path = tmp_path / "current_trips"
    january_files = list_parquet_files(table_path / f"{FILE_MONTH}={JANUARY}")
    list_parquet_files(table_path / f"{FILE_MONTH}={FEBRUARY}").pop().unlink()

    stored_df = jobs.apply_reissued_files(spark, data_dir, str(tmp_path))
    assert_same_table(
        stored_df, run_sql(read_job_sql(jobs.apply_reissued_files), data_dir)
    )
    assert list_parquet_files(table_path / f"{FILE_MONTH}={JANUARY}") == january_files


def test_appending_late_rows_to_existing_partition_is_idempotent(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    add_to_archive(make_df(spark, [trip("2024-01-31 08:00")] * 2), str(archive_dir))
    original_files = list_parquet_files(archive_dir)
    late_rows = [
        trip("2024-02-01 08:00"),
        trip("2024-01-31 23:00", file_month=FEBRUARY),
    ]
    for _ in range(2):
        stored_df = add_to_archive(make_df(spark, late_rows), str(archive_dir))
    assert collect_sorted_rows(
        stored_df.groupBy("pickup_month", FILE_MONTH).count()
    ) == [
        (JANUARY, JANUARY, 2),
        (JANUARY, FEBRUARY, 1),
        (FEBRUARY, FEBRUARY, 1),
    ]
    assert original_files <= list_parquet_files(archive_dir)
    assert {path.name for path in archive_dir.glob("pickup_month=*")} == {
        f"pickup_month={month}" for month in (JANUARY, FEBRUARY)
    }


def test_edition_refresh_is_idempotent_and_independent_of_load_order(spark, tmp_path):
    rows = [
        trip("2024-01-01 08:00"),
        *[trip("2024-01-03 09:00")] * 5,
        trip("2024-02-02 08:00", tip=None),
        trip("2024-01-02 09:30", seconds=0, file_month=MARCH),
    ]
    data_dir = write_data_dir(tmp_path / "data", trips=rows)
    trips_df = read_trips(spark, data_dir)
    for months in ([MARCH], [JANUARY, MARCH], [FEBRUARY], [JANUARY]):
        batch_df = trips_df.filter(F.col(FILE_MONTH).isin(months))
        editions_df = refresh_editions(batch_df, str(tmp_path / "store"))
    assert_same_table(
        editions_df, run_sql(read_job_sql(jobs.incremental_report_refresh), data_dir)
    )


def test_rerun_overwrites_accepted_and_quarantined_rows(spark, tmp_path):
    output_dir = tmp_path / "out"
    for run_id, num_copies in enumerate((3, 1)):
        data_dir = write_data_dir(
            tmp_path / str(run_id), trips=[trip(), trip(tip=None)] * num_copies
        )
        jobs.load_declared_trips(spark, data_dir, str(output_dir))
    accepted_dir, quarantine_dir = sorted(
        (output_dir / "declared_trips").glob("status=*")
    )
    assert pq.read_table(accepted_dir)[TIP].to_pylist() == [1.0]
    assert pq.read_table(quarantine_dir)["missing_column"].to_pylist() == [TIP]


@pytest.mark.parametrize("load", [add_to_archive, load_trips])
def test_load_reads_each_source_row_once(spark, tmp_path, load):
    rows_read = spark.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    rows = [trip(), trip(tip=None), trip(file_month=FEBRUARY)]
    trips_df = read_trips(spark, write_data_dir(tmp_path / "data", trips=rows))
    assert load(trips_df.filter(count_row()), str(tmp_path / "table")).count() == 3
    assert rows_read.value == 3


def test_late_rows_from_multiple_tasks_are_written_to_one_file(spark, tmp_path):
    add_to_archive(
        make_df(spark, [trip(file_month=MARCH)] * 40).repartition(4), str(tmp_path)
    )
    assert len(list_parquet_files(tmp_path)) == 1


def test_large_month_in_single_input_split_is_archived_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 200)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = [
        trip(datetime(2024, 1, 10) + timedelta(seconds=second))
        for second in range(4000)
    ]
    trips_df = make_df(spark, rows).coalesce(1)
    stored_df = add_to_archive(trips_df, str(tmp_path))
    assert collect_sorted_rows(stored_df.drop("pickup_month")) == collect_sorted_rows(
        trips_df
    )
    file_metadata = [pq.read_metadata(path) for path in list_parquet_files(tmp_path)]
    assert max(metadata.num_rows for metadata in file_metadata) < len(rows) / 3
    assert all(
        {*metadata.schema.names, FILE_MONTH} == set(trips_df.columns)
        for metadata in file_metadata
    )


def test_reversal_with_a_missing_value_still_cancels_its_charge(run_job):
    def make_charge_and_reversal(hour: int, null_column: str) -> list[dict]:
        charge = trip(f"2024-01-10 {hour:02}:00")
        return [
            charge,
            charge | {name: -charge[name] for name in AMOUNTS} | {null_column: None},
        ]

    pairs = [
        make_charge_and_reversal(hour, null_column)
        for hour, null_column in enumerate(DECLARED_COLUMNS)
    ]
    unrelated_trip = trip("2024-01-10 03:00", miles=7.0)
    curated_rows = run_job(
        jobs.curate_trip_history,
        trips=[*sum(pairs, []), unrelated_trip, unrelated_trip],
    )
    assert curated_rows == [
        (JANUARY, *(unrelated_trip[name] for name in DECLARED_COLUMNS), 2)
    ]


def test_every_lookup_line_is_either_parsed_or_quarantined(
    spark, hostile_dir, tmp_path
):
    parsed_line_numbers = [
        row[0]
        for row in collect_sorted_rows(
            jobs.parse_zone_csv(spark, hostile_dir, str(tmp_path))
        )
    ]
    lines = pq.read_table(f"{hostile_dir}/zone_csv_lines.parquet").to_pylist()
    quarantined_lines = (
        pq.read_table(tmp_path / "quarantined_lines").sort_by("line_no").to_pylist()
    )
    assert quarantined_lines == [
        line for line in lines if line["line_no"] not in parsed_line_numbers
    ]


def test_merged_zone_lookup_is_published_as_csv(spark, hostile_dir, tmp_path):
    merged_df = jobs.upsert_zone_lookup(spark, hostile_dir, str(tmp_path))
    published_df = read_zone_csv(spark, str(tmp_path / "zones.csv"))
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        merged_df.drop("effective_at")
    )
