"""Streaming results match batch results regardless of arrival order and job restarts."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbline.sql_files import read_job_sql
from curbline.streaming import ingest, jobs, reports, spells, traffic
from curbline.streaming.runtime import BatchTable, get_latest_versions, read_trip_stream
from tests.assertions import assert_same_table, collect_sorted_rows, run_sql
from tests.datasets import (
    make_edge_case_tables,
    trip,
    write_data_dir,
    write_file,
    make_zone,
)

NUM_BATCHES = 3


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a failure after the last batch wrote its output but before it was committed."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_ingest_trips, "trips"),
        (jobs.stream_hourly_report, "trips"),
        (jobs.stream_borough_reports, "trips"),
        (jobs.stream_sliding_speed, "trips"),
        (jobs.stream_zone_busy_spells, "trips"),
        (jobs.stream_slow_trip_alerts, "trips_recent"),
    ],
)
def test_out_of_order_input_with_replayed_batches_matches_sql(
    spark, hostile_dir, tmp_path, job, table
):
    tables = make_edge_case_tables()
    data_dir = write_data_dir(tmp_path / "data", **tables)
    input_dir = Path(data_dir) / f"{table}.parquet"
    output_dir = tmp_path / "out"
    input_dir.unlink()
    for batch_id in range(NUM_BATCHES):
        if batch_id:
            remove_last_checkpoint_commit(output_dir)
        write_file(
            input_dir / f"{batch_id}.parquet",
            tables[table][batch_id::NUM_BATCHES],
            table,
        )
        result_df = job(spark, data_dir, str(output_dir))
    assert_same_table(result_df, run_sql(read_job_sql(job), hostile_dir))


def test_late_pickup_merges_two_stored_sessions(spark, tmp_path):
    def process_pickups(file_name: str, *times: str) -> list[tuple]:
        write_file(
            tmp_path / "in" / file_name, [trip(f"2024-01-10 {time}") for time in times]
        )
        stream_df = read_trip_stream(spark, str(tmp_path / "in"))
        spells.start_busy_spells(stream_df, str(tmp_path / "out")).awaitTermination()
        return collect_sorted_rows(
            spells.read_busy_spells(spark, str(tmp_path / "out"))
        )

    assert len(process_pickups("a.parquet", "08:00", "08:30", "08:45", "09:00:01")) == 3
    assert process_pickups("b.parquet", "08:15") == [
        (1, datetime(2024, 1, 10, 8), datetime(2024, 1, 10, 8, 45), 4),
        (1, datetime(2024, 1, 10, 9, 0, 1), datetime(2024, 1, 10, 9, 0, 1), 1),
    ]


def test_file_with_year_old_modification_time_is_processed(spark, tmp_path):
    input_dir = tmp_path / "trips.parquet"
    output_dir = str(tmp_path / "out")
    write_file(input_dir / "new.parquet", [trip()])
    jobs.stream_hourly_report(spark, str(tmp_path), output_dir)
    late_file = write_file(input_dir / "old.parquet", [trip()])
    old_mtime = os.path.getmtime(late_file) - 365 * 86_400
    os.utime(late_file, (old_mtime, old_mtime))
    assert collect_sorted_rows(
        jobs.stream_hourly_report(spark, str(tmp_path), output_dir)
    ) == [(8, 2, None, 12.0)]


def test_polling_stream_republishes_as_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    query = reports.start_hourly_report(
        read_trip_stream(spark, str(input_dir)), output_dir, "1 second"
    )
    try:
        for count in (1, 2):
            Path(write_file(tmp_path / "upload", [trip()])).rename(
                input_dir / f"{count}.parquet"
            )
            while (
                sum(progress.numInputRows for progress in query.recentProgress) < count
            ):
                query.processAllAvailable()
            assert collect_sorted_rows(
                reports.read_hourly_report(spark, output_dir)
            ) == [(8, count, None, 12.0)]
    finally:
        query.stop()


def test_small_state_uses_few_partitions_and_preserves_session_config(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    data_dir = write_data_dir(tmp_path / "data", trips=[trip()])
    jobs.stream_hourly_report(spark, data_dir, str(tmp_path))
    assert len(list((tmp_path / "_checkpoint" / "state" / "0").glob("[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_backlog_is_ingested_in_micro_batches_and_invalid_rows_are_quarantined(
    spark, tmp_path
):
    for file_index in range(2):
        write_file(
            tmp_path / "in" / f"{file_index}.parquet", [trip(), trip(miles=None)]
        )
    stream_df = read_trip_stream(spark, str(tmp_path / "in"), max_batch_bytes=1)
    output_dir = str(tmp_path / "out")
    ingest.start_ingest(stream_df, output_dir).awaitTermination()
    assert ingest.read_ingested(spark, output_dir).count() == 1
    quarantined_df = ingest.read_quarantined(spark, output_dir).select(
        "batch_id", "missing_column"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (0, "trip_distance"),
        (1, "trip_distance"),
    ]


@pytest.mark.parametrize(
    ("job", "module", "selection"),
    [
        (jobs.stream_ingest_trips, ingest, "possible_repeats"),
        (jobs.stream_zone_busy_spells, spells, "versions_in_reach"),
        (jobs.stream_sliding_speed, traffic, "versions_of"),
    ],
)
def test_late_rows_do_not_trigger_full_history_shuffle(
    spark, tmp_path, monkeypatch, job, module, selection
):
    original_select = getattr(module, selection)
    row_counts = []

    def select_and_record_count(*dfs):
        selected_df = original_select(*dfs)
        row_counts.append(selected_df.count())
        return selected_df

    monkeypatch.setattr(module, selection, select_and_record_count)
    data_dir = write_data_dir(tmp_path / "data", zones=[make_zone(1, "Centre")])
    input_dir = Path(data_dir) / "trips.parquet"
    output_dir = tmp_path / "out"
    input_dir.unlink()
    for month in range(1, 13):
        on_time_rows = [
            trip(datetime(2024, month, 2) + timedelta(hours=2 * n)) for n in range(200)
        ]
        late_rows = [trip("2024-01-02 00:00"), trip(datetime(2024, 1, 2 + month, 0, 5))]
        write_file(input_dir / f"{month}.parquet", on_time_rows + late_rows)
        # The ninth batch compacts the table, and is then replayed.
        if month == 10:
            remove_last_checkpoint_commit(output_dir)
        result_df = job(spark, data_dir, str(output_dir))
    assert_same_table(result_df, run_sql(read_job_sql(job), data_dir))
    assert len(row_counts) == 12 and max(row_counts) <= 40
    assert (
        len(
            {
                file.split("batch_id=")[1].split("/")[0]
                for file in result_df.inputFiles()
            }
        )
        == 5
    )


def test_reads_ignore_uncommitted_batches_and_compactions(spark, tmp_path):
    def build_batch_df(batch_id: int):
        return spark.range(1).selectExpr("id", f"{batch_id}L AS value")

    table = BatchTable(spark, str(tmp_path), build_batch_df(0).schema, keys=["id"])
    for batch_id in range(9):
        table.write(build_batch_df(batch_id), batch_id)
    table.compact(before=8)
    for uncommitted_dir in ("batch_id=8", "_merged_1/batch_id=7"):
        (tmp_path / uncommitted_dir / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read_newest()) == [(0, 7)]
    assert table.read().count() == 8 and table.superseded() == []

    table.compact(before=8)
    table.write(build_batch_df(8), 8)
    assert table.read().count() == 2 and len(table.superseded()) == 8
    assert collect_sorted_rows(get_latest_versions(table.read(), ["id"])) == [(0, 8)]


def test_failed_publish_preserves_previous_borough_report(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", zones=[make_zone(1, "Centre")])
    input_dir = Path(data_dir) / "trips.parquet"
    output_dir = tmp_path / "out"
    input_dir.unlink()
    write_file(input_dir / "a.parquet", [trip()])
    original_rows = collect_sorted_rows(
        jobs.stream_borough_reports(spark, data_dir, str(output_dir))
    )

    write_file(input_dir / "b.parquet", [trip()])
    failing_zones_df = spark.range(2).selectExpr(
        "id locationid", "string(raise_error('stopped')) borough"
    )
    query = reports.start_borough_report(
        read_trip_stream(spark, str(input_dir)), failing_zones_df, str(output_dir)
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        query.awaitTermination()
    assert (
        collect_sorted_rows(reports.read_borough_report(spark, str(output_dir)))
        == original_rows
        != []
    )
    assert (
        collect_sorted_rows(
            jobs.stream_borough_reports(spark, data_dir, str(output_dir))
        )[0][1]
        == 2
    )
